"""Stored versions of a fact table, and which facts differ between two of them.

A version is a folder with the rows and a small table of checksums, one for each month and
authority.  Facts that share all ids but the vehicle type may share a row, with arrays of
their types and counts.  Comparing two versions first compares their checksums; only the
months and authorities that differ are regrouped, and only rows that differ are taken apart
into facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstar import schemas
from roadstar.operators.joins import broadcast_if_small
from roadstar.sources.warehouse import MONTH, SPLIT_BY_MONTH, month_of

PART = [MONTH, schemas.COUNT_AUTHORITY]
FACT = [f.name for f in schemas.F_RIDES.fields]
TIME = SPLIT_BY_MONTH["f_rides"]
_OWN = {"D_vehicle_type_id": "types", "vehicle_count": "counts"}
SHARED = [c for c in FACT if c not in _OWN]
ROW = [*SHARED, *_OWN.values()]
ROW_SCHEMA = T.StructType([*[schemas.F_RIDES[c] for c in SHARED],
                           *[T.StructField(a, T.ArrayType(schemas.F_RIDES[c].dataType)) for c, a in _OWN.items()]])


def checksums(rows: DataFrame) -> DataFrame:
    """Number of rows and sums of both halves of the rows' hashes for each month and authority.

    The order of rows has no effect, while every repeat counts.  A hash leaves NULLs out, so
    it also takes in which columns are NULL.
    """
    row = F.xxhash64(*ROW, *[F.col(c).isNull() for c in SHARED], F.transform("counts", lambda n: n.isNull()))
    return rows.groupBy(month_of(TIME).alias(MONTH), schemas.COUNT_AUTHORITY).agg(
        F.count(F.lit(1)).alias("n"), F.sum(row.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
        F.sum(F.shiftright(row, 32)).alias("high"))


def store_version(facts: DataFrame, folder: str) -> None:
    """Write ``facts`` and their checksums as a version; ``folder`` must not hold one yet.

    They may come one in a row or with those of a count row together.
    """
    if "types" not in facts.columns:
        facts = facts.select(*SHARED, *[F.array(c).alias(a) for c, a in _OWN.items()])
    facts.select(*ROW).write.orc(f"{folder}/rows")
    # The checksums come last: a version without them is incomplete and cannot be compared.
    checksums(_rows(facts.sparkSession, folder)).write.orc(f"{folder}/checksums")


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ROW_SCHEMA).orc(f"{folder}/rows")


def differing_parts(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Months and authorities whose facts differ between the versions in two folders."""
    both = spark.read.orc(f"{old}/checksums").unionByName(spark.read.orc(f"{new}/checksums"))
    # Equal parts have the same checksum in both versions.
    return both.groupBy(*both.columns).count().where(F.col("count") == 1).select(*PART).distinct()


def version_changes(spark: SparkSession, old: str, new: str) -> DataFrame:
    """The distinct facts that two stored versions hold in different numbers.

    Returns the columns of a fact and ``change``, its copies in the new version minus those in
    the old one.  NULL equals NULL.  Versions with equal facts give no rows.
    """
    chosen = broadcast_if_small(differing_parts(spark, old, new).select(*[F.col(c).alias(f"_{c}") for c in PART]))
    same_part = [month_of(TIME) == F.col(f"_{MONTH}"),
                 F.col(schemas.COUNT_AUTHORITY).eqNullSafe(F.col(f"_{schemas.COUNT_AUTHORITY}"))]

    def side(folder: str, sign: int) -> DataFrame:
        return _rows(spark, folder).join(chosen, same_part, "left_semi").select(
            *ROW, F.lit(sign).cast("bigint").alias("copies"))

    def changed(rows: DataFrame, columns: list[str]) -> DataFrame:
        return rows.groupBy(*columns).agg(F.sum("copies").alias("change")).where(F.col("change") != 0)

    # Rows that both versions hold equally often cancel out with all their facts.
    rows = changed(side(old, -1).unionByName(side(new, 1)), ROW)
    facts = rows.select(*SHARED, F.col("change").alias("copies"), F.inline(F.arrays_zip(*_OWN.values())))
    return changed(facts.withColumnsRenamed({a: c for c, a in _OWN.items()}), FACT)
