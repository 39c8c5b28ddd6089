"""Dense surrogate keys that do not depend on file order or partitioning.

``row_number()`` over a global ordering would put every key into one task.
Instead the keys are range-partitioned on the ordering, frozen with a reliable
checkpoint, counted per partition (one small row per partition reaches the
driver) and numbered within each partition plus the partition's offset.  The
result equals a global dense numbering in key order while every step stays
distributed.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstar.session import cut_lineage

_PART = "_range_part"


def _ordering(order: list[str]) -> list[Column]:
    # Ascending, NULL before any value; strings compare by code point.
    return [F.col(c).asc_nulls_first() for c in order]


def dense_ids(keys: DataFrame, order: list[str], id_col: str, start: int = 1,
              partitions: int | None = None) -> DataFrame:
    """Number the distinct rows of ``keys`` ``start, start+1, ...`` in ``order``.

    ``keys`` must already be distinct on ``order``.  Returns ``id_col`` plus the
    columns of ``keys``.
    """
    ordering = _ordering(order)
    # Without an explicit count, adaptive execution may merge neighbouring ranges of a
    # small key set; merged ranges stay in order, and partition ids are read afterwards.
    spread = (keys.repartitionByRange(max(1, partitions), *ordering) if partitions
              else keys.repartitionByRange(*ordering))
    ranged = cut_lineage(spread.withColumn(_PART, F.spark_partition_id()))
    sizes = sorted((r[_PART], r["n"]) for r in
                   ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets = dict(zip([p for p, _ in sizes], accumulate([0] + [c for _, c in sizes][:-1])))
    if not offsets:
        return ranged.drop(_PART).select(F.lit(None).cast("bigint").alias(id_col), *keys.columns)
    offset_map = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])
    local = F.row_number().over(Window.partitionBy(_PART).orderBy(*ordering))
    numbered = ranged.withColumn(
        id_col,
        (F.element_at(offset_map, F.col(_PART)) + local + F.lit(start - 1)).cast("bigint"),
    )
    return numbered.select(id_col, *keys.columns)


def extend_ids(existing: DataFrame, candidates: DataFrame, key: list[str], id_col: str) -> DataFrame:
    """New keys of ``candidates`` numbered after the largest id of ``existing``.

    Keys compare NULL-equal.  Returns only the new rows (``id_col`` + ``key``);
    an empty frame when nothing is new, so merging the same batch twice is a no-op.
    """
    present = existing.select(*key)
    cond = [candidates[c].eqNullSafe(present[c]) for c in key]
    fresh = candidates.select(*key).distinct().join(present, cond, "left_anti")
    top = existing.agg(F.max(id_col).alias("m")).collect()[0]["m"] or 0
    return dense_ids(fresh, key, id_col, start=int(top) + 1)
