"""The star-schema warehouse: ORC tables in a catalog database.

Each table is an external ORC table whose data lives in a version folder
``<location>/<table>/v-<number>-<id>``.  Replacing a table writes a new version folder
and then points the catalog entry at it with ``ALTER TABLE ... SET LOCATION``,
so a reader sees the old rows or the new rows, never a half-written table.  A
load manifest records, per table, the input fingerprint and the version that a
completed build produced; an interrupted load can be resumed from it.
Appends go through ``INSERT INTO`` by column name: a failed append aborts the
write job and leaves the table unchanged.

The folder alone says which tables there are: opening a warehouse whose tables the
catalog does not know, as in a later job, adds the newest complete version of each.
Tables that grow by time are split by month, so that a change rewrites only the months
it touches.
"""

from __future__ import annotations

import re
import uuid
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstar import schemas
from roadstar.functions.counts import utc_date
from roadstar.session import prepare, setting

MANIFEST = "load_manifest"
MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("completed_at", T.TimestampType()),
])

#: Column of epoch seconds by whose month a table is split.
SPLIT_BY_MONTH = {"f_rides": "D_time_id", "loaded_counts": "count_time", "loaded_reports": "report_time"}
MONTH = "month_part"
#: Tables whose rows come from their builders with each month together.
TOGETHER = {"f_rides"}
#: Unless this is off, a join deals rows out anew that came together by only some of its keys.
ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"
VERSION = re.compile(r"v-(\d+)-\w+")


class MissingColumns(ValueError):
    """An append lacks columns of the target table."""


def month_of(seconds: str | Column) -> Column:
    """Month of an epoch second in UTC as a number such as 201503; 0 without a time."""
    day = utc_date(F.col(seconds) if isinstance(seconds, str) else seconds)
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """A catalog database holding the six star-schema tables."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = prepare(spark)
        self.database = database
        self.location = location.rstrip("/")
        # Months are found by listing a version's folder, so swapping versions needs no repair.
        self.spark.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.location}'")
        self._add_stored_tables()

    @classmethod
    def for_session(cls, spark: SparkSession) -> "Warehouse":
        """The session's warehouse.

        ``spark.roadstar.warehouse.database`` and ``spark.roadstar.warehouse.location`` name
        it; by default a database below ``spark.sql.warehouse.dir`` that is
        private to the running application.
        """
        database = spark.conf.get("spark.roadstar.warehouse.database", None)
        location = spark.conf.get("spark.roadstar.warehouse.location", None)
        if not database or not location:
            app = spark.sparkContext.applicationId.replace("-", "_")
            database = database or f"roadstar_dw_{app}"
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            location = location or f"{root}/{database}.db"
        return cls(spark, database, location)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Warehouse":
        """The warehouse that an earlier job left at ``location``, as it is now."""
        return cls(spark, f"roadstar_{uuid.uuid4().hex[:12]}", location)

    # -- names and reads -------------------------------------------------
    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table)).drop(MONTH)

    def read_months(self, table: str, months: list[int]) -> DataFrame:
        """The rows of the given months only; month 0 holds those without a time."""
        return self.spark.table(self.qualified(table)).where(F.col(MONTH).isin(months)).drop(MONTH)

    def table_location(self, table: str) -> str | None:
        if not self.exists(table):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}").collect()
        for r in rows:
            if r["col_name"] == "Location":
                return r["data_type"]
        return None

    # -- versions in the folder --------------------------------------------
    def _path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _files(self):
        return self._path(self.location).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _listed(self, path: str) -> list[str]:
        files = self._files()
        return sorted(s.getPath().getName() for s in files.listStatus(self._path(path))) if files.exists(
            self._path(path)) else []

    def stored_versions(self, table: str) -> list[str]:
        """Folders of the complete versions of ``table``, oldest first."""
        folders = [f"{self.location}/{table}/{v}" for v in self._listed(f"{self.location}/{table}") if VERSION.fullmatch(v)]
        return [f for f in folders if self._files().exists(self._path(f"{f}/_SUCCESS"))]

    def _new_version(self, table: str) -> str:
        numbers = [int(v[1]) for v in map(VERSION.fullmatch, self._listed(f"{self.location}/{table}")) if v]
        return f"{self.location}/{table}/v-{max(numbers, default=0) + 1:08d}-{uuid.uuid4().hex[:12]}"

    def _add_stored_tables(self) -> None:
        """Add the tables that the folder holds and the catalog does not know."""
        for table in self._listed(self.location):
            if not self.exists(table) and (versions := self.stored_versions(table)):
                known = schemas.WAREHOUSE_TABLES | {MANIFEST: MANIFEST_SCHEMA}
                schema = known.get(table) or self.spark.read.orc(versions[-1]).drop(MONTH).schema
                self._register(table, schema, versions[-1])

    def _register(self, table: str, schema: T.StructType, path: str) -> None:
        split = table in SPLIT_BY_MONTH
        columns = _ddl(schema) + (f", `{MONTH}` int" if split else "")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({columns}) USING ORC "
                       + (f"PARTITIONED BY (`{MONTH}`) " if split else "") + f"LOCATION '{path}'")

    # -- schema ------------------------------------------------------------
    def create_table(self, table: str, schema: T.StructType | None = None) -> None:
        """Create ``table`` as an empty ORC table if it does not exist yet."""
        if self.exists(table):
            return
        path = self._new_version(table)
        # An empty version needs no write job, only the mark that it is complete.
        self._files().create(self._path(f"{path}/_SUCCESS")).close()
        self._register(table, schema or schemas.WAREHOUSE_TABLES[table], path)

    def reset_schema(self, tables: list[str] | None = None) -> None:
        """Drop and recreate the star-schema tables, empty, plus the manifest."""
        for t in tables or list(schemas.WAREHOUSE_TABLES):
            self._recreate(t, schemas.WAREHOUSE_TABLES[t])
        self._recreate(MANIFEST, MANIFEST_SCHEMA)

    def _recreate(self, table: str, schema: T.StructType) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
        self.create_table(table, schema)

    # -- writes ------------------------------------------------------------
    def _by_name(self, table: str, df: DataFrame) -> DataFrame:
        target = self.read(table).schema
        split = SPLIT_BY_MONTH.get(table)
        missing = [f.name for f in target.fields if f.name not in df.columns]
        if missing:
            raise MissingColumns(f"{table}: missing column(s) {', '.join(missing)}")
        aligned = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
        if not split:
            return aligned
        aligned = aligned.withColumn(MONTH, month_of(split))
        # Rows of a month come together before the write; a large month is split over tasks.
        return aligned if table in TOGETHER else aligned.hint("rebalance", MONTH)

    def append(self, table: str, df: DataFrame, schema: T.StructType | None = None) -> None:
        """Append ``df`` to ``table``, matching columns by name and casting.

        A missing column fails before anything is written; a value that cannot
        be cast fails the write job, which then commits nothing.
        """
        if not self.exists(table):
            self.create_table(table, schema)
        self._by_name(table, df).write.insertInto(self.qualified(table), overwrite=False)
        # A streaming batch writes in a session of its own.
        self.spark.catalog.refreshTable(self.qualified(table))

    def replace(self, table: str, df: DataFrame, schema: T.StructType | None = None) -> str:
        """Write ``df`` as the new content of ``table`` and swap it in atomically.

        Returns the new version folder.
        """
        if not self.exists(table):
            self.create_table(table, schema)
        path = self._new_version(table)
        writer = self._by_name(table, df).write.mode("errorifexists")
        # The builders of these tables deal rows out once for several steps.
        with setting(self.spark, ALL_KEYS, "false") if table in TOGETHER else nullcontext():
            (writer.partitionBy(MONTH) if table in SPLIT_BY_MONTH else writer).orc(path)
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(self.qualified(table))
        return path

    def replace_months(self, table: str, df: DataFrame, months: list[int]) -> None:
        """Put ``df`` in the place of the given months' rows; all other months stay as they are.

        ``df`` may read the table itself only if it was written out before.  Doing the same
        again gives the same table, so a change that stopped half-way is mended by repeating it.
        """
        month = month_of(SPLIT_BY_MONTH[table])
        fresh = df.where(month.isin(months))
        filled = {r[0] for r in fresh.select(month).distinct().collect()}
        stored = {r[0] for r in self.spark.table(self.qualified(table)).select(MONTH).distinct().collect()}
        with setting(self.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            self._by_name(table, fresh).write.insertInto(self.qualified(table), overwrite=True)
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in self.read(table).schema.fields)
        for emptied in stored & set(months) - filled:
            # A month that has no rows any more is not part of the write above.
            self.spark.sql(f"INSERT OVERWRITE {self.qualified(table)} PARTITION ({MONTH} = {emptied}) "
                           f"SELECT {nothing} WHERE false")
        self.spark.catalog.refreshTable(self.qualified(table))

    # -- load manifest -----------------------------------------------------
    def record_complete(self, table: str, fingerprint: str, location: str, row_count: int) -> None:
        self.record_many([(table, fingerprint, location, row_count)])

    def record_many(self, entries: list[tuple[str, str, str, int]]) -> None:
        """Append manifest rows (table, fingerprint, version folder, row count) in one write."""
        if not entries:
            return
        if not self.exists(MANIFEST):
            self.create_table(MANIFEST, MANIFEST_SCHEMA)
        rows = self.spark.createDataFrame(
            [(t, f, loc, int(n)) for t, f, loc, n in entries],
            "table_name string, fingerprint string, location string, row_count bigint",
        ).withColumn("completed_at", F.current_timestamp())
        rows.write.insertInto(self.qualified(MANIFEST), overwrite=False)

    def completed(self, table: str, fingerprint: str) -> bool:
        """True when ``table`` holds the complete build of this input and no row was added since."""
        if not self.exists(MANIFEST) or not self.exists(table):
            return False
        location = self.table_location(table)
        hits = (
            self.read(MANIFEST)
            .where((F.col("table_name") == table) & (F.col("fingerprint") == fingerprint))
            .select("location", "row_count")
            .collect()
        )
        built = [h["row_count"] for h in hits if _same_path(h["location"], location)]
        return bool(built) and self.read(table).count() in built


def _same_path(a: str | None, b: str | None) -> bool:
    if a is None or b is None:
        return False
    return _bare(a) == _bare(b)


def _bare(path: str) -> str:
    return path.replace("file://", "file:").replace("file:", "").rstrip("/")
