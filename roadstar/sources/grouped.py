"""Tables stored in groups of one key, so that joins and sums over that key need no shuffle.

All tables of a set have the same number of buckets, and a key's rows are in the same bucket
of each.  The folder, the key and the number of buckets are all that a later job needs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task can go through in a few minutes.
ROWS_PER_BUCKET = 20_000_000


def buckets_for(rows: int) -> int:
    """Number of buckets for a set whose largest table has ``rows`` rows: a power of two, at least 8."""
    return max(8, 1 << (rows // ROWS_PER_BUCKET).bit_length())


class GroupedTables:
    """Tables below ``folder``, each grouped by ``key`` into ``buckets`` buckets."""

    def __init__(self, spark: SparkSession, folder: str, key: str, buckets: int):
        self.spark, self.folder, self.key, self.buckets = spark, folder.rstrip("/"), key, buckets
        self.database = f"roadstar_grouped_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE `{self.database}` LOCATION '{self.folder}'")

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}-{self.buckets}"

    def store(self, table: str, rows: DataFrame) -> None:
        """Write ``rows`` as a table that the set does not have yet.

        Rows of a bucket come together first, for few files; the bucket of a key with very
        many rows is written by several tasks.
        """
        rows.hint("rebalance", self.buckets, self.key).write.format("parquet").bucketBy(self.buckets, self.key).option(
            "path", self._path(table)).saveAsTable(f"`{self.database}`.`{table}`")

    def read(self, table: str) -> DataFrame:
        name = f"`{self.database}`.`{table}`"
        if not self.spark.catalog.tableExists(f"{self.database}.{table}"):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(self._path(table)).schema)
            self.spark.sql(f"CREATE TABLE {name} ({columns}) USING PARQUET CLUSTERED BY (`{self.key}`) "
                           f"INTO {self.buckets} BUCKETS LOCATION '{self._path(table)}'")
        return self.spark.table(name)
