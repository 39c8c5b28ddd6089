"""Idempotent micro-batch output.

``foreachBatch`` may run a batch again after a failure; each batch is written
to its own ``batch_id=<n>`` folder with overwrite, so a replay replaces its own
output and the result is exactly-once.  Upsert logs keep one row per key and
batch; readers take each key's row from the latest batch.  Every few batches the log
is merged into one folder, so a reader never goes through more than those few.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Batches after which an upsert log is merged.
MERGE_EVERY = 10


class BatchFolders:
    """A folder of per-batch Parquet outputs, one sub-folder per named dataset."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(name)}/batch_id={batch_id}")

    def _complete(self, spark: SparkSession, name: str) -> list[int]:
        """Numbers of the batches that were written whole."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        files = path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = files.globStatus(path(f"{self.path(name)}/batch_id=*/_SUCCESS")) or []
        return sorted(int(f.getPath().getParent().getName().removeprefix("batch_id=")) for f in found)

    def read(self, spark: SparkSession, name: str, schema: T.StructType, after: int = -1) -> DataFrame:
        """Rows of every batch later than ``after``, with a ``batch_id`` column."""
        paths = [f"{self.path(name)}/batch_id={n}" for n in self._complete(spark, name) if n > after]
        full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
        if not paths:
            return spark.createDataFrame([], full)
        return spark.read.schema(full).option("basePath", self.path(name)).parquet(*paths)

    def upsert(self, spark: SparkSession, name: str, df: DataFrame, batch_id: int, key: list[str]) -> None:
        """Write a batch of an upsert log, and merge the log when it is due."""
        self.write(name, df, batch_id)
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            self.write(f"{name}_merged", self.latest(spark, name, df.schema, key, before=batch_id), batch_id)

    def latest(self, spark: SparkSession, name: str, schema: T.StructType, key: list[str],
               before: int | None = None, whole: bool = True) -> DataFrame:
        """Per key, the row written by the latest batch.

        Starts from the last merge, or the last one ``before`` a batch.  If not ``whole``, the
        rows of that batch are left out too, so that it sees the same when it runs again.
        """
        merges = [n for n in self._complete(spark, f"{name}_merged") if before is None or n < before]
        start = merges[-1] if merges else -1
        parts = [self.read(spark, name, schema, start)]
        if merges:
            parts.append(self.read(spark, f"{name}_merged", schema, start - 1).where(F.col("batch_id") == start))
        rows = reduce(DataFrame.unionByName, parts)
        if not whole:
            rows = rows.where(F.col("batch_id") < before)
        values = [f.name for f in schema.fields if f.name not in key]
        newest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
        return newest.select(*key, *[F.col(f"_v.{v}").alias(v) for v in values])
