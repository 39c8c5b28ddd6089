"""Nearest weather report of streamed counts, with keyed state.

Counts are first kept as they are, in a file stream split by month.  That stream and the
reports then meet in one aggregation per authority and block of days.  Its state holds
the distinct count times and reports of the block, and each micro-batch gives the blocks
it changed, whole.  So a batch matches its own blocks anew and never looks at earlier
ones, however late a row arrives.  A report near the edge of a block belongs to both.

Count rows stay out of the state: matches are kept per authority and count time, in an
upsert log, and joined to the rows when they are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstar import schemas
from roadstar.functions import counts as cf
from roadstar.operators.temporal import nearest_event
from roadstar.plans.facts import one_per_time
from roadstar.session import cut_lineage
from roadstar.sources.warehouse import MONTH, month_of
from roadstar.streaming.sinks import BatchFolders

DAY = cf.SECONDS_PER_DAY
AUTH = schemas.COUNT_AUTHORITY
#: Blocks over which reports without a time are spread; they match nothing and are only passed on.
LOOSE_BLOCKS = 64
#: Days whose counts and reports share one state.
BLOCK = 7 * DAY
NEAREST = T.StructType([
    T.StructField(AUTH, T.StringType()), T.StructField("count_time", T.LongType()),
    T.StructField("report_time", T.LongType()), T.StructField("description", T.StringType()),
    T.StructField("distance", T.LongType()), T.StructField(MONTH, T.IntegerType()),
])


def _block(time: F.Column) -> F.Column:
    return F.floor(time / BLOCK).cast("bigint")


class Matching:
    """Counts and their nearest reports below ``output``, with progress below ``checkpoint``."""

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        self.spark, self.checkpoint = spark, checkpoint
        self.kept = f"{output}/counts"
        self.folders = BatchFolders(output)
        self.schema: T.StructType | None = None

    def keep_counts(self, counts: DataFrame) -> None:
        """Keep all new rows of the stream ``counts``, with their time, exactly once."""
        timed = counts.withColumn("count_time", cf.count_time()).withColumn(MONTH, month_of("count_time"))
        self.schema = timed.schema
        timed.writeStream.format("parquet").partitionBy(MONTH).option("path", self.kept).option(
            "checkpointLocation", f"{self.checkpoint}/counts").trigger(availableNow=True).start().awaitTermination()

    def counts(self, months: list[int] | None = None) -> DataFrame:
        """The rows kept so far, of all or some months; month 0 holds those without a time."""
        rows = self.spark.read.schema(self.schema).parquet(self.kept)
        return rows if months is None else rows.where(F.col(MONTH).isin(months))

    def nearest(self, months: list[int] | None = None) -> DataFrame:
        """The nearest report of each (authority, count time) that has one within a day."""
        rows = self.folders.latest(self.spark, "nearest", NEAREST, [AUTH, "count_time"])
        return (rows if months is None else rows.where(F.col(MONTH).isin(months))).drop(MONTH)

    def follow(self, reports: DataFrame, then: Callable[[DataFrame], None] | None = None) -> None:
        """Match the kept counts with the stream ``reports`` (ons, report_time, description).

        ``then`` is called after each batch with the blocks it changed, as ons, block,
        count_times and reports.  It may see a batch again after a failure.
        """
        report = F.struct("report_time", "description")
        near = F.when(F.col("report_time").isNull(), F.array(-1 - F.crc32("description") % LOOSE_BLOCKS)).otherwise(
            F.array_distinct(F.array(_block(F.col("report_time") - DAY), _block(F.col("report_time") + DAY))))
        waiting = self.spark.readStream.schema(self.schema).parquet(self.kept).select(
            F.col(AUTH).alias("ons"), _block(F.col("count_time")).alias("block"), "count_time",
            F.lit(None).cast(reports.select(report.alias("r")).schema["r"].dataType).alias("report"))
        arriving = reports.select("ons", F.explode(near).alias("block"), F.lit(None).cast("bigint").alias("count_time"),
                                  report.alias("report"))
        blocks = waiting.unionByName(arriving).groupBy("ons", "block").agg(
            F.collect_set("count_time").alias("count_times"), F.collect_set("report").alias("reports"))

        def match(batch: DataFrame, batch_id: int) -> None:
            changed = cut_lineage(batch)
            times = changed.select("ons", F.explode("count_times").alias("count_time"))
            events = one_per_time(changed.select("ons", F.inline("reports")).distinct(), "ons", "report_time", "description")
            nearest = nearest_event(times, events, "ons", "count_time", "report_time", DAY, ["description"]).where(
                "distance IS NOT NULL").withColumnRenamed("ons", AUTH).withColumn(MONTH, month_of("count_time"))
            self.folders.upsert(self.spark, "nearest", nearest, batch_id, [AUTH, "count_time"])
            if then:
                then(changed)

        blocks.writeStream.outputMode("update").foreachBatch(match).option(
            "checkpointLocation", f"{self.checkpoint}/matching").trigger(availableNow=True).start().awaitTermination()
