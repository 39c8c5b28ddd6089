"""Join of intervals that overlap in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Intervals shorter than 2 to this power, in seconds, share one level.
FINEST = 10


def _bucket(time: Column, level: Column) -> Column:
    return F.floor(time / F.pow(F.lit(2.0), level)).cast("bigint")


def overlap_join(left: DataFrame, right: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Every pair with equal ``key`` whose intervals share at least one moment.

    Both ends belong to an interval and are whole seconds.  Returns ``key`` and the two rows
    as structs ``left`` and ``right``.  Rows with a NULL key or end, or that end before they
    start, have no partner.

    Of two overlapping intervals, one holds the start of the other.  Every interval is kept at
    the level of its length, where buckets are longer than itself but at most twice as long
    (FINEST aside), so it lies in one or two of them.  A start looks into one bucket of each
    level.  Long intervals are thus not copied over their whole length, and most rows that
    meet do overlap.  The inputs are read several times: pass stored or checkpointed rows.
    """
    def valid(rows: DataFrame, name: str) -> DataFrame:
        return rows.where((F.col(start) <= F.col(end)) & F.col(key).isNotNull()).select(
            F.col(key), F.col(start).alias("_start"), F.col(end).alias("_end"), F.struct(*rows.columns).alias(name))

    def holding(intervals: DataFrame, starts: DataFrame, also_equal: bool) -> DataFrame:
        # As many binary digits as the length has: 2 to this power is longer than the interval.
        level = F.greatest(F.lit(FINEST), F.length(F.bin(F.col("_end") - F.col("_start"))))
        levelled = intervals.withColumn("_level", level)
        # At most 64 numbers.
        levels = [row[0] for row in levelled.select("_level").distinct().collect()]
        placed = levelled.withColumn("_bucket", F.explode(F.sequence(
            _bucket(F.col("_start"), F.col("_level")), _bucket(F.col("_end"), F.col("_level")))))
        looking = starts.select(key, F.col("_start").alias("_at"), starts.columns[-1], F.explode(
            F.array(*map(F.lit, levels)).cast("array<int>")).alias("_level")).withColumn(
            "_bucket", _bucket(F.col("_at"), F.col("_level")))
        after = F.col("_at") >= F.col("_start") if also_equal else F.col("_at") > F.col("_start")
        return placed.join(looking, [key, "_level", "_bucket"]).where(after & (F.col("_at") <= F.col("_end"))).select(
            key, "left", "right")

    a, b = valid(left, "left"), valid(right, "right")
    return holding(a, b, True).unionByName(holding(b, a, False))
