"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.session import cut_lineage

# Largest lookup, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000
#: The same for a lookup of nothing but hashes.
REPEATS_MAX_ROWS = 5_000_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the lookup turns out to be large; beyond the bound the join stays a shuffle
    join, which adaptive execution may still re-plan from runtime sizes.
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup


def without_repeats(rows: DataFrame) -> DataFrame:
    """``rows.distinct()`` for rows of which few are repeated: only those that may be are moved whole.

    Equal rows have equal hashes, so a row whose hash occurs once is kept as it is.
    """
    columns = rows.columns
    hashed = rows.withColumn("_hash", F.xxhash64(*columns))
    often = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_hash")
    often = broadcast_if_small(cut_lineage(often), REPEATS_MAX_ROWS)
    return hashed.join(often, "_hash", "left_anti").select(*columns).unionAll(
        hashed.join(often, "_hash", "left_semi").select(*columns).distinct())
