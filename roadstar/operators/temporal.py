"""Joins on time distance: all pairs within a band, and the nearest event.

Both split time into buckets and copy each event into every bucket that is less than
one tolerance away, so any two rows less than one tolerance apart meet in exactly one
``(key, bucket)`` group.  A hot key is thereby spread over its buckets, and no group
grows beyond a few tolerances of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_time_bucket"
#: Width of a bucket of the nearest event in tolerances.  No pairs are formed there, so wide
#: buckets cost nothing, and few events lie near enough to an edge to be copied.
WIDE = 7


def _bucket(t: Column, width: int) -> Column:
    return F.floor(t / F.lit(width)).cast("bigint")


def _spread(events: DataFrame, time_col: str, width: int, tolerance: int) -> DataFrame:
    t = F.col(time_col)
    return events.withColumn(_BUCKET, F.explode(F.sequence(_bucket(t - tolerance, width), _bucket(t + tolerance, width))))


def band_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              left_time: str, right_time: str, tolerance: int) -> DataFrame:
    """Every (left, right) pair with equal keys and ``|lt - rt| < tolerance``.

    Equivalent to ``left.join(right, lk == rk).where(abs(lt - rt) < tol)`` but
    each key is split by time, so the join never forms the full per-key product.
    The bucket column is dropped from the result.
    """
    lb = left.withColumn(_BUCKET, _bucket(F.col(left_time), tolerance))
    rb = _spread(right, right_time, tolerance, tolerance).withColumnRenamed(_BUCKET, "_rb")
    cond = [
        lb[left_key] == rb[right_key],
        lb[_BUCKET] == rb["_rb"],
        F.abs(lb[left_time] - rb[right_time]) < tolerance,
    ]
    return lb.join(rb, cond, "inner").drop(_BUCKET, "_rb")


def nearest_event(probes: DataFrame, events: DataFrame, key: str, probe_time: str,
                  event_time: str, tolerance: int, payload: list[str]) -> DataFrame:
    """For each distinct ``(key, probe_time)`` of ``probes``, the nearest event.

    ``events`` must hold at most one row per ``(key, event_time)``; reduce it
    first with the caller's tie-break.  The nearest event has the same key and
    the least ``|probe_time - event_time|``, which must be below ``tolerance``;
    on equal distance the earlier event wins.  Returns ``key``, ``probe_time``,
    ``event_time``, the ``payload`` columns and ``distance``; the event columns
    are NULL when no event qualifies.

    Per ``(key, bucket)`` group the probes and the events in and around it are
    sorted once each way, carrying the last event forward with a running
    ``last(ignorenulls)``: no pairs are formed.
    """
    width = WIDE * tolerance
    probe_keys = (
        probes.select(F.col(key).alias("_k"), F.col(probe_time).cast("bigint").alias("_t"))
        .where(F.col("_k").isNotNull() & F.col("_t").isNotNull())
        .distinct()
        .withColumn(_BUCKET, _bucket(F.col("_t"), width))
        .withColumn("_is_probe", F.lit(1))
        .withColumn("_ev", F.lit(None).cast(_event_type(events, event_time, payload)))
    )
    ev = _spread(
        events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull())
        .select(F.col(key).alias("_k"), F.col(event_time).cast("bigint").alias("_t"),
                F.struct(F.col(event_time).cast("bigint").alias("_et"), *payload).alias("_ev")),
        "_t", width, tolerance,
    ).withColumn("_is_probe", F.lit(0))
    stacked = probe_keys.unionByName(ev)
    running = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    asc = running.partitionBy("_k", _BUCKET).orderBy(F.col("_t").asc(), F.col("_is_probe").asc())
    desc = running.partitionBy("_k", _BUCKET).orderBy(F.col("_t").desc(), F.col("_is_probe").asc())
    event_only = F.when(F.col("_is_probe") == 0, F.col("_ev"))
    carried = stacked.select(
        "_k", "_t", "_is_probe",
        F.last(event_only, ignorenulls=True).over(asc).alias("_before"),
        F.last(event_only, ignorenulls=True).over(desc).alias("_after"),
    ).where(F.col("_is_probe") == 1)
    d_before = F.col("_t") - F.col("_before._et")
    d_after = F.col("_after._et") - F.col("_t")
    pick = (
        F.when(F.col("_before").isNull(), F.col("_after"))
        .when(F.col("_after").isNull(), F.col("_before"))
        .when(d_before <= d_after, F.col("_before"))
        .otherwise(F.col("_after"))
    )
    chosen = carried.select("_k", "_t", pick.alias("_m"))
    distance = F.abs(F.col("_m._et") - F.col("_t"))
    hit = F.col("_m").isNotNull() & (distance < tolerance)
    return chosen.select(
        F.col("_k").alias(key),
        F.col("_t").alias(probe_time),
        F.when(hit, F.col("_m._et")).alias(event_time),
        *[F.when(hit, F.col(f"_m.{p}")).alias(p) for p in payload],
        F.when(hit, distance).alias("distance"),
    )


def _event_type(events: DataFrame, event_time: str, payload: list[str]) -> str:
    """DDL of the carried event struct: the event time and the payload columns."""
    return events.select(
        F.struct(F.col(event_time).cast("bigint").alias("_et"), *payload).alias("_ev")
    ).schema["_ev"].dataType.simpleString()
