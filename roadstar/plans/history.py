"""History of authorities over repeated deliveries, and counts by the region of their time.

Each delivery lists all authorities that exist from its day on.  The history keeps one row
for each unbroken period in which an authority had the same id, name and region.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstar import schemas
from roadstar.functions import counts as cf
from roadstar.sources.warehouse import Warehouse

TABLE = "authority_history"
CODE = "local_authority_ons_code"
ATTRIBUTES = ["local_authority_id", "local_authority_name", "region_ons_code"]
HISTORY = T.StructType([
    T.StructField(CODE, T.StringType()), T.StructField("local_authority_id", T.LongType()),
    T.StructField("local_authority_name", T.StringType()), T.StructField("region_ons_code", T.StringType()),
    T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())])


class OutdatedDelivery(ValueError):
    """A delivery is older than one that the history already holds."""


def with_delivery(history: DataFrame, delivery: DataFrame, day: dt.date) -> DataFrame:
    """``history`` after a ``delivery`` that holds from ``day`` on.

    A changed authority's row ends on that day and a new one begins; a missing authority's row
    ends; all other rows stay.  NULL equals NULL, and repeated rows of a delivery don't matter.
    An earlier delivery of the same day is replaced.
    """
    from_day, no_day = F.lit(day).cast("date"), F.lit(None).cast("date")
    history = history.where(F.col("valid_from") < from_day).withColumn(
        "valid_to", F.when(F.col("valid_to") < from_day, F.col("valid_to")))
    listed = delivery.select(CODE, F.struct(*[F.col(a).cast(HISTORY[a].dataType).alias(a) for a in ATTRIBUTES]).alias(
        "listed")).distinct()
    current = history.where("valid_to IS NULL").select(CODE, "valid_from", F.struct(*ATTRIBUTES).alias("known"))
    both = current.join(listed, current[CODE].eqNullSafe(listed[CODE]), "full").select(
        F.coalesce(current[CODE], listed[CODE]).alias(CODE), "valid_from", "known", "listed")
    same = F.col("known").eqNullSafe(F.col("listed"))
    old = F.struct("known", "valid_from", F.when(~same, from_day).alias("valid_to"))
    new = F.struct(F.col("listed").alias("known"), from_day.alias("valid_from"), no_day.alias("valid_to"))
    # An authority that changed has both an ended row and a new one.
    periods = F.array_compact(F.array(F.when(F.col("known").isNotNull(), old),
                                      F.when(F.col("listed").isNotNull() & ~same, new)))
    open_rows = both.select(CODE, F.inline(periods)).select(CODE, "known.*", "valid_from", "valid_to")
    return history.where("valid_to IS NOT NULL").unionByName(open_rows)


def store_delivery(wh: Warehouse, delivery: DataFrame, day: dt.date) -> None:
    """Bring the stored history up to date; storing the latest delivery again changes nothing."""
    wh.create_table(TABLE, HISTORY)
    history = wh.read(TABLE)
    latest = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    if latest and day < latest:
        raise OutdatedDelivery(f"the history already holds {latest}, which is later than {day}")
    wh.replace(TABLE, with_delivery(history, delivery, day))


def vehicles_by_period(history: DataFrame, counts: DataFrame) -> DataFrame:
    """Every period of the history with the vehicles counted for the authority within it."""
    daily = counts.select(F.col(schemas.COUNT_AUTHORITY).alias("code"), cf.count_day().alias("day"),
                          cf.vehicles().alias("vehicles")).where("day IS NOT NULL").groupBy("code", "day").agg(
        F.sum("vehicles").alias("vehicles"))
    within = (F.col("code") == F.col(CODE)) & (F.col("day") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    return history.join(daily, within, "left").groupBy(*HISTORY.names).agg(
        F.coalesce(F.sum("vehicles"), F.lit(0)).alias("vehicles"))
