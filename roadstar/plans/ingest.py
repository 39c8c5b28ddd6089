"""Ingest with quarantine: typed, checked rows in; rejected rows kept with a reason.

Neither job drops a row silently: every input row lands in exactly one of the
accepted and quarantine tables, so their sizes always add up to the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar import schemas
from roadstar.functions import counts as cf
from roadstar.functions import weather as wf
from roadstar.plans.sql_parts import TIMED_COUNTS
from roadstar.sources import inputs
from roadstar.sources.warehouse import Warehouse

COUNT_ID = ["count_point_id", "direction_of_travel", "count_date", "hour"]


def count_rejection_reason() -> F.Column:
    """The first failed check of a count row, NULL when it passes."""
    date_ok = (
        F.col("count_date").isNotNull()
        & cf.count_day().isNotNull()
        & ((F.length("count_date") == 10) | (F.substring("count_date", 11, 100) == " 00:00:00"))
    )
    hour_ok = F.col("hour").isNotNull() & F.col("hour").between(0, 24)
    auth = F.col(schemas.COUNT_AUTHORITY)
    auth_ok = auth.isNotNull() & (F.trim(auth) != "")
    negative = F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in schemas.VEHICLE_COLUMNS])
    return (
        F.when(~date_ok, "bad_date").when(~hour_ok, "bad_hour")
        .when(~auth_ok, "bad_authority").when(negative, "negative_count")
    )


def checked_counts(raw: DataFrame) -> DataFrame:
    """Check the schema on the driver, then tag every row with its rejection reason.

    A missing or mistyped column fails here, before any row is read.
    """
    schemas.conform(raw, schemas.COUNTS_USED, exact_types=True)
    return raw.withColumn("reason", count_rejection_reason())


def split_counts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    tagged = checked_counts(raw)
    accepted = tagged.where(F.col("reason").isNull()).drop("reason").withColumn(
        "count_time", cf.count_time())
    rejected = tagged.where(F.col("reason").isNotNull()).select(*COUNT_ID, "reason")
    return accepted, rejected


def weather_rejection_reason() -> F.Column:
    code = wf.authority("value")
    return (
        F.when(F.regexp_replace(F.col("value"), r"^\s+|\s+$", "") == "", "blank")
        .when(code.isNull() | (code == ""), "no_authority")
        .when(wf.report_timestamp("value").isNull(), "bad_time")
        .when(wf.colon_count("value") < 2, "no_description")
    )


def split_weather(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted = lines.where(wf.is_observation("value")).select(
        wf.authority("value").alias("authority_code"),
        wf.report_timestamp("value").alias("report_time"),
        wf.observation_description("value").alias("description"),
    )
    rejected = lines.where(~wf.is_observation("value")).select(
        "value", F.coalesce(weather_rejection_reason(), F.lit("rejected")).alias("reason"))
    return accepted, rejected


# -- jobs over an input location -------------------------------------------------------

def ingest_traffic_counts(spark: SparkSession, location: str) -> DataFrame:
    """Write accepted rows (with count_time) and the quarantine; return the rejected rows."""
    wh = Warehouse.for_session(spark)
    accepted, rejected = split_counts(inputs.counts(spark, location))
    wh.replace("counts_accepted", accepted, schema=accepted.schema)
    wh.replace("counts_quarantine", rejected, schema=rejected.schema)
    return wh.read("counts_quarantine")


def ingest_weather_log(spark: SparkSession, location: str) -> DataFrame:
    """Write observations and the quarantine of unparseable lines; return the observations."""
    wh = Warehouse.for_session(spark)
    accepted, rejected = split_weather(inputs.weather_lines(spark, location))
    wh.replace("weather_observations", accepted, schema=accepted.schema)
    wh.replace("weather_quarantine", rejected, schema=rejected.schema)
    return wh.read("weather_observations")


# -- reference SQL (DuckDB) ----------------------------------------------------------------

INGEST_TRAFFIC_COUNTS_SQL = "WITH " + TIMED_COUNTS + """
SELECT count_point_id, direction_of_travel, count_date, hour, CASE
  WHEN count_day IS NULL OR (length(count_date) <> 10 AND substr(count_date, 11) <> ' 00:00:00') THEN 'bad_date'
  WHEN hour IS NULL OR hour < 0 OR hour > 24 THEN 'bad_hour'
  WHEN local_authoirty_ons_code IS NULL OR trim(local_authoirty_ons_code) = '' THEN 'bad_authority'
  WHEN least(pedal_cycles, two_wheeled_motor_vehicles, cars_and_taxis, buses_and_coaches, lgvs,
             hgvs_2_rigid_axle, hgvs_3_rigid_axle, hgvs_4_or_more_rigid_axle,
             hgvs_3_or_4_articulated_axle, hgvs_5_articulated_axle, hgvs_6_articulated_axle) < 0
    THEN 'negative_count' END AS reason
FROM timed WHERE reason IS NOT NULL
"""

INGEST_WEATHER_LOG_SQL = r"""
WITH t AS (
  SELECT value, string_split(value, ' ')[5] AS authority_code,
         try_strptime(string_split(value, ' ')[7] || ' ' || string_split(value, ' ')[9],
                      '%d/%m/%Y %H:%M') AS report_time,
         length(value) - length(replace(value, ':', '')) AS colons
  FROM weather_log
)
SELECT authority_code, report_time,
       regexp_replace(regexp_extract(value, '^[^:]*:[^:]*:(.*)$', 1), '^\s+|\s+$', '', 'g') AS description
FROM t WHERE authority_code IS NOT NULL AND authority_code <> '' AND report_time IS NOT NULL AND colons >= 2
"""
