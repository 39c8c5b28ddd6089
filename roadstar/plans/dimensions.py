"""The five dimension builds of the star schema.

* ``d_region_authority``: each authority row joined to its region.
* ``d_road``: every distinct five-part road key, densely numbered.
* ``d_time``: one row per observed count day and hour, keyed by epoch seconds.
* ``d_vehicle_type``: the eleven vehicle classes.
* ``d_weather``: every distinct description of the weather log, densely numbered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar import schemas
from roadstar.functions import counts as cf
from roadstar.functions import weather as wf
from roadstar.operators.joins import broadcast_if_small
from roadstar.operators.keys import dense_ids
from roadstar.plans.sql_parts import ROAD_DIM, TIMED_COUNTS, WEATHER_DIM
from roadstar.sources import inputs


def region_authority_dim(authorities: DataFrame, regions: DataFrame) -> DataFrame:
    """Inner join on ``region_ons_code``; repeated authority rows stay repeated.

    ``regions`` is broadcast after a size check.
    """
    joined = authorities.where(F.col("region_ons_code").isNotNull()).join(
        broadcast_if_small(regions), "region_ons_code", "inner")
    return joined.select(
        F.col("region_id").cast("string").alias("region_id"),
        "region_name",
        "region_ons_code",
        "local_authority_ons_code",
        F.col("local_authority_id").cast("string").alias("local_authority_id"),
        "local_authority_name",
    )


def road_dim(counts: DataFrame) -> DataFrame:
    """Distinct road keys (NULL parts included) numbered 1..n in key order."""
    keys = counts.select(*schemas.ROAD_KEY).distinct()
    return dense_ids(keys, schemas.ROAD_KEY, "D_road_id")


def time_dim(counts: DataFrame) -> DataFrame:
    """One row per valid (count day, hour); the smallest year wins a conflict."""
    slots = (
        counts.select(cf.count_day().alias("_day"), "hour", "year")
        .where(F.col("_day").isNotNull() & F.col("hour").isNotNull())
        .groupBy("_day", "hour")
        .agg(F.min("year").alias("year"))
    )
    t = cf.day_time(F.col("_day"), F.col("hour"))
    at = cf.utc_date(F.col("D_time_id"))
    return slots.withColumn("D_time_id", t).select(
        "D_time_id",
        F.col("year").cast("int"),
        F.month(at).alias("month"),
        F.dayofmonth(at).alias("day"),
        F.col("hour").cast("int"),
        cf.sunday_zero_weekday(at).alias("dayOfWeek"),
    )


def vehicle_type_dim(spark: SparkSession) -> DataFrame:
    """The eleven fixed vehicle classes."""
    return spark.createDataFrame(schemas.VEHICLE_TYPES, schemas.D_VEHICLE_TYPE)


def weather_descriptions(lines: DataFrame) -> DataFrame:
    """The dimension's reading of every line, blank and malformed ones included."""
    return lines.select(wf.dimension_description("value").alias("description"))


def weather_dim(lines: DataFrame) -> DataFrame:
    """Distinct descriptions numbered 1..n in code point order."""
    return dense_ids(weather_descriptions(lines).distinct(), ["description"], "D_weather_id")


# -- jobs over an input location -------------------------------------------------

def build_region_authority_dim(spark: SparkSession, location: str) -> DataFrame:
    return region_authority_dim(inputs.authorities(spark, location), inputs.regions(spark, location))


def build_road_dim(spark: SparkSession, location: str) -> DataFrame:
    return road_dim(inputs.counts(spark, location))


def build_time_dim(spark: SparkSession, location: str) -> DataFrame:
    return time_dim(inputs.counts(spark, location))


def build_weather_dim(spark: SparkSession, location: str) -> DataFrame:
    return weather_dim(inputs.weather_lines(spark, location))


# -- reference SQL (DuckDB) ------------------------------------------------------

REGION_AUTHORITY_DIM_SQL = """
SELECT CAST(r.region_id AS VARCHAR) AS region_id, r.region_name, r.region_ons_code,
       a.local_authority_ons_code, CAST(a.local_authority_id AS VARCHAR) AS local_authority_id,
       a.local_authority_name
FROM authorities a JOIN regions r ON a.region_ons_code = r.region_ons_code
"""

ROAD_DIM_SQL = "WITH " + ROAD_DIM + " SELECT * FROM d_road"

TIME_DIM_SQL = "WITH " + TIMED_COUNTS + """,
slots AS (
  SELECT count_time AS D_time_id, min(year) AS year, hour
  FROM timed WHERE count_day IS NOT NULL AND hour IS NOT NULL
  GROUP BY count_day, hour, count_time
)
SELECT D_time_id, year, CAST(month(make_timestamp(D_time_id * 1000000)) AS INTEGER) AS month,
       CAST(day(make_timestamp(D_time_id * 1000000)) AS INTEGER) AS day, hour,
       CAST(dayofweek(make_timestamp(D_time_id * 1000000)) AS INTEGER) AS dayOfWeek
FROM slots
"""

WEATHER_DIM_SQL = "WITH " + WEATHER_DIM + " SELECT * FROM d_weather"
