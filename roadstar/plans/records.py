"""Row-level jobs over count rows: repeats, time slots, road ids, time ids and
the wide-to-long reshape of the vehicle classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar import schemas
from roadstar.functions import counts as cf
from roadstar.operators.reshape import unpivot_checked
from roadstar.plans import dimensions as dims
from roadstar.plans.sql_parts import ROAD_DIM, TIMED_COUNTS
from roadstar.sources import inputs

ID_COLS = ["count_point_id", "direction_of_travel", "count_date", "hour"]


def distinct_rows(counts: DataFrame) -> DataFrame:
    """One row per distinct count row (all columns, NULL equal) with its copies."""
    return counts.groupBy(*counts.columns).agg(F.count(F.lit(1)).cast("bigint").alias("copies")).select(
        *ID_COLS, "copies")


def time_slots(counts: DataFrame) -> DataFrame:
    """One row per valid (count day, hour): smallest year, rows and distinct years."""
    return (
        counts.withColumn("count_day", cf.count_day())
        .where(F.col("count_day").isNotNull() & F.col("hour").isNotNull())
        .groupBy("count_day", "hour")
        .agg(F.min("year").alias("year"), F.count(F.lit(1)).cast("bigint").alias("n_rows"),
             F.count_distinct("year").cast("bigint").alias("n_years"))
    )


def road_ids(counts: DataFrame, d_road: DataFrame) -> DataFrame:
    """Every count row with a complete road key, with its road id."""
    complete = counts.where(F.least(*[F.col(c).isNotNull() for c in schemas.ROAD_KEY]))
    return complete.join(d_road, schemas.ROAD_KEY, "inner").select(*ID_COLS, "D_road_id")


def time_ids(counts: DataFrame) -> DataFrame:
    t = cf.count_time()
    at = cf.utc_date(F.col("count_time"))
    return counts.select(*ID_COLS, "year", t.alias("count_time")).select(
        *ID_COLS, "year", "count_time", F.month(at).alias("month"), F.dayofmonth(at).alias("day"),
        cf.sunday_zero_weekday(at).alias("day_of_week"))


def vehicle_counts_long(counts: DataFrame) -> DataFrame:
    return unpivot_checked(counts, ID_COLS, schemas.VEHICLE_COLUMNS, "vehicle_type", "vehicle_count")


# -- jobs over an input location ---------------------------------------------------------

def distinct_count_rows(spark: SparkSession, location: str) -> DataFrame:
    return distinct_rows(inputs.counts(spark, location))


def dedup_count_time_slots(spark: SparkSession, location: str) -> DataFrame:
    return time_slots(inputs.counts(spark, location))


def resolve_road_ids(spark: SparkSession, location: str) -> DataFrame:
    c = inputs.counts(spark, location)
    return road_ids(c, dims.road_dim(c))


def time_ids_per_count_row(spark: SparkSession, location: str) -> DataFrame:
    return time_ids(inputs.counts(spark, location))


def unpivot_vehicle_counts(spark: SparkSession, location: str) -> DataFrame:
    return vehicle_counts_long(inputs.counts(spark, location))


# -- reference SQL (DuckDB) ----------------------------------------------------------------

DISTINCT_COUNT_ROWS_SQL = """
WITH g AS (SELECT r, count(*)::BIGINT AS copies FROM (SELECT tc AS r FROM traffic_counts tc) GROUP BY r)
SELECT r.count_point_id, r.direction_of_travel, r.count_date, r.hour, copies FROM g
"""

TIME_SLOTS_SQL = "WITH " + TIMED_COUNTS + """
SELECT count_day, hour, min(year) AS year, count(*)::BIGINT AS n_rows,
       count(DISTINCT year)::BIGINT AS n_years
FROM timed WHERE count_day IS NOT NULL AND hour IS NOT NULL GROUP BY count_day, hour
"""

RESOLVE_ROAD_IDS_SQL = "WITH " + ROAD_DIM + """
SELECT t.count_point_id, t.direction_of_travel, t.count_date, t.hour, r.D_road_id
FROM traffic_counts t JOIN d_road r USING (road_name, road_category, road_type,
                                          start_junction_road_name, end_junction_road_name)
"""

TIME_IDS_SQL = "WITH " + TIMED_COUNTS + """
SELECT count_point_id, direction_of_travel, count_date, hour, year, count_time,
       CAST(month(make_timestamp(count_time * 1000000)) AS INTEGER) AS month,
       CAST(day(make_timestamp(count_time * 1000000)) AS INTEGER) AS day,
       CAST(dayofweek(make_timestamp(count_time * 1000000)) AS INTEGER) AS day_of_week
FROM timed
"""

UNPIVOT_VEHICLE_COUNTS_SQL = """
SELECT count_point_id, direction_of_travel, count_date, hour, vehicle_type, vehicle_count
FROM traffic_counts UNPIVOT INCLUDE NULLS (vehicle_count FOR vehicle_type IN (
  pedal_cycles, two_wheeled_motor_vehicles, cars_and_taxis, buses_and_coaches, lgvs,
  hgvs_2_rigid_axle, hgvs_3_rigid_axle, hgvs_4_or_more_rigid_axle, hgvs_3_or_4_articulated_axle,
  hgvs_5_articulated_axle, hgvs_6_articulated_axle))
"""
