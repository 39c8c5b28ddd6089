"""Where along each road traffic thins out, from facts and road links stored alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar.plans.loading import StarLoad
from roadstar.plans.sql_parts import ROAD_DIM, VEHICLES
from roadstar.schemas import VEHICLE_COLUMNS
from roadstar.session import scratch_path
from roadstar.sources.grouped import GroupedTables, buckets_for

LINK = "D_road_id"


def traffic_along_roads(links: DataFrame, rides: DataFrame) -> DataFrame:
    """Vehicles per counted hour of every road link, also as a share of its road's busiest link.

    ``rides`` is summed for each link where it lies; only one row per link is moved, to
    compare the links of a road.  A link without facts has no hours and no rate.
    """
    per_link = rides.groupBy(LINK).agg(F.count(F.lit(1)).alias("facts"), F.sum("vehicle_count").alias("vehicles"))
    hours = F.coalesce(F.col("facts") / len(VEHICLE_COLUMNS), F.lit(0)).cast("bigint")
    rated = links.join(per_link, LINK, "left").withColumn("n_hours", hours).withColumn(
        "vehicles_per_hour", F.try_divide(F.coalesce("vehicles", F.lit(0)).cast("double"), "n_hours"))
    busiest = F.max("vehicles_per_hour").over(Window.partitionBy("road_name"))
    return rated.select(LINK, "road_name", "start_junction_road_name", "end_junction_road_name", "n_hours",
                        "vehicles_per_hour", F.try_divide("vehicles_per_hour", busiest).alias("share_of_busiest"))


def store_by_road(load: StarLoad, folder: str) -> GroupedTables:
    """Store the facts and road links of a warehouse below ``folder``, both grouped by link."""
    rides = load.wh.read("f_rides").select(LINK, "vehicle_count", "D_vehicle_type_id", "D_time_id", "D_weather_id")
    grouped = GroupedTables(load.spark, folder, LINK, buckets_for(rides.count()))
    grouped.store("rides", rides)
    grouped.store("links", load.wh.read("d_road"))
    return grouped


def traffic_along_each_road(spark: SparkSession, location: str) -> DataFrame:
    """Load facts that keep every count row, store them by road link and report from there."""
    load = StarLoad(spark, location, mode="lossless")
    load.ensure(["d_road", "d_weather", "f_rides"])
    grouped = store_by_road(load, scratch_path(spark, "rides-by-road"))
    return traffic_along_roads(grouped.read("links"), grouped.read("rides"))


# -- reference SQL (DuckDB) ----------------------------------------------------------------

TRAFFIC_ALONG_EACH_ROAD_SQL = f"""
WITH {ROAD_DIM},
links AS (
  SELECT D_road_id, d.road_name, d.start_junction_road_name, d.end_junction_road_name, count(*)::BIGINT AS n_hours,
         sum({VEHICLES})::DOUBLE / count(*) AS vehicles_per_hour
  FROM d_road d JOIN traffic_counts t ON t.road_name IS NOT DISTINCT FROM d.road_name
    AND t.road_category IS NOT DISTINCT FROM d.road_category AND t.road_type IS NOT DISTINCT FROM d.road_type
    AND t.start_junction_road_name IS NOT DISTINCT FROM d.start_junction_road_name
    AND t.end_junction_road_name IS NOT DISTINCT FROM d.end_junction_road_name
  GROUP BY ALL
)
SELECT *, vehicles_per_hour / nullif(max(vehicles_per_hour) OVER (PARTITION BY road_name), 0) AS share_of_busiest
FROM links
"""
