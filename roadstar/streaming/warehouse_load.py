"""Keeping the warehouse current while counts and weather lines stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar import schemas
from roadstar.functions import weather as wf
from roadstar.operators.joins import broadcast_if_small
from roadstar.plans import dimensions as dims
from roadstar.plans import facts, loading
from roadstar.plans.sql_parts import VEHICLE_TYPE_DIM
from roadstar.session import scratch_path
from roadstar.sources.warehouse import Warehouse
from roadstar.streaming.jobs import table_stream
from roadstar.streaming.matching import Matching

AUTH = schemas.COUNT_AUTHORITY


def _readings(lines: DataFrame) -> DataFrame:
    """Every line as (ons, report_time, description); unusable ones only have a description."""
    usable = F.coalesce(wf.colon_count("value") >= 2, F.lit(False)) & wf.authority("value").isNotNull() & wf.report_epoch(
        "value").isNotNull()
    return lines.select(F.when(usable, wf.authority("value")).alias("ons"), F.when(usable, wf.report_epoch("value")).alias("report_time"),
                        wf.dimension_description("value").alias("description"))


def stream_into(wh: Warehouse, location: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring all counts and weather lines that are new at ``location`` into ``wh``; returns the facts.

    ``name`` names the stream.  Its progress is kept in the warehouse folder, so any later
    job goes on where the last one stopped.  Every micro-batch adds new road keys and
    descriptions to ``d_road`` and ``d_weather``, whose ids never change, and writes the
    months of ``f_rides`` anew in which a count is new or has a nearer report.  Months are
    built from the kept counts and matches alone: a batch that stopped anywhere is mended
    by running again, and no row is lost or doubled.  One stream may write at a time.
    """
    spark = wh.spark
    for table in ("d_road", "d_weather", "f_rides"):
        wh.create_table(table)
    if not wh.exists("d_vehicle_type"):
        wh.replace("d_vehicle_type", dims.vehicle_type_dim(spark))
    matching = Matching(spark, f"{wh.location}/_streams/{name}/rows", f"{wh.location}/_streams/{name}/progress")
    counts = table_stream(spark, location, "traffic_counts", schemas.COUNTS_SCHEMA, max_files_per_trigger)
    lines = table_stream(spark, location, "weather_log", schemas.WEATHER_LOG_SCHEMA, max_files_per_trigger)

    def load(changed: DataFrame) -> None:
        loading.merge_descriptions(wh, changed.select(F.explode("reports.description").alias("description")))
        timed = changed.select(F.explode("count_times").alias("count_time"))
        months = loading.months_of(timed)
        if not changed.where("block IS NULL").isEmpty():
            months.append(0)  # counts without a time
        if not months:
            return
        rows = matching.counts(months)
        d_road = loading.merge_road_keys(wh, rows)
        weather = matching.nearest(months).join(broadcast_if_small(wh.read("d_weather")), "description").select(
            AUTH, "count_time", "D_weather_id")
        wh.replace_months("f_rides", facts.matched_rides(rows, weather, d_road, written=True), months)

    matching.keep_counts(counts.select("direction_of_travel", "count_date", "hour", AUTH, *schemas.ROAD_KEY, *schemas.VEHICLE_COLUMNS))
    matching.follow(_readings(lines), load)
    return wh.read("f_rides")


def named_rides(wh: Warehouse) -> DataFrame:
    """Facts with the names that their road, vehicle type and weather ids stand for."""
    return (wh.read("f_rides").join(broadcast_if_small(wh.read("d_road")), "D_road_id", "left")
            .join(broadcast_if_small(wh.read("d_weather")), "D_weather_id", "left")
            .join(F.broadcast(wh.read("d_vehicle_type")), "D_vehicle_type_id")
            .select("direction_of_travel", AUTH, "D_time_id", *schemas.ROAD_KEY, F.col("name").alias("vehicle_type"),
                    F.col("description").alias("weather"), "vehicle_count"))


def stream_warehouse_load(spark: SparkSession, location: str) -> DataFrame:
    """Stream both tables into a new warehouse; every fact with its names."""
    wh = Warehouse.open(spark, scratch_path(spark, "streamed-warehouse"))
    stream_into(wh, location, "counts-and-weather")
    return named_rides(wh)


# -- reference SQL (DuckDB) ----------------------------------------------------------------

STREAM_WAREHOUSE_LOAD_SQL = ("WITH f AS (" + facts.RIDES_FACTS_LOSSLESS_SQL + "), r AS (" + dims.ROAD_DIM_SQL
                             + "), w AS (" + dims.WEATHER_DIM_SQL + "), " + VEHICLE_TYPE_DIM + """
SELECT f.direction_of_travel, f.local_authoirty_ons_code, f.D_time_id, r.road_name, r.road_category, r.road_type,
       r.start_junction_road_name, r.end_junction_road_name, v.name AS vehicle_type, w.description AS weather, f.vehicle_count
FROM f LEFT JOIN r ON f.D_road_id = r.D_road_id LEFT JOIN w ON f.D_weather_id = w.D_weather_id
JOIN d_vehicle_type v ON f.D_vehicle_type_id = v.D_vehicle_type_id
""")
