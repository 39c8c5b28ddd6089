"""Streaming jobs.

Sources are file streams over the input tables with fixed schemas; progress
lives in a checkpoint folder, so a stopped job resumes where it stopped and
neither loses nor repeats input.  Outputs are written per micro-batch through
:class:`roadstar.streaming.sinks.BatchFolders`, which makes replays idempotent.
``run_*`` functions process what is available and stop (``availableNow``); the
same plans run continuously with any other trigger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstar import schemas
from roadstar.functions import counts as cf
from roadstar.functions import weather as wf
from roadstar.plans import facts, ingest
from roadstar.plans.sql_parts import VEHICLES
from roadstar.session import prepare, scratch_path
from roadstar.streaming.matching import Matching
from roadstar.streaming.sinks import BatchFolders

AUTH = schemas.COUNT_AUTHORITY

OBSERVATION = T.StructType([
    T.StructField("authority_code", T.StringType()),
    T.StructField("report_time", T.TimestampType()),
    T.StructField("description", T.StringType()),
])
QUARANTINE = T.StructType([T.StructField("value", T.StringType()), T.StructField("reason", T.StringType())])


def table_stream(spark: SparkSession, location: str, table: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``<location>/<table>.parquet`` (a file or a folder of files)."""
    prepare(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{location.rstrip('/')}/{table}.parque[t]")


@dataclass
class StreamRun:
    """Where a streaming job keeps its output and its progress checkpoint."""

    output: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "StreamRun":
        root = scratch_path(spark, purpose)
        return cls(f"{root}/output", f"{root}/checkpoint")


def _run(df: DataFrame, run: StreamRun, handler, mode: str = "append", trigger: dict | None = None):
    query = (
        df.writeStream.outputMode(mode).foreachBatch(handler)
        .option("checkpointLocation", run.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()
    return query


# -- observations --------------------------------------------------------------------------

def run_weather_observations(spark: SparkSession, location: str, run: StreamRun,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse the log stream into observations and quarantine, exactly once."""
    folders = BatchFolders(run.output)
    lines = table_stream(spark, location, "weather_log", schemas.WEATHER_LOG_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = ingest.split_weather(batch)
        folders.write("observations", accepted, batch_id)
        folders.write("quarantine", rejected, batch_id)

    _run(lines, run, handle)
    return folders.read(spark, "observations", OBSERVATION).drop("batch_id")


def run_weather_counts_hourly(spark: SparkSession, location: str, run: StreamRun,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Reports per authority and hourly window of report time.

    There is no watermark: a line is counted however late it arrives, so the state
    keeps one counter per (authority, hour) seen and updated counters go to an
    upsert log.
    """
    folders = BatchFolders(run.output)
    lines = table_stream(spark, location, "weather_log", schemas.WEATHER_LOG_SCHEMA, max_files_per_trigger)
    obs, _ = ingest.split_weather(lines)
    counts = obs.groupBy("authority_code", F.window("report_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("n_reports")).select(
        "authority_code", F.col("window.start").alias("window_start"), "n_reports")

    def handle(batch: DataFrame, batch_id: int) -> None:
        folders.upsert(spark, "hourly", batch, batch_id, ["authority_code", "window_start"])

    _run(counts, run, handle, mode="update")
    schema = T.StructType([T.StructField("authority_code", T.StringType()),
                           T.StructField("window_start", T.TimestampType()),
                           T.StructField("n_reports", T.LongType())])
    return folders.latest(spark, "hourly", schema, ["authority_code", "window_start"])


def run_dedup_weather_lines(spark: SparkSession, location: str, run: StreamRun,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Each distinct accepted line once, across the whole stream and restarts.

    ``dropDuplicates`` without a watermark keeps every distinct line in the
    state store, which the checkpoint carries across restarts.
    """
    folders = BatchFolders(run.output)
    lines = table_stream(spark, location, "weather_log", schemas.WEATHER_LOG_SCHEMA, max_files_per_trigger)
    distinct = lines.where(wf.is_observation("value")).dropDuplicates(["value"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted, _ = ingest.split_weather(batch)
        folders.write("distinct", accepted, batch_id)

    _run(distinct, run, handle)
    return folders.read(spark, "distinct", OBSERVATION).drop("batch_id")


def run_running_totals(spark: SparkSession, location: str, run: StreamRun,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows and vehicles per authority code, updated as count rows arrive."""
    folders = BatchFolders(run.output)
    rows = table_stream(spark, location, "traffic_counts", schemas.COUNTS_SCHEMA, max_files_per_trigger)
    totals = rows.groupBy(AUTH).agg(F.count(F.lit(1)).alias("n_rows"),
                                    F.sum(cf.vehicles()).alias("vehicles"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        folders.upsert(spark, "totals", batch, batch_id, [AUTH])

    _run(totals, run, handle, mode="update")
    schema = T.StructType([T.StructField(AUTH, T.StringType()), T.StructField("n_rows", T.LongType()),
                           T.StructField("vehicles", T.LongType())])
    return folders.latest(spark, "totals", schema, [AUTH])


# -- counts enriched with the nearest report -------------------------------------------------

def run_enrich_counts(spark: SparkSession, location: str, run: StreamRun,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Count rows with the nearest same-authority report under a day away, as both arrive.

    See :mod:`roadstar.streaming.matching`: a row first found without weather gets it when
    a report arrives, and a closer report replaces a farther one.
    """
    counts = table_stream(spark, location, "traffic_counts", schemas.COUNTS_SCHEMA, max_files_per_trigger)
    lines = table_stream(spark, location, "weather_log", schemas.WEATHER_LOG_SCHEMA, max_files_per_trigger)
    reports = facts.timed_reports(lines).withColumnRenamed("timestamp", "report_time")
    matching = Matching(spark, run.output, run.checkpoint)
    matching.keep_counts(counts.select("count_point_id", "direction_of_travel", "count_date", "hour", AUTH))
    matching.follow(reports)
    return matching.counts().join(matching.nearest(), [AUTH, "count_time"], "left").select(
        "count_point_id", "direction_of_travel", "count_date", "hour", AUTH, "count_time",
        "report_time", "description", "distance")


# -- jobs over an input location ---------------------------------------------------------

def stream_weather_observations(spark: SparkSession, location: str) -> DataFrame:
    return run_weather_observations(spark, location, StreamRun.fresh(spark, "weather-observations"))


def stream_weather_counts_hourly(spark: SparkSession, location: str) -> DataFrame:
    return run_weather_counts_hourly(spark, location, StreamRun.fresh(spark, "weather-hourly"))


def stream_dedup_weather_lines(spark: SparkSession, location: str) -> DataFrame:
    return run_dedup_weather_lines(spark, location, StreamRun.fresh(spark, "weather-dedup"))


def stream_running_totals_by_authority(spark: SparkSession, location: str) -> DataFrame:
    return run_running_totals(spark, location, StreamRun.fresh(spark, "running-totals"))


def stream_enrich_counts_with_weather(spark: SparkSession, location: str) -> DataFrame:
    return run_enrich_counts(spark, location, StreamRun.fresh(spark, "enrich-counts"))


# -- reference SQL (DuckDB): what each stream holds once the whole table has arrived --

_OBSERVATION_LINES = r"""
t AS (
  SELECT value, string_split(value, ' ')[5] AS authority_code,
         try_strptime(string_split(value, ' ')[7] || ' ' || string_split(value, ' ')[9],
                      '%d/%m/%Y %H:%M') AS report_time,
         length(value) - length(replace(value, ':', '')) AS colons
  FROM weather_log
),
obs AS (
  SELECT value, authority_code, report_time,
         regexp_replace(regexp_extract(value, '^[^:]*:[^:]*:(.*)$', 1), '^\s+|\s+$', '', 'g') AS description
  FROM t WHERE authority_code IS NOT NULL AND authority_code <> '' AND report_time IS NOT NULL AND colons >= 2
)"""

STREAM_WEATHER_COUNTS_HOURLY_SQL = "WITH " + _OBSERVATION_LINES + """
SELECT authority_code, date_trunc('hour', report_time) AS window_start, count(*)::BIGINT AS n_reports
FROM obs GROUP BY ALL
"""

STREAM_DEDUP_WEATHER_LINES_SQL = "WITH " + _OBSERVATION_LINES + """
SELECT authority_code, report_time, description
FROM (SELECT DISTINCT value, authority_code, report_time, description FROM obs)
"""

STREAM_RUNNING_TOTALS_SQL = """
SELECT local_authoirty_ons_code, count(*)::BIGINT AS n_rows,
       sum(""" + VEHICLES + """)::BIGINT AS vehicles
FROM traffic_counts GROUP BY local_authoirty_ons_code
"""
