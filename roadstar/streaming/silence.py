"""Alarms for authorities whose weather reports stop coming.

Time is cut into blocks as long as the silence that an authority may keep.  Two reports of
one block are never too far apart, so the first and last report of each block tell all
silences.  That is all the stream keeps in its state, however many reports come in.

Lines may arrive in any order and none is too late.  After each micro-batch the silences
are found anew from the blocks, and only alarms that are new, changed or disproved are
written, each under its authority and the time of the last report before the silence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstar import schemas
from roadstar.functions.counts import SECONDS_PER_DAY
from roadstar.plans import ingest
from roadstar.streaming.jobs import StreamRun, _run, table_stream
from roadstar.streaming.sinks import BatchFolders

#: Longest time without a report that raises no alarm.
LIMIT = 30 * SECONDS_PER_DAY
SPAN_KEY = ["authority_code", "block"]
SPANS = T.StructType([
    T.StructField("authority_code", T.StringType()), T.StructField("block", T.LongType()),
    T.StructField("first", T.TimestampType()), T.StructField("last", T.TimestampType())])
ALARM_KEY = ["authority_code", "silent_since"]
ALARMS = T.StructType([
    T.StructField("authority_code", T.StringType()), T.StructField("silent_since", T.TimestampType()),
    T.StructField("resumed_at", T.TimestampType()), T.StructField("withdrawn", T.BooleanType())])


def report_spans(reports: DataFrame, limit: int = LIMIT) -> DataFrame:
    """First and last report of each authority in each block of ``limit`` seconds."""
    block = F.floor(F.unix_timestamp("report_time") / limit).cast("bigint")
    return reports.groupBy("authority_code", block.alias("block")).agg(
        F.min("report_time").alias("first"), F.max("report_time").alias("last"))


def silences(spans: DataFrame, limit: int = LIMIT) -> DataFrame:
    """Silences of more than ``limit`` seconds; one that still lasts has no ``resumed_at``.

    The newest report of all authorities is the present time.
    """
    newest = spans.agg(F.max(F.unix_timestamp("last"))).first()[0]
    following = F.lead("first").over(Window.partitionBy("authority_code").orderBy("block"))
    ends = spans.select("authority_code", F.col("last").alias("silent_since"), following.alias("resumed_at"))
    until = F.coalesce(F.unix_timestamp("resumed_at"), F.lit(newest).cast("bigint"))
    return ends.where(until - F.unix_timestamp("silent_since") > limit)


def alarm_changes(known: DataFrame, current: DataFrame) -> DataFrame:
    """What has to be written to turn the ``known`` alarms into the ``current`` silences."""
    old = known.select(*ALARM_KEY, F.struct("resumed_at", "withdrawn").alias("old"))
    new = current.select(*ALARM_KEY, F.struct("resumed_at", F.lit(False).alias("withdrawn")).alias("new"))
    disproved = F.struct(F.lit(None).cast("timestamp").alias("resumed_at"), F.lit(True).alias("withdrawn"))
    return old.join(new, ALARM_KEY, "full").withColumn("new", F.coalesce("new", disproved)).where(
        ~F.col("old").eqNullSafe(F.col("new"))).select(*ALARM_KEY, "new.*")


def run_silence_alarms(spark: SparkSession, location: str, run: StreamRun,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the weather log and return the alarms that stand after its newest line."""
    folders = BatchFolders(run.output)
    lines = table_stream(spark, location, "weather_log", schemas.WEATHER_LOG_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        folders.upsert(spark, "spans", batch, batch_id, SPAN_KEY)
        current = silences(folders.latest(spark, "spans", SPANS, SPAN_KEY))
        known = folders.latest(spark, "alarms", ALARMS, ALARM_KEY, before=batch_id, whole=False)
        folders.upsert(spark, "alarms", alarm_changes(known, current), batch_id, ALARM_KEY)

    _run(report_spans(ingest.split_weather(lines)[0]), run, handle, mode="update")
    return folders.latest(spark, "alarms", ALARMS, ALARM_KEY).where("NOT withdrawn").drop("withdrawn")


def stream_silent_authority_alarms(spark: SparkSession, location: str) -> DataFrame:
    return run_silence_alarms(spark, location, StreamRun.fresh(spark, "silence-alarms"))


# -- reference SQL (DuckDB) ----------------------------------------------------------------

SILENT_AUTHORITIES_SQL = "WITH obs AS (" + ingest.INGEST_WEATHER_LOG_SQL + """),
steps AS (
  SELECT authority_code, report_time AS silent_since,
         lead(report_time) OVER (PARTITION BY authority_code ORDER BY report_time) AS resumed_at
  FROM (SELECT DISTINCT authority_code, report_time FROM obs)
)
SELECT * FROM steps
WHERE epoch(coalesce(resumed_at, (SELECT max(report_time) FROM obs))) - epoch(silent_since) > 30 * 86400
"""
