"""Streaming jobs fed in several files, stopped and restarted, against batch answers."""

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from roadstar.plans import dimensions as dims
from roadstar.plans import facts, ingest
from roadstar.sources.warehouse import Warehouse
from roadstar.streaming import jobs, silence, sinks, warehouse_load
from tests.compare import assert_matches_sql, rows


def split_table(src, dst_dir, table, parts, reverse=False, keep=None):
    """Write ``table`` as ``parts`` files, optionally in reverse order (late rows first)."""
    t = pq.read_table(f"{src}/{table}.parquet", filters=keep)
    if reverse:
        t = t.take(list(range(t.num_rows - 1, -1, -1)))
    os.makedirs(f"{dst_dir}/{table}.parquet", exist_ok=True)
    size = -(-t.num_rows // parts)
    return [(f"{dst_dir}/{table}.parquet/part-{i:03d}.parquet", t.slice(i * size, size)) for i in range(parts)]


def feed(files, upto):
    for path, table in files[:upto]:
        if not os.path.exists(path):
            pq.write_table(table, path)


@pytest.fixture
def staged(odd):
    root = tempfile.mkdtemp(prefix="roadstar-stream-")
    src = os.path.join(root, "source")
    lines = split_table(odd, src, "weather_log", 4, reverse=True)
    counts = split_table(odd, src, "traffic_counts", 3)
    return src, root, lines, counts


def two_phase(spark, staged, runner, feeds):
    src, root, lines, counts = staged
    run = jobs.StreamRun(os.path.join(root, "out"), os.path.join(root, "ck"))
    for files, n in feeds:
        feed(files, n)
    runner(spark, src, run, max_files_per_trigger=1)
    for files, _ in feeds:
        feed(files, len(files))
    return runner(spark, src, run, max_files_per_trigger=1), src


def test_observations_exactly_once(spark, staged):
    _, _, lines, _ = staged
    result, src = two_phase(spark, staged, jobs.run_weather_observations, [(lines, 2)])
    assert_matches_sql(result, src, ingest.INGEST_WEATHER_LOG_SQL)


def test_observations_replay_is_idempotent(spark, staged):
    src, root, lines, _ = staged
    feed(lines, len(lines))
    run = jobs.StreamRun(os.path.join(root, "out"), os.path.join(root, "ck"))
    first = rows(jobs.run_weather_observations(spark, src, run).collect())
    again = rows(jobs.run_weather_observations(spark, src, run).collect())
    assert first == again


def test_hourly_counts_keep_late_lines(spark, staged):
    _, _, lines, _ = staged
    result, src = two_phase(spark, staged, jobs.run_weather_counts_hourly, [(lines, 2)])
    obs, _ = ingest.split_weather(spark.read.parquet(f"{src}/weather_log.parquet"))
    expected = obs.groupBy("authority_code", F.date_trunc("hour", "report_time").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_reports"))
    assert rows(result.collect()) == rows(expected.collect())


def test_dedup_emits_each_line_once(spark, staged):
    _, _, lines, _ = staged
    result, src = two_phase(spark, staged, jobs.run_dedup_weather_lines, [(lines, 2)])
    raw = spark.read.parquet(f"{src}/weather_log.parquet").distinct()
    expected, _ = ingest.split_weather(raw)
    assert rows(result.collect()) == rows(expected.collect())


def test_running_totals_equal_batch_totals(spark, staged):
    _, _, _, counts = staged
    result, src = two_phase(spark, staged, jobs.run_running_totals, [(counts, 1)])
    from roadstar.functions import counts as cf
    batch = spark.read.parquet(f"{src}/traffic_counts.parquet").groupBy(facts.AUTH).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(cf.vehicles()).alias("vehicles"))
    assert rows(result.collect()) == rows(batch.collect())


def test_enriched_counts_equal_nearest_report(spark, staged):
    _, _, lines, counts = staged
    result, src = two_phase(spark, staged, jobs.run_enrich_counts, [(counts, 2), (lines, 1)])
    assert_matches_sql(result, src, facts.NEAREST_WEATHER_REPORT_SQL)


def test_silences_are_raised_corrected_and_listed_once(spark, staged, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_EVERY", 2)
    _, _, lines, _ = staged
    result, src = two_phase(spark, staged, silence.run_silence_alarms, [(lines, 2)])
    assert assert_matches_sql(result, src, silence.SILENT_AUTHORITIES_SQL)


def test_alarm_during_a_silence_and_its_withdrawal(spark):
    root = tempfile.mkdtemp(prefix="roadstar-stream-")
    os.makedirs(f"{root}/weather_log.parquet")
    run = jobs.StreamRun(os.path.join(root, "out"), os.path.join(root, "ck"))

    def alarms_after(number, *reports):
        # Made-up weather lines.
        text = [f"Report for the district {code} dated {day} time 0:00 reads: Fine" for code, day in reports]
        pq.write_table(pa.table({"value": text}), f"{root}/weather_log.parquet/part-{number}.parquet")
        found = silence.run_silence_alarms(spark, root, run).collect()
        return {(r[0], *(t and f"{t:%d/%m}" for t in r[1:])) for r in found}

    assert alarms_after(1, ("A", "1/1/2015"), ("B", "31/1/2015")) == set()
    assert alarms_after(2, ("B", "1/2/2015")) == {("A", "01/01", None)}
    assert alarms_after(3, ("A", "5/2/2015")) == {("A", "01/01", "05/02")}
    assert alarms_after(4, ("A", "3/1/2015")) == {("A", "03/01", "05/02")}
    assert alarms_after(5, ("A", "20/1/2015"), ("A", "20/1/2015")) == set()


def stored_ids(wh):
    return {t: set(map(tuple, wh.read(t).collect())) for t in ("d_road", "d_weather")}


def test_warehouse_follows_the_streams_over_restarts(spark, odd, monkeypatch):
    root = tempfile.mkdtemp(prefix="roadstar-stream-")
    src = os.path.join(root, "source")
    late = pc.match_substring_regex(pc.field("value"), "/201[0-8]")  # lines of 2009 and 2019, and unreadable ones, stay
    lines = split_table(odd, src, "weather_log", 4, reverse=True, keep=~late)
    counts = split_table(odd, src, "traffic_counts", 3, keep=pc.field("year") == 2019)
    monkeypatch.setattr(sinks, "MERGE_EVERY", 1)
    feed(counts, 2)
    feed(lines, 1)
    place = os.path.join(root, "warehouse")
    wh = Warehouse.open(spark, place)

    # The first job stops in the middle of a batch, after the months were written.
    replace = Warehouse.replace_months
    def stopped(self, table, df, months):
        replace(self, table, df, months)
        raise RuntimeError("stopped for the test")
    with monkeypatch.context() as broken:
        broken.setattr(Warehouse, "replace_months", stopped)
        with pytest.raises(Exception, match="stopped for the test"):
            warehouse_load.stream_into(wh, src, "all")
    before = stored_ids(wh)
    warehouse_load.stream_into(wh, src, "all")
    feed(lines, 4)
    feed(counts, 3)
    later = Warehouse.open(spark, place)
    warehouse_load.stream_into(later, src, "all")
    assert_matches_sql(warehouse_load.named_rides(later), src, warehouse_load.STREAM_WAREHOUSE_LOAD_SQL)
    after = stored_ids(later)
    assert all(before[t] and before[t] <= after[t] for t in before)
    assert after["d_weather"] and {d for _, d in after["d_weather"]} == {
        r[0] for r in dims.weather_descriptions(spark.read.parquet(f"{src}/weather_log.parquet")).collect()}


@pytest.mark.parametrize("job,sql", [
    (jobs.stream_weather_counts_hourly, jobs.STREAM_WEATHER_COUNTS_HOURLY_SQL),
    (jobs.stream_dedup_weather_lines, jobs.STREAM_DEDUP_WEATHER_LINES_SQL),
    (jobs.stream_running_totals_by_authority, jobs.STREAM_RUNNING_TOTALS_SQL),
    (jobs.stream_weather_observations, ingest.INGEST_WEATHER_LOG_SQL),
], ids=["hourly", "dedup", "totals", "observations"])
def test_stream_jobs_match_reference_sql(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql) >= 0


def test_streamed_load_stores_count_rows_between_steps_and_not_their_facts(spark, odd, monkeypatch):
    stored, checkpoint = [], DataFrame.checkpoint
    def noted(self, *args, **kwargs):
        stored.append(self.columns)
        return checkpoint(self, *args, **kwargs)
    monkeypatch.setattr(DataFrame, "checkpoint", noted)
    warehouse_load.stream_warehouse_load(spark, odd)
    assert stored and not any("D_vehicle_type_id" in c for c in stored)
