"""Warehouse writes, full and resumed loads, upserts and ingest with quarantine."""

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.classic.dataframe import DataFrame

from roadstar import schemas
from roadstar.plans import dimensions as dims
from roadstar.plans import facts, ingest, loading
from roadstar.sources import inputs
from roadstar.sources.warehouse import MissingColumns, Warehouse
from tests.compare import assert_matches_sql, rows


def fresh_warehouse(spark):
    name = "t_" + uuid.uuid4().hex[:8]
    return Warehouse(spark, name, tempfile.mkdtemp(prefix="roadstar-wh-") + f"/{name}.db")


def as_rows(df):
    return rows([tuple(r) for r in df.collect()])


def test_full_load_matches_builds_and_is_idempotent(spark, small):
    wh = fresh_warehouse(spark)
    load = loading.StarLoad(spark, small, wh)
    first = {r["table_name"]: r["row_count"] for r in load.run().collect()}
    assert set(first) == set(loading.TABLE_ORDER)
    assert_matches_sql(wh.read("d_road"), small, dims.ROAD_DIM_SQL)
    assert_matches_sql(wh.read("d_weather"), small, dims.WEATHER_DIM_SQL)
    assert_matches_sql(wh.read("d_time"), small, dims.TIME_DIM_SQL)
    assert_matches_sql(wh.read("f_rides"), small, facts.RIDES_FACTS_SQL)
    assert first["d_vehicle_type"] == 11
    before = {t: as_rows(wh.read(t)) for t in loading.TABLE_ORDER}
    second = {r["table_name"]: r["row_count"] for r in load.run().collect()}
    assert second == first
    assert all(as_rows(wh.read(t)) == before[t] for t in loading.TABLE_ORDER)


def test_resume_after_interruption_equals_full_load(spark, small):
    wh = fresh_warehouse(spark)
    load = loading.StarLoad(spark, small, wh)
    fp = load.fingerprint()
    wh.reset_schema()
    # Simulate a load that stopped part way: two tables complete, the facts
    # half written into a version folder that never became the table.
    load.write("d_region_authority", fp)
    load.write("d_road", fp)
    load.build("d_time").limit(5).write.orc(wh.location + "/d_time/v-partial")
    resumed = {r["table_name"]: r["row_count"] for r in load.resume().collect()}
    uninterrupted = fresh_warehouse(spark)
    full = {r["table_name"]: r["row_count"]
            for r in loading.StarLoad(spark, small, uninterrupted).run().collect()}
    assert resumed == full
    for t in loading.TABLE_ORDER:
        assert as_rows(wh.read(t)) == as_rows(uninterrupted.read(t)), t


def test_resume_rebuilds_tables_of_other_rows_and_changed_tables(spark, small):
    full = fresh_warehouse(spark)
    loading.StarLoad(spark, small, full).run()
    wh = fresh_warehouse(spark)
    whole = loading.StarLoad(spark, small, wh)
    part = loading.StarLoad(spark, small, wh)
    part.counts = part.counts.where("year <= 2014")
    part.run()
    assert wh.read("f_rides").count() < full.read("f_rides").count()
    whole.resume()
    wh.append("d_road", wh.read("d_road").limit(3))
    whole.resume()
    for t in loading.TABLE_ORDER:
        assert as_rows(wh.read(t)) == as_rows(full.read(t)), t


def test_append_by_name_twice_and_failed_append_changes_nothing(spark, small):
    wh = fresh_warehouse(spark)
    wh.reset_schema(["d_road"])
    built = dims.build_road_dim(spark, small)
    shuffled = built.select(*reversed(built.columns))
    wh.append("d_road", built)
    wh.append("d_road", shuffled)
    once = as_rows(built.select(*[f.name for f in schemas.D_ROAD.fields]))
    twice = as_rows(wh.read("d_road"))
    assert twice == once + once
    with pytest.raises(MissingColumns):
        wh.append("d_road", built.drop("road_type"))
    bad = built.withColumn("D_road_id", F.lit("not a number"))
    with pytest.raises(Exception):
        wh.append("d_road", bad)
    assert as_rows(wh.read("d_road")) == twice


def test_road_upsert_keeps_ids_and_is_idempotent(spark, small):
    wh = fresh_warehouse(spark)
    counts = spark.read.parquet(f"{small}/traffic_counts.parquet")
    first, second = counts.where("year <= 2014"), counts.where("year > 2014")
    wh.replace("d_road", dims.road_dim(first))
    existing = as_rows(wh.read("d_road"))
    merged = loading.merge_road_keys(wh, second)
    merged_rows = merged.collect()
    ids = [r["D_road_id"] for r in merged_rows]
    assert len(ids) == len(set(ids)) == dims.road_dim(counts).count()
    assert not (existing - as_rows(merged))
    assert as_rows(loading.merge_road_keys(wh, second)) == as_rows(merged)


def test_ingest_counts_quarantine_matches_sql_and_adds_up(spark, odd):
    rejected = ingest.ingest_traffic_counts(spark, odd)
    assert_matches_sql(rejected, odd, ingest.INGEST_TRAFFIC_COUNTS_SQL)
    wh = Warehouse.for_session(spark)
    n = spark.read.parquet(f"{odd}/traffic_counts.parquet").count()
    assert wh.read("counts_accepted").count() + wh.read("counts_quarantine").count() == n


def test_ingest_counts_fails_on_missing_column(spark, small):
    from roadstar.schemas import SchemaMismatch
    raw = spark.read.parquet(f"{small}/traffic_counts.parquet").drop("hour")
    with pytest.raises(SchemaMismatch, match="hour"):
        ingest.split_counts(raw)


def test_ingest_weather_matches_sql_and_adds_up(spark, odd):
    obs = ingest.ingest_weather_log(spark, odd)
    assert_matches_sql(obs, odd, ingest.INGEST_WEATHER_LOG_SQL)
    wh = Warehouse.for_session(spark)
    n = spark.read.parquet(f"{odd}/weather_log.parquet").count()
    assert wh.read("weather_observations").count() + wh.read("weather_quarantine").count() == n


def test_published_builds_write_their_tables(spark, small):
    wh = fresh_warehouse(spark)
    road = loading.StarLoad(spark, small, wh).publish("d_road")
    assert_matches_sql(road, small, dims.ROAD_DIM_SQL)
    f = loading.StarLoad(spark, small, wh).publish("f_rides")
    assert_matches_sql(f, small, facts.RIDES_FACTS_SQL)
    assert wh.exists("d_weather")
    lossless = loading.StarLoad(spark, small, wh, mode="lossless").publish("f_rides")
    assert_matches_sql(lossless, small, facts.RIDES_FACTS_LOSSLESS_SQL)
    n = spark.read.parquet(f"{small}/traffic_counts.parquet").count()
    assert wh.read("f_rides").count() == 11 * n
    # A compatible build after the lossless one is not mistaken for complete.
    load = loading.StarLoad(spark, small, wh)
    assert not load.is_complete("f_rides", load.fingerprint())


def test_denormalized_rides_keep_every_fact(spark, small):
    wide = loading.denormalize_rides(spark, small)
    n_facts = loading.StarLoad(spark, small).wh.read("f_rides").count()
    assert wide.count() == n_facts
    assert wide.where("vehicle_type IS NULL OR year IS NULL OR road_name IS NULL").count() == 0


def test_load_summary_and_wide_table_match_sql(spark, small):
    assert_matches_sql(loading.load_warehouse(spark, small), small, loading.LOAD_WAREHOUSE_SQL)
    assert_matches_sql(loading.resume_warehouse_load(spark, small), small, loading.LOAD_WAREHOUSE_SQL)
    assert_matches_sql(loading.denormalize_rides(spark, small), small, loading.DENORMALIZE_RIDES_SQL)


def test_increments_equal_one_full_load(spark, small):
    counts = spark.read.parquet(f"{small}/traffic_counts.parquet")
    lines = spark.read.parquet(f"{small}/weather_log.parquet")
    others = [spark.read.parquet(f"{small}/{t}.parquet") for t in ("authorities", "regions")]

    def half(df, which):
        return df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == which)

    def named(wh):
        return as_rows(wh.read("f_rides").join(wh.read("d_road"), "D_road_id").join(wh.read("d_weather"), "D_weather_id")
                       .drop("D_road_id", "D_weather_id"))

    full, grown = fresh_warehouse(spark), fresh_warehouse(spark)
    loading.StarLoad(spark, small, full).run()
    loading.StarLoad.from_frames(spark, grown, half(counts, 0), half(lines, 0), *others).run(growing=True)
    for _ in range(2):  # the second time changes nothing
        loading.load_increment(grown, half(counts, 1), half(lines, 1))
        assert named(grown) == named(full)
        assert as_rows(grown.read("d_time")) == as_rows(full.read("d_time"))
    with pytest.raises(ValueError, match="growing"):
        loading.load_increment(full, counts, lines)


def test_later_session_finds_the_warehouse_by_its_folder(spark, small):
    wh = fresh_warehouse(spark)
    loading.StarLoad(spark, small, wh).run()
    wh.replace("d_weather", wh.read("d_weather"))
    later = Warehouse.open(spark.newSession(), wh.location)
    for t in loading.TABLE_ORDER:
        assert as_rows(later.read(t)) == as_rows(wh.read(t)), t
    assert loading.StarLoad(later.spark, small, later).ensure(["d_road", "d_time"]) == set()
    assert_matches_sql(loading.read_stored_rides(spark.newSession(), wh.location), small, loading.DENORMALIZE_RIDES_SQL)


def test_new_delivery_replaces_one_year(spark, small):
    wh = fresh_warehouse(spark)
    loading.StarLoad(spark, small, wh, mode="lossless").publish("f_rides")
    before = wh.read("f_rides").withColumn("year", F.year(F.timestamp_seconds("D_time_id")))
    others, n_all = as_rows(before.where("year IS DISTINCT FROM 2015")), before.count()
    counts = spark.read.parquet(f"{small}/traffic_counts.parquet")
    lines = spark.read.parquet(f"{small}/weather_log.parquet")
    of_year = counts.where("count_date LIKE '2015-%' AND hour IS NOT NULL")
    march = of_year.where("count_date LIKE '2015-03%'")
    for _ in range(2):
        after = loading.replace_year(wh, 2015, march, lines).withColumn("year", F.year(F.timestamp_seconds("D_time_id")))
        assert as_rows(after.where("year IS DISTINCT FROM 2015")) == others
        assert after.where("year = 2015").count() == 11 * march.count()
    assert loading.replace_year(wh, 2015, of_year, lines).count() == n_all
    with pytest.raises(ValueError, match="outside"):
        loading.replace_year(wh, 2015, counts, lines)


def test_raw_files_with_other_column_orders_and_unreadable_numbers(spark, tmp_path):
    # Made-up files: the second has its columns in another order and one bad number.
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    (tmp_path / "a1.csv").write_text('id,name\n1," x, ""y"" "\n2,""\n3,\n')
    (tmp_path / "a2.csv").write_text("name,id\né,4\nlost,n/a\n")
    text = inputs.read_csv_text(spark, f"{tmp_path}/a*.csv", schema)
    good, bad = inputs.split_readable(text, schema)
    assert sorted(tuple(r) for r in good.where("id <> 3").collect()) == [(1, ' x, "y" '), (2, ""), (4, "é")]
    assert good.where("id = 3 AND name IS NULL").count() == 1
    (row,) = bad.collect()
    assert (row["reason"], row["name"], row["id"]) == ("unreadable id", "lost", "n/a") and row["file"].endswith("a2.csv")
    kept = inputs.split_readable(text, schema, f"{tmp_path}/kept")
    assert [sorted(map(repr, df.collect())) for df in kept] == [sorted(map(repr, df.collect())) for df in (good, bad)]


def test_raw_count_files_are_read_once(spark, small, tmp_path):
    inputs.counts(spark, small).write.csv(f"{tmp_path}/mainData1.csv", header=True)
    good, bad = inputs.raw_counts(spark, str(tmp_path))
    assert good.count() == inputs.counts(spark, small).count() and bad.count() == 0
    assert not [f for df in (good, bad) for f in df.inputFiles() if "mainData" in f]


def test_join_check_sees_lost_and_repeated_keys(spark, small):
    wh = fresh_warehouse(spark)
    loading.StarLoad(spark, small, wh).run()
    repeated = wh.read("d_weather").orderBy("D_weather_id").limit(1).collect()
    lost = wh.read("f_rides").agg(F.max("D_road_id")).first()[0]
    wh.append("d_weather", spark.createDataFrame(repeated, wh.read("d_weather").schema))
    wh.replace("d_road", wh.read("d_road").where(F.col("D_road_id") != lost))
    got = {r["dimension"]: r for r in loading.dimension_joins(wh).collect()}
    facts_of = lambda column, key: wh.read("f_rides").where(F.col(column) == key).count()
    assert got["d_road"]["unmatched_facts"] == facts_of("D_road_id", lost) > 0
    assert got["d_weather"]["repeated_keys"] == 1
    assert got["d_weather"]["multiplied_facts"] == facts_of("D_weather_id", repeated[0]["D_weather_id"])
    assert got["d_time"]["unmatched_facts"] == got["d_vehicle_type"]["multiplied_facts"] == 0


@pytest.mark.parametrize("mode", ["compatible", "lossless"])
def test_count_rows_are_brought_together_before_they_become_facts(spark, small, mode):
    """Each count row moves once for the split by month, not once for every vehicle class."""
    counts, lines = spark.read.parquet(f"{small}/traffic_counts.parquet"), spark.read.parquet(f"{small}/weather_log.parquet")
    build = facts.rides_facts if mode == "compatible" else facts.rides_facts_lossless
    wh = fresh_warehouse(spark)
    wh.create_table("f_rides")
    written = wh._by_name("f_rides", build(counts, lines, dims.road_dim(counts), dims.weather_dim(lines)))
    plan = written._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RebalancePartitions") == 1
    assert plan.index("Generate") < plan.index("RebalancePartitions")


@pytest.fixture
def stored_columns(monkeypatch):
    """The columns of everything that is written out between two steps of a job."""
    stored, checkpoint = [], DataFrame.checkpoint
    def noted(self, *args, **kwargs):
        stored.append(self.columns)
        return checkpoint(self, *args, **kwargs)
    monkeypatch.setattr(DataFrame, "checkpoint", noted)
    return stored


def test_increment_stores_count_rows_between_steps_and_not_their_facts(spark, small, stored_columns):
    wh = fresh_warehouse(spark)
    loading.StarLoad(spark, small, wh).run(growing=True)
    stored_columns.clear()
    loading.load_increment(wh, inputs.counts(spark, small).where("year = 2015"), inputs.weather_lines(spark, small).limit(5))
    assert stored_columns and not any("D_vehicle_type_id" in c for c in stored_columns)


def test_replaced_year_stores_count_rows_between_steps_and_not_their_facts(spark, small, stored_columns):
    wh = fresh_warehouse(spark)
    loading.StarLoad(spark, small, wh, mode="lossless").publish("f_rides")
    stored_columns.clear()
    delivery = inputs.counts(spark, small).where("count_date LIKE '2015%' AND hour < 24")
    loading.replace_year(wh, 2015, delivery, inputs.weather_lines(spark, small))
    assert stored_columns and not any("D_vehicle_type_id" in c for c in stored_columns)
