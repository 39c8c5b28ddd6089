"""Warehouse loads: full, resumed and incremental.

A full load resets the schema and writes the six star-schema tables from one
input location; the fact build reads ``d_road`` and ``d_weather`` back from the
warehouse so its ids are exactly those stored.  Every table is swapped in
atomically and then recorded in the load manifest with a fingerprint of the
input files, which lets an interrupted load resume: tables already complete for
this input are kept, missing or partial ones are rebuilt, and the facts are
rebuilt whenever a dimension they depend on was.

Dimension upserts keep existing surrogate ids and number new keys after the
largest one, so facts already loaded stay valid.  A warehouse that is to grow also keeps
the count rows and reports it was loaded from; an increment adds its batch to them and
builds the facts of the months it touches anew, so that several batches give the facts of
one full load.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar import schemas
from roadstar.operators.joins import broadcast_if_small
from roadstar.operators.keys import extend_ids
from roadstar.plans import dimensions as dims
from roadstar.plans import facts
from roadstar.plans.sql_parts import VEHICLE_TYPE_DIM
from roadstar.session import cut_lineage
from roadstar.sources import inputs
from roadstar.sources.warehouse import Warehouse, month_of

TABLE_ORDER = ["d_region_authority", "d_road", "d_time", "d_vehicle_type", "d_weather", "f_rides"]
#: What a growing warehouse keeps of its inputs.
COUNTS_TABLE, REPORTS_TABLE = "loaded_counts", "loaded_reports"
BUILD_VERSION = "star-v2"


def input_fingerprint(spark: SparkSession, frames: list[DataFrame]) -> str:
    """Fingerprint of ``frames``: what is read of which files, with their sizes and times.

    The plans are part of it, so a filtered part of a file is another input than the
    whole.  It is the same in every process, except for rows that come from no file.
    Lists file metadata only (the binary-file source skips content that is not
    selected) and folds it into one hash on the executors.
    """
    plans = hashlib.sha256("\n".join(map(_plan_text, frames)).encode()).hexdigest()[:16]
    paths = sorted({p for df in frames for p in df.inputFiles()})
    if not paths:
        return f"{BUILD_VERSION}:{plans}:empty"
    meta = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    row = meta.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("path", "length", "modificationTime") % F.lit(1 << 40)).alias("h"),
    ).first()
    return f"{BUILD_VERSION}:{plans}:{row['n']}:{row['h']}"


def _plan_text(df: DataFrame) -> str:
    """The plan of ``df`` without the numbers that differ between sessions."""
    plan = df._jdf.queryExecution().analyzed().canonicalized().treeString(True, False, 2 ** 31 - 1, False, False)
    return plan if df.inputFiles() else f"{plan} {df.semanticHash()}"


class StarLoad:
    """One load of the star schema from an input location into a warehouse."""

    def __init__(self, spark: SparkSession, location: str | None, warehouse: Warehouse | None = None,
                 frames: dict[str, DataFrame] | None = None, mode: str = "compatible"):
        if mode not in ("compatible", "lossless"):
            raise ValueError(f"unknown fact mode {mode!r}")
        self.spark = spark
        self.location = location
        self.mode = mode
        self.wh = warehouse or Warehouse.for_session(spark)
        self._fingerprint: str | None = None
        self._counts: dict[str, int] = {}
        if frames:
            self.counts, self.lines = frames["counts"], frames["lines"]
            self.authorities, self.regions = frames["authorities"], frames["regions"]
        else:
            self.counts = inputs.counts(spark, location)
            self.lines = inputs.weather_lines(spark, location)
            self.authorities = inputs.authorities(spark, location)
            self.regions = inputs.regions(spark, location)

    @classmethod
    def from_frames(cls, spark: SparkSession, warehouse: Warehouse, counts: DataFrame,
                    lines: DataFrame, authorities: DataFrame, regions: DataFrame) -> "StarLoad":
        """A load over DataFrames instead of an input location."""
        return cls(spark, None, warehouse, {"counts": counts, "lines": lines,
                                            "authorities": authorities, "regions": regions})

    def fingerprint(self) -> str:
        if self._fingerprint is None:
            self._fingerprint = input_fingerprint(
                self.spark, [self.counts, self.lines, self.authorities, self.regions])
        return self._fingerprint

    def table_fingerprint(self, table: str, fingerprint: str) -> str:
        """Facts also depend on the mode; the dimensions only on the input."""
        return f"{fingerprint}:{self.mode}" if table == "f_rides" else fingerprint

    def build(self, table: str) -> DataFrame:
        if table == "d_region_authority":
            return dims.region_authority_dim(self.authorities, self.regions)
        if table == "d_road":
            return dims.road_dim(self.counts)
        if table == "d_time":
            return dims.time_dim(self.counts)
        if table == "d_vehicle_type":
            return dims.vehicle_type_dim(self.spark)
        if table == "d_weather":
            return dims.weather_dim(self.lines)
        if table == "f_rides":
            build = facts.rides_facts if self.mode == "compatible" else facts.rides_facts_lossless
            return build(self.counts, self.lines, self.wh.read("d_road"), self.wh.read("d_weather"))
        raise ValueError(f"unknown table {table}")

    def write(self, table: str, fingerprint: str) -> None:
        self.write_many([table], fingerprint)

    def write_many(self, tables: list[str], fingerprint: str) -> None:
        """Build and swap in ``tables`` concurrently, and record each one as soon as it is in.

        The builds are independent Spark jobs submitted from a few driver
        threads, so small stages of one table run beside those of another.
        Each writes its own version folder; the manifest rows, which all go to
        one table, are appended one after another.  A load that stops keeps what it
        has finished.
        """
        recording = Lock()

        def one(table: str) -> tuple[str, int]:
            location = self.wh.replace(table, self.build(table))
            rows = self.wh.read(table).count()
            with recording:
                self.wh.record_complete(table, self.table_fingerprint(table, fingerprint), location, rows)
            return table, rows

        if len(tables) == 1:
            done = [one(tables[0])]
        else:
            with ThreadPoolExecutor(max_workers=min(len(tables), 4)) as pool:
                done = list(pool.map(one, tables))
        self._counts.update(done)

    def is_complete(self, table: str, fingerprint: str) -> bool:
        return self.wh.completed(table, self.table_fingerprint(table, fingerprint))

    def ensure(self, tables: list[str]) -> set[str]:
        """Build the listed tables that are not complete for this input; returns those rebuilt.

        Dimensions are built together; facts are rebuilt whenever a dimension
        they read was.
        """
        fp = self.fingerprint()
        dims_todo = [t for t in TABLE_ORDER if t in tables and t != "f_rides"
                     and not self.is_complete(t, fp)]
        if dims_todo:
            self.write_many(dims_todo, fp)
        rebuilt = set(dims_todo)
        if "f_rides" in tables:
            stale_inputs = bool(rebuilt & {"d_road", "d_weather"})
            if stale_inputs or not self.is_complete("f_rides", fp):
                self.write("f_rides", fp)
                rebuilt.add("f_rides")
        return rebuilt

    def publish(self, table: str) -> DataFrame:
        """Build ``table`` and swap it into the warehouse; returns the stored table.

        The fact build first makes sure that ``d_road`` and ``d_weather`` hold
        this input's dimensions, then reads them from the warehouse.
        """
        if table == "f_rides":
            self.ensure(["d_road", "d_weather"])
        self.write(table, self.fingerprint())
        return self.wh.read(table)

    def keep_inputs(self) -> None:
        """Keep the count rows and reports of this load, so that increments can build on them."""
        self.wh.replace(COUNTS_TABLE, _kept_counts(self.counts), schema=_kept_counts(self.counts).schema)
        self.wh.replace(REPORTS_TABLE, _kept_reports(self.lines), schema=_kept_reports(self.lines).schema)

    def summary(self) -> DataFrame:
        """Rows held by each star table now; counts taken right after a swap are reused."""
        rows = [(t, self._counts[t] if t in self._counts else self.wh.read(t).count())
                for t in TABLE_ORDER]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")

    def run(self, growing: bool = False) -> DataFrame:
        """Reset the schema and write all six tables, facts after their dimensions.

        A ``growing`` warehouse also keeps its inputs for later increments.
        """
        fp = self.fingerprint()
        self.wh.reset_schema()
        self.write_many([t for t in TABLE_ORDER if t != "f_rides"], fp)
        self.write("f_rides", fp)
        if growing:
            self.keep_inputs()
        return self.summary()

    def resume(self) -> DataFrame:
        """Finish an interrupted load; complete tables for this input are kept."""
        self.ensure(TABLE_ORDER)
        return self.summary()


def _kept_counts(counts: DataFrame) -> DataFrame:
    """Distinct count rows as far as facts and times depend on them.

    Of equal rows the established load keeps one, so repeats need not be kept.
    """
    return facts.timed_counts(counts).select(
        "count_time", "count_date", "hour", "year", "direction_of_travel", schemas.COUNT_AUTHORITY,
        *schemas.ROAD_KEY, *schemas.VEHICLE_COLUMNS).distinct()


def _kept_reports(lines: DataFrame) -> DataFrame:
    return facts.timed_reports(lines).select("ons", F.col("timestamp").alias("report_time"), "description").distinct()


# -- upserts and increments --------------------------------------------------------------

def merge_road_keys(wh: Warehouse, counts_batch: DataFrame) -> DataFrame:
    """Add the batch's new road keys to ``d_road`` after the largest id; idempotent."""
    if not wh.exists("d_road"):
        wh.create_table("d_road")
    new = extend_ids(wh.read("d_road"), counts_batch.select(*schemas.ROAD_KEY),
                     schemas.ROAD_KEY, "D_road_id")
    wh.append("d_road", new)
    return wh.read("d_road")


def merge_weather_descriptions(wh: Warehouse, lines_batch: DataFrame) -> DataFrame:
    """Add the batch's new descriptions to ``d_weather`` after the largest id; idempotent."""
    return merge_descriptions(wh, dims.weather_descriptions(lines_batch))


def merge_descriptions(wh: Warehouse, descriptions: DataFrame) -> DataFrame:
    """Add the new ones of ``descriptions`` to ``d_weather`` after the largest id; idempotent."""
    if not wh.exists("d_weather"):
        wh.create_table("d_weather")
    wh.append("d_weather", extend_ids(wh.read("d_weather"), descriptions, ["description"], "D_weather_id"))
    return wh.read("d_weather")


def merge_time_slots(wh: Warehouse, counts_batch: DataFrame) -> DataFrame:
    """Add the batch's (day, hour) slots to ``d_time``; the smallest year of a slot wins."""
    slots = wh.read("d_time").unionByName(dims.time_dim(counts_batch))
    others = [c for c in slots.columns if c != "D_time_id"]
    # All columns but the year follow from the id, so the smallest struct has the smallest year.
    merged = slots.groupBy("D_time_id").agg(F.min(F.struct(*others)).alias("_s")).select("D_time_id", "_s.*")
    wh.replace("d_time", merged)
    return wh.read("d_time")


def months_of(times: DataFrame) -> list[int]:
    """The distinct months of a column of epoch seconds: a few numbers for each year of data."""
    return [r[0] for r in times.select(month_of(times.columns[0])).distinct().collect()]


def _merge_rows(wh: Warehouse, table: str, batch: DataFrame, months: list[int]) -> None:
    """Add the rows of ``batch`` that ``table`` does not have yet; reads only ``months`` of it."""
    known = wh.read_months(table, months)
    wh.append(table, cut_lineage(batch.subtract(known.select(*batch.columns))))


def load_increment(wh: Warehouse, counts_batch: DataFrame, lines_batch: DataFrame) -> DataFrame:
    """Bring a batch of count rows and weather lines into a growing warehouse.

    Upserts the dimensions, adds the batch to the kept inputs and builds the facts anew for
    every month that a new row can change: months of the batch's counts, and those within a
    day of a report that is new or whose description became known.  New rows are thereby
    ranked together with stored ones, and a nearer report replaces a farther one.  The facts
    equal those of one full load up to surrogate ids, and repeating a batch changes nothing.
    Returns the facts.
    """
    if not (wh.exists(COUNTS_TABLE) and wh.exists(REPORTS_TABLE)):
        raise ValueError("the warehouse does not keep its inputs; load it with run(growing=True)")
    known = cut_lineage(wh.read("d_weather"))
    merge_road_keys(wh, counts_batch)
    d_weather = merge_weather_descriptions(wh, lines_batch)
    merge_time_slots(wh, counts_batch)
    counts, reports = cut_lineage(_kept_counts(counts_batch)), cut_lineage(_kept_reports(lines_batch))
    count_months, report_months = months_of(counts.select("count_time")), months_of(reports.select("report_time"))
    _merge_rows(wh, COUNTS_TABLE, counts, count_months)
    _merge_rows(wh, REPORTS_TABLE, reports, report_months)

    described = d_weather.join(known, "description", "left_anti").select("description")
    changed = reports.select("report_time").unionByName(
        wh.read(REPORTS_TABLE).join(broadcast_if_small(described), "description", "left_semi").select("report_time"))
    near = changed.select(F.explode(F.array(*[F.col("report_time") + d for d in (-facts.DAY, 0, facts.DAY)])).alias("t"))
    touched = sorted({*count_months, *months_of(near)} - {0})  # counts without a time have no facts
    if touched:
        stored = wh.read_months(COUNTS_TABLE, touched)
        around = months_of(stored.select(F.explode(F.array(*[
            F.col("count_time") + d for d in (-facts.DAY, 0, facts.DAY)])).alias("t")))
        rides = facts.rides_facts_from_reports(
            stored, wh.read_months(REPORTS_TABLE, around).withColumnRenamed("report_time", "timestamp"),
            wh.read("d_road"), d_weather, written=True)
        wh.replace_months("f_rides", rides, touched)
    return wh.read("f_rides")


def replace_year(wh: Warehouse, year: int, counts: DataFrame, lines: DataFrame) -> DataFrame:
    """Put the facts of a new delivery of one year's ``counts`` in the place of that year's facts.

    For warehouses loaded in lossless mode.  Rows of ``counts`` outside the year (of their
    count time, UTC) are an error of the delivery and are refused.  Road keys new to the
    warehouse get new ids; all other facts and ids stay.  Repeating a delivery changes nothing.
    """
    months = [year * 100 + m for m in range(1, 13)]
    times = months_of(facts.timed_counts(counts).select("count_time"))
    if not set(times) <= set(months):
        raise ValueError(f"the delivery holds counts outside {year}")
    merge_road_keys(wh, counts)
    rides = facts.rides_facts_lossless(counts, lines, wh.read("d_road"), wh.read("d_weather"), written=True)
    wh.replace_months("f_rides", rides, months)
    return wh.read("f_rides")


# -- jobs over an input location ---------------------------------------------------------

def load_warehouse(spark: SparkSession, location: str) -> DataFrame:
    return StarLoad(spark, location).run()


def build_region_authority_dim(spark: SparkSession, location: str) -> DataFrame:
    """Build ``d_region_authority`` and write it to the session's warehouse."""
    return StarLoad(spark, location).publish("d_region_authority")


def build_road_dim(spark: SparkSession, location: str) -> DataFrame:
    """Build ``d_road`` and write it to the session's warehouse."""
    return StarLoad(spark, location).publish("d_road")


def build_time_dim(spark: SparkSession, location: str) -> DataFrame:
    """Build ``d_time`` and write it to the session's warehouse."""
    return StarLoad(spark, location).publish("d_time")


def build_weather_dim(spark: SparkSession, location: str) -> DataFrame:
    """Build ``d_weather`` and write it to the session's warehouse."""
    return StarLoad(spark, location).publish("d_weather")


def build_rides_facts(spark: SparkSession, location: str) -> DataFrame:
    """Build ``f_rides`` as the established load does, from the stored dimensions."""
    return StarLoad(spark, location).publish("f_rides")


def build_rides_facts_lossless(spark: SparkSession, location: str) -> DataFrame:
    """Build ``f_rides`` keeping every count row, from the stored dimensions."""
    return StarLoad(spark, location, mode="lossless").publish("f_rides")


def _wide_rides(wh: Warehouse) -> DataFrame:
    return facts.denormalized_rides(*[wh.read(t) for t in (
        "f_rides", "d_time", "d_road", "d_weather", "d_vehicle_type", "d_region_authority")])


def denormalize_rides(spark: SparkSession, location: str) -> DataFrame:
    """Write the facts with all their dimension attributes as ``rides_wide``.

    Tables already complete for this input are reused; the rest are built first.
    """
    load = StarLoad(spark, location)
    load.ensure(TABLE_ORDER)
    wh = load.wh
    wide = _wide_rides(wh)
    wh.replace("rides_wide", wide, schema=wide.schema)
    return wh.read("rides_wide")


def read_stored_rides(spark: SparkSession, place: str) -> DataFrame:
    """Every fact with its dimension values from the warehouse that an earlier job left at ``place``."""
    return _wide_rides(Warehouse.open(spark, place))


def load_warehouse_from_raw_files(spark: SparkSession, location: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load all six tables from CSV and text files; vehicles by region, weather and type.

    Count rows with a number that can't be read go to the table ``counts_unreadable``, with
    their file and the reason, and the load goes on without them.
    """
    wh = warehouse or Warehouse.for_session(spark)
    counts, unreadable = inputs.raw_counts(spark, location)
    wh.replace("counts_unreadable", unreadable, schema=unreadable.schema)
    StarLoad.from_frames(spark, wh, counts, *[read(spark, location, inputs.RAW) for read in (
        inputs.weather_lines, inputs.authorities, inputs.regions)]).run()
    return facts.stored_vehicles_by_region(*[wh.read(t) for t in (
        "f_rides", "d_region_authority", "d_weather", "d_vehicle_type")])


def table_columns(wh: Warehouse) -> DataFrame:
    """Every column of the six tables as the warehouse holds them, with the table's rows."""
    rows = []
    for table in TABLE_ORDER:
        stored = wh.read(table)
        n = stored.count()
        rows += [(table, i, f.name, f.dataType.simpleString(), n) for i, f in enumerate(stored.schema.fields, 1)]
    return wh.spark.createDataFrame(rows, "table_name string, position int, column_name string, column_type string, row_count bigint")


def dimension_joins(wh: Warehouse) -> DataFrame:
    """For each dimension, whether joining the stored facts to it loses or multiplies facts.

    Both sides are counted per key first, so a join meets one row per key.
    """
    keys = {t: (f"D_{t[2:]}_id",) * 2 for t in ("d_time", "d_road", "d_weather", "d_vehicle_type")}
    keys["d_region_authority"] = (schemas.COUNT_AUTHORITY, "local_authority_ons_code")
    checks = []
    for table, (fact_key, key) in keys.items():
        per_key = wh.read(table).groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        used = wh.read("f_rides").groupBy(F.col(fact_key).alias("k")).agg(F.count(F.lit(1)).alias("facts"))
        total = lambda what, when: F.coalesce(F.sum(F.when(when, what)), F.lit(0)).cast("bigint")
        size = per_key.agg(total(F.col("n"), F.lit(True)).alias("dimension_rows"),
                           total(F.lit(1), F.col("k").isNotNull() & (F.col("n") > 1)).alias("repeated_keys"))
        met = used.join(per_key, "k", "left").agg(total(F.col("facts"), F.col("n").isNull()).alias("unmatched_facts"),
                                                  total(F.col("facts"), F.col("n") > 1).alias("multiplied_facts"))
        checks.append(size.withColumn("dimension", F.lit(table)).join(met.withColumn("dimension", F.lit(table)), "dimension"))
    return reduce(DataFrame.unionByName, checks)


def check_warehouse_joins(spark: SparkSession, location: str) -> DataFrame:
    """:func:`dimension_joins` of the warehouse loaded from ``location``; missing tables are built first."""
    load = StarLoad(spark, location)
    load.ensure(TABLE_ORDER)
    return dimension_joins(load.wh)


def resume_warehouse_load(spark: SparkSession, location: str) -> DataFrame:
    return StarLoad(spark, location).resume()


# -- reference SQL (DuckDB) ----------------------------------------------------------------

# Rows of each star table after a full load, from the builds' own reference SQL.
LOAD_WAREHOUSE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, (SELECT count(*) FROM ({sql}))::BIGINT AS row_count"
    for table, sql in [
        ("d_region_authority", dims.REGION_AUTHORITY_DIM_SQL),
        ("d_road", dims.ROAD_DIM_SQL),
        ("d_time", dims.TIME_DIM_SQL),
        ("d_vehicle_type", "SELECT * FROM range(11)"),
        ("d_weather", dims.WEATHER_DIM_SQL),
        ("f_rides", facts.RIDES_FACTS_SQL),
    ]
)

DENORMALIZE_RIDES_SQL = ("WITH f AS (" + facts.RIDES_FACTS_SQL + "), t AS (" + dims.TIME_DIM_SQL
                         + "), r AS (" + dims.ROAD_DIM_SQL + "), w AS (" + dims.WEATHER_DIM_SQL + "), "
                         + VEHICLE_TYPE_DIM + """,
ra AS (SELECT DISTINCT a.local_authority_ons_code, a.local_authority_name, r2.region_name
       FROM authorities a JOIN regions r2 ON a.region_ons_code = r2.region_ons_code)
SELECT f.D_time_id, f.D_road_id, f.D_vehicle_type_id, t.year, t.month, t.day, t.hour, t.dayOfWeek,
       r.road_name, r.road_category, r.road_type, w.description AS weather, v.name AS vehicle_type,
       ra.local_authority_name, ra.region_name, f.direction_of_travel, f.vehicle_count
FROM f LEFT JOIN t ON f.D_time_id = t.D_time_id
LEFT JOIN r ON f.D_road_id = r.D_road_id
LEFT JOIN w ON f.D_weather_id = w.D_weather_id
LEFT JOIN d_vehicle_type v ON f.D_vehicle_type_id = v.D_vehicle_type_id
LEFT JOIN ra ON f.local_authoirty_ons_code = ra.local_authority_ons_code
""")

_STORED = {"d_time": dims.TIME_DIM_SQL, "d_road": dims.ROAD_DIM_SQL, "d_weather": dims.WEATHER_DIM_SQL,
           "d_vehicle_type": "SELECT range + 1 AS D_vehicle_type_id FROM range(11)",
           "d_region_authority": dims.REGION_AUTHORITY_DIM_SQL}

CHECK_WAREHOUSE_JOINS_SQL = "WITH f AS MATERIALIZED (" + facts.RIDES_FACTS_SQL + ")" + "\nUNION ALL\n".join(f"""
SELECT '{table}' AS dimension, (SELECT count(*) FROM ({sql})) AS dimension_rows,
       (SELECT count(*) FROM (SELECT {key} FROM ({sql}) WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM f WHERE {fact_key} IS NULL OR {fact_key} NOT IN (
          SELECT {key} FROM ({sql}) WHERE {key} IS NOT NULL)) AS unmatched_facts,
       (SELECT count(*) FROM f WHERE {fact_key} IN (
          SELECT {key} FROM ({sql}) GROUP BY 1 HAVING count(*) > 1)) AS multiplied_facts"""
    for table, sql in _STORED.items()
    for fact_key, key in [(schemas.COUNT_AUTHORITY, "local_authority_ons_code") if table == "d_region_authority"
                          else (f"D_{table[2:]}_id",) * 2])
