"""The ride fact load and the weather matching around it.

Each count row is keyed to its road, its count time and the weather report of
its authority nearest in time (less than a day away), then unpivoted to one row
per vehicle class.  Two modes exist:

* :func:`rides_facts` reproduces the established load: rows with a NULL road
  part or no matching report are dropped, and only one count row survives per
  (count time, road), chosen by a fixed tie-break.
* :func:`rides_facts_lossless` keeps every count row, with NULL ids where a
  road part, the time or the weather is missing.

The nearest report is found per ``(authority, count time)`` with
:func:`roadstar.operators.temporal.nearest_event`, so the load never forms the
per-authority product of counts and reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar import schemas
from roadstar.functions import counts as cf
from roadstar.functions import weather as wf
from roadstar.operators.joins import broadcast_if_small
from roadstar.operators.reshape import unpivot_with_ids
from roadstar.operators.temporal import band_join, nearest_event
from roadstar.plans import dimensions as dims
from roadstar.plans.sql_parts import (
    PARSED_REPORTS,
    ROAD_DIM,
    TIMED_COUNTS,
    VEHICLE_COLUMN_LIST,
    VEHICLE_TYPE_DIM,
    WEATHER_DESCRIPTION,
    WEATHER_DIM,
)
from roadstar.session import cut_lineage
from roadstar.sources import inputs
from roadstar.sources.warehouse import MONTH, month_of

DAY = cf.SECONDS_PER_DAY
AUTH = schemas.COUNT_AUTHORITY


# -- the weather log as the fact load reads it ---------------------------------

def parsed_reports(lines: DataFrame) -> DataFrame:
    """Every line as (ons, timestamp, description); never fails on a bad line.

    Columns of ``lines`` other than ``value`` are carried along.
    """
    extra = [c for c in lines.columns if c != "value"]
    return lines.select(
        wf.authority("value").alias("ons"),
        wf.report_epoch("value").alias("timestamp"),
        wf.fact_description("value").alias("description"),
        *extra,
    )


def timed_reports(lines: DataFrame) -> DataFrame:
    """Reports with an authority token and a valid time."""
    return parsed_reports(lines).where(F.col("ons").isNotNull() & F.col("timestamp").isNotNull())


def described_reports(lines: DataFrame) -> DataFrame:
    """Reports with an authority, a valid time and two colons, as (ons, report_time, description).

    The description is the weather dimension's reading of the line.
    """
    return lines.where(wf.colon_count("value") >= 2).select(
        wf.authority("value").alias("ons"), wf.report_epoch("value").alias("report_time"),
        wf.dimension_description("value").alias("description"),
    ).where(F.col("ons").isNotNull() & F.col("report_time").isNotNull())


def one_per_time(reports: DataFrame, key: str, time: str, tie: str) -> DataFrame:
    """Reduce to one report per (authority, time): the smallest ``tie``, NULL first.

    ``min`` over a struct orders a NULL field first, unlike ``min`` of the bare
    column, which would skip it.  Map-side partial aggregation keeps a hot
    authority from reaching one reducer whole.
    """
    return (
        reports.groupBy(key, time)
        .agg(F.min(F.struct(F.col(tie))).alias("_m"))
        .select(key, time, F.col(f"_m.{tie}").alias(tie))
    )


# -- count rows ------------------------------------------------------------------

def timed_counts(counts: DataFrame) -> DataFrame:
    return counts.withColumn("count_time", cf.count_time())


def nearest_reports(counts: DataFrame, lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per count row, its authority's nearest report less than a day away.

    Ties go to the earlier report, then the smaller description (NULL first).
    Report columns are NULL when none qualifies or the count time is NULL.
    ``carry`` names further count columns to keep beside the result.
    """
    c = timed_counts(counts)
    reports = one_per_time(
        timed_reports(lines).withColumnRenamed("timestamp", "report_time"),
        "ons", "report_time", "description",
    )
    nearest = nearest_event(
        c.select(F.col(AUTH).alias("ons"), "count_time"), reports,
        "ons", "count_time", "report_time", DAY, ["description"],
    ).withColumnRenamed("ons", AUTH)
    joined = c.join(nearest, [AUTH, "count_time"], "left")
    return joined.select(
        "count_point_id", "direction_of_travel", "count_date", "hour", AUTH,
        "count_time", "report_time", "description", "distance", *carry,
    )


def weather_pairs_within_day(counts: DataFrame, lines: DataFrame) -> DataFrame:
    """Every (count row, report line) of one authority less than a day apart."""
    c = timed_counts(counts).where(F.col("count_time").isNotNull()).select(
        "count_point_id", "direction_of_travel", AUTH, "count_time")
    r = timed_reports(lines).select(
        F.col("ons"), F.col("timestamp").alias("report_time"), "description")
    pairs = band_join(c, r, AUTH, "ons", "count_time", "report_time", DAY)
    return pairs.select(
        "count_point_id", "direction_of_travel", AUTH, "count_time", "report_time",
        "description", F.abs(F.col("count_time") - F.col("report_time")).alias("distance"),
    )


def weather_coverage(counts: DataFrame, lines: DataFrame, by_month: bool = False) -> DataFrame:
    """Share of timed count rows per authority with any report within a day.

    With ``by_month`` the share is given per authority and calendar month of the
    count time, to show where the weather log thins out.
    """
    c = timed_counts(counts).where(F.col("count_time").isNotNull())
    group = [AUTH]
    if by_month:
        c = c.withColumn("month", F.trunc(cf.utc_date(F.col("count_time")), "month"))
        group = [AUTH, "month"]
    reports = timed_reports(lines).select("ons", F.col("timestamp").alias("report_time")).distinct()
    nearest = nearest_event(
        c.select(F.col(AUTH).alias("ons"), "count_time"), reports,
        "ons", "count_time", "report_time", DAY, [],
    ).select(F.col("ons").alias(AUTH), "count_time", F.col("distance").isNotNull().alias("_hit"))
    per_key = c.groupBy(*group, "count_time").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_key.join(nearest, [AUTH, "count_time"], "left")
        .groupBy(*group)
        .agg(
            F.sum("_n").cast("bigint").alias("n_rows"),
            F.sum(F.when(F.col("_hit"), F.col("_n")).otherwise(0)).cast("bigint").alias("n_covered"),
        )
        .withColumn("share", F.col("n_covered") / F.col("n_rows"))
    )


# -- compatible-mode facts ---------------------------------------------------------

def _fact_inputs(counts: DataFrame, reports: DataFrame, descriptions: DataFrame, d_road: DataFrame | None = None):
    """Count rows with a complete road key and time, and the per-key nearest matching report.

    ``reports`` holds parsed reports (``ons``, ``timestamp``, ``description``);
    ``descriptions`` the weather dimension's descriptions.  Everything stays on
    natural keys, as weather ids rank descriptions in code point order, so ordering by
    description is ordering by id.  Only with ``d_road`` the five road parts give way to
    the road id, which identifies exactly one road key and takes less room.
    """
    complete = F.least(*[F.col(k).isNotNull() for k in schemas.ROAD_KEY])
    c = (
        timed_counts(counts)
        .where(F.col("count_time").isNotNull() & complete)
        .select("direction_of_travel", "count_time", AUTH, *schemas.ROAD_KEY, *schemas.VEHICLE_COLUMNS)
    )
    if d_road is not None:
        c = c.join(broadcast_if_small(d_road), schemas.ROAD_KEY, "inner").drop(*schemas.ROAD_KEY)
    matched = one_per_time(
        reports.where(F.col("ons").isNotNull() & F.col("timestamp").isNotNull())
        .join(broadcast_if_small(descriptions.select("description")), "description", "inner")
        .select("ons", F.col("timestamp").alias("report_time"), "description"),
        "ons", "report_time", "description",
    )
    nearest = nearest_event(
        c.select(F.col(AUTH).alias("ons"), "count_time"), matched,
        "ons", "count_time", "report_time", DAY, ["description"],
    ).where(F.col("distance").isNotNull()).withColumnRenamed("ons", AUTH)
    return c, nearest


def kept_count_rows(counts: DataFrame, reports: DataFrame, descriptions: DataFrame,
                    d_road: DataFrame | None = None) -> DataFrame:
    """The count rows the established load keeps, with their weather description.

    They have the five road parts, or the road id if ``d_road`` is given.

    A count row needs all five road parts, a count time and a report of its
    authority under a day away whose description is a dimension entry.  Per
    (count time, road) one row is kept: least distance, then earlier report,
    smaller weather id (smaller description), authority, direction and the
    eleven counts, NULL first.  The nearest report is already the best
    candidate of its row, so the choice is a ``min`` over a struct.

    Both sides are dealt out by count time alone.  Where a warehouse table is written,
    the join and the choice share this: a count row moves once for both.  The rows of
    one time are bounded by the number of count points.
    """
    c, nearest = _fact_inputs(counts, reports, descriptions, d_road)
    road = schemas.ROAD_KEY if d_road is None else ["D_road_id"]
    candidates = c.repartition("count_time").join(
        nearest.repartition("count_time").hint("shuffle_hash"), [AUTH, "count_time"], "inner")
    order = F.struct(
        "distance", "report_time", "description", AUTH, "direction_of_travel",
        *schemas.VEHICLE_COLUMNS,
    )
    best = candidates.groupBy("count_time", *road).agg(F.min(order).alias("_b"))
    return best.select(
        F.col("_b.direction_of_travel").alias("direction_of_travel"),
        F.col(f"_b.{AUTH}").alias(AUTH),
        "count_time", *road,
        F.col("_b.description").alias("description"),
        *[F.col(f"_b.{v}").alias(v) for v in schemas.VEHICLE_COLUMNS],
    )


def _one_per_class(rows: DataFrame, written: bool) -> DataFrame:
    """Eleven facts for each of ``rows``, which have all ids of a fact but the vehicle type's.

    Rows of a month come together for a table split by month.  They do so before they are
    unpivoted: a count row moves once, and not once for every vehicle class.  With ``written``
    the rows are also written out here, for facts that are read more than once.
    """
    rows = rows.select("direction_of_travel", AUTH, "D_time_id", "D_weather_id", "D_road_id", *schemas.VEHICLE_COLUMNS,
                       month_of("D_time_id").alias(MONTH)).hint("rebalance", MONTH)
    long = unpivot_with_ids(
        cut_lineage(rows) if written else rows, ["direction_of_travel", AUTH, "D_time_id", "D_weather_id", "D_road_id"],
        schemas.VEHICLE_TYPES, "D_vehicle_type_id", "vehicle_count",
    )
    return long.select(*[f.name for f in schemas.F_RIDES.fields])


def rides_facts(counts: DataFrame, lines: DataFrame, d_road: DataFrame,
                d_weather: DataFrame) -> DataFrame:
    """Facts from count rows and raw weather lines; see :func:`rides_facts_from_reports`."""
    return rides_facts_from_reports(counts, parsed_reports(lines), d_road, d_weather)


def rides_facts_from_reports(counts: DataFrame, reports: DataFrame, d_road: DataFrame,
                             d_weather: DataFrame, written: bool = False) -> DataFrame:
    """Facts as the established load computes them (see :func:`kept_count_rows`).

    Road ids are looked up before rows move, weather ids for the kept rows only, then each
    row becomes one fact per vehicle class.
    """
    kept = (
        kept_count_rows(counts, reports, d_weather, d_road)
        .join(broadcast_if_small(d_weather), "description", "inner")
        .withColumnRenamed("count_time", "D_time_id")
    )
    return _one_per_class(kept, written)


def fact_row_loss(counts: DataFrame, lines: DataFrame, descriptions: DataFrame) -> DataFrame:
    """The fate of every count row in :func:`rides_facts`, counted per fate."""
    t = timed_counts(counts)
    null_part = F.greatest(*[F.col(c).isNull() for c in schemas.ROAD_KEY])
    early = t.select(
        F.when(null_part, "null_road_part").when(F.col("count_time").isNull(), "null_time")
        .alias("fate"),
        F.lit(1).cast("bigint").alias("n"),
    ).where(F.col("fate").isNotNull())
    c, nearest = _fact_inputs(counts, parsed_reports(lines), descriptions)
    matched = c.join(nearest.select(AUTH, "count_time", F.lit(True).alias("_hit")),
                     [AUTH, "count_time"], "left")
    no_report = matched.where(F.col("_hit").isNull()).select(
        F.lit("no_report_within_day").alias("fate"), F.lit(1).cast("bigint").alias("n"))
    # Each (count time, road) group keeps one row and loses the rest.
    groups = matched.where(F.col("_hit")).groupBy("count_time", *schemas.ROAD_KEY).agg(
        F.count(F.lit(1)).alias("_n"))
    ranked = groups.select(F.inline(F.array(
        F.struct(F.lit("kept").alias("fate"), F.lit(1).cast("bigint").alias("n")),
        F.struct(F.lit("lost_in_ranking").alias("fate"), (F.col("_n") - 1).cast("bigint").alias("n")),
    )))
    return (
        early.unionByName(no_report).unionByName(ranked)
        .groupBy("fate").agg(F.sum("n").cast("bigint").alias("count_rows"))
        .where(F.col("count_rows") > 0)
    )


# -- lossless facts -----------------------------------------------------------------

def rides_facts_lossless(counts: DataFrame, lines: DataFrame, d_road: DataFrame,
                         d_weather: DataFrame, written: bool = False, together: bool = False) -> DataFrame:
    """Eleven fact rows for every count row, repeats included.

    The road id is matched NULL-safely, the time id is NULL when the date or
    hour is unusable, and the weather id is that of the nearest report of the
    authority under a day away (earlier report, then smaller id, NULL first),
    NULL when there is none.  A report's description is read as the weather
    dimension reads the same line, so every report has an id.

    With ``together`` the eleven facts of a count row stay in one row, with the arrays
    ``types`` and ``counts``, as stored versions keep them.
    """
    t = timed_counts(counts)
    reports = one_per_time(
        described_reports(lines).join(broadcast_if_small(d_weather), "description", "left")
        .select("ons", "report_time", "D_weather_id"),
        "ons", "report_time", "D_weather_id",
    )
    nearest = nearest_event(
        t.select(F.col(AUTH).alias("ons"), "count_time"), reports,
        "ons", "count_time", "report_time", DAY, ["D_weather_id"],
    ).select(F.col("ons").alias(AUTH), "count_time", "D_weather_id")
    if together:
        return _with_road(t, d_road).join(nearest, [AUTH, "count_time"], "left").select(
            "direction_of_travel", AUTH, F.col("count_time").alias("D_time_id"), "D_weather_id", "D_road_id",
            F.array(*[F.lit(i).cast("bigint") for i, _ in schemas.VEHICLE_TYPES]).alias("types"),
            F.array(*[c for _, c in schemas.VEHICLE_TYPES]).alias("counts"))
    return matched_rides(t, nearest, d_road, written)


def _with_road(timed: DataFrame, d_road: DataFrame) -> DataFrame:
    """The count rows with the id of their road, whose parts may be NULL."""
    key = schemas.ROAD_KEY
    road = broadcast_if_small(d_road.select("D_road_id", *[F.col(k).alias(f"_r_{k}") for k in key]))
    return timed.join(road, [timed[k].eqNullSafe(road[f"_r_{k}"]) for k in key], "left").select(
        "direction_of_travel", AUTH, "count_time", "D_road_id", *schemas.VEHICLE_COLUMNS)


def matched_rides(timed: DataFrame, weather: DataFrame, d_road: DataFrame, written: bool = False) -> DataFrame:
    """Eleven facts for every row of ``timed`` (with count_time), given the ``D_weather_id``
    of each (authority, count_time) that has one."""
    full = _with_road(timed, d_road).join(weather, [AUTH, "count_time"], "left").withColumn("D_time_id", F.col("count_time"))
    return _one_per_class(full, written)


# -- reporting over the facts ---------------------------------------------------------

def distinct_authorities(d_region_authority: DataFrame) -> DataFrame:
    return d_region_authority.distinct()


def vehicles_by_region_weather_type(kept: DataFrame, d_region_authority: DataFrame) -> DataFrame:
    """Vehicles per (region, weather description, vehicle type) over the kept count rows.

    ``kept`` comes from :func:`kept_count_rows`; no surrogate id is needed, so
    none is computed.
    """
    ra = broadcast_if_small(distinct_authorities(d_region_authority).select(
        "local_authority_ons_code", "region_ons_code", "region_name"))
    with_region = kept.join(ra, kept[AUTH] == ra["local_authority_ons_code"], "inner")
    long = with_region.select("region_ons_code", "region_name", "description", F.inline(F.array(*[
        F.struct(F.lit(name).alias("vehicle_type"), F.col(name).alias("vehicle_count"))
        for _, name in schemas.VEHICLE_TYPES
    ])))
    return long.groupBy("region_ons_code", "region_name", "description", "vehicle_type").agg(
        F.coalesce(F.sum("vehicle_count"), F.lit(0)).cast("bigint").alias("vehicles")
    ).select("region_ons_code", "region_name", F.col("description").alias("weather"),
             "vehicle_type", "vehicles")


def stored_vehicles_by_region(f_rides: DataFrame, d_region_authority: DataFrame, d_weather: DataFrame,
                              d_vehicle_type: DataFrame) -> DataFrame:
    """Vehicles per region, weather and vehicle type, from the tables of a loaded warehouse."""
    ra = broadcast_if_small(distinct_authorities(d_region_authority).select(
        F.col("local_authority_ons_code").alias(AUTH), "region_ons_code", "region_name"))
    per_key = f_rides.groupBy(AUTH, "D_weather_id", "D_vehicle_type_id").agg(F.sum("vehicle_count").alias("n"))
    named = (per_key.join(ra, AUTH).join(broadcast_if_small(d_weather), "D_weather_id")
             .join(F.broadcast(d_vehicle_type), "D_vehicle_type_id"))
    return named.groupBy("region_ons_code", "region_name", F.col("description").alias("weather"),
                         F.col("name").alias("vehicle_type")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("vehicles"))


def monthly_vehicles(kept: DataFrame, d_time: DataFrame, d_region_authority: DataFrame) -> DataFrame:
    """Vehicles per region, year, month and vehicle type: a star join through ``d_time``.

    ``kept`` comes from :func:`kept_count_rows`.  Rows of authorities without a
    region are left out; repeated authority rows do not multiply rows.  The
    dimensions are small and broadcast after a size check, so the kept rows
    are scanned once and aggregated with a partial step.
    """
    ra = broadcast_if_small(distinct_authorities(d_region_authority).select(
        "local_authority_ons_code", "region_ons_code", "region_name"))
    joined = (
        kept.join(ra, kept[AUTH] == ra["local_authority_ons_code"], "inner")
        .join(broadcast_if_small(d_time.select(F.col("D_time_id").alias("count_time"), "year", "month")),
              "count_time", "inner")
    )
    long = joined.select("region_ons_code", "region_name", "year", "month", F.inline(F.array(*[
        F.struct(F.lit(name).alias("vehicle_type"), F.col(name).alias("vehicle_count"))
        for _, name in schemas.VEHICLE_TYPES
    ])))
    return long.groupBy("region_ons_code", "region_name", "year", "month", "vehicle_type").agg(
        F.coalesce(F.sum("vehicle_count"), F.lit(0)).cast("bigint").alias("vehicles"),
        F.count(F.lit(1)).cast("bigint").alias("n_facts"),
    )


def denormalized_rides(facts: DataFrame, d_time: DataFrame, d_road: DataFrame,
                       d_weather: DataFrame, d_vehicle_type: DataFrame,
                       d_region_authority: DataFrame) -> DataFrame:
    """The facts with every dimension attribute beside them, one row per fact."""
    ra = broadcast_if_small(distinct_authorities(d_region_authority).select(
        "local_authority_ons_code", "local_authority_name", "region_name"))
    joined = (
        facts.join(broadcast_if_small(d_time.select("D_time_id", "year", "month", "day", "hour",
                                                    "dayOfWeek")), "D_time_id", "left")
        .join(broadcast_if_small(d_road.select("D_road_id", "road_name", "road_category", "road_type")),
              "D_road_id", "left")
        .join(broadcast_if_small(d_weather), "D_weather_id", "left")
        .join(F.broadcast(d_vehicle_type), "D_vehicle_type_id", "left")
        .join(ra, facts[AUTH] == ra["local_authority_ons_code"], "left")
    )
    return joined.select(
        "D_time_id", "D_road_id", "D_vehicle_type_id", "year", "month", "day", "hour",
        "dayOfWeek", "road_name", "road_category", "road_type",
        F.col("description").alias("weather"), F.col("name").alias("vehicle_type"),
        "local_authority_name", "region_name", "direction_of_travel", "vehicle_count",
    )


# -- jobs over an input location ---------------------------------------------------------

class StarInputs:
    """The inputs of one location with the dimensions built from them once."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.counts = inputs.counts(spark, location)
        self.lines = inputs.weather_lines(spark, location)
        self.location = location
        self._road = None
        self._weather = None
        self._descriptions = None
        self._time = None

    @property
    def d_road(self) -> DataFrame:
        if self._road is None:
            self._road = dims.road_dim(self.counts)
        return self._road

    @property
    def d_time(self) -> DataFrame:
        """The time dimension, materialised so that size checks and joins reuse it."""
        if self._time is None:
            self._time = cut_lineage(dims.time_dim(self.counts))
        return self._time

    @property
    def d_weather(self) -> DataFrame:
        if self._weather is None:
            self._weather = dims.weather_dim(self.lines)
        return self._weather

    def d_region_authority(self) -> DataFrame:
        return dims.build_region_authority_dim(self.spark, self.location)

    def descriptions(self) -> DataFrame:
        """The weather dimension's descriptions, without numbering them.

        Materialised once, so the size check before broadcasting them and the
        joins that use them read the small stored set, not the whole log again.
        """
        if self._descriptions is None:
            self._descriptions = cut_lineage(dims.weather_descriptions(self.lines).distinct())
        return self._descriptions

    def kept(self) -> DataFrame:
        return kept_count_rows(self.counts, parsed_reports(self.lines), self.descriptions())

    def facts(self) -> DataFrame:
        return rides_facts(self.counts, self.lines, self.d_road, self.d_weather)


def build_rides_facts(spark: SparkSession, location: str) -> DataFrame:
    s = StarInputs(spark, location)
    return s.facts()


def build_rides_facts_lossless(spark: SparkSession, location: str) -> DataFrame:
    s = StarInputs(spark, location)
    return rides_facts_lossless(s.counts, s.lines, s.d_road, s.d_weather)


def nearest_weather_report(spark: SparkSession, location: str) -> DataFrame:
    return nearest_reports(inputs.counts(spark, location), inputs.weather_lines(spark, location))


def count_weather_pairs_within_day(spark: SparkSession, location: str) -> DataFrame:
    return weather_pairs_within_day(inputs.counts(spark, location),
                                    inputs.weather_lines(spark, location))


def weather_coverage_of_counts(spark: SparkSession, location: str) -> DataFrame:
    return weather_coverage(inputs.counts(spark, location), inputs.weather_lines(spark, location))


def weather_coverage_by_month(spark: SparkSession, location: str) -> DataFrame:
    return weather_coverage(inputs.counts(spark, location), inputs.weather_lines(spark, location),
                            by_month=True)


def parse_weather_reports(spark: SparkSession, location: str) -> DataFrame:
    return parsed_reports(inputs.weather_lines(spark, location))


def fact_row_loss_report(spark: SparkSession, location: str) -> DataFrame:
    s = StarInputs(spark, location)
    return fact_row_loss(s.counts, s.lines, s.descriptions())


def vehicles_by_region_weather(spark: SparkSession, location: str) -> DataFrame:
    s = StarInputs(spark, location)
    return vehicles_by_region_weather_type(s.kept(), s.d_region_authority())


def monthly_vehicles_by_region(spark: SparkSession, location: str) -> DataFrame:
    s = StarInputs(spark, location)
    return monthly_vehicles(s.kept(), s.d_time, s.d_region_authority())


def denormalize_rides(spark: SparkSession, location: str) -> DataFrame:
    s = StarInputs(spark, location)
    return denormalized_rides(
        s.facts(), s.d_time, s.d_road, s.d_weather,
        dims.vehicle_type_dim(spark), s.d_region_authority())


# -- reference SQL (DuckDB), brute force over every count/report pair ---------------------

_FACT_CANDIDATES = ",\n".join([TIMED_COUNTS, PARSED_REPORTS, ROAD_DIM, WEATHER_DIM, """
c AS (
  SELECT t.*, r.D_road_id FROM timed t
  JOIN d_road r USING (road_name, road_category, road_type, start_junction_road_name,
                       end_junction_road_name)
  WHERE t.count_time IS NOT NULL
),
rep AS (
  SELECT p.ons, p.report_time, w.D_weather_id FROM parsed p JOIN d_weather w USING (description)
  WHERE p.report_time IS NOT NULL AND p.ons IS NOT NULL
),
cand AS (
  SELECT c.*, rep.report_time, rep.D_weather_id, abs(c.count_time - rep.report_time) AS distance
  FROM c JOIN rep ON c.local_authoirty_ons_code = rep.ons
   AND abs(c.count_time - rep.report_time) < 86400
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY count_time, D_road_id
    ORDER BY distance, report_time, D_weather_id, local_authoirty_ons_code, direction_of_travel,
      pedal_cycles NULLS FIRST, two_wheeled_motor_vehicles NULLS FIRST, cars_and_taxis NULLS FIRST,
      buses_and_coaches NULLS FIRST, lgvs NULLS FIRST, hgvs_2_rigid_axle NULLS FIRST,
      hgvs_3_rigid_axle NULLS FIRST, hgvs_4_or_more_rigid_axle NULLS FIRST,
      hgvs_3_or_4_articulated_axle NULLS FIRST, hgvs_5_articulated_axle NULLS FIRST,
      hgvs_6_articulated_axle NULLS FIRST) AS rn
  FROM cand
)"""])

RIDES_FACTS_SQL = "WITH " + ",\n".join([_FACT_CANDIDATES, VEHICLE_TYPE_DIM]) + """
SELECT k.direction_of_travel, k.local_authoirty_ons_code,
       [""" + VEHICLE_COLUMN_LIST + """][v.D_vehicle_type_id] AS vehicle_count,
       k.count_time AS D_time_id, k.D_weather_id, k.D_road_id, v.D_vehicle_type_id
FROM ranked k CROSS JOIN d_vehicle_type v WHERE k.rn = 1
"""

RIDES_FACTS_LOSSLESS_SQL = "WITH " + ",\n".join([TIMED_COUNTS, PARSED_REPORTS, ROAD_DIM, WEATHER_DIM,
                                                 VEHICLE_TYPE_DIM, """
rep AS (
  SELECT p.ons, p.report_time, w.D_weather_id FROM parsed p JOIN d_weather w
  ON w.description = """ + WEATHER_DESCRIPTION + """
  WHERE p.report_time IS NOT NULL AND p.ons IS NOT NULL
    AND length(p.value) - length(replace(p.value, ':', '')) >= 2
),
keys AS (SELECT DISTINCT local_authoirty_ons_code, count_time FROM timed WHERE count_time IS NOT NULL),
best AS (
  SELECT local_authoirty_ons_code, count_time, D_weather_id FROM (
    SELECT k.*, rep.D_weather_id, row_number() OVER (
      PARTITION BY k.local_authoirty_ons_code, k.count_time
      ORDER BY abs(k.count_time - rep.report_time), rep.report_time, rep.D_weather_id) rn
    FROM keys k JOIN rep ON k.local_authoirty_ons_code = rep.ons
     AND abs(k.count_time - rep.report_time) < 86400) WHERE rn = 1
),
full_rows AS (
  SELECT t.*, r.D_road_id, b.D_weather_id FROM timed t
  LEFT JOIN d_road r ON t.road_name IS NOT DISTINCT FROM r.road_name
   AND t.road_category IS NOT DISTINCT FROM r.road_category
   AND t.road_type IS NOT DISTINCT FROM r.road_type
   AND t.start_junction_road_name IS NOT DISTINCT FROM r.start_junction_road_name
   AND t.end_junction_road_name IS NOT DISTINCT FROM r.end_junction_road_name
  LEFT JOIN best b ON t.local_authoirty_ons_code = b.local_authoirty_ons_code
   AND t.count_time = b.count_time
)"""]) + """
SELECT f.direction_of_travel, f.local_authoirty_ons_code,
       [""" + VEHICLE_COLUMN_LIST + """][v.D_vehicle_type_id] AS vehicle_count,
       f.count_time AS D_time_id, f.D_weather_id, f.D_road_id, v.D_vehicle_type_id
FROM full_rows f CROSS JOIN d_vehicle_type v
"""

NEAREST_WEATHER_REPORT_SQL = "WITH " + ",\n".join([TIMED_COUNTS, PARSED_REPORTS, """
keys AS (SELECT DISTINCT local_authoirty_ons_code, count_time FROM timed WHERE count_time IS NOT NULL),
best AS (
  SELECT * FROM (
    SELECT k.*, p.report_time, p.description, abs(k.count_time - p.report_time) AS distance,
           row_number() OVER (PARTITION BY k.local_authoirty_ons_code, k.count_time
             ORDER BY abs(k.count_time - p.report_time), p.report_time, p.description NULLS FIRST) rn
    FROM keys k JOIN parsed p ON k.local_authoirty_ons_code = p.ons
     AND abs(k.count_time - p.report_time) < 86400) WHERE rn = 1
)"""]) + """
SELECT t.count_point_id, t.direction_of_travel, t.count_date, t.hour, t.local_authoirty_ons_code,
       t.count_time, b.report_time, b.description, b.distance
FROM timed t LEFT JOIN best b ON t.local_authoirty_ons_code = b.local_authoirty_ons_code
 AND t.count_time = b.count_time
"""

COUNT_WEATHER_PAIRS_SQL = "WITH " + ",\n".join([TIMED_COUNTS, PARSED_REPORTS]) + """
SELECT t.count_point_id, t.direction_of_travel, t.local_authoirty_ons_code, t.count_time,
       p.report_time, p.description, abs(t.count_time - p.report_time) AS distance
FROM timed t JOIN parsed p ON t.local_authoirty_ons_code = p.ons
 AND abs(t.count_time - p.report_time) < 86400
WHERE t.count_time IS NOT NULL
"""

WEATHER_COVERAGE_SQL = "WITH " + ",\n".join([TIMED_COUNTS, PARSED_REPORTS]) + """
SELECT local_authoirty_ons_code, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM parsed p WHERE p.ons = t.local_authoirty_ons_code
           AND abs(t.count_time - p.report_time) < 86400))::BIGINT AS n_covered,
       n_covered / n_rows AS share
FROM timed t WHERE count_time IS NOT NULL
GROUP BY local_authoirty_ons_code
"""

WEATHER_COVERAGE_BY_MONTH_SQL = "WITH " + ",\n".join([TIMED_COUNTS, PARSED_REPORTS]) + """
SELECT local_authoirty_ons_code,
       CAST(date_trunc('month', make_timestamp(count_time * 1000000)) AS DATE) AS month,
       count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM parsed p WHERE p.ons = t.local_authoirty_ons_code
           AND abs(t.count_time - p.report_time) < 86400))::BIGINT AS n_covered,
       n_covered / n_rows AS share
FROM timed t WHERE count_time IS NOT NULL
GROUP BY ALL
"""

PARSE_WEATHER_REPORTS_SQL = "WITH " + PARSED_REPORTS + """
SELECT ons, report_time AS timestamp, description FROM parsed
"""

FACT_ROW_LOSS_SQL = "WITH " + _FACT_CANDIDATES + """,
fates AS (
  SELECT CASE
    WHEN road_name IS NULL OR road_category IS NULL OR road_type IS NULL
      OR start_junction_road_name IS NULL OR end_junction_road_name IS NULL THEN 'null_road_part'
    WHEN count_time IS NULL THEN 'null_time' END AS fate, count(*) AS n
  FROM timed GROUP BY 1
),
with_cand AS (SELECT count_time, D_road_id, local_authoirty_ons_code FROM c
              WHERE EXISTS (SELECT 1 FROM cand WHERE cand.local_authoirty_ons_code = c.local_authoirty_ons_code
                              AND cand.count_time = c.count_time)),
groups AS (SELECT count_time, D_road_id, count(*) AS n FROM with_cand GROUP BY ALL)
SELECT fate, n::BIGINT AS count_rows FROM fates WHERE fate IS NOT NULL
UNION ALL SELECT 'no_report_within_day', ((SELECT count(*) FROM c) - (SELECT count(*) FROM with_cand))::BIGINT
UNION ALL SELECT 'lost_in_ranking', (SELECT sum(n - 1) FROM groups)::BIGINT
UNION ALL SELECT 'kept', (SELECT count(*) FROM groups)::BIGINT
"""

VEHICLES_BY_REGION_WEATHER_TYPE_SQL = "WITH facts AS (" + RIDES_FACTS_SQL + "), " + ",\n".join(
    [WEATHER_DIM, VEHICLE_TYPE_DIM, """
ra AS (SELECT DISTINCT CAST(r.region_id AS VARCHAR) AS region_id, r.region_name, r.region_ons_code,
                       a.local_authority_ons_code
       FROM authorities a JOIN regions r ON a.region_ons_code = r.region_ons_code)"""]) + """
SELECT ra.region_ons_code, ra.region_name, w.description AS weather, v.name AS vehicle_type,
       coalesce(sum(f.vehicle_count), 0)::BIGINT AS vehicles
FROM facts f JOIN ra ON f.local_authoirty_ons_code = ra.local_authority_ons_code
JOIN d_weather w ON f.D_weather_id = w.D_weather_id
JOIN d_vehicle_type v ON f.D_vehicle_type_id = v.D_vehicle_type_id
GROUP BY ALL
"""

MONTHLY_VEHICLES_BY_REGION_SQL = ("WITH facts AS (" + RIDES_FACTS_SQL + "), d_time AS ("
                                  + dims.TIME_DIM_SQL + "), " + ",\n".join([VEHICLE_TYPE_DIM, """
ra AS (SELECT DISTINCT r.region_ons_code, r.region_name, a.local_authority_ons_code
       FROM authorities a JOIN regions r ON a.region_ons_code = r.region_ons_code)"""]) + """
SELECT ra.region_ons_code, ra.region_name, t.year, t.month,
       v.name AS vehicle_type, coalesce(sum(f.vehicle_count), 0)::BIGINT AS vehicles,
       count(*)::BIGINT AS n_facts
FROM facts f JOIN ra ON f.local_authoirty_ons_code = ra.local_authority_ons_code
JOIN d_time t ON f.D_time_id = t.D_time_id
JOIN d_vehicle_type v ON f.D_vehicle_type_id = v.D_vehicle_type_id
GROUP BY ALL
""")
