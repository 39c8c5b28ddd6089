"""Reports over the weather log: gaps, episodes, monthly volumes, spellings and
the effect of the weather on car counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar.functions import weather as wf
from roadstar.operators.intervals import overlap_join
from roadstar.operators.joins import broadcast_if_small
from roadstar.plans import facts
from roadstar.plans.sql_parts import PARSED_REPORTS, TIMED_COUNTS
from roadstar.session import cut_lineage
from roadstar.sources import inputs


def timed_lines(lines: DataFrame) -> DataFrame:
    """Lines with a non-empty authority token and a valid report time."""
    code = wf.authority("value")
    return lines.select(
        "value", code.alias("authority_code"), wf.report_timestamp("value").alias("report_time"),
    ).where(F.col("authority_code").isNotNull() & (F.col("authority_code") != "")
            & F.col("report_time").isNotNull())


def observations(lines: DataFrame) -> DataFrame:
    """Accepted lines as (authority_code, report_time, description)."""
    return lines.where(wf.is_observation("value")).select(
        wf.authority("value").alias("authority_code"),
        wf.report_timestamp("value").alias("report_time"),
        wf.observation_description("value").alias("description"),
    )


# Reports of one authority are processed in week-long buckets; only the few rows at
# bucket edges meet in a per-authority step, so a busy authority is split by time.
WEEK = 7 * 86400


def report_gaps(lines: DataFrame) -> DataFrame:
    """Longest silence between consecutive distinct report times per authority.

    Gaps inside a week come from a window over that week's distinct times;
    gaps across weeks from a window over each week's first and last time (one
    row per non-empty week).  The largest gap wins, the earliest on ties.
    """
    times = timed_lines(lines).select(
        "authority_code", F.unix_timestamp("report_time").alias("t")).distinct().withColumn(
        "bucket", F.floor(F.col("t") / WEEK))
    inside = times.withColumn(
        "_prev", F.lag("t").over(Window.partitionBy("authority_code", "bucket").orderBy("t"))
    ).where(F.col("_prev").isNotNull()).select("authority_code", (F.col("t") - F.col("_prev")).alias("gap"),
                                               F.col("_prev").alias("start"))
    edges = times.groupBy("authority_code", "bucket").agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("n"))
    prev_last = F.lag("last").over(Window.partitionBy("authority_code").orderBy("bucket"))
    across = edges.withColumn("_prev", prev_last).where(F.col("_prev").isNotNull()).select(
        "authority_code", (F.col("first") - F.col("_prev")).alias("gap"), F.col("_prev").alias("start"))
    widest = inside.unionByName(across).groupBy("authority_code").agg(
        F.max(F.struct("gap", (-F.col("start")).alias("neg_start"))).alias("_g"))
    counted = edges.groupBy("authority_code").agg(F.sum("n").cast("bigint").alias("n_reports"))
    return counted.join(widest, "authority_code", "left").select(
        "authority_code", "n_reports",
        (F.col("_g.gap") / 3600.0).alias("max_gap_hours"),
        F.timestamp_seconds(-F.col("_g.neg_start")).alias("gap_start"),
    )


def episodes(lines: DataFrame) -> DataFrame:
    """Runs of equal (lower-cased) weather per authority, as gaps and islands.

    Runs are found inside each week; a run that opens a week joins the run that
    closed the previous non-empty week when the descriptions match.  Only those
    opening and closing runs (at most two per week) meet in a per-authority
    window, so no task holds an authority's whole history.
    """
    obs = observations(lines).select(
        "authority_code", F.unix_timestamp("report_time").alias("t"),
        F.lower("description").alias("description")).distinct().withColumn(
        "bucket", F.floor(F.col("t") / WEEK))
    week = Window.partitionBy("authority_code", "bucket")
    order = [F.col("t"), F.col("description")]
    ranked = obs.withColumns({
        "_pos": F.row_number().over(week.orderBy(*order)),
        "_same": F.row_number().over(Window.partitionBy("authority_code", "bucket", "description")
                                     .orderBy(*order)),
        "_n": F.count(F.lit(1)).over(week),
    })
    runs = ranked.groupBy("authority_code", "bucket", "description", (F.col("_pos") - F.col("_same"))
                          .alias("_island")).agg(
        F.min("t").alias("start"), F.max("t").alias("end"), F.count(F.lit(1)).alias("n"),
        F.min("_pos").alias("_first"), F.max("_pos").alias("_last"), F.max("_n").alias("_size"),
    ).withColumns({"_opens": F.col("_first") == 1, "_closes": F.col("_last") == F.col("_size")})
    inner = runs.where(~F.col("_opens") & ~F.col("_closes")).select(
        "authority_code", "description", "start", "end", "n")
    edge = runs.where(F.col("_opens") | F.col("_closes"))
    by_time = Window.partitionBy("authority_code").orderBy("bucket", "_first")
    joins_previous = (
        F.col("_opens") & F.coalesce(F.lag("_closes").over(by_time), F.lit(False))
        & (F.lag("description").over(by_time) == F.col("description"))
    )
    numbered = edge.withColumn("_new", F.when(joins_previous, 0).otherwise(1)).withColumn(
        "_episode", F.sum("_new").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = numbered.groupBy("authority_code", "_episode").agg(
        F.first("description").alias("description"), F.min("start").alias("start"),
        F.max("end").alias("end"), F.sum("n").alias("n")).drop("_episode")
    return inner.unionByName(merged).select(
        "authority_code", "description", F.timestamp_seconds("start").alias("start_time"),
        F.timestamp_seconds("end").alias("end_time"), F.col("n").cast("bigint").alias("n_reports"))


def region_agreement(lines: DataFrame, authorities: DataFrame) -> DataFrame:
    """How long the weather episodes of two authorities of one region overlap, and agree.

    One row per pair of authorities with an overlap, the smaller code first: n_overlaps
    (pairs of episodes that share a moment), shared_seconds (total length of what they share)
    and same_seconds (the part where both name the same weather).
    """
    regions = authorities.where(F.col("region_ons_code").isNotNull()).select(
        F.col("local_authority_ons_code").alias("authority_code"), "region_ons_code").distinct()
    runs = cut_lineage(episodes(lines).join(broadcast_if_small(regions), "authority_code").select(
        "region_ons_code", "authority_code", "description",
        F.unix_timestamp("start_time").alias("start"), F.unix_timestamp("end_time").alias("end")))
    pairs = overlap_join(runs, runs, "region_ons_code", "start", "end").where(
        F.col("left.authority_code") < F.col("right.authority_code"))
    shared = F.least("left.end", "right.end") - F.greatest("left.start", "right.start")
    same = F.col("left.description") == F.col("right.description")
    return pairs.groupBy("region_ons_code", F.col("left.authority_code").alias("authority_a"),
                         F.col("right.authority_code").alias("authority_b")).agg(
        F.count(F.lit(1)).alias("n_overlaps"), F.sum(shared).alias("shared_seconds"),
        F.sum(F.when(same, shared).otherwise(0)).alias("same_seconds"))


def reports_per_month(lines: DataFrame) -> DataFrame:
    t = timed_lines(lines).withColumn("month", F.trunc(F.to_date("report_time"), "month"))
    return t.groupBy("authority_code", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count_distinct("value").cast("bigint").alias("n_distinct"))


def description_frequency(lines: DataFrame) -> DataFrame:
    obs = observations(lines).withColumn("normalised", wf.normalised_description(F.col("description")))
    return obs.groupBy("normalised").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count_distinct("description").cast("bigint").alias("n_spellings"))


def weather_effect(counts: DataFrame, lines: DataFrame, baseline: str = "Fine") -> DataFrame:
    """Mean hourly cars under each nearest-report description, and its ratio to ``baseline``."""
    rows = facts.nearest_reports(counts, lines, carry=("cars_and_taxis",)).where(
        F.col("description").isNotNull() & F.col("cars_and_taxis").isNotNull())
    per = rows.groupBy("description").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.avg("cars_and_taxis").alias("avg_cars"))
    per = cut_lineage(per)
    base = per.where(F.col("description") == baseline).select("avg_cars").first()
    base_avg = None if base is None else base["avg_cars"]
    ratio = F.lit(None).cast("double") if base_avg is None else F.col("avg_cars") / F.lit(base_avg)
    return per.withColumn("ratio_to_fine", ratio)


# -- jobs over an input location ---------------------------------------------------------

def weather_report_gaps(spark: SparkSession, location: str) -> DataFrame:
    return report_gaps(inputs.weather_lines(spark, location))


def weather_episodes(spark: SparkSession, location: str) -> DataFrame:
    return episodes(inputs.weather_lines(spark, location))


def weather_agreement_between_authorities(spark: SparkSession, location: str) -> DataFrame:
    return region_agreement(inputs.weather_lines(spark, location), inputs.authorities(spark, location))


def weather_reports_per_authority_month(spark: SparkSession, location: str) -> DataFrame:
    return reports_per_month(inputs.weather_lines(spark, location))


def weather_description_frequency(spark: SparkSession, location: str) -> DataFrame:
    return description_frequency(inputs.weather_lines(spark, location))


def weather_effect_on_car_counts(spark: SparkSession, location: str) -> DataFrame:
    return weather_effect(inputs.counts(spark, location), inputs.weather_lines(spark, location))


# -- reference SQL (DuckDB) ----------------------------------------------------------------

# Lines with an authority token and a valid time, and those that also hold a
# description after the second colon.
_TIMED_LINES = r"""
tl AS (
  SELECT * FROM (
    SELECT value, string_split(value, ' ')[5] AS authority_code,
           try_strptime(string_split(value, ' ')[7] || ' ' || string_split(value, ' ')[9],
                        '%d/%m/%Y %H:%M') AS report_time,
           length(value) - length(replace(value, ':', '')) AS colons
    FROM weather_log)
  WHERE authority_code IS NOT NULL AND authority_code <> '' AND report_time IS NOT NULL
),
obs AS (
  SELECT authority_code, report_time,
         regexp_replace(regexp_extract(value, '^[^:]*:[^:]*:(.*)$', 1), '^\s+|\s+$', '', 'g') AS description
  FROM tl WHERE colons >= 2
)"""

WEATHER_REPORT_GAPS_SQL = "WITH " + _TIMED_LINES + """,
t AS (SELECT DISTINCT authority_code, CAST(epoch(report_time) AS BIGINT) AS t FROM tl),
g AS (SELECT *, lag(t) OVER (PARTITION BY authority_code ORDER BY t) AS prev FROM t)
SELECT authority_code, count(*)::BIGINT AS n_reports, max(t - prev) / 3600.0 AS max_gap_hours,
       make_timestamp(arg_max(prev, (t - prev, -prev)) FILTER (WHERE prev IS NOT NULL) * 1000000)
         AS gap_start
FROM g GROUP BY authority_code
"""

WEATHER_EPISODES_SQL = "WITH " + _TIMED_LINES + """,
o AS (SELECT DISTINCT authority_code, report_time, lower(description) AS description FROM obs),
i AS (SELECT *, row_number() OVER (PARTITION BY authority_code ORDER BY report_time, description)
              - row_number() OVER (PARTITION BY authority_code, description ORDER BY report_time, description)
              AS isl FROM o)
SELECT authority_code, description, min(report_time) AS start_time, max(report_time) AS end_time,
       count(*)::BIGINT AS n_reports
FROM i GROUP BY authority_code, description, isl
"""

WEATHER_AGREEMENT_SQL = "WITH e AS (" + WEATHER_EPISODES_SQL + """),
r AS (SELECT DISTINCT region_ons_code, e.* FROM e JOIN authorities ON local_authority_ons_code = authority_code
      WHERE region_ons_code IS NOT NULL),
p AS (SELECT a.region_ons_code, a.authority_code AS authority_a, b.authority_code AS authority_b,
             a.description = b.description AS same,
             epoch(least(a.end_time, b.end_time) - greatest(a.start_time, b.start_time))::BIGINT AS shared
      FROM r a JOIN r b ON a.region_ons_code = b.region_ons_code AND a.authority_code < b.authority_code
       AND a.start_time <= b.end_time AND b.start_time <= a.end_time)
SELECT region_ons_code, authority_a, authority_b, count(*)::BIGINT AS n_overlaps,
       sum(shared)::BIGINT AS shared_seconds, sum(CASE WHEN same THEN shared ELSE 0 END)::BIGINT AS same_seconds
FROM p GROUP BY ALL
"""

WEATHER_REPORTS_PER_MONTH_SQL = "WITH " + _TIMED_LINES + """
SELECT authority_code, CAST(date_trunc('month', report_time) AS DATE) AS month,
       count(*)::BIGINT AS n_lines, count(DISTINCT value)::BIGINT AS n_distinct
FROM tl GROUP BY ALL
"""

WEATHER_DESCRIPTION_FREQUENCY_SQL = "WITH " + _TIMED_LINES + r"""
SELECT regexp_replace(lower(description), '\s+', ' ', 'g') AS normalised, count(*)::BIGINT AS n_lines,
       count(DISTINCT description)::BIGINT AS n_spellings
FROM obs GROUP BY 1
"""

WEATHER_EFFECT_SQL = "WITH " + ",\n".join([TIMED_COUNTS, PARSED_REPORTS, """
keys AS (SELECT DISTINCT local_authoirty_ons_code, count_time FROM timed WHERE count_time IS NOT NULL),
best AS (
  SELECT * FROM (
    SELECT k.*, p.description,
           row_number() OVER (PARTITION BY k.local_authoirty_ons_code, k.count_time
             ORDER BY abs(k.count_time - p.report_time), p.report_time, p.description NULLS FIRST) rn
    FROM keys k JOIN parsed p ON k.local_authoirty_ons_code = p.ons
     AND abs(k.count_time - p.report_time) < 86400) WHERE rn = 1
),
per AS (
  SELECT b.description, count(*)::BIGINT AS n_rows, avg(t.cars_and_taxis) AS avg_cars
  FROM timed t JOIN best b ON t.local_authoirty_ons_code = b.local_authoirty_ons_code
   AND t.count_time = b.count_time
  WHERE b.description IS NOT NULL AND t.cars_and_taxis IS NOT NULL
  GROUP BY b.description
)"""]) + """
SELECT description, n_rows, avg_cars,
       avg_cars / (SELECT avg_cars FROM per WHERE description = 'Fine') AS ratio_to_fine
FROM per
"""
