"""Data-quality checks over the load's inputs.

Each check returns the offending rows or keys, never silently repairs them, so
a load can be judged before it runs: unknown authority codes, lookups that do
not join, repeated or conflicting observations, totals that disagree with
their parts, impossible dates and unparseable weather lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstar import schemas
from roadstar.functions import counts as cf
from roadstar.functions import weather as wf
from roadstar.plans.sql_parts import TIMED_COUNTS
from roadstar.sources import inputs

AUTH = schemas.COUNT_AUTHORITY


def orphan_authorities(counts: DataFrame, authorities: DataFrame) -> DataFrame:
    """Count authority codes (NULL included) that the lookup does not know."""
    known = authorities.select(F.col("local_authority_ons_code").alias(AUTH)).distinct()
    per_code = counts.groupBy(AUTH).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("count_point_id").alias("n_count_points"),
    )
    return per_code.join(known, AUTH, "left_anti").select(
        AUTH, F.col("n_rows").cast("bigint"), F.col("n_count_points").cast("bigint"))


def region_mismatches(authorities: DataFrame, regions: DataFrame) -> DataFrame:
    """Authorities without a known region and regions without an authority."""
    a = authorities.select("local_authority_ons_code", "region_ons_code").distinct()
    r = regions.select("region_ons_code").distinct()
    lonely_auth = a.join(r, "region_ons_code", "left_anti").select(
        F.lit("authority_without_region").alias("kind"),
        F.col("local_authority_ons_code").alias("code"),
        F.col("region_ons_code").alias("other_code"),
    )
    used = a.select("region_ons_code").where(F.col("region_ons_code").isNotNull()).distinct()
    lonely_region = r.join(used, "region_ons_code", "left_anti").select(
        F.lit("region_without_authority").alias("kind"),
        F.col("region_ons_code").alias("code"),
        F.lit(None).cast("string").alias("other_code"),
    )
    return lonely_auth.unionByName(lonely_region)


def authorities_without_counts(counts: DataFrame, authorities: DataFrame) -> DataFrame:
    used = counts.select(F.col(AUTH).alias("local_authority_ons_code")).distinct()
    known = authorities.select(
        "local_authority_ons_code", "local_authority_id", "local_authority_name").distinct()
    return known.join(used, "local_authority_ons_code", "left_anti")


def conflicting_keys(counts: DataFrame) -> DataFrame:
    """Observation keys seen more than once, with the number of distinct versions."""
    key = ["count_point_id", "direction_of_travel", "count_day", "hour"]
    rest = [c for c in counts.columns if c not in ("count_date",) + tuple(key)]
    keyed = counts.withColumn("count_day", cf.count_day()).where(
        F.col("count_day").isNotNull() & F.col("hour").isNotNull())
    versions = keyed.groupBy(*key, *rest).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(*key)
        .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


def total_mismatches(counts: DataFrame) -> DataFrame:
    hgv = cf.strict_sum(schemas.HGV_COLUMNS)
    motor = cf.strict_sum(["two_wheeled_motor_vehicles", "cars_and_taxis", "buses_and_coaches",
                           "lgvs"]) + F.col("hgv_sum")
    t = counts.withColumn("hgv_sum", hgv).withColumn("motor_sum", motor)
    differs = (
        (F.col("all_hgvs").isNotNull() & F.col("hgv_sum").isNotNull()
         & (F.col("all_hgvs") != F.col("hgv_sum")))
        | (F.col("all_motor_vehicles").isNotNull() & F.col("motor_sum").isNotNull()
           & (F.col("all_motor_vehicles") != F.col("motor_sum")))
    )
    return t.where(differs).select(
        "count_point_id", "direction_of_travel", "count_date", "hour",
        "all_hgvs", "hgv_sum", "all_motor_vehicles", "motor_sum")


def _as_text(col: F.Column, dtype: T.DataType) -> F.Column:
    """A value in its usual decimal or string form (no exponent notation)."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        plain = F.regexp_replace(
            F.regexp_replace(col.cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0")
        text = col.cast("string")
        return F.when(F.instr(text, "E") > 0, plain).otherwise(text)
    return col.cast("string")


def column_profile(table: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, distinct values, minimum and maximum as text.

    One scan stacks every cell as (column index, text, numeric value) and
    counts each distinct cell with map-side partial aggregation, so the
    shuffle carries distinct values, not rows.  A second, small aggregation
    per column derives the statistics: numbers are compared as numbers
    (``min_by`` on the numeric value keeps the original text), strings by
    code point.  Floating-point extremes are written in plain decimal form.
    """
    fields = table.schema.fields
    numeric = [i for i, f in enumerate(fields) if isinstance(f.dataType, T.NumericType)]
    floating = [i for i, f in enumerate(fields) if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    cells = F.array(*[
        F.struct(
            F.lit(i).alias("i"),
            F.col(f"`{f.name}`").cast("string").alias("v"),
            (F.col(f"`{f.name}`").cast("double") if i in numeric
             else F.lit(None).cast("double")).alias("num"),
        )
        for i, f in enumerate(fields)
    ])
    per_value = table.select(F.inline(cells)).groupBy("i", "v", "num").agg(
        F.count(F.lit(1)).alias("n"))
    per_col = per_value.groupBy("i").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.count("v").cast("bigint").alias("n_distinct"),
        F.min("v").alias("_smin"), F.max("v").alias("_smax"),
        F.min_by("v", "num").alias("_nmin"), F.max_by("v", "num").alias("_nmax"),
        F.min("num").alias("_fmin"), F.max("num").alias("_fmax"),
    )

    def pick(smallest: bool) -> F.Column:
        text, exact, number = ("_smin", "_nmin", "_fmin") if smallest else ("_smax", "_nmax", "_fmax")
        out = F.col(text)
        if numeric:
            out = F.when(F.col("i").isin(numeric), F.col(exact)).otherwise(out)
        if floating:
            out = F.when(F.col("i").isin(floating), _as_text(F.col(number), T.DoubleType())).otherwise(out)
        return out

    names = F.element_at(F.array(*[F.lit(f.name) for f in fields]), F.col("i") + 1)
    return per_col.select(names.alias("column_name"), "n_rows", "n_null", "n_distinct",
                          pick(True).alias("min_value"), pick(False).alias("max_value"))


def year_disagreements(counts: DataFrame) -> DataFrame:
    t = counts.withColumn("date_year", F.year(cf.count_day()))
    return t.where(F.col("date_year").isNotNull() & (F.col("date_year") != F.col("year"))).select(
        "count_point_id", "direction_of_travel", "count_date", "hour", "year", "date_year")


def point_attribute_conflicts(counts: DataFrame) -> DataFrame:
    """Count points seen with several authorities or road keys (NULL-equal)."""
    per_point = counts.groupBy("count_point_id").agg(
        F.count_distinct(AUTH).cast("bigint").alias("n_authorities"),
        F.count_distinct(F.struct(*schemas.ROAD_KEY)).cast("bigint").alias("n_road_keys"),
    )
    return per_point.where((F.col("n_authorities") > 1) | (F.col("n_road_keys") > 1))


def line_quality(lines: DataFrame) -> DataFrame:
    return lines.groupBy(wf.line_class("value").alias("line_class")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"))


# -- jobs over an input location ---------------------------------------------------------

def orphan_count_authorities(spark: SparkSession, location: str) -> DataFrame:
    return orphan_authorities(inputs.counts(spark, location), inputs.authorities(spark, location))


def region_authority_mismatches(spark: SparkSession, location: str) -> DataFrame:
    return region_mismatches(inputs.authorities(spark, location), inputs.regions(spark, location))


def authorities_without_count_rows(spark: SparkSession, location: str) -> DataFrame:
    return authorities_without_counts(inputs.counts(spark, location),
                                      inputs.authorities(spark, location))


def conflicting_count_keys(spark: SparkSession, location: str) -> DataFrame:
    return conflicting_keys(inputs.counts(spark, location))


def count_total_mismatches(spark: SparkSession, location: str) -> DataFrame:
    return total_mismatches(inputs.counts(spark, location))


def profile_traffic_counts(spark: SparkSession, location: str) -> DataFrame:
    return column_profile(inputs.counts(spark, location))


def year_date_disagreements(spark: SparkSession, location: str) -> DataFrame:
    return year_disagreements(inputs.counts(spark, location))


def count_point_attribute_conflicts(spark: SparkSession, location: str) -> DataFrame:
    return point_attribute_conflicts(inputs.counts(spark, location))


def weather_line_quality(spark: SparkSession, location: str) -> DataFrame:
    return line_quality(inputs.weather_lines(spark, location))


# -- reference SQL (DuckDB) ----------------------------------------------------------------

ORPHAN_COUNT_AUTHORITIES_SQL = """
SELECT local_authoirty_ons_code, count(*)::BIGINT AS n_rows,
       count(DISTINCT count_point_id)::BIGINT AS n_count_points
FROM traffic_counts t
WHERE NOT EXISTS (SELECT 1 FROM authorities a
                  WHERE a.local_authority_ons_code = t.local_authoirty_ons_code)
GROUP BY local_authoirty_ons_code
"""

REGION_AUTHORITY_MISMATCHES_SQL = """
SELECT DISTINCT 'authority_without_region' AS kind, local_authority_ons_code AS code,
       region_ons_code AS other_code
FROM authorities a
WHERE a.region_ons_code IS NULL
   OR NOT EXISTS (SELECT 1 FROM regions r WHERE r.region_ons_code = a.region_ons_code)
UNION ALL
SELECT 'region_without_authority', region_ons_code, NULL
FROM regions r
WHERE NOT EXISTS (SELECT 1 FROM authorities a WHERE a.region_ons_code = r.region_ons_code)
"""

AUTHORITIES_WITHOUT_COUNTS_SQL = """
SELECT DISTINCT local_authority_ons_code, local_authority_id, local_authority_name
FROM authorities a
WHERE NOT EXISTS (SELECT 1 FROM traffic_counts t
                  WHERE t.local_authoirty_ons_code = a.local_authority_ons_code)
"""

CONFLICTING_COUNT_KEYS_SQL = "WITH " + TIMED_COUNTS + """,
v AS (SELECT * EXCLUDE (count_date, count_time) FROM timed
      WHERE count_day IS NOT NULL AND hour IS NOT NULL)
SELECT count_point_id, direction_of_travel, count_day, hour, count(*)::BIGINT AS n_rows,
       count(DISTINCT v)::BIGINT AS n_versions
FROM v GROUP BY count_point_id, direction_of_travel, count_day, hour
HAVING count(*) > 1
"""

COUNT_TOTAL_MISMATCHES_SQL = """
WITH s AS (
  SELECT *, (hgvs_2_rigid_axle::BIGINT + hgvs_3_rigid_axle + hgvs_4_or_more_rigid_axle
             + hgvs_3_or_4_articulated_axle + hgvs_5_articulated_axle + hgvs_6_articulated_axle) AS hgv_sum
  FROM traffic_counts
), m AS (
  SELECT *, (two_wheeled_motor_vehicles::BIGINT + cars_and_taxis + buses_and_coaches + lgvs + hgv_sum)
            AS motor_sum FROM s
)
SELECT count_point_id, direction_of_travel, count_date, hour, all_hgvs, hgv_sum,
       all_motor_vehicles, motor_sum
FROM m WHERE coalesce(all_hgvs <> hgv_sum, false) OR coalesce(all_motor_vehicles <> motor_sum, false)
"""

YEAR_DATE_DISAGREEMENTS_SQL = "WITH " + TIMED_COUNTS + """
SELECT count_point_id, direction_of_travel, count_date, hour, year,
       CAST(year(count_day) AS INTEGER) AS date_year
FROM timed WHERE count_day IS NOT NULL AND year(count_day) <> year
"""

COUNT_POINT_ATTRIBUTE_CONFLICTS_SQL = """
SELECT count_point_id, count(DISTINCT local_authoirty_ons_code)::BIGINT AS n_authorities,
       count(DISTINCT {'a': road_name, 'b': road_category, 'c': road_type,
                       'd': start_junction_road_name, 'e': end_junction_road_name})::BIGINT AS n_road_keys
FROM traffic_counts GROUP BY count_point_id
HAVING n_authorities > 1 OR n_road_keys > 1
"""

WEATHER_LINE_QUALITY_SQL = """
WITH t AS (
  SELECT value, string_split(value, ' ') AS tok,
         length(value) - length(replace(value, ':', '')) AS colons
  FROM weather_log
)
SELECT CASE
  WHEN regexp_replace(value, '^\\s+|\\s+$', '', 'g') = '' THEN 'blank'
  WHEN len(tok) < 9 THEN 'short'
  WHEN try_strptime(tok[7] || ' ' || tok[9], '%d/%m/%Y %H:%M') IS NULL THEN 'bad_time'
  WHEN colons < 2 THEN 'no_description'
  WHEN regexp_extract(value, '^[^:]*:[^:]*:(.*)$', 1) LIKE '%:%' THEN 'description_with_colon'
  ELSE 'ok' END AS line_class,
  count(*)::BIGINT AS n_lines
FROM t GROUP BY 1
"""


def _profile_branch(name: str) -> str:
    text = f"CAST({{fn}}({name}) AS VARCHAR)"
    return (f"SELECT '{name}' AS column_name, count(*)::BIGINT AS n_rows, "
            f"(count(*) - count({name}))::BIGINT AS n_null, count(DISTINCT {name})::BIGINT AS n_distinct, "
            f"{text.format(fn='min')} AS min_value, {text.format(fn='max')} AS max_value FROM traffic_counts")


# One branch per count-table column; min and max compare in the column's own type
# (numbers as numbers, strings by code point) and are then written as text.
PROFILE_TRAFFIC_COUNTS_SQL = "\nUNION ALL\n".join(
    _profile_branch(f.name) for f in schemas.COUNTS_SCHEMA.fields)
