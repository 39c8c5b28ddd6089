"""Traffic reports over the count table.

Totals, profiles, shares, rankings, rolling and cumulative flows, cubes and
rollups.  ``vehicles`` of a row is always the sum of its eleven class counts
with NULLs skipped.  Regions are reached through the authority lookup; a code
the lookup does not know has no region, and repeated lookup rows never
multiply counts because the lookup is reduced to distinct codes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar import schemas
from roadstar.functions import counts as cf
from roadstar.operators.joins import broadcast_if_small
from roadstar.operators.ranking import top_n_per_group
from roadstar.plans.sql_parts import AUTHORITY_REGION, TIMED_COUNTS, VEHICLES
from roadstar.sources import inputs

AUTH = schemas.COUNT_AUTHORITY
POINT_DIR = ["count_point_id", "direction_of_travel"]


def with_vehicles(counts: DataFrame) -> DataFrame:
    return counts.withColumn("vehicles", cf.vehicles())


def authority_regions(authorities: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per authority code with its region; codes without a region drop out."""
    return (
        authorities.select(F.col("local_authority_ons_code").alias(AUTH), "region_ons_code")
        .distinct()
        .join(regions.select("region_ons_code", "region_name"), "region_ons_code", "inner")
    )


def counts_with_region(counts: DataFrame, authorities: DataFrame, regions: DataFrame) -> DataFrame:
    """Count rows with their region; the lookup is broadcast after a size check."""
    return counts.join(broadcast_if_small(authority_regions(authorities, regions)), AUTH, "inner")


# -- totals --------------------------------------------------------------------------

def annual_by_authority(counts: DataFrame) -> DataFrame:
    return with_vehicles(counts).groupBy(AUTH, "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("count_point_id").cast("bigint").alias("n_count_points"),
        F.sum("vehicles").cast("bigint").alias("vehicles"),
    )


def hourly_profile(counts: DataFrame) -> DataFrame:
    return with_vehicles(counts).where(F.col("hour").isNotNull()).groupBy("road_category", "hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.avg("vehicles").alias("avg_vehicles"),
    )


def weekday_profile(counts: DataFrame) -> DataFrame:
    """Mean of each vehicle class by weekday: aggregate wide, then reshape 7 rows."""
    dated = counts.withColumn("day_of_week", cf.sunday_zero_weekday(cf.count_day())).where(
        F.col("day_of_week").isNotNull())
    aggs = []
    for v in schemas.VEHICLE_COLUMNS:
        aggs += [F.count(v).alias(f"n_{v}"), F.avg(v).alias(f"a_{v}")]
    wide = dated.groupBy("day_of_week").agg(*aggs)
    long = wide.select("day_of_week", F.inline(F.array(*[
        F.struct(F.lit(v).alias("vehicle_type"), F.col(f"n_{v}").cast("bigint").alias("n_values"),
                 F.col(f"a_{v}").alias("avg_count"))
        for v in schemas.VEHICLE_COLUMNS
    ])))
    return long.where(F.col("n_values") > 0)


def yoy_change(counts: DataFrame) -> DataFrame:
    """Per point, direction and year, the change against the year before.

    A window over the few years of one point and direction finds the previous
    row; it only counts when it is exactly one year earlier.
    """
    yearly = with_vehicles(counts).groupBy(*POINT_DIR, "year").agg(
        F.sum("vehicles").cast("bigint").alias("vehicles"))
    w = Window.partitionBy(*POINT_DIR).orderBy("year")
    prev_year, prev_v = F.lag("year").over(w), F.lag("vehicles").over(w)
    out = yearly.withColumn(
        "prev_vehicles", F.when(prev_year == F.col("year") - 1, prev_v).cast("bigint"))
    return out.withColumn(
        "change_pct",
        F.when(F.col("prev_vehicles") != 0,
               F.lit(100.0) * (F.col("vehicles") - F.col("prev_vehicles")) / F.col("prev_vehicles")),
    ).select(*POINT_DIR, "year", "vehicles", "prev_vehicles", "change_pct")


def busiest_roads(counts: DataFrame, authorities: DataFrame, regions: DataFrame,
                  n: int = 10) -> DataFrame:
    per_road = (
        with_vehicles(counts_with_region(counts, authorities, regions))
        .groupBy("region_ons_code", "road_name")
        .agg(F.sum("vehicles").cast("bigint").alias("vehicles"))
    )
    top = top_n_per_group(per_road, ["region_ons_code"],
                          [F.col("vehicles").desc(), F.col("road_name").asc()], n)
    return top.select("region_ons_code", F.col("rank").cast("int"), "road_name", "vehicles")


def peak_hour(counts: DataFrame) -> DataFrame:
    """The hour with the largest mean traffic per point and direction, earliest on ties."""
    per_hour = with_vehicles(counts).where(F.col("hour").isNotNull()).groupBy(
        *POINT_DIR, "hour").agg(F.avg("vehicles").alias("avg_v"))
    best = per_hour.groupBy(*POINT_DIR).agg(
        F.max(F.struct(F.col("avg_v"), (-F.col("hour")).alias("neg_hour"))).alias("_b"),
        F.count(F.lit(1)).cast("bigint").alias("n_hours"),
    )
    return best.select(
        *POINT_DIR, (-F.col("_b.neg_hour")).cast("int").alias("peak_hour"),
        F.col("_b.avg_v").alias("peak_avg_vehicles"), "n_hours")


def hgv_share(counts: DataFrame) -> DataFrame:
    t = counts.withColumn("_h", cf.hgvs()).withColumn("_m", cf.motor_vehicles())
    g = t.groupBy("road_category", "year").agg(
        F.sum("_h").cast("bigint").alias("hgvs"), F.sum("_m").cast("bigint").alias("motor"))
    return g.withColumn("share", F.when(F.col("motor") != 0, F.col("hgvs") / F.col("motor")))


def cycle_share(counts: DataFrame, authorities: DataFrame, regions: DataFrame) -> DataFrame:
    t = with_vehicles(counts_with_region(counts, authorities, regions))
    g = t.groupBy("region_ons_code", "year").agg(
        F.coalesce(F.sum("pedal_cycles"), F.lit(0)).cast("bigint").alias("cycles"),
        F.sum("vehicles").cast("bigint").alias("vehicles"),
    )
    return g.withColumn("share", F.when(F.col("vehicles") != 0, F.col("cycles") / F.col("vehicles")))


def direction_imbalance(counts: DataFrame) -> DataFrame:
    per_dir = with_vehicles(counts).groupBy(*POINT_DIR).agg(F.sum("vehicles").alias("total"))
    g = per_dir.groupBy("count_point_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_directions"),
        F.min(F.struct((-F.col("total")).alias("neg"), F.col("direction_of_travel"))).alias("_top"),
        F.max("total").alias("_hi"), F.min("total").alias("_lo"), F.sum("total").alias("_sum"),
    )
    return g.select(
        "count_point_id", "n_directions",
        F.col("_top.direction_of_travel").alias("top_direction"),
        F.when(F.col("_sum") != 0, (F.col("_hi") - F.col("_lo")) / F.col("_sum")).alias("imbalance"),
    )


def daily_flow(counts: DataFrame) -> DataFrame:
    dated = with_vehicles(counts).withColumn("count_day", cf.count_day()).where(
        F.col("count_day").isNotNull())
    return dated.groupBy(*POINT_DIR, "count_day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("hour").cast("bigint").alias("n_hours"),
        F.sum("vehicles").cast("bigint").alias("vehicles"),
        F.sum("cars_and_taxis").cast("bigint").alias("cars"),
    )


def rank_authorities(counts: DataFrame) -> DataFrame:
    totals = with_vehicles(counts).groupBy("year", AUTH).agg(
        F.sum("vehicles").cast("bigint").alias("vehicles"))
    w = Window.partitionBy("year").orderBy(F.col("vehicles").desc())
    return totals.withColumn("rank", F.dense_rank().over(w).cast("int"))


def _daily_rows(counts: DataFrame) -> DataFrame:
    return with_vehicles(counts).withColumn("count_day", cf.count_day()).where(
        F.col("count_day").isNotNull() & F.col("hour").isNotNull())


def moving_average_3h(counts: DataFrame) -> DataFrame:
    """Mean over the same point, direction and day with hour in [h-1, h+1].

    One window over the rows of a point, direction and day, which do not grow with the data.
    """
    w = Window.partitionBy(*POINT_DIR, "count_day").orderBy("hour").rangeBetween(-1, 1)
    return _daily_rows(counts).select(
        *POINT_DIR, "count_day", "hour", "vehicles", F.avg("vehicles").over(w).alias("avg_3h"))


def cumulative_flow(counts: DataFrame) -> DataFrame:
    """Running vehicles through the day, all rows of the same hour included."""
    w = (Window.partitionBy(*POINT_DIR, "count_day").orderBy("hour")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return _daily_rows(counts).select(
        *POINT_DIR, "count_day", "hour", "vehicles", F.sum("vehicles").over(w).cast("bigint").alias("cum_vehicles"))


def impute_counts(counts: DataFrame) -> DataFrame:
    """A fill value for every NULL class count, from the same point's other rows.

    First choice is the mean of the column over the same point, direction and
    hour; then over the same point and direction; rounded half up.  The rows of a
    point are brought together and sorted once for both means, so a task needs
    memory for its rows only and can spill them.
    """
    cols = schemas.VEHICLE_COLUMNS
    rows = counts.select(*POINT_DIR, "count_date", "hour", *cols).repartition(*POINT_DIR).sortWithinPartitions(
        *POINT_DIR, "hour")

    def means(tag, *keys):
        return {f"{tag}_{c}": F.avg(c).over(Window.partitionBy(*keys)) for c in cols}

    gaps = rows.withColumns(means("p", *POINT_DIR)).withColumns(means("h", *POINT_DIR, "hour")).select(
        *POINT_DIR, "count_date", "hour", F.inline(F.filter(F.array(*[
            F.struct(F.lit(c).alias("vehicle_type"), F.col(c).isNull().alias("_gap"),
                     F.col(f"h_{c}").alias("_h"), F.col(f"p_{c}").alias("_p"))
            for c in cols
        ]), lambda value: value["_gap"])))
    return gaps.select(
        *POINT_DIR, "count_date", "hour", "vehicle_type",
        F.round(F.coalesce("_h", "_p")).cast("bigint").alias("imputed"),
        F.when(F.col("_h").isNotNull(), "point_hour").when(F.col("_p").isNotNull(), "point")
        .otherwise("none").alias("source"),
    )


def count_outliers(counts: DataFrame, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Rows far from the mean of their point, direction and hour (groups of 3+ rows).

    One window per group, which holds the few days on which a point was counted at that hour.
    """
    w = Window.partitionBy(*POINT_DIR, "hour")
    t = with_vehicles(counts).where(F.col("hour").isNotNull()).withColumns({
        "_mean": F.avg("vehicles").over(w), "_n": F.count(F.lit(1)).over(w),
    }).where((F.col("_n") >= 3) & (F.col("_mean") > 0)).withColumn("ratio", F.col("vehicles") / F.col("_mean"))
    return t.where((F.col("ratio") >= high) | (F.col("ratio") <= low)).select(
        *POINT_DIR, "count_date", "hour", "vehicles", "ratio")


def vehicle_km(counts: DataFrame) -> DataFrame:
    """Vehicle-kilometres of a typical counting day per authority and year.

    Repeated counts of a point, direction and hour are averaged first, so that points counted
    on several days do not weigh more.  Links without a length are left out.
    """
    used = with_vehicles(counts).where(F.col("hour").isNotNull() & F.col("link_length_km").isNotNull() & _any_class())
    hourly = used.groupBy(AUTH, "year", *POINT_DIR, "hour").agg(
        F.avg(F.col("vehicles") * F.col("link_length_km")).alias("_km"))
    return hourly.groupBy(AUTH, "year").agg(
        F.count_distinct("count_point_id").alias("n_count_points"), F.sum("_km").alias("daily_vehicle_km"))


def yearly_series(counts: DataFrame) -> DataFrame:
    """Mean hourly vehicles per point, direction and year, without gaps between counted years.

    Every counted year also yields the years up to the next counted one, on the straight
    line between the two, so the only window runs over the years of one point.
    """
    yearly = with_vehicles(counts).where(_any_class() & F.col("year").isNotNull()).groupBy(*POINT_DIR, "year").agg(
        F.avg("vehicles").alias("_flow"))
    w = Window.partitionBy(*POINT_DIR).orderBy("year")
    ahead = yearly.withColumns({"_next": F.lead("year").over(w), "_next_flow": F.lead("_flow").over(w)})
    filled = ahead.withColumn("_at", F.explode(F.sequence("year", F.coalesce(F.col("_next") - 1, F.col("year")))))
    share = (F.col("_at") - F.col("year")) / (F.col("_next") - F.col("year"))
    estimated = F.col("_at") > F.col("year")
    return filled.select(
        *POINT_DIR, F.col("_at").alias("year"),
        F.when(estimated, F.col("_flow") + (F.col("_next_flow") - F.col("_flow")) * share)
        .otherwise(F.col("_flow")).alias("hourly_flow"), estimated.alias("is_estimated"))


def _any_class() -> F.Column:
    return F.coalesce(*schemas.VEHICLE_COLUMNS).isNotNull()


def next_year_forecast(counts: DataFrame) -> DataFrame:
    """Least-squares trend of mean daily vehicles per point and direction.

    Population covariance and variance aggregates keep the fit numerically
    stable for year values near 2000; the line is evaluated at the year after
    the newest year of the whole table.
    """
    last_year = counts.agg(F.max("year")).first()[0]
    dated = with_vehicles(counts).withColumn("_day", cf.count_day()).where(F.col("_day").isNotNull())
    yearly = dated.groupBy(*POINT_DIR, "year").agg(
        (F.sum("vehicles") / F.count_distinct("_day")).alias("daily"))
    fit = yearly.groupBy(*POINT_DIR).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_years"),
        F.covar_pop(F.col("year").cast("double"), "daily").alias("_cov"),
        F.var_pop(F.col("year").cast("double")).alias("_var"),
        F.avg("year").alias("_mx"), F.avg("daily").alias("_my"),
    ).where(F.col("n_years") >= 2)
    slope = F.col("_cov") / F.col("_var")
    target = F.lit(None).cast("double") if last_year is None else F.lit(float(last_year) + 1.0)
    return fit.select(
        *POINT_DIR, "n_years", slope.alias("slope"),
        (F.col("_my") + slope * (target - F.col("_mx"))).alias("forecast"))


def traffic_cube(counts: DataFrame) -> DataFrame:
    cube = with_vehicles(counts).cube("road_category", "direction_of_travel", "year").agg(
        F.grouping_id().cast("int").alias("grouping"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sum("vehicles").cast("bigint").alias("vehicles"),
    )
    return cube.select("grouping", "road_category", "direction_of_travel", "year", "n_rows", "vehicles")


def traffic_rollup(counts: DataFrame, authorities: DataFrame, regions: DataFrame) -> DataFrame:
    t = with_vehicles(counts_with_region(counts, authorities, regions)).withColumnRenamed(
        AUTH, "local_authority_ons_code")
    roll = t.rollup("region_ons_code", "local_authority_ons_code", "year").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sum("vehicles").cast("bigint").alias("vehicles"),
    )
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).when(F.col("_g") == 3, 2).otherwise(3)
    return roll.select(level.cast("int").alias("level"), "region_ons_code",
                       "local_authority_ons_code", "year", "n_rows", "vehicles")


def vehicle_pivot_by_region(counts: DataFrame, authorities: DataFrame, regions: DataFrame) -> DataFrame:
    t = counts_with_region(counts, authorities, regions)
    return t.groupBy("region_ons_code").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in schemas.VEHICLE_COLUMNS])


def cars_percentiles(counts: DataFrame) -> DataFrame:
    """Exact interpolated percentiles; Spark keeps a value-frequency map per group,
    so memory follows the number of distinct counts, not rows."""
    cars = counts.where(F.col("cars_and_taxis").isNotNull())
    g = cars.groupBy("road_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_values"),
        F.percentile(F.col("cars_and_taxis"), F.array(F.lit(0.5), F.lit(0.9))).alias("_p"),
    )
    return g.select("road_category", "n_values", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


# -- jobs over an input location ---------------------------------------------------------

def _c(spark, location):
    return inputs.counts(spark, location)


def _lookups(spark, location):
    return inputs.authorities(spark, location), inputs.regions(spark, location)


def annual_traffic_by_authority(spark: SparkSession, location: str) -> DataFrame:
    return annual_by_authority(_c(spark, location))


def hourly_profile_by_road_category(spark: SparkSession, location: str) -> DataFrame:
    return hourly_profile(_c(spark, location))


def weekday_profile_by_vehicle_type(spark: SparkSession, location: str) -> DataFrame:
    return weekday_profile(_c(spark, location))


def yoy_change_by_count_point(spark: SparkSession, location: str) -> DataFrame:
    return yoy_change(_c(spark, location))


def busiest_roads_per_region_top10(spark: SparkSession, location: str) -> DataFrame:
    return busiest_roads(_c(spark, location), *_lookups(spark, location), n=10)


def peak_hour_per_count_point(spark: SparkSession, location: str) -> DataFrame:
    return peak_hour(_c(spark, location))


def hgv_share_by_road_category_year(spark: SparkSession, location: str) -> DataFrame:
    return hgv_share(_c(spark, location))


def cycle_share_by_region_year(spark: SparkSession, location: str) -> DataFrame:
    return cycle_share(_c(spark, location), *_lookups(spark, location))


def direction_imbalance_by_count_point(spark: SparkSession, location: str) -> DataFrame:
    return direction_imbalance(_c(spark, location))


def daily_flow_per_count_point(spark: SparkSession, location: str) -> DataFrame:
    return daily_flow(_c(spark, location))


def rank_authorities_by_traffic(spark: SparkSession, location: str) -> DataFrame:
    return rank_authorities(_c(spark, location))


def hourly_moving_average(spark: SparkSession, location: str) -> DataFrame:
    return moving_average_3h(_c(spark, location))


def cumulative_daily_flow(spark: SparkSession, location: str) -> DataFrame:
    return cumulative_flow(_c(spark, location))


def impute_missing_counts(spark: SparkSession, location: str) -> DataFrame:
    return impute_counts(_c(spark, location))


def count_outliers_by_point(spark: SparkSession, location: str) -> DataFrame:
    return count_outliers(_c(spark, location))


def vehicle_km_by_authority_year(spark: SparkSession, location: str) -> DataFrame:
    return vehicle_km(_c(spark, location))


def fill_uncounted_years(spark: SparkSession, location: str) -> DataFrame:
    return yearly_series(_c(spark, location))


def forecast_next_year_flow(spark: SparkSession, location: str) -> DataFrame:
    return next_year_forecast(_c(spark, location))


def traffic_cube_category_direction_year(spark: SparkSession, location: str) -> DataFrame:
    return traffic_cube(_c(spark, location))


def traffic_rollup_region_authority_year(spark: SparkSession, location: str) -> DataFrame:
    return traffic_rollup(_c(spark, location), *_lookups(spark, location))


def vehicle_type_pivot_by_region(spark: SparkSession, location: str) -> DataFrame:
    return vehicle_pivot_by_region(_c(spark, location), *_lookups(spark, location))


def cars_percentiles_by_road_category(spark: SparkSession, location: str) -> DataFrame:
    return cars_percentiles(_c(spark, location))


# -- reference SQL (DuckDB) ----------------------------------------------------------------

_V = "WITH v AS (SELECT *, " + VEHICLES + " AS vehicles FROM traffic_counts)"
_VR = ("WITH " + AUTHORITY_REGION + ", v AS (SELECT t.*, ar.region_ons_code, ar.region_name, "
       + VEHICLES + " AS vehicles FROM traffic_counts t JOIN auth_region ar "
       "ON t.local_authoirty_ons_code = ar.local_authority_ons_code)")
_VD = ("WITH " + TIMED_COUNTS + ", v AS (SELECT *, " + VEHICLES
       + " AS vehicles FROM timed WHERE count_day IS NOT NULL)")

ANNUAL_TRAFFIC_BY_AUTHORITY_SQL = _V + """
SELECT local_authoirty_ons_code, year, count(*)::BIGINT AS n_rows,
       count(DISTINCT count_point_id)::BIGINT AS n_count_points, sum(vehicles)::BIGINT AS vehicles
FROM v GROUP BY ALL
"""

HOURLY_PROFILE_SQL = _V + """
SELECT road_category, hour, count(*)::BIGINT AS n_rows, avg(vehicles) AS avg_vehicles
FROM v WHERE hour IS NOT NULL GROUP BY ALL
"""

WEEKDAY_PROFILE_SQL = "WITH " + TIMED_COUNTS + """,
d AS (SELECT CAST(dayofweek(count_day) AS INTEGER) AS day_of_week, * FROM timed WHERE count_day IS NOT NULL),
u AS (UNPIVOT d ON pedal_cycles, two_wheeled_motor_vehicles, cars_and_taxis, buses_and_coaches, lgvs,
      hgvs_2_rigid_axle, hgvs_3_rigid_axle, hgvs_4_or_more_rigid_axle, hgvs_3_or_4_articulated_axle,
      hgvs_5_articulated_axle, hgvs_6_articulated_axle INTO NAME vehicle_type VALUE c)
SELECT day_of_week, vehicle_type, count(c)::BIGINT AS n_values, avg(c) AS avg_count
FROM u GROUP BY ALL HAVING count(c) > 0
"""

YOY_CHANGE_SQL = _V + """,
y AS (SELECT count_point_id, direction_of_travel, year, sum(vehicles)::BIGINT AS vehicles FROM v GROUP BY ALL)
SELECT a.count_point_id, a.direction_of_travel, a.year, a.vehicles, b.vehicles AS prev_vehicles,
       CASE WHEN b.vehicles <> 0 THEN 100.0 * (a.vehicles - b.vehicles) / b.vehicles END AS change_pct
FROM y a LEFT JOIN y b ON a.count_point_id = b.count_point_id
 AND a.direction_of_travel = b.direction_of_travel AND b.year = a.year - 1
"""

BUSIEST_ROADS_SQL = _VR + """,
t AS (SELECT region_ons_code, road_name, sum(vehicles)::BIGINT AS vehicles FROM v GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY region_ons_code ORDER BY vehicles DESC, road_name) AS rank
      FROM t)
SELECT region_ons_code, CAST(rank AS INTEGER) AS rank, road_name, vehicles FROM r WHERE rank <= 10
"""

PEAK_HOUR_SQL = _V + """,
h AS (SELECT count_point_id, direction_of_travel, hour, avg(vehicles) AS a FROM v
      WHERE hour IS NOT NULL GROUP BY ALL)
SELECT count_point_id, direction_of_travel, arg_max(hour, (a, -hour)) AS peak_hour,
       max(a) AS peak_avg_vehicles, count(*)::BIGINT AS n_hours
FROM h GROUP BY ALL
"""

HGV_SHARE_SQL = """
WITH s AS (SELECT road_category, year,
  (coalesce(hgvs_2_rigid_axle, 0) + coalesce(hgvs_3_rigid_axle, 0) + coalesce(hgvs_4_or_more_rigid_axle, 0)
   + coalesce(hgvs_3_or_4_articulated_axle, 0) + coalesce(hgvs_5_articulated_axle, 0)
   + coalesce(hgvs_6_articulated_axle, 0))::BIGINT AS h,
  (coalesce(two_wheeled_motor_vehicles, 0) + coalesce(cars_and_taxis, 0) + coalesce(buses_and_coaches, 0)
   + coalesce(lgvs, 0) + coalesce(hgvs_2_rigid_axle, 0) + coalesce(hgvs_3_rigid_axle, 0)
   + coalesce(hgvs_4_or_more_rigid_axle, 0) + coalesce(hgvs_3_or_4_articulated_axle, 0)
   + coalesce(hgvs_5_articulated_axle, 0) + coalesce(hgvs_6_articulated_axle, 0))::BIGINT AS m
  FROM traffic_counts)
SELECT road_category, year, sum(h)::BIGINT AS hgvs, sum(m)::BIGINT AS motor,
       CASE WHEN sum(m) <> 0 THEN sum(h) / sum(m) END AS share
FROM s GROUP BY ALL
"""

CYCLE_SHARE_SQL = _VR + """
SELECT region_ons_code, year, coalesce(sum(pedal_cycles), 0)::BIGINT AS cycles,
       sum(vehicles)::BIGINT AS vehicles,
       CASE WHEN sum(vehicles) <> 0 THEN coalesce(sum(pedal_cycles), 0) / sum(vehicles) END AS share
FROM v GROUP BY ALL
"""

DIRECTION_IMBALANCE_SQL = _V + """,
d AS (SELECT count_point_id, direction_of_travel, sum(vehicles) AS total FROM v GROUP BY ALL)
SELECT count_point_id, count(*)::BIGINT AS n_directions,
       arg_min(direction_of_travel, (-total, direction_of_travel)) AS top_direction,
       CASE WHEN sum(total) <> 0 THEN (max(total) - min(total)) / sum(total) END AS imbalance
FROM d GROUP BY ALL
"""

DAILY_FLOW_SQL = _VD + """
SELECT count_point_id, direction_of_travel, count_day, count(*)::BIGINT AS n_rows,
       count(DISTINCT hour)::BIGINT AS n_hours, sum(vehicles)::BIGINT AS vehicles,
       sum(cars_and_taxis)::BIGINT AS cars
FROM v GROUP BY ALL
"""

RANK_AUTHORITIES_SQL = _V + """,
t AS (SELECT year, local_authoirty_ons_code, sum(vehicles)::BIGINT AS vehicles FROM v GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY year ORDER BY vehicles DESC) AS INTEGER) AS rank FROM t
"""

MOVING_AVERAGE_SQL = _VD + """
SELECT count_point_id, direction_of_travel, count_day, hour, vehicles,
       avg(vehicles) OVER (PARTITION BY count_point_id, direction_of_travel, count_day
                           ORDER BY hour RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS avg_3h
FROM v WHERE hour IS NOT NULL
"""

CUMULATIVE_FLOW_SQL = _VD + """
SELECT count_point_id, direction_of_travel, count_day, hour, vehicles,
       sum(vehicles) OVER (PARTITION BY count_point_id, direction_of_travel, count_day
                           ORDER BY hour RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
         AS cum_vehicles
FROM v WHERE hour IS NOT NULL
"""

IMPUTE_MISSING_COUNTS_SQL = """
WITH base AS (SELECT row_number() OVER () AS rid, * FROM traffic_counts),
u AS (
  FROM base UNPIVOT INCLUDE NULLS (c FOR vehicle_type IN (
    pedal_cycles, two_wheeled_motor_vehicles, cars_and_taxis, buses_and_coaches, lgvs,
    hgvs_2_rigid_axle, hgvs_3_rigid_axle, hgvs_4_or_more_rigid_axle, hgvs_3_or_4_articulated_axle,
    hgvs_5_articulated_axle, hgvs_6_articulated_axle))
),
h AS (SELECT count_point_id, direction_of_travel, hour, vehicle_type, avg(c) AS m FROM u GROUP BY ALL),
p AS (SELECT count_point_id, direction_of_travel, vehicle_type, avg(c) AS m FROM u GROUP BY ALL)
SELECT u.count_point_id, u.direction_of_travel, u.count_date, u.hour, u.vehicle_type,
       CAST(floor(coalesce(h.m, p.m) + 0.5) AS BIGINT) AS imputed,
       CASE WHEN h.m IS NOT NULL THEN 'point_hour' WHEN p.m IS NOT NULL THEN 'point' ELSE 'none' END AS source
FROM u
LEFT JOIN h ON u.count_point_id = h.count_point_id AND u.direction_of_travel = h.direction_of_travel
 AND u.hour IS NOT DISTINCT FROM h.hour AND u.vehicle_type = h.vehicle_type
LEFT JOIN p ON u.count_point_id = p.count_point_id AND u.direction_of_travel = p.direction_of_travel
 AND u.vehicle_type = p.vehicle_type
WHERE u.c IS NULL
"""

COUNT_OUTLIERS_SQL = _V + """,
w AS (SELECT *, avg(vehicles) OVER g AS m, count(*) OVER g AS n FROM v WHERE hour IS NOT NULL
      WINDOW g AS (PARTITION BY count_point_id, direction_of_travel, hour))
SELECT count_point_id, direction_of_travel, count_date, hour, vehicles, vehicles / m AS ratio
FROM w WHERE n >= 3 AND m > 0 AND (vehicles / m >= 2 OR vehicles / m <= 0.5)
"""

FORECAST_SQL = _VD + """,
y AS (SELECT count_point_id, direction_of_travel, year,
             sum(vehicles) / count(DISTINCT count_day) AS daily FROM v GROUP BY ALL),
f AS (SELECT count_point_id, direction_of_travel, count(*)::BIGINT AS n_years,
             regr_slope(daily, year) AS slope, regr_intercept(daily, year) AS a
      FROM y GROUP BY ALL HAVING count(*) >= 2)
SELECT count_point_id, direction_of_travel, n_years, slope,
       a + slope * ((SELECT max(year) FROM traffic_counts) + 1) AS forecast
FROM f
"""

TRAFFIC_CUBE_SQL = _V + """
SELECT CAST(grouping(road_category, direction_of_travel, year) AS INTEGER) AS grouping,
       road_category, direction_of_travel, year, count(*)::BIGINT AS n_rows, sum(vehicles)::BIGINT AS vehicles
FROM v GROUP BY CUBE (road_category, direction_of_travel, year)
"""

TRAFFIC_ROLLUP_SQL = _VR + """
SELECT CAST(CASE grouping(region_ons_code, local_authoirty_ons_code, year)
              WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       region_ons_code, local_authoirty_ons_code AS local_authority_ons_code, year,
       count(*)::BIGINT AS n_rows, sum(vehicles)::BIGINT AS vehicles
FROM v GROUP BY ROLLUP (region_ons_code, local_authoirty_ons_code, year)
"""

VEHICLE_PIVOT_SQL = _VR + """
SELECT region_ons_code,
  coalesce(sum(pedal_cycles), 0)::BIGINT AS pedal_cycles,
  coalesce(sum(two_wheeled_motor_vehicles), 0)::BIGINT AS two_wheeled_motor_vehicles,
  coalesce(sum(cars_and_taxis), 0)::BIGINT AS cars_and_taxis,
  coalesce(sum(buses_and_coaches), 0)::BIGINT AS buses_and_coaches,
  coalesce(sum(lgvs), 0)::BIGINT AS lgvs,
  coalesce(sum(hgvs_2_rigid_axle), 0)::BIGINT AS hgvs_2_rigid_axle,
  coalesce(sum(hgvs_3_rigid_axle), 0)::BIGINT AS hgvs_3_rigid_axle,
  coalesce(sum(hgvs_4_or_more_rigid_axle), 0)::BIGINT AS hgvs_4_or_more_rigid_axle,
  coalesce(sum(hgvs_3_or_4_articulated_axle), 0)::BIGINT AS hgvs_3_or_4_articulated_axle,
  coalesce(sum(hgvs_5_articulated_axle), 0)::BIGINT AS hgvs_5_articulated_axle,
  coalesce(sum(hgvs_6_articulated_axle), 0)::BIGINT AS hgvs_6_articulated_axle
FROM v GROUP BY region_ons_code
"""

CARS_PERCENTILES_SQL = """
SELECT road_category, count(*)::BIGINT AS n_values,
       quantile_cont(cars_and_taxis, 0.5) AS p50, quantile_cont(cars_and_taxis, 0.9) AS p90
FROM traffic_counts WHERE cars_and_taxis IS NOT NULL GROUP BY road_category
"""

_COUNTED = "coalesce(" + ", ".join(schemas.VEHICLE_COLUMNS) + ") IS NOT NULL"

VEHICLE_KM_SQL = _V + """,
m AS (
  SELECT local_authoirty_ons_code, year, count_point_id, avg(vehicles * link_length_km) AS km
  FROM v WHERE hour IS NOT NULL AND link_length_km IS NOT NULL AND """ + _COUNTED + """
  GROUP BY local_authoirty_ons_code, year, count_point_id, direction_of_travel, hour
)
SELECT local_authoirty_ons_code, year, count(DISTINCT count_point_id) AS n_count_points, sum(km) AS daily_vehicle_km
FROM m GROUP BY local_authoirty_ons_code, year
"""

FILL_UNCOUNTED_YEARS_SQL = _V + """,
y AS (
  SELECT count_point_id, direction_of_travel, year, avg(vehicles) AS flow
  FROM v WHERE year IS NOT NULL AND """ + _COUNTED + """ GROUP BY ALL
),
ends AS (
  SELECT count_point_id, direction_of_travel, unnest(range(min(year), max(year) + 1))::INTEGER AS year
  FROM y GROUP BY count_point_id, direction_of_travel
),
around AS (
  SELECT e.count_point_id, e.direction_of_travel, e.year,
         max(y.year) FILTER (y.year <= e.year) AS y0, min(y.year) FILTER (y.year >= e.year) AS y1,
         arg_max(flow, y.year) FILTER (y.year <= e.year) AS f0, arg_min(flow, y.year) FILTER (y.year >= e.year) AS f1
  FROM ends e JOIN y ON e.count_point_id = y.count_point_id AND e.direction_of_travel = y.direction_of_travel
  GROUP BY ALL
)
SELECT count_point_id, direction_of_travel, year,
       CASE WHEN y0 = y1 THEN f0 ELSE f0 + (f1 - f0) * (year - y0) / (y1 - y0) END AS hourly_flow, y0 <> y1 AS is_estimated
FROM around
"""
