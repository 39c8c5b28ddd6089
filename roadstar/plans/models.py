"""Models over the counts: car-count prediction, daily-profile clusters and the
sensitivity of car counts to the weather."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.functions import counts as cf
from roadstar.plans import facts
from roadstar.session import cut_lineage
from roadstar.sources import inputs

LABEL = "cars_and_taxis"
ID_COLS = ["count_point_id", "direction_of_travel", "count_date", "hour"]
PROFILE_HOURS = list(range(7, 19))


# -- car counts from earlier years -----------------------------------------------------

def _means(train: DataFrame, keys: list[str], name: str) -> DataFrame:
    return train.groupBy(*keys).agg(F.avg(LABEL).alias(name), F.count(F.lit(1)).alias(f"n_{name}"))


def predict_cars(counts: DataFrame, last_train_year: int = 2017, prior: float = 3.0) -> DataFrame:
    """Predict hourly car counts of later years from the counts of earlier ones.

    The model is a hierarchy of means learned on the training years: the same
    count point, direction and hour; the same point and direction, scaled by
    the hour profile of its road category; the road category and hour; and
    the overall mean.  The most specific level is shrunk toward the next one
    by its number of observations (``prior`` pseudo-rows), which damps levels
    seen only a few times.  All levels are aggregates joined back by key.
    """
    t = counts.where(F.col(LABEL).isNotNull()).withColumn(
        "dow", cf.sunday_zero_weekday(cf.count_day()))
    train = t.where(F.col("year") <= last_train_year)
    test = t.where(F.col("year") > last_train_year)
    overall = train.agg(F.avg(LABEL)).first()[0]
    overall = float(overall) if overall is not None else 0.0
    cat_hour = _means(train, ["road_category", "hour"], "m_ch")
    cat = _means(train, ["road_category"], "m_c")
    point = _means(train, ["count_point_id", "direction_of_travel"], "m_p")
    point_hour = _means(train, ["count_point_id", "direction_of_travel", "hour"], "m_ph")
    joined = (
        test.join(cat_hour, ["road_category", "hour"], "left")
        .join(cat, ["road_category"], "left")
        .join(point, ["count_point_id", "direction_of_travel"], "left")
        .join(point_hour, ["count_point_id", "direction_of_travel", "hour"], "left")
    )
    base = F.coalesce(F.col("m_ch"), F.col("m_c"), F.lit(overall))
    shape = F.coalesce(F.col("m_ch") / F.col("m_c"), F.lit(1.0))
    point_level = F.when(F.col("m_p").isNotNull(),
                         (F.col("n_m_p") * F.col("m_p") * shape + prior * base) / (F.col("n_m_p") + prior))
    coarse = F.coalesce(point_level, base)
    fine = F.when(F.col("m_ph").isNotNull(),
                  (F.col("n_m_ph") * F.col("m_ph") + prior * coarse) / (F.col("n_m_ph") + prior))
    return joined.select(*ID_COLS, F.col(LABEL).alias("actual"),
                         F.coalesce(fine, coarse).cast("double").alias("predicted"))


# -- daily profile clusters --------------------------------------------------------------

def daily_profiles(counts: DataFrame) -> DataFrame:
    """Per count point, mean vehicles per hour 7-18 divided by their sum (zero-sum points dropped)."""
    per_hour = counts.where(F.col("hour").isin(PROFILE_HOURS)).withColumn("v", cf.vehicles()).groupBy(
        "count_point_id").pivot("hour", PROFILE_HOURS).agg(F.avg("v"))
    means = [F.coalesce(F.col(str(h)), F.lit(0.0)) for h in PROFILE_HOURS]
    total = reduce(add, means)
    shaped = per_hour.select("count_point_id", *[m.alias(f"h{h}") for m, h in zip(means, PROFILE_HOURS)],
                             total.alias("_total"))
    return shaped.where(F.col("_total") > 0).select(
        "count_point_id", *[(F.col(f"h{h}") / F.col("_total")).alias(f"h{h}") for h in PROFILE_HOURS])


def _nearest_centre(centres: list[list[float]]) -> F.Column:
    dims = [f"h{h}" for h in PROFILE_HOURS]
    dist = [reduce(add, [(F.col(d) - F.lit(c[j])) ** 2 for j, d in enumerate(dims)]) for c in centres]
    best = F.least(*dist)
    pick = F.lit(None).cast("int")
    for i in reversed(range(len(centres))):
        pick = F.when(dist[i] == best, F.lit(i)).otherwise(pick)
    return pick


def cluster_profiles(counts: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means of daily profiles, refined until centres are the means of their members.

    Spark ML's k-means (k-means|| seeding) runs until its centres rest; Lloyd rounds then run
    to a fixed point where every point is nearest to its own centre and each
    centre is the mean of its members.  Only the k centres reach the driver.
    """
    profiles = cut_lineage(daily_profiles(counts))
    dims = [f"h{h}" for h in PROFILE_HOURS]
    vectors = VectorAssembler(inputCols=dims, outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, maxIter=1000, tol=0.0, featuresCol="features").fit(vectors)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    # The cluster follows from the profile and the centres, so no round needs to store it.
    assigned = profiles.withColumn("cluster", _nearest_centre(centres))
    tried = set()
    while tuple(map(tuple, centres)) not in tried:  # centres that come back cannot improve any more
        tried.add(tuple(map(tuple, centres)))
        rows = assigned.groupBy("cluster").agg(*[F.avg(d).alias(d) for d in dims]).collect()
        means = {r["cluster"]: [float(r[d]) for d in dims] for r in rows}
        for i in range(len(centres)):
            if i not in means:
                # An emptied cluster restarts at the point farthest from its own centre.
                far = _farthest_point(assigned, centres, dims, taken=list(means.values()))
                means[i] = far if far is not None else centres[i]
        centres = [means[i] for i in range(len(centres))]
        before, assigned = assigned, profiles.withColumn("cluster", _nearest_centre(centres))
        if before.where(F.col("cluster") != _nearest_centre(centres)).isEmpty():
            break
    return assigned.select("count_point_id", F.col("cluster").cast("int"))


def _farthest_point(assigned: DataFrame, centres: list[list[float]], dims: list[str],
                    taken: list[list[float]]) -> list[float] | None:
    """The profile farthest from its own centre that is not already a centre."""
    own = F.lit(0.0)
    for i, c in enumerate(centres):
        dist = reduce(add, [(F.col(d) - F.lit(c[j])) ** 2 for j, d in enumerate(dims)])
        own = F.when(F.col("cluster") == i, dist).otherwise(own)
    candidates = assigned.withColumn("_d", own)
    for t in taken:
        same = reduce(lambda a, b: a & b, [F.col(d) == F.lit(t[j]) for j, d in enumerate(dims)])
        candidates = candidates.where(~same)
    top = candidates.orderBy(F.col("_d").desc(), F.col("count_point_id")).limit(1).collect()
    return [float(top[0][d]) for d in dims] if top else None


def profile_vectors(counts: DataFrame) -> DataFrame:
    """Profiles as an array column, for inspection and tests."""
    p = daily_profiles(counts)
    dims = [f"h{h}" for h in PROFILE_HOURS]
    v = VectorAssembler(inputCols=dims, outputCol="f").transform(p)
    return v.select("count_point_id", vector_to_array("f").alias("profile"))


# -- weather sensitivity --------------------------------------------------------------------

def weather_sensitivity(counts: DataFrame, lines: DataFrame) -> DataFrame:
    """Relative change of car counts under each weather, per road category.

    The expected count of a row is the mean of its road category at the same
    hour and weekday over all weathers; the effect of a description is the
    ratio of observed to expected cars over its rows, minus one.  Rows without
    a nearest report within a day, or without a car count, are left out.
    """
    near = facts.nearest_reports(counts, lines, carry=(LABEL, "road_category")).where(
        F.col("description").isNotNull() & F.col(LABEL).isNotNull())
    with_dow = near.withColumn("dow", cf.sunday_zero_weekday(cf.utc_date(F.col("count_time"))))
    expected = with_dow.groupBy("road_category", "hour", "dow").agg(F.avg(LABEL).alias("expected"))
    scored = with_dow.join(expected, ["road_category", "hour", "dow"], "inner")
    g = scored.groupBy("road_category", "description").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.avg(LABEL).alias("avg_cars"),
        F.avg("expected").alias("avg_expected"),
    )
    return g.withColumn(
        "effect", F.when(F.col("avg_expected") > 0, F.col("avg_cars") / F.col("avg_expected") - 1.0))


# -- jobs over an input location ---------------------------------------------------------

def predict_car_counts(spark: SparkSession, location: str) -> DataFrame:
    return predict_cars(inputs.counts(spark, location))


def cluster_count_points_by_profile(spark: SparkSession, location: str) -> DataFrame:
    return cluster_profiles(inputs.counts(spark, location))


def weather_sensitivity_by_road_category(spark: SparkSession, location: str) -> DataFrame:
    return weather_sensitivity(inputs.counts(spark, location), inputs.weather_lines(spark, location))
