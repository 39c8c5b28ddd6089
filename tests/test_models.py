"""Model jobs: prediction beats its baseline on held-out years; clusters obey the
k-means fixed-point laws; weather effects are computed for every category."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadstar.plans import models


@pytest.mark.parametrize("where", ["small", "odd"])
def test_prediction_beats_category_hour_baseline(spark, request, where):
    location = request.getfixturevalue(where)
    counts = spark.read.parquet(f"{location}/traffic_counts.parquet")
    pred = models.predict_car_counts(spark, location)
    train = counts.where("year <= 2017 AND cars_and_taxis IS NOT NULL")
    test = counts.where("year >= 2018 AND cars_and_taxis IS NOT NULL")
    overall = train.agg(F.avg("cars_and_taxis")).first()[0]
    base = train.groupBy("road_category", "hour").agg(F.avg("cars_and_taxis").alias("b"))
    scored = test.join(base, ["road_category", "hour"], "left").select(
        "cars_and_taxis", F.coalesce("b", F.lit(overall)).alias("b"))
    base_rmse = math.sqrt(scored.agg(F.avg((F.col("cars_and_taxis") - F.col("b")) ** 2)).first()[0])
    rows = pred.collect()
    assert len(rows) == test.count()
    rmse = math.sqrt(sum((r["actual"] - r["predicted"]) ** 2 for r in rows) / len(rows))
    assert rmse <= 0.9 * base_rmse


def test_clusters_are_a_kmeans_fixed_point(spark, small):
    clusters = {r["count_point_id"]: r["cluster"]
                for r in models.cluster_count_points_by_profile(spark, small).collect()}
    profiles = {r["count_point_id"]: np.array(r["profile"])
                for r in models.profile_vectors(spark.read.parquet(f"{small}/traffic_counts.parquet")).collect()}
    assert set(clusters) == set(profiles)
    distinct = {tuple(np.round(p, 12)) for p in profiles.values()}
    if len(distinct) >= 4:
        assert set(clusters.values()) == {0, 1, 2, 3}
    centres = {c: np.mean([profiles[p] for p in clusters if clusters[p] == c], axis=0)
               for c in set(clusters.values())}
    for p, c in clusters.items():
        own = np.sum((profiles[p] - centres[c]) ** 2)
        assert all(own <= np.sum((profiles[p] - other) ** 2) + 1e-12 for other in centres.values())


def test_weather_sensitivity_has_effects(spark, small):
    rows = models.weather_sensitivity_by_road_category(spark, small).collect()
    assert rows
    assert all(r["n_rows"] > 0 and r["avg_expected"] > 0 for r in rows)


def test_clusters_use_all_four_on_made_up_profiles(spark):
    """Made-up counts: six sites with three shapes of daily traffic, two sites each."""
    rows = []
    shapes = {1: [10] * 12, 2: [10] * 12, 3: [1] * 6 + [30] * 6, 4: [1] * 6 + [30] * 6,
              5: [30] * 6 + [1] * 6, 6: [30] * 6 + [2] * 6}
    for site, shape in shapes.items():
        for h, v in zip(range(7, 19), shape):
            rows.append((site, h, v))
    from roadstar import schemas
    df = spark.createDataFrame(rows, "count_point_id bigint, hour int, cars_and_taxis int").select(
        "*", *[F.lit(None).cast("int").alias(c) for c in schemas.VEHICLE_COLUMNS if c != "cars_and_taxis"])
    got = {r["count_point_id"]: r["cluster"] for r in models.cluster_profiles(df).collect()}
    assert set(got.values()) == {0, 1, 2, 3}
    assert got[1] == got[2] and got[3] == got[4]


def test_clustering_rounds_store_and_join_nothing(spark, small, monkeypatch):
    """Only the profiles are stored; a round sends its centres to the driver and no points."""
    stored = []
    def cut(df):
        stored.append(df)
        return df.checkpoint(eager=True)
    monkeypatch.setattr(models, "cut_lineage", cut)
    clusters = models.cluster_count_points_by_profile(spark, small)
    assert len(stored) == 1
    assert "Join" not in clusters._jdf.queryExecution().optimizedPlan().toString()
