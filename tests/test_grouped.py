"""Tables stored by road link: right figures, and plans that move no stored table."""

import pytest

from roadstar.plans import road_profile
from roadstar.session import scratch_path
from roadstar.sources.grouped import GroupedTables, buckets_for
from tests.compare import assert_matches_sql, rows
from tests.test_plans import plan_text


@pytest.mark.parametrize("where", ["small", "odd"])
def test_traffic_along_roads(spark, request, where):
    location = request.getfixturevalue(where)
    assert assert_matches_sql(road_profile.traffic_along_each_road(spark, location), location,
                              road_profile.TRAFFIC_ALONG_EACH_ROAD_SQL)


def test_stored_tables_are_joined_where_they_lie(spark):
    links = spark.createDataFrame([(1, "A1"), (2, "A1"), (3, "B2"), (4, "C3")], "D_road_id long, road_name string").selectExpr(
        "*", "NULL AS start_junction_road_name", "'M1' AS end_junction_road_name")
    rides = spark.createDataFrame([(road, n) for road, n in ((1, 10), (2, 5), (3, None)) for _ in range(22)],
                                  "D_road_id long, vehicle_count int")
    folder = scratch_path(spark, "grouped-test")
    first = GroupedTables(spark, folder, "D_road_id", 8)
    first.store("links", links)
    first.store("rides", rides)
    later = GroupedTables(spark, folder, "D_road_id", 8)
    merge = later.read("links").hint("merge")
    result = road_profile.traffic_along_roads(merge, later.read("rides"))
    # The one exchange brings the links of a road together, after the join.
    assert plan_text(result).split("\n\n")[0].count("Exchange") == 1
    assert rows(result.select("D_road_id", "n_hours", "vehicles_per_hour", "share_of_busiest").collect()) == rows(
        [(1, 2, 110.0, 1.0), (2, 2, 55.0, 0.5), (3, 2, 0.0, None), (4, 0, None, None)])


def test_number_of_buckets():
    assert [buckets_for(n) for n in (0, 10**6, 10**9, 10**12)] == [8, 8, 64, 65536]
