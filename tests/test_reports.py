"""Traffic reports against their reference SQL, on clean and odd inputs."""

import pytest

from roadstar.plans import reports as r
from tests.compare import assert_matches_sql

CASES = [
    (r.vehicle_km_by_authority_year, r.VEHICLE_KM_SQL),
    (r.fill_uncounted_years, r.FILL_UNCOUNTED_YEARS_SQL),
    (r.annual_traffic_by_authority, r.ANNUAL_TRAFFIC_BY_AUTHORITY_SQL),
    (r.hourly_profile_by_road_category, r.HOURLY_PROFILE_SQL),
    (r.weekday_profile_by_vehicle_type, r.WEEKDAY_PROFILE_SQL),
    (r.yoy_change_by_count_point, r.YOY_CHANGE_SQL),
    (r.busiest_roads_per_region_top10, r.BUSIEST_ROADS_SQL),
    (r.peak_hour_per_count_point, r.PEAK_HOUR_SQL),
    (r.hgv_share_by_road_category_year, r.HGV_SHARE_SQL),
    (r.cycle_share_by_region_year, r.CYCLE_SHARE_SQL),
    (r.direction_imbalance_by_count_point, r.DIRECTION_IMBALANCE_SQL),
    (r.daily_flow_per_count_point, r.DAILY_FLOW_SQL),
    (r.rank_authorities_by_traffic, r.RANK_AUTHORITIES_SQL),
    (r.hourly_moving_average, r.MOVING_AVERAGE_SQL),
    (r.cumulative_daily_flow, r.CUMULATIVE_FLOW_SQL),
    (r.impute_missing_counts, r.IMPUTE_MISSING_COUNTS_SQL),
    (r.count_outliers_by_point, r.COUNT_OUTLIERS_SQL),
    (r.forecast_next_year_flow, r.FORECAST_SQL),
    (r.traffic_cube_category_direction_year, r.TRAFFIC_CUBE_SQL),
    (r.traffic_rollup_region_authority_year, r.TRAFFIC_ROLLUP_SQL),
    (r.vehicle_type_pivot_by_region, r.VEHICLE_PIVOT_SQL),
    (r.cars_percentiles_by_road_category, r.CARS_PERCENTILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["small", "odd"])
def test_matches_reference_sql(spark, request, job, sql, where):
    location = request.getfixturevalue(where)
    assert_matches_sql(job(spark, location), location, sql, digits=5) >= 0
