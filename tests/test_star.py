"""The star-schema builds against their reference SQL, on clean and odd inputs."""

import pytest

from roadstar.plans import dimensions as dims
from roadstar.plans import facts
from tests.compare import assert_matches_sql

CASES = [
    (dims.build_region_authority_dim, dims.REGION_AUTHORITY_DIM_SQL),
    (dims.build_road_dim, dims.ROAD_DIM_SQL),
    (dims.build_time_dim, dims.TIME_DIM_SQL),
    (dims.build_weather_dim, dims.WEATHER_DIM_SQL),
    (facts.build_rides_facts, facts.RIDES_FACTS_SQL),
    (facts.build_rides_facts_lossless, facts.RIDES_FACTS_LOSSLESS_SQL),
    (facts.nearest_weather_report, facts.NEAREST_WEATHER_REPORT_SQL),
    (facts.count_weather_pairs_within_day, facts.COUNT_WEATHER_PAIRS_SQL),
    (facts.weather_coverage_of_counts, facts.WEATHER_COVERAGE_SQL),
    (facts.weather_coverage_by_month, facts.WEATHER_COVERAGE_BY_MONTH_SQL),
    (facts.parse_weather_reports, facts.PARSE_WEATHER_REPORTS_SQL),
    (facts.fact_row_loss_report, facts.FACT_ROW_LOSS_SQL),
    (facts.vehicles_by_region_weather, facts.VEHICLES_BY_REGION_WEATHER_TYPE_SQL),
    (facts.monthly_vehicles_by_region, facts.MONTHLY_VEHICLES_BY_REGION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["small", "odd"])
def test_matches_reference_sql(spark, request, job, sql, where):
    location = request.getfixturevalue(where)
    assert_matches_sql(job(spark, location), location, sql) >= 0
