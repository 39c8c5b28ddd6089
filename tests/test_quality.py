"""Data-quality checks against their reference SQL, on clean and odd inputs."""

import pytest

from roadstar.plans import quality as q
from tests.compare import assert_matches_sql

CASES = [
    (q.orphan_count_authorities, q.ORPHAN_COUNT_AUTHORITIES_SQL),
    (q.region_authority_mismatches, q.REGION_AUTHORITY_MISMATCHES_SQL),
    (q.authorities_without_count_rows, q.AUTHORITIES_WITHOUT_COUNTS_SQL),
    (q.conflicting_count_keys, q.CONFLICTING_COUNT_KEYS_SQL),
    (q.count_total_mismatches, q.COUNT_TOTAL_MISMATCHES_SQL),
    (q.year_date_disagreements, q.YEAR_DATE_DISAGREEMENTS_SQL),
    (q.count_point_attribute_conflicts, q.COUNT_POINT_ATTRIBUTE_CONFLICTS_SQL),
    (q.weather_line_quality, q.WEATHER_LINE_QUALITY_SQL),
    (q.profile_traffic_counts, q.PROFILE_TRAFFIC_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["small", "odd"])
def test_matches_reference_sql(spark, request, job, sql, where):
    location = request.getfixturevalue(where)
    assert_matches_sql(job(spark, location), location, sql) >= 0


def test_profile_covers_every_column(spark, odd):
    prof = q.profile_traffic_counts(spark, odd)
    rows = {r["column_name"]: r for r in prof.collect()}
    assert len(rows) == 30
    counts = spark.read.parquet(f"{odd}/traffic_counts.parquet")
    n = counts.count()
    assert all(r["n_rows"] == n for r in rows.values())
    assert rows["count_date"]["n_null"] == counts.where("count_date IS NULL").count()
    assert rows["hour"]["min_value"] == str(counts.agg({"hour": "min"}).first()[0])
    assert "E" not in rows["longitude"]["min_value"]
