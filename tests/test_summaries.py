"""Rolling years from stored monthly summaries against exact figures over all counts."""

import uuid
from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from roadstar.plans import summaries
from roadstar.plans.sql_parts import VEHICLES
from roadstar.sources import inputs
from roadstar.sources.warehouse import Warehouse
from tests.compare import duck

EXACT_SQL = f"""
WITH t AS (
  SELECT local_authoirty_ons_code AS code, count_point_id, {VEHICLES} AS vehicles,
         date_trunc('month', try_strptime(substr(count_date, 1, 10), '%Y-%m-%d'))::DATE AS month FROM traffic_counts),
m AS (SELECT DISTINCT code, month FROM t WHERE month IS NOT NULL)
SELECT m.code, m.month, count(*), count(DISTINCT count_point_id), list_sort(list(vehicles))
FROM m JOIN t ON t.code = m.code AND t.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month GROUP BY ALL
"""


def check(result, location):
    exact = {(code, month): rest for code, month, *rest in duck(location, EXACT_SQL)[1]}
    got = {(r[0], r["month"]): r for r in result.collect()}
    assert exact and set(got) == set(exact)
    for key, (n, points, values) in exact.items():
        row = got[key]
        assert row["n_rows"] == n
        assert abs(row["count_points"] - points) <= 0.1 * points
        for name, low, high in (("p50", 0.45, 0.55), ("p90", 0.85, 0.95)):
            assert values[floor(low * (n - 1))] <= row[name] <= values[ceil(high * (n - 1))]


@pytest.mark.parametrize("where", ["small", "odd"])
def test_rolling_years_within_their_errors(spark, request, where):
    location = request.getfixturevalue(where)
    check(summaries.rolling_year_traffic_stats(spark, location), location)


def test_added_counts_only_need_the_stored_summaries(spark, odd):
    name = f"summaries_{uuid.uuid4().hex[:8]}"
    wh = Warehouse(spark, name, f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}.db")
    counts = inputs.counts(spark, odd)
    early = F.col("count_point_id") % 3 == 0
    summaries.store_summaries(wh, counts.where(early).limit(0))
    summaries.add_to_summaries(wh, counts.where(early))
    summaries.add_to_summaries(wh, counts.where(~early))
    stored = wh.read(summaries.TABLE)
    assert stored.count() == stored.select(summaries.AUTH, "month").distinct().count()
    check(summaries.rolling_year(stored), odd)
