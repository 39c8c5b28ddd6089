"""Changes between stored fact versions against a full multiset difference."""

import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from roadstar import schemas
from roadstar.operators.joins import without_repeats
from roadstar.plans import dimensions as dims
from roadstar.plans.facts import rides_facts_lossless
from roadstar.session import scratch_path
from roadstar.sources import inputs
from roadstar.sources.versions import differing_parts, store_version, version_changes


def _made_up_facts(rng, n):
    month = 31 * 86400
    return [(rng.choice(["N", "S", None]), rng.choice(["A1", "B2", None]), rng.choice([0, 5, None]),
             rng.choice([None, 0, month, 40 * month]), rng.choice([1, None]), rng.choice([1, None]), 3) for _ in range(n)]


def _stored(spark, rows):
    folder = scratch_path(spark, "version-test")
    store_version(spark.createDataFrame(rows, schemas.F_RIDES), folder)
    return folder


def _changes(spark, old, new):
    return {tuple(r)[:-1]: r["change"] for r in version_changes(spark, old, new).collect()}


def test_changes_equal_a_multiset_difference(spark):
    rng = random.Random(4)
    before = _made_up_facts(rng, 400)
    # Some facts go, some come twice, and in one NULL and value change places.
    after = before[30:] + before[100:110] + _made_up_facts(rng, 15) + [("N", "A1", 5, 0, None, 1, 3)]
    before = before + [("N", "A1", 5, 0, 1, None, 3)]
    old, new = _stored(spark, before), _stored(spark, after)
    expected = Counter(after)
    expected.subtract(Counter(before))
    expected = {fact: n for fact, n in expected.items() if n}
    assert _changes(spark, old, new) == expected
    assert _changes(spark, new, old) == {fact: -n for fact, n in expected.items()}


def test_only_parts_that_differ_are_compared(spark):
    facts = [("N", code, 5, time, 1, 1, 3) for code in ("A1", "B2") for time in (0, 86400 * 40)]
    old, new = _stored(spark, facts), _stored(spark, facts[::-1] + facts[:1])
    assert [tuple(r) for r in differing_parts(spark, old, new).collect()] == [(197001, "A1")]
    assert _changes(spark, old, new) == {facts[0]: 1}
    swapped = _stored(spark, [("N", "A1", 5, 0, None, 1, 3)]), _stored(spark, [("N", "A1", 5, 0, 1, None, 3)])
    assert len(_changes(spark, *swapped)) == 2


def test_equal_and_empty_versions(spark):
    some, none = _stored(spark, [("N", None, 5, None, 1, 1, 3)]), _stored(spark, [])
    assert _changes(spark, some, some) == {} and _changes(spark, none, none) == {}
    assert list(_changes(spark, none, some).values()) == [1]
    with pytest.raises(AnalysisException):
        store_version(spark.createDataFrame([], schemas.F_RIDES), some)


def test_versions_are_compared_by_count_row(spark, small):
    counts, lines = inputs.counts(spark, small), inputs.weather_lines(spark, small)
    road, weather = dims.road_dim(counts), dims.weather_dim(lines)
    folder = scratch_path(spark, "version-test")
    for name, rows in (("old", counts), ("new", counts.where("count_point_id % 20 <> 0"))):
        store_version(rides_facts_lossless(rows, lines, road, weather, together=True), f"{folder}/{name}")
    changes = version_changes(spark, f"{folder}/old", f"{folder}/new")
    removed = rides_facts_lossless(counts.where("count_point_id % 20 = 0"), lines, road, weather)
    assert {tuple(r)[:-1]: -r["change"] for r in changes.collect()} == Counter(
        tuple(r) for r in removed.select(*changes.columns[:-1]).collect())
    # Rows are compared whole, and only those that differ are taken apart.
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Union") and plan[:plan.index("Union")].count("Aggregate") == 2


def test_only_possible_repeats_are_moved_whole(spark):
    rows = [(1, None), (None, 1), (1, None), (2, 2), (2, 2), (3, 3)]
    got = without_repeats(spark.createDataFrame(rows, "a int, b int"))
    assert Counter(tuple(r) for r in got.collect()) == Counter(set(rows))
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan
