"""Physical plans: no Python evaluation, no cartesian product or nested-loop join,
and scans read only the columns a job needs."""

import contextlib
import io
import re

import pytest

from roadstar.plans import dimensions as dims
from roadstar.plans import facts, reports
from roadstar.session import setting
from roadstar.sources.warehouse import ALL_KEYS

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [
    dims.build_region_authority_dim, dims.build_road_dim, dims.build_time_dim, dims.build_weather_dim,
    facts.build_rides_facts, facts.build_rides_facts_lossless, facts.nearest_weather_report,
    facts.count_weather_pairs_within_day, facts.vehicles_by_region_weather,
    reports.busiest_roads_per_region_top10, reports.hourly_moving_average,
]


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_product(spark, small, job):
    text = plan_text(job(spark, small))
    assert not [f for f in FORBIDDEN if f in text]


def test_time_dimension_reads_three_columns(spark, small):
    text = plan_text(dims.build_time_dim(spark, small))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    assert schema == "struct<year:int,count_date:string,hour:int>"


def test_top_n_is_limited_before_the_shuffle(spark, small):
    text = plan_text(reports.busiest_roads_per_region_top10(spark, small))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_count_rows_move_once_when_facts_are_written(spark, small):
    with setting(spark, ALL_KEYS, "false"):
        text = plan_text(facts.StarInputs(spark, small).kept())
    assert re.search(r"hashpartitioning\(count_time#\d+L, \d+\)", text)
    assert not re.search(r"hashpartitioning\(count_time#\d+L, road_name", text)


def test_imputed_counts_need_no_table_of_all_groups(spark, small):
    text = plan_text(reports.impute_missing_counts(spark, small))
    assert "HashAggregate" not in text and len(re.findall(r"hashpartitioning", text)) == 1


def test_count_rows_move_with_their_road_id(spark, small):
    text = plan_text(facts.build_rides_facts(spark, small))
    moved = re.findall(r"Input \[\d+\]: \[([^\n]*)\]\nArguments: hashpartitioning", text)
    wide = [columns for columns in moved if "cars_and_taxis" in columns]
    assert wide and not [columns for columns in wide if "start_junction_road_name" in columns]
