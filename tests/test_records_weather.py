"""Row-level jobs and weather-log reports against their reference SQL."""

import pytest

from roadstar.functions.counts import count_day
from roadstar.plans import records as rec
from roadstar.plans import weather_reports as wr
from tests.compare import assert_matches_sql

CASES = [
    (rec.distinct_count_rows, rec.DISTINCT_COUNT_ROWS_SQL),
    (rec.dedup_count_time_slots, rec.TIME_SLOTS_SQL),
    (rec.resolve_road_ids, rec.RESOLVE_ROAD_IDS_SQL),
    (rec.time_ids_per_count_row, rec.TIME_IDS_SQL),
    (rec.unpivot_vehicle_counts, rec.UNPIVOT_VEHICLE_COUNTS_SQL),
    (wr.weather_report_gaps, wr.WEATHER_REPORT_GAPS_SQL),
    (wr.weather_episodes, wr.WEATHER_EPISODES_SQL),
    (wr.weather_reports_per_authority_month, wr.WEATHER_REPORTS_PER_MONTH_SQL),
    (wr.weather_description_frequency, wr.WEATHER_DESCRIPTION_FREQUENCY_SQL),
    (wr.weather_agreement_between_authorities, wr.WEATHER_AGREEMENT_SQL),
    (wr.weather_effect_on_car_counts, wr.WEATHER_EFFECT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["small", "odd"])
def test_matches_reference_sql(spark, request, job, sql, where):
    location = request.getfixturevalue(where)
    assert_matches_sql(job(spark, location), location, sql, digits=6) >= 0


def test_count_days_are_read_by_a_cast_of_whole_dates_only(spark):
    # Made-up dates: some are valid for a cast, but not in the form yyyy-MM-dd.
    days = {"2016-02-29 00:00:00": "2016-02-29", "2015-02-29": None, "2015-01-1 00:00": None, "2015-01-1T": None,
            " 2015-01-31": None, "2015": None, "2015-1-31 ": None, "2015-01-1\n": None}
    read = spark.createDataFrame([(d,) for d in days], "count_date string").select("count_date", count_day().cast("string"))
    assert dict(map(tuple, read.collect())) == days
    assert "to_date(" not in read._jdf.queryExecution().analyzed().toString()


def test_unpivot_rejects_mixed_types(spark):
    from roadstar.operators.reshape import MixedValueTypes, unpivot_checked
    df = spark.createDataFrame([(1, 2, 3.5)], "id int, a int, b double")
    with pytest.raises(MixedValueTypes):
        unpivot_checked(df, ["id"], ["a", "b"], "k", "v")


def _line(code, day, month, year, hh, mm, text):
    return f"Report for the district {code} dated {day}/{month}/{year} time {hh:02d}:{mm:02d} reads: {text}"


def test_episodes_and_gaps_across_weeks(spark):
    import datetime as dt
    import random
    rng = random.Random(3)
    # Made-up reports: long runs spanning weeks, empty weeks, ties at one time.
    lines, start = [], dt.datetime(2015, 1, 1)
    for i in range(300):
        at = start + dt.timedelta(hours=rng.choice([1, 5, 30, 200, 400]) * (i % 7 + 1) + 24 * 14 * (i // 40))
        text = rng.choice(["Fine", "Fine", "fine", "Rain", "Fog"]) if i % 50 > 10 else "Fine"
        lines.append(_line(rng.choice(["A1", "B2"]), at.day, at.month, at.year, at.hour, at.minute, text))
    lines.append(lines[0].replace("reads: Fine", "reads: Rain"))
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    obs = sorted({(v.split(" ")[4], dt.datetime.strptime(v.split(" ")[6] + " " + v.split(" ")[8], "%d/%m/%Y %H:%M"),
                   v.split(":", 2)[2].strip().lower()) for v in lines})
    expected_eps, expected_gaps = [], {}
    for code in {o[0] for o in obs}:
        mine = [o for o in obs if o[0] == code]
        run = None
        for _, t, d in mine:
            if run and run[0] == d:
                run = (d, run[1], t, run[3] + 1)
            else:
                if run:
                    expected_eps.append((code, *run))
                run = (d, t, t, 1)
        expected_eps.append((code, *run))
        times = sorted({t for _, t, _ in mine})
        gaps = [(b - a, a) for a, b in zip(times, times[1:])]
        best = max(gaps, key=lambda g: (g[0], -g[1].timestamp())) if gaps else None
        expected_gaps[code] = (len(times), best[0].total_seconds() / 3600 if best else None,
                               best[1] if best else None)
    got_eps = sorted((r["authority_code"], r["description"], r["start_time"], r["end_time"], r["n_reports"])
                     for r in wr.episodes(df).collect())
    assert got_eps == sorted(expected_eps)
    got_gaps = {r["authority_code"]: (r["n_reports"], r["max_gap_hours"], r["gap_start"])
                for r in wr.report_gaps(df).collect()}
    assert got_gaps == expected_gaps
