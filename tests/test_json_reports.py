"""Weather reports in both JSON forms, with unknown fields and lines that are no report."""

import datetime as dt
import json

from roadstar.plans import json_reports

# Made-up reports.
LINES = [
    '{"district": "A", "time": 1420070400, "weather": "Fine: dry", "sensor": {"id": 7}}',
    '{"district": "A", "time": "2015-03-01T07:30:00Z", "weather": {"text": "Rain", "word": "wet", "mm": [1, 2]}}',
    '{"district": "B", "time": "2015-03-01T07:30:00Z", "weather": {"text": ""}}',
]
REJECTED = {
    "Report for the district A": "no_json", "": "no_json", "7": "no_authority",
    '{"district": "", "time": 1, "weather": "Fine"}': "no_authority",
    '{"district": "A", "time": "soon", "weather": "Fine"}': "bad_time",
    '{"district": "A", "time": 1, "weather": null}': "no_description",
    '{"district": "A", "time": 1, "weather": {"word": "wet"}}': "no_description",
}


def test_both_forms_and_their_unknown_fields(spark):
    lines = spark.createDataFrame([(line,) for line in [*LINES, LINES[2], *REJECTED]], "value string")
    accepted, rejected = json_reports.split_json_reports(lines)
    assert {r["value"]: r["reason"] for r in rejected.collect()} == REJECTED
    found = accepted.orderBy("report_time", "authority_code").collect()
    assert [r[:3] for r in found] == [
        ("A", dt.datetime(2015, 1, 1), "Fine: dry"), ("A", dt.datetime(2015, 3, 1, 7, 30), "Rain"),
        *[("B", dt.datetime(2015, 3, 1, 7, 30), "")] * 2]
    assert [[r[i] and json.loads(r[i]) for i in (3, 4)] for r in found] == [
        [{"sensor": {"id": 7}}, None], [None, {"word": "wet", "mm": [1, 2]}], [None, None], [None, None]]
    assert [r["word"] for r in json_reports.with_weather_field(accepted, "word").collect()] == [None, "wet", None, None]
