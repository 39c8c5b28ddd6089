"""The history of authorities over made-up deliveries, worked out by hand."""

import datetime as dt
import uuid

import pytest

from roadstar import schemas
from roadstar.plans import history
from roadstar.sources.warehouse import Warehouse

DELIVERED = "local_authority_ons_code string, local_authority_id int, local_authority_name string, region_ons_code string"
Y1, Y2, Y3 = (dt.date(year, 1, 1) for year in (2010, 2012, 2014))


@pytest.fixture
def wh(spark):
    name = f"history_{uuid.uuid4().hex[:8]}"
    return Warehouse(spark, name, f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}.db")


def deliver(wh, day, *rows):
    history.store_delivery(wh, wh.spark.createDataFrame(rows, DELIVERED), day)
    return {(r[0], *r[3:]) for r in wh.read(history.TABLE).collect()}


def test_changes_absences_and_repeats(wh):
    first = [("A", 1, "a", "N"), ("B", 2, None, None), ("B", 2, None, None), ("C", 3, "c", "N")]
    assert deliver(wh, Y1, *first) == {("A", "N", Y1, None), ("B", None, Y1, None), ("C", "N", Y1, None)}
    second = [("A", 1, "a", "S"), ("B", 2, None, None)]
    expected = {("A", "N", Y1, Y2), ("A", "S", Y2, None), ("B", None, Y1, None), ("C", "N", Y1, Y2)}
    assert deliver(wh, Y2, *second) == expected
    assert deliver(wh, Y2, *second) == expected
    assert deliver(wh, Y3, *first) == {
        ("A", "N", Y1, Y2), ("A", "S", Y2, Y3), ("A", "N", Y3, None), ("B", None, Y1, None),
        ("C", "N", Y1, Y2), ("C", "N", Y3, None)}
    with pytest.raises(history.OutdatedDelivery):
        deliver(wh, Y2, *second)


def test_corrected_delivery_replaces_that_of_its_day(wh):
    deliver(wh, Y1, ("A", 1, "a", "N"), ("B", 2, "b", "N"))
    deliver(wh, Y2, ("B", 2, "b", "S"))
    assert deliver(wh, Y2, ("A", 1, "a", "N"), ("B", 2, "b", "N")) == {("A", "N", Y1, None), ("B", "N", Y1, None)}
    assert deliver(wh, Y3) == {("A", "N", Y1, Y3), ("B", "N", Y1, Y3)}


def test_vehicles_count_for_the_period_of_their_day(spark, wh):
    deliver(wh, Y1, ("A", 1, "a", "N"))
    deliver(wh, Y2, ("A", 1, "a", "S"))
    fields = ", ".join(f"{c} int" for c in schemas.VEHICLE_COLUMNS)
    rows = [("A", day, *[n] + [None] * 10) for day, n in (
        ("2009-12-31", 1), ("2010-01-01", 2), ("2011-12-31", 4), ("2012-01-01 00:00:00", 8), (None, 16), ("2012-02-30", 32))]
    counts = spark.createDataFrame(rows, f"{schemas.COUNT_AUTHORITY} string, count_date string, {fields}")
    got = {r["region_ons_code"]: r["vehicles"] for r in history.vehicles_by_period(wh.read(history.TABLE), counts).collect()}
    assert got == {"N": 6, "S": 8}
