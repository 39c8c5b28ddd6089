"""Golden test on a hand-made edge fixture in the raw file formats.

All rows are made up for the test.  They cover a plain match, the opposite
direction on the same road and hour, NULL junctions, a report exactly a day
away, a description holding a colon, ties, an authority without reports, one
missing from the lookup, and a report after midnight.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roadstar import schemas
from roadstar.operators.reshape import MixedValueTypes, unpivot_checked
from roadstar.plans import dimensions as dims
from roadstar.plans import facts, loading
from roadstar.sources import inputs
from roadstar.sources.warehouse import Warehouse

HEADER = ("count_point_id,direction_of_travel,year,count_date,hour,local_authoirty_ons_code,road_name,"
          "road_category,road_type,start_junction_road_name,end_junction_road_name,easting,northing,"
          "latitude,longitude,link_length_km,link_length_miles,pedal_cycles,two_wheeled_motor_vehicles,"
          "cars_and_taxis,buses_and_coaches,lgvs,hgvs_2_rigid_axle,hgvs_3_rigid_axle,"
          "hgvs_4_or_more_rigid_axle,hgvs_3_or_4_articulated_axle,hgvs_5_articulated_axle,"
          "hgvs_6_articulated_axle,all_hgvs,all_motor_vehicles")
COUNTS = """\
1,N,2015,2015-03-01 00:00:00,7,E06000001,A1,PA,Major,J1,J2,1,1,54.1,-1.1,1.6,1.0,1,2,100,4,5,1,1,1,1,1,1,6,117
1,S,2015,2015-03-01 00:00:00,7,E06000001,A1,PA,Major,J1,J2,1,1,54.1,-1.1,1.6,1.0,1,2,200,4,5,1,1,1,1,1,1,6,217
2,E,2015,2015-03-01 00:00:00,8,E06000001,U,MCU,Minor,,,2,2,54.2,-1.2,,,1,2,300,4,5,1,1,1,1,1,1,6,317
3,W,2015,2015-03-03 00:00:00,7,E06000001,A2,PA,Major,J3,J4,3,3,54.3,-1.3,1.6,1.0,1,2,400,4,5,1,1,1,1,1,1,6,417
4,N,2015,2015-03-01 00:00:00,12,E06000002,A3,TA,Major,J5,J6,4,4,54.4,-1.4,1.6,1.0,,0,500,4,5,1,1,1,1,1,1,6,515
5,N,2015,2015-03-01 00:00:00,9,E06000003,A4,TA,Major,J7,J8,5,5,54.5,-1.5,1.6,1.0,1,2,600,4,5,1,1,1,1,1,1,6,617
6,N,2015,2015-03-01 00:00:00,7,E06000002,A1,PA,Major,J1,J2,6,6,54.6,-1.6,1.6,1.0,1,2,700,4,5,1,1,1,1,1,1,6,717
7,N,2015,2015-03-01 00:00:00,23,E06000009,A5,PA,Major,J9,J10,7,7,54.7,-1.7,1.6,1.0,1,2,800,4,5,1,1,1,1,1,1,6,817
"""
WEATHER = """\
Weather in the area E06000001 on 01/03/2015 at 06:30 was: Fine
Weather in the area E06000001 on 02/03/2015 at 07:00 was: Rain
Weather in the area E06000002 on 01/03/2015 at 11:00 was: Fog
Weather in the area E06000002 on 01/03/2015 at 13:00 was: Snow
Weather in the area E06000002 on 01/03/2015 at 12:00 was: Other: hail
Weather in the area E06000009 on 02/03/2015 at 00:15 was: Fine
"""
AUTHORITIES = """\
local_authority_ons_code,local_authority_id,local_authority_name,region_ons_code
E06000001,1,Alderby,E12000001
E06000002,2,Birchford,E12000001
E06000003,3,Cedarton,E12000002
E06000009,9,Orphanby,E12000099
"""
REGIONS = """\
region_id,region_name,region_ons_code
1,North,E12000001
2,South,E12000002
3,Empty,E12000003
"""


@pytest.fixture(scope="module")
def raw_dir():
    d = tempfile.mkdtemp(prefix="roadstar-golden-")
    files = {"mainData1.csv": HEADER + "\n" + COUNTS, "weather.txt": WEATHER,
             "authorities1.csv": AUTHORITIES, "regions1.csv": REGIONS}
    for name, text in files.items():
        with open(os.path.join(d, name), "w") as fh:
            fh.write(text)
    return d


@pytest.fixture(scope="module")
def frames(spark, raw_dir):
    return {
        "counts": inputs.counts(spark, raw_dir, inputs.RAW),
        "lines": inputs.weather_lines(spark, raw_dir, inputs.RAW),
        "authorities": inputs.authorities(spark, raw_dir, inputs.RAW),
        "regions": inputs.regions(spark, raw_dir, inputs.RAW),
    }


def test_dimensions(spark, frames):
    ra = dims.region_authority_dim(frames["authorities"], frames["regions"]).collect()
    assert sorted(r["local_authority_name"] for r in ra) == ["Alderby", "Birchford", "Cedarton"]
    road = dims.road_dim(frames["counts"]).orderBy("D_road_id").collect()
    assert [(r["D_road_id"], r["road_name"]) for r in road] == [
        (1, "A1"), (2, "A2"), (3, "A3"), (4, "A4"), (5, "A5"), (6, "U")]
    time_ids = {r["D_time_id"]: r["dayOfWeek"] for r in dims.time_dim(frames["counts"]).collect()}
    assert sorted(time_ids) == [1425193200, 1425196800, 1425200400, 1425211200, 1425250800, 1425366000]
    assert time_ids[1425250800] == 0 and time_ids[1425366000] == 2
    weather = dims.weather_dim(frames["lines"]).orderBy("D_weather_id").collect()
    assert [r["description"] for r in weather] == ["Fine", "Fog", "Rain", "Snow", "hail"]


def test_compatible_facts(spark, frames):
    road, weather = dims.road_dim(frames["counts"]), dims.weather_dim(frames["lines"])
    f = facts.rides_facts(frames["counts"], frames["lines"], road, weather)
    names = {r["D_weather_id"]: r["description"] for r in weather.collect()}
    rows = f.collect()
    assert len(rows) == 33
    assert sum(1 for r in rows if r["vehicle_count"] is None) == 1
    by_weather = {}
    for r in rows:
        by_weather[names[r["D_weather_id"]]] = by_weather.get(names[r["D_weather_id"]], 0) + (r["vehicle_count"] or 0)
    assert by_weather == {"Fine": 936, "Fog": 515}
    loss = {r["fate"]: r["count_rows"] for r in
            facts.fact_row_loss(frames["counts"], frames["lines"], weather).collect()}
    assert loss == {"null_road_part": 1, "no_report_within_day": 2, "lost_in_ranking": 2, "kept": 3}


def test_lossless_facts(spark, frames):
    road, weather = dims.road_dim(frames["counts"]), dims.weather_dim(frames["lines"])
    f = facts.rides_facts_lossless(frames["counts"], frames["lines"], road, weather)
    rows = f.collect()
    assert len(rows) == 88
    assert sum(r["vehicle_count"] or 0 for r in rows) == 3741
    names = {r["D_weather_id"]: r["description"] for r in weather.collect()}
    per_row = {}
    for r in rows:
        per_row[(r["direction_of_travel"], r["D_road_id"], r["D_time_id"], r[schemas.COUNT_AUTHORITY])] = (
            names.get(r["D_weather_id"]))
    # The nearest report of point 4 reads "Other: hail", which the dimension holds as "hail".
    assert per_row[("N", 3, 1425211200, "E06000002")] == "hail"
    assert per_row[("N", 1, 1425193200, "E06000001")] == "Fine"
    assert per_row[("S", 1, 1425193200, "E06000001")] == "Fine"
    assert per_row[("N", 1, 1425193200, "E06000002")] == "Fog"
    assert per_row[("W", 2, 1425366000, "E06000001")] is None


def test_lossless_reports_need_two_colons(spark, frames):
    # Made-up lines: the nearer one ends after its time, the farther one in a further colon.
    lines = spark.createDataFrame([("Weather in the area E06000001 on 01/03/2015 at 07:01",),
                                   ("Weather in the area E06000001 on 01/03/2015 at 07:30 was: Dry:",)], "value string")
    weather = dims.weather_dim(lines)
    rides = facts.rides_facts_lossless(frames["counts"].where("count_point_id = 1"), lines, dims.road_dim(frames["counts"]), weather)
    assert {r["description"] for r in rides.join(weather, "D_weather_id", "left").collect()} == {"Dry"}


def test_full_load_from_raw_files(spark, frames):
    name = "golden_" + os.urandom(4).hex()
    wh = Warehouse(spark, name, tempfile.mkdtemp(prefix="roadstar-wh-") + f"/{name}.db")
    load = loading.StarLoad.from_frames(spark, wh, frames["counts"], frames["lines"],
                                        frames["authorities"], frames["regions"])
    counts = {r["table_name"]: r["row_count"] for r in load.run().collect()}
    assert counts == {"d_region_authority": 3, "d_road": 6, "d_time": 6, "d_vehicle_type": 11,
                      "d_weather": 5, "f_rides": 33}


def test_glob_with_no_match_fails(spark, raw_dir):
    with pytest.raises(Exception):
        inputs.read_csv_glob(spark, f"{raw_dir}/nothing*.csv", schemas.REGIONS_SCHEMA).count()


def test_missing_column_is_named(spark, raw_dir):
    with pytest.raises(schemas.SchemaMismatch, match="region_id"):
        schemas.conform(inputs.regions(spark, raw_dir, inputs.RAW).drop("region_id"), schemas.REGIONS_SCHEMA)


def test_mixed_value_types_fail_before_rows(spark, frames):
    bad = frames["counts"].withColumn("lgvs", F.col("lgvs").cast("double"))
    with pytest.raises(MixedValueTypes):
        unpivot_checked(bad, ["count_point_id"], schemas.VEHICLE_COLUMNS, "vehicle_type", "vehicle_count")


# Made-up count and report rows for the time and distance edges.
def test_time_and_distance_edges(spark):
    from roadstar.functions import counts as cf
    rows = [("2015-03-01", 24, 2015), ("2015-03-01 00:00:00", None, 2015), (None, 7, 2015),
            ("2015-03-02", 0, 2016), ("2015-03-02", 0, 2014), ("2015-02-31", 7, 2015)]
    df = spark.createDataFrame(rows, "count_date string, hour int, year int")
    got = {(r["D_time_id"], r["year"]) for r in dims.time_dim(df).collect()}
    # Hour 24 of 1 March and hour 0 of 2 March are the same instant but distinct slots.
    assert got == {(1425254400, 2015), (1425254400, 2014)}
    times = [r[0] for r in df.select(cf.count_time()).collect()]
    assert times == [1425254400, None, None, 1425254400, 1425254400, None]
    lines = spark.createDataFrame([
        ("Weather in the area X on 01/03/2015 at 00:00 was: Fine",),
        ("Weather in the area X on 01/03/2015 at 23:59 was: Rain:",),
        ("",), ("short line",), ("Weather in the area X on 31/02/2015 at 10:00 was: Fog",),
    ], "value string")
    parsed = facts.parsed_reports(lines).collect()
    assert [r["timestamp"] for r in parsed] == [1425168000, 1425254340, None, None, None]
    assert [r["description"] for r in parsed][:2] == ["Fine", "Rain"]
    assert [r["description"] for r in dims.weather_descriptions(lines).collect()][:2] == ["Fine", "Rain"]
    probes = spark.createDataFrame([("X", 1425168000 + 86399), ("X", 1425254340)], "ons string, t bigint")
    events = spark.createDataFrame([("X", 1425168000, "a")], "ons string, et bigint, d string")
    from roadstar.operators.temporal import nearest_event
    near = {r["t"]: r["distance"] for r in nearest_event(probes, events, "ons", "t", "et", 86400, ["d"]).collect()}
    assert near == {1425168000 + 86399: 86399, 1425254340: 86340}
    far = spark.createDataFrame([("X", 1425168000 + 86400)], "ons string, t bigint")
    assert nearest_event(far, events, "ons", "t", "et", 86400, ["d"]).first()["distance"] is None


def test_jobs_run_on_raw_files(spark, raw_dir):
    """Any job takes a folder of raw archive files as its location."""
    from roadstar.plans import quality
    loaded = {r["table_name"]: r["row_count"] for r in loading.load_warehouse(spark, raw_dir).collect()}
    assert loaded["f_rides"] == 33 and loaded["d_road"] == 6
    orphans = {r[schemas.COUNT_AUTHORITY] for r in quality.orphan_count_authorities(spark, raw_dir).collect()}
    assert orphans == set()
    mismatches = {(r["kind"], r["code"]) for r in quality.region_authority_mismatches(spark, raw_dir).collect()}
    assert mismatches == {("authority_without_region", "E06000009"), ("region_without_authority", "E12000003")}
