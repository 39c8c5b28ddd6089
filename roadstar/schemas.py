"""Input and warehouse schemas, the road key and the vehicle classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The eleven vehicle classes of a count row with their fixed dimension ids,
# in the order the vehicle-type dimension numbers them.
VEHICLE_TYPES = [
    (1, "pedal_cycles"),
    (2, "two_wheeled_motor_vehicles"),
    (3, "cars_and_taxis"),
    (4, "buses_and_coaches"),
    (5, "lgvs"),
    (6, "hgvs_2_rigid_axle"),
    (7, "hgvs_3_rigid_axle"),
    (8, "hgvs_4_or_more_rigid_axle"),
    (9, "hgvs_3_or_4_articulated_axle"),
    (10, "hgvs_5_articulated_axle"),
    (11, "hgvs_6_articulated_axle"),
]
VEHICLE_COLUMNS = [name for _, name in VEHICLE_TYPES]
HGV_COLUMNS = [c for c in VEHICLE_COLUMNS if c.startswith("hgvs_")]
MOTOR_COLUMNS = [c for c in VEHICLE_COLUMNS if c != "pedal_cycles"]

# The five text columns that identify a road link.
ROAD_KEY = [
    "road_name",
    "road_category",
    "road_type",
    "start_junction_road_name",
    "end_junction_road_name",
]

# The authority column of the count files keeps its source spelling.
COUNT_AUTHORITY = "local_authoirty_ons_code"

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("count_point_id", _L),
        T.StructField("direction_of_travel", _S),
        T.StructField("year", _I),
        T.StructField("count_date", _S),
        T.StructField("hour", _I),
        T.StructField(COUNT_AUTHORITY, _S),
    ]
    + [T.StructField(c, _S) for c in ROAD_KEY]
    + [T.StructField(c, _D) for c in ("easting", "northing", "latitude", "longitude",
                                       "link_length_km", "link_length_miles")]
    + [T.StructField(c, _I) for c in VEHICLE_COLUMNS]
    + [T.StructField("all_hgvs", _I), T.StructField("all_motor_vehicles", _I)]
)

# Columns the warehouse builds read from the counts, with their required types.
COUNTS_USED = T.StructType(
    [
        T.StructField("count_point_id", _L),
        T.StructField("direction_of_travel", _S),
        T.StructField("year", _I),
        T.StructField("count_date", _S),
        T.StructField("hour", _I),
        T.StructField(COUNT_AUTHORITY, _S),
    ]
    + [T.StructField(c, _S) for c in ROAD_KEY]
    + [T.StructField(c, _I) for c in VEHICLE_COLUMNS]
)

AUTHORITIES_SCHEMA = T.StructType([
    T.StructField("local_authority_ons_code", _S),
    T.StructField("local_authority_id", _L),
    T.StructField("local_authority_name", _S),
    T.StructField("region_ons_code", _S),
])

REGIONS_SCHEMA = T.StructType([
    T.StructField("region_id", _L),
    T.StructField("region_name", _S),
    T.StructField("region_ons_code", _S),
])

WEATHER_LOG_SCHEMA = T.StructType([T.StructField("value", _S)])

# Warehouse tables, in column order.
D_REGION_AUTHORITY = T.StructType([T.StructField(c, _S) for c in (
    "region_id", "region_name", "region_ons_code",
    "local_authority_ons_code", "local_authority_id", "local_authority_name")])
D_ROAD = T.StructType([T.StructField("D_road_id", _L)] + [T.StructField(c, _S) for c in ROAD_KEY])
D_TIME = T.StructType([T.StructField("D_time_id", _L)] + [
    T.StructField(c, _I) for c in ("year", "month", "day", "hour", "dayOfWeek")])
D_VEHICLE_TYPE = T.StructType([T.StructField("D_vehicle_type_id", _L), T.StructField("name", _S)])
D_WEATHER = T.StructType([T.StructField("D_weather_id", _L), T.StructField("description", _S)])
F_RIDES = T.StructType([
    T.StructField("direction_of_travel", _S),
    T.StructField(COUNT_AUTHORITY, _S),
    T.StructField("vehicle_count", _I),
    T.StructField("D_time_id", _L),
    T.StructField("D_weather_id", _L),
    T.StructField("D_road_id", _L),
    T.StructField("D_vehicle_type_id", _L),
])

WAREHOUSE_TABLES = {
    "d_region_authority": D_REGION_AUTHORITY,
    "d_road": D_ROAD,
    "d_time": D_TIME,
    "d_vehicle_type": D_VEHICLE_TYPE,
    "d_weather": D_WEATHER,
    "f_rides": F_RIDES,
}


class SchemaMismatch(ValueError):
    """A required column is missing or has a type that cannot stand in."""


def conform(df: DataFrame, required: T.StructType, *, exact_types: bool = True) -> DataFrame:
    """Check that ``df`` carries every column of ``required`` and select them.

    Runs on the driver against the plan's schema, before any row is read.
    Extra columns are dropped.  With ``exact_types`` a column of another type
    is an error; otherwise it is cast to the required type.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in required.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"missing column(s): {', '.join(missing)}")
    wrong = [
        f"{f.name} is {present[f.name].simpleString()}, expected {f.dataType.simpleString()}"
        for f in required.fields
        if present[f.name] != f.dataType
    ]
    if wrong and exact_types:
        raise SchemaMismatch("; ".join(wrong))
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in required.fields])
