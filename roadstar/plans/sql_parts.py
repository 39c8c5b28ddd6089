"""Shared DuckDB SQL fragments for the reference SQL beside each job.

The reference SQL states what a job returns in plain set-based terms (often
by brute force, e.g. forming every count/report pair), over views named like
the input tables: ``traffic_counts``, ``weather_log``, ``authorities`` and
``regions``.  The tests run it with DuckDB and compare results with the Spark
job, so the two implementations check each other.
"""

# Count rows with their count time: the yyyy-MM-dd day of count_date's first
# ten characters at 00:00 UTC plus ``hour`` hours, in epoch seconds.
TIMED_COUNTS = """
timed AS (
  SELECT *,
         CAST(try_strptime(substr(count_date, 1, 10), '%Y-%m-%d') AS DATE) AS count_day,
         CAST(datediff('day', DATE '1970-01-01',
                       CAST(try_strptime(substr(count_date, 1, 10), '%Y-%m-%d') AS DATE)) AS BIGINT) * 86400
           + CAST(hour AS BIGINT) * 3600 AS count_time
  FROM traffic_counts
)"""

# Every weather line as the fact load reads it: authority token 4, the time of
# tokens 6 and 8, and the third ':' field trimmed of spaces.
PARSED_REPORTS = """
parsed AS (
  SELECT value,
         string_split(value, ' ')[5] AS ons,
         CAST(epoch(try_strptime(string_split(value, ' ')[7] || ' ' || string_split(value, ' ')[9],
                                 '%d/%m/%Y %H:%M')) AS BIGINT) AS report_time,
         trim(string_split(value, ':')[3], ' ') AS description
  FROM weather_log
)"""

# How the weather dimension reads a line: the last non-empty ':' field, stripped of
# characters at or below U+0020.
WEATHER_DESCRIPTION = r"""regexp_replace(regexp_extract(regexp_replace(value, ':+$', ''), '([^:]*)$', 1),
                 '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"""

# The weather dimension: every line's description, densely numbered in code point order.
WEATHER_DIM = """
d_weather AS (
  SELECT CAST(dense_rank() OVER (ORDER BY description) AS BIGINT) AS D_weather_id, description
  FROM (SELECT DISTINCT """ + WEATHER_DESCRIPTION + """ AS description FROM weather_log)
)"""

# The road dimension: distinct five-part keys numbered in key order, NULL first.
ROAD_DIM = """
d_road AS (
  SELECT CAST(dense_rank() OVER (ORDER BY road_name NULLS FIRST, road_category NULLS FIRST,
                                           road_type NULLS FIRST, start_junction_road_name NULLS FIRST,
                                           end_junction_road_name NULLS FIRST) AS BIGINT) AS D_road_id,
         road_name, road_category, road_type, start_junction_road_name, end_junction_road_name
  FROM (SELECT DISTINCT road_name, road_category, road_type, start_junction_road_name,
                        end_junction_road_name FROM traffic_counts)
)"""

# Vehicles of a row: the eleven class counts with NULLs skipped.
VEHICLES = """(coalesce(pedal_cycles, 0) + coalesce(two_wheeled_motor_vehicles, 0)
  + coalesce(cars_and_taxis, 0) + coalesce(buses_and_coaches, 0) + coalesce(lgvs, 0)
  + coalesce(hgvs_2_rigid_axle, 0) + coalesce(hgvs_3_rigid_axle, 0)
  + coalesce(hgvs_4_or_more_rigid_axle, 0) + coalesce(hgvs_3_or_4_articulated_axle, 0)
  + coalesce(hgvs_5_articulated_axle, 0) + coalesce(hgvs_6_articulated_axle, 0))::BIGINT"""

# The vehicle classes with their dimension ids.
VEHICLE_TYPE_DIM = """
d_vehicle_type AS (
  SELECT * FROM (VALUES
    (1::BIGINT, 'pedal_cycles'), (2, 'two_wheeled_motor_vehicles'), (3, 'cars_and_taxis'),
    (4, 'buses_and_coaches'), (5, 'lgvs'), (6, 'hgvs_2_rigid_axle'), (7, 'hgvs_3_rigid_axle'),
    (8, 'hgvs_4_or_more_rigid_axle'), (9, 'hgvs_3_or_4_articulated_axle'),
    (10, 'hgvs_5_articulated_axle'), (11, 'hgvs_6_articulated_axle')
  ) AS v(D_vehicle_type_id, name)
)"""

VEHICLE_COLUMN_LIST = """pedal_cycles, two_wheeled_motor_vehicles, cars_and_taxis, buses_and_coaches,
  lgvs, hgvs_2_rigid_axle, hgvs_3_rigid_axle, hgvs_4_or_more_rigid_axle,
  hgvs_3_or_4_articulated_axle, hgvs_5_articulated_axle, hgvs_6_articulated_axle"""

# Region of an authority code: distinct authority rows joined to regions.
AUTHORITY_REGION = """
auth_region AS (
  SELECT DISTINCT a.local_authority_ons_code, r.region_ons_code, r.region_name
  FROM authorities a JOIN regions r ON a.region_ons_code = r.region_ons_code
)"""
