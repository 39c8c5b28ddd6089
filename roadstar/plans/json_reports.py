"""Weather reports that arrive as JSON, in an old and a new form.

Old: ``{"district": ..., "time": <epoch seconds>, "weather": <text>}``.
New: ``{"district": ..., "time": "2015-03-01T07:30:00Z", "weather": {"text": <text>, ...}}``.
Both may hold further fields, which the load keeps without knowing them, so a field that
comes to matter later can be read from the reports stored before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.sources.warehouse import Warehouse

OBSERVATIONS, QUARANTINE = "json_observations", "json_quarantine"


def _other_fields(of: F.Column, known: list[str]) -> F.Column:
    """The fields of a JSON object but for the ``known`` ones; NULL if none is left."""
    fields = F.map_filter(of.try_cast("map<string,variant>"), lambda name, _: ~name.isin(known))
    return F.when(F.size(fields) > 0, F.to_variant_object(fields))


def split_json_reports(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reports with their unknown fields as JSON text, and lines that are no report with a reason."""
    def read(path: str, kind: str) -> F.Column:
        return F.try_variant_get("json", path, kind)

    in_object = F.col("weather_kind").startswith("OBJECT")
    read_lines = lines.select("value", F.try_parse_json("value").alias("json")).withColumn(
        "weather_kind", F.schema_of_variant(read("$.weather", "variant"))).select(
        "value", "json", read("$.district", "string").alias("authority_code"),
        F.coalesce(F.timestamp_seconds(read("$.time", "bigint")),
                   F.try_to_timestamp(read("$.time", "string"), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))).alias("report_time"),
        F.when(in_object, read("$.weather.text", "string")).when(
            F.col("weather_kind") == "STRING", read("$.weather", "string")).alias("description"),
        _other_fields(F.col("json"), ["district", "time", "weather"]).alias("other"),
        F.when(in_object, _other_fields(read("$.weather", "variant"), ["text"])).alias("weather"))
    reason = (F.when(F.col("json").isNull(), "no_json")
              .when(F.coalesce(F.col("authority_code"), F.lit("")) == "", "no_authority")
              .when(F.col("report_time").isNull(), "bad_time").when(F.col("description").isNull(), "no_description"))
    tagged = read_lines.withColumn("reason", reason)
    accepted = tagged.where("reason IS NULL").select(
        "authority_code", "report_time", "description", F.to_json("other").alias("other_fields"),
        F.to_json("weather").alias("other_weather_fields"))
    return accepted, tagged.where("reason IS NOT NULL").select("value", "reason")


def load_json_reports(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Store the reports and the quarantine of ``lines``; returns the stored reports."""
    accepted, rejected = split_json_reports(lines)
    wh.replace(OBSERVATIONS, accepted, schema=accepted.schema)
    wh.replace(QUARANTINE, rejected, schema=rejected.schema)
    return wh.read(OBSERVATIONS)


def with_weather_field(reports: DataFrame, name: str) -> DataFrame:
    """Stored reports with one of the kept fields of their weather as a text column; NULL where it is absent."""
    kept = F.try_variant_get(F.parse_json("other_weather_fields"), f"$.{name}", "string")
    return reports.select("authority_code", "report_time", "description", kept.alias(name))
