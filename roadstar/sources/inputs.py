"""Readers for the four inputs of a warehouse load.

An input location holds the count table, the authority and region lookups and
the weather log.  They may be Parquet tables (``traffic_counts.parquet`` and so
on) or the raw files of a traffic archive: ``mainData*.csv``,
``authorities*.csv``, ``regions*.csv`` with a header row, and ``weather.txt``
with one report per line.  Either way the readers return DataFrames with the
schemas in :mod:`roadstar.schemas`, so every job sees the same columns and any
job runs on either kind of location.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstar import schemas
from roadstar.session import prepare, scratch_path

PARQUET = "parquet"
RAW = "raw"


def _parquet(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def read_csv_text(spark: SparkSession, pattern: str, schema: T.StructType) -> DataFrame:
    """Every CSV file matching ``pattern`` as one table of text, with the ``file`` of each row.

    Columns are told apart by each file's own header: files with the same header are read
    together.  An unquoted empty field is NULL and a quoted one is empty text.  A missing
    column and a pattern that matches nothing are errors.
    """
    reader = spark.read.options(header=True, escape='"', nullValue="\u0001", mode="FAILFAST")
    files = [unquote(f) for f in spark.read.text(pattern).inputFiles()]
    with ThreadPoolExecutor(8) as pool:  # one short read of the first line for each file
        headers = list(pool.map(lambda f: tuple(reader.csv(f).columns), files))
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    parts = []
    for header in sorted(set(headers)):
        raw = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in header])).csv(
            [f for f, h in zip(files, headers) if h == header])
        schemas.conform(raw, texts)
        parts.append(raw.select(*texts.fieldNames(), F.col("_metadata.file_path").alias("file")))
    return reduce(DataFrame.unionByName, parts)


def read_csv_glob(spark: SparkSession, pattern: str, schema: T.StructType) -> DataFrame:
    """Every CSV file matching ``pattern`` as one table of ``schema``; an unreadable number fails the read."""
    return schemas.conform(read_csv_text(spark, pattern, schema), schema, exact_types=False)


def split_readable(text: DataFrame, schema: T.StructType, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows of ``text`` that fit ``schema``, and the others with their file and the reason.

    With ``folder`` all rows are read and checked once and kept there in columns, for jobs
    that go through them several times.
    """
    names = schema.fieldNames()
    rows = text.select("file", F.struct(*names).alias("text"), *[F.col(f.name).try_cast(f.dataType).alias(f.name)
                                                                 for f in schema.fields])
    reason = F.coalesce(*[F.when(F.col(f"text.{f.name}").isNotNull() & F.col(f.name).isNull(), F.lit(f"unreadable {f.name}"))
                          for f in schema.fields if not isinstance(f.dataType, T.StringType)])
    rows = rows.withColumn("reason", reason)
    if folder:
        # Only unreadable rows need their text, and the name of their file.
        rows.withColumns({c: F.when(F.col("reason").isNotNull(), F.col(c)) for c in ("file", "text")}).write.parquet(folder)
        rows = text.sparkSession.read.parquet(folder)
    return (rows.where(F.col("reason").isNull()).select(*names),
            rows.where(F.col("reason").isNotNull()).select("file", "reason", "text.*"))


def raw_counts(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Readable and unreadable rows of the raw count files at ``location``, which are read once."""
    return split_readable(read_csv_text(spark, f"{location.rstrip('/')}/mainData*.csv", schemas.COUNTS_SCHEMA),
                          schemas.COUNTS_SCHEMA, scratch_path(prepare(spark), "raw-counts"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file, in column ``value``."""
    return spark.read.text(path)


def _read(spark: SparkSession, location: str, table: str, fmt: str | None, raw) -> DataFrame:
    """``table`` at ``location`` in the chosen or detected format.

    An explicit ``fmt`` wins, then the session setting ``spark.roadstar.input.format``;
    otherwise the Parquet table is used when it exists and the raw files when not.
    """
    prepare(spark)
    chosen = fmt or spark.conf.get("spark.roadstar.input.format", None)
    if chosen == RAW:
        return raw()
    try:
        return _parquet(spark, location, table)
    except AnalysisException as error:
        if chosen == PARQUET or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return raw()


def counts(spark: SparkSession, location: str, fmt: str | None = None) -> DataFrame:
    base = location.rstrip("/")
    return _read(spark, location, "traffic_counts", fmt,
                 lambda: read_csv_glob(spark, f"{base}/mainData*.csv", schemas.COUNTS_SCHEMA))


def authorities(spark: SparkSession, location: str, fmt: str | None = None) -> DataFrame:
    base = location.rstrip("/")
    return _read(spark, location, "authorities", fmt,
                 lambda: read_csv_glob(spark, f"{base}/authorities*.csv", schemas.AUTHORITIES_SCHEMA))


def regions(spark: SparkSession, location: str, fmt: str | None = None) -> DataFrame:
    base = location.rstrip("/")
    return _read(spark, location, "regions", fmt,
                 lambda: read_csv_glob(spark, f"{base}/regions*.csv", schemas.REGIONS_SCHEMA))


def weather_lines(spark: SparkSession, location: str, fmt: str | None = None) -> DataFrame:
    base = location.rstrip("/")
    lines = _read(spark, location, "weather_log", fmt,
                  lambda: read_text_lines(spark, f"{base}/weather.txt"))
    return lines.select(F.col("value").cast("string"))
