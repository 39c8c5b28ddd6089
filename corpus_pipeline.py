"""Pipeline from raw documents to training tokens.

Each stage takes (spark, docs, location) and returns a DataFrame, which is written and
read again before the next stage.  All stages but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm import classifier, credentials, mixing, neardup, pieces
from roadstar.session import prepare, scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return classifier.good_documents(docs, spark.read.parquet(f"{location}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return neardup.without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Replace credentials in the texts by a placeholder."""
    return credentials.masked_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Cut or repeat every source to its share of the words."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Turn every text into piece ids: doc_id, lang, source, piece_ids and n_pieces."""
    encoded = pieces.with_pieces(docs.select("doc_id", "lang", "source", "text"), pieces.read_vocabulary())
    return encoded.select("doc_id", "lang", "source", "piece_ids", F.size("piece_ids").alias("n_pieces"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("source mixing", mix_sources),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents at ``location``."""
    prepare(spark)
    docs = spark.read.parquet(f"{location}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, location).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
