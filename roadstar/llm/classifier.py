"""Quality classifier: logistic regression on hashed word n-grams.

Words and runs of punctuation are tokens; every token and every pair of neighbours is
hashed to a column, with its share of the text as value.  One more column holds the
share of pairs that repeat an earlier pair, which gives looping texts away whatever
their words.  The model learns with follow-the-regularised-leader updates, one labelled
document at a time, and a score is a sparse dot product.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.session import prepare

TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Columns for n-grams; the last two hold repeated pairs and the constant.
COLUMNS = 2 ** 18
#: Labelled documents that a fit reads at most, chosen by a hash of their id.
MOST_EXAMPLES = 8000
#: A small set of examples is passed over more often, for this many updates in all.
LEAST_UPDATES = 30_000
#: Scores from here on count as label 1.
THRESHOLD = 0.3
_KNOWN_WORDS = 500_000


class _WordHashes(dict):
    """Hashes of the words seen lately."""

    def __missing__(self, word: str) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        value = self[word] = zlib.crc32(word.encode("utf-8", "replace"))
        return value


def hashed(text: str | None, hashes: dict[str, int]) -> tuple[np.ndarray, float, float]:
    """Column of every n-gram in a text, the value each adds there, and the share of
    repeated pairs."""
    tokens = TOKEN.findall(text or "")
    if not tokens:
        return np.empty(0, np.int64), 0.0, 0.0
    single = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    pairs = single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    columns = np.concatenate([single % COLUMNS, (pairs >> np.uint64(40)) % COLUMNS]).astype(np.int64)
    pairs.sort()
    return columns, 1.0 / len(tokens), np.count_nonzero(pairs[1:] == pairs[:-1]) / len(tokens)


def probability(text: str | None, weights: np.ndarray, hashes: dict[str, int]) -> float:
    """Probability of label 1; an empty text has only the constant."""
    columns, share, repeated = hashed(text, hashes)
    return float(_logistic(weights[columns].sum(dtype=np.float64) * share + weights[COLUMNS] * repeated
                           + weights[COLUMNS + 1]))


def fit(texts: list[str], labels: list[int], alpha: float = 0.5, beta: float = 1.0,
        l1: float = 1e-3, l2: float = 1e-3) -> np.ndarray:
    """Weights after ``LEAST_UPDATES`` updates or more, in whole passes over the examples."""
    hashes, examples = _WordHashes(), []
    for text, label in zip(texts, labels):
        columns, share, repeated = hashed(text, hashes)
        ids, counts = np.unique(columns, return_counts=True)
        examples.append((np.append(ids, [COLUMNS, COLUMNS + 1]), np.append(counts * share, [repeated, 1.0]), label))
    z, n = np.zeros(COLUMNS + 2), np.zeros(COLUMNS + 2)

    def weights(ids) -> np.ndarray:
        zi = z[ids]
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(n[ids])) / alpha + l2))

    for _ in range(-(-LEAST_UPDATES // len(examples))):
        for ids, values, label in examples:
            w = weights(ids)
            gradient = (_logistic(w @ values) - label) * values
            grown = n[ids] + gradient ** 2
            z[ids] += gradient - (np.sqrt(grown) - np.sqrt(n[ids])) / alpha * w
            n[ids] = grown
    return weights(slice(None)).astype(np.float32)


def _logistic(x: float) -> float:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


def held_out(doc_id: str = "doc_id"):
    """Whether a document belongs to the fifth that no fit may read."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> np.ndarray:
    """Fit on the documents that ``labels`` (doc_id, quality) marks 0 or 1.

    The fit runs in one task, over at most ``most_examples`` whole documents outside
    the held-out fifth.  Without any labelled document every score is 0.5.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out())
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most_examples))
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        # Examples come in a random but repeatable order.
        order = np.argsort([zlib.crc32(b"%d" % i) for i in rows["doc_id"]], kind="stable")
        rows = rows.iloc[order]
        return pd.DataFrame({"weights": [fit(list(rows["text"]), list(rows["quality"])).tobytes()]})

    model = examples.groupBy(F.lit(0).alias("one")).applyInPandas(learn, "weights binary").collect()
    return np.frombuffer(bytes(model[0]["weights"]), np.float32) if model else np.zeros(COLUMNS + 2, np.float32)


def with_score(docs: DataFrame, weights: np.ndarray, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 for every whole text, NULL read as empty."""
    model = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes, w = _WordHashes(), model.value
        for texts in batches:
            yield pd.Series([probability(t, w, hashes) for t in texts], dtype="float64")

    return docs.withColumn(score, score_texts(F.col(text)))


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones.

    Returns doc_id, held_out (never used for learning), score (0 to 1, higher is
    better) and predicted (1 from ``THRESHOLD`` on).
    """
    prepare(spark)
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    weights = fit_quality(docs, spark.read.parquet(f"{location}/labels.parquet"))
    return with_score(docs, weights).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose score reaches ``THRESHOLD``, with the same columns."""
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.col("text").alias("text"))
    return with_score(whole, fit_quality(docs, labels)).where(F.col("score") >= THRESHOLD).select("doc.*")
