"""Document fingerprints by consistent weighted sampling.

The terms of a text are its five-word shingles, weighted by how often they occur.  For
every sample each term draws two gamma values r and c and a uniform one b, which depend
on the term alone.  A weight w falls into step t = floor(log(w) / r + b) and gives the
term the value c * exp(-r * (t - b + 1)); the term with the smallest value is the sample.
Two texts agree in a sample with a probability equal to their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.

A gamma value is the sum of two exponential ones, and may be split so that a term of
weight one has a single exponential value, which orders terms as the hash itself does.
So most terms cost one multiplication a sample; only repeated ones need the formula.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar.session import cut_lineage, prepare

SHINGLE_WORDS = 5
SAMPLES = 128
#: Terms whose samples are drawn at once.
CHUNK_TERMS = 200_000
_KNOWN_WORDS = 500_000


def _exponential(hashes: np.ndarray, factor: int) -> np.ndarray:
    """An exponential value for each hash, other than those of other factors."""
    mixed = (hashes ^ hashes >> np.uint64(29)) * np.uint64(factor)
    return -np.log(((mixed >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0 ** -52)


class Sampler:
    """Draws signatures; all random values come from the terms' hashes."""

    def __init__(self, samples: int = SAMPLES, seed: int = 11):
        random = np.random.default_rng(seed)
        self.factors = random.integers(0, 2 ** 63, samples, np.uint64) * np.uint64(2) + np.uint64(1)
        self.hashes: dict[bytes, int] = {}

    def terms(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the distinct shingles and how often each occurs; a shorter text is one shingle."""
        words = text.encode("utf-8", "replace").lower().split()
        if not words:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        if len(self.hashes) > _KNOWN_WORDS:
            self.hashes.clear()
        for word in set(words).difference(self.hashes):
            self.hashes[word] = zlib.crc32(word) << 32 | zlib.adler32(word)
        single = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        size = min(SHINGLE_WORDS, len(words))
        shingles = np.zeros(len(words) - size + 1, np.uint64)
        for i in range(size):
            shingles = (shingles ^ shingles >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + single[i:len(words) - size + 1 + i]
        shingles = (shingles ^ shingles >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        return np.unique(shingles ^ shingles >> np.uint64(32), return_counts=True)

    def signatures(self, texts: list[str]) -> np.ndarray:
        """One row of 16-bit samples per text; a text without words has zeros."""
        out = np.zeros((len(texts), len(self.factors)), np.uint16)
        rows, terms, weights, size = [], [], [], 0
        for row, text in enumerate(texts):
            found, count = self.terms(text)
            if len(found):
                rows.append(row)
                terms.append(found)
                weights.append(count)
                size += len(found)
            if size > CHUNK_TERMS or rows and row == len(texts) - 1:
                out[rows] = self._draw(terms, weights)
                rows, terms, weights, size = [], [], [], 0
        return out

    def _draw(self, terms: list[np.ndarray], weights: list[np.ndarray]) -> np.ndarray:
        starts = np.cumsum([0, *map(len, terms[:-1])])
        terms, weights = np.concatenate(terms), np.concatenate(weights)
        heavy = np.flatnonzero(weights > 1)
        repeated, log_weight = terms[heavy], np.log(weights[heavy])
        out = np.empty((len(starts), len(self.factors)), np.uint16)
        for k, factor in enumerate(self.factors):
            value = terms * factor
            if len(heavy):
                value[heavy] = self._heavy(value[heavy], log_weight)
            sample = np.minimum.reduceat(value, starts)
            out[:, k] = (sample ^ sample >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(48)
        return out

    @staticmethod
    def _heavy(single: np.ndarray, log_weight: np.ndarray) -> np.ndarray:
        """Values of repeated terms, given those they have with weight one.

        The exponential value of weight one is c * exp(-r * (1 - b)).
        """
        alone = -np.log1p(-((single >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53)
        c = alone + _exponential(single, 0x9E3779B97F4A7C15)
        below, above = np.log(c / alone), _exponential(single, 0xC2B2AE3D27D4EB4F)
        r, b = below + above, above / (below + above)
        step = np.floor(log_weight / r + b)
        value = -np.expm1(-c * np.exp(-r * (step - b + 1)))
        return np.where(step == 0, single, (value * 2.0 ** 64).astype(np.uint64))


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples, row by row: an estimate of the generalised Jaccard similarity."""
    return (a == b).mean(axis=-1)


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    cut = len(text) // 4
    return text[:len(text) - cut] + following[:cut]


_RESULT = ("doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
           "near_edited double, near_next double")


def _compared(sampler: Sampler, ids, texts: list[str], own: np.ndarray, nexts: list[str], following: np.ndarray) -> pd.DataFrame:
    changed = [edited(a, b) for a, b in zip(texts, nexts)]
    prints = sampler.signatures(changed)
    return pd.DataFrame({
        "doc_id": pd.array(ids, dtype="Int64"), "n_chars": [len(t) for t in texts],
        "edited_sha256": [hashlib.sha256(t.encode("utf-8", "replace")).digest() for t in changed],
        "fingerprint": [p.tobytes() for p in own], "edited_fingerprint": [p.tobytes() for p in prints],
        "near_edited": likeness(own, prints), "near_next": likeness(own, following)})


def _along(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each row of a sorted partition with the one after it.

    The first and the last row also come out with their text and without a comparison,
    as ``place`` 0 and 1, since the row after the last one lies in another partition.
    """
    sampler, last = Sampler(), None
    for rows in batches:
        if not len(rows):
            continue
        ids, texts = rows["doc_id"].astype("Int64").tolist(), rows["text"].fillna("").tolist()
        prints = sampler.signatures(texts)
        if last is None:
            yield pd.DataFrame({"doc_id": pd.array(ids[:1], dtype="Int64"), "fingerprint": [prints[0].tobytes()],
                                "text": texts[:1], "place": [0]})
        else:
            ids, texts, prints = [last[0], *ids], [last[1], *texts], np.concatenate([last[2], prints])
        if len(texts) > 1:
            yield _compared(sampler, ids[:-1], texts[:-1], prints[:-1], texts[1:], prints[1:])
        last = ids[-1], texts[-1], prints[-1:]
    if last is not None:
        yield pd.DataFrame({"doc_id": pd.array([last[0]], dtype="Int64"), "fingerprint": [last[2][0].tobytes()],
                            "text": [last[1]], "place": [1]})


def _at_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sampler = Sampler()
    for rows in batches:
        if len(rows):
            own, following = (np.stack([np.frombuffer(p, np.uint16) for p in rows[c]]) for c in ("fingerprint", "next_print"))
            yield _compared(sampler, rows["doc_id"].astype("Int64").tolist(), rows["text"].tolist(), own, rows["next_text"].tolist(), following)


def _full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in _RESULT.split(", ")] + ["text", "place"]
    for rows in _along(batches):
        yield rows.reindex(columns=columns).astype({"text": object})


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint ``docs`` (doc_id, text) and compare each with an edited copy and the next one.

    The next document is the one with the next larger doc_id, after the last the first;
    the edited copy ends in its beginning.  NULL texts are read as empty, and a NULL
    doc_id comes first.  Texts are shuffled once, by ranges of doc_id; only the rows at
    the ends of ranges, two per partition, meet afterwards.
    """
    sorted_docs = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    found = cut_lineage(sorted_docs.mapInPandas(_full, f"{_RESULT}, text string, place int"))
    order = Window.orderBy(F.col("doc_id").asc_nulls_first(), "place")
    ring = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = found.where("place IS NOT NULL").withColumns({
        "next_text": F.coalesce(F.lead("text").over(order), F.first("text").over(ring)),
        "next_print": F.coalesce(F.lead("fingerprint").over(order), F.first("fingerprint").over(ring))})
    closed = ends.where("place = 1").select("doc_id", "text", "fingerprint", "next_text", "next_print").mapInPandas(_at_ends, _RESULT)
    return found.where("place IS NULL").drop("text", "place").unionByName(closed)


def document_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies, in hexadecimal, with
    the likeness of each to its edited copy and to the next document."""
    prepare(spark)
    found = fingerprint_documents(spark.read.parquet(f"{location}/documents.parquet"))
    return found.withColumns({c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")})
