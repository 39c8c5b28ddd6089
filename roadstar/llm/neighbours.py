"""Approximate nearest neighbours with a forest of hash prefixes.

In every tree a vector has a long string of hash bits, one for each of a number of
random hyperplanes, and the strings are kept in a sorted array.  A query descends in all
trees to the vectors that share its longest prefix, and then ascends in all trees at
once, one bit at a time, to ranges with more candidates.  It stops when a vector nearer
than the ones already found would almost surely have turned up: two vectors share a
prefix of ``n`` bits with the n-th power of a probability that only depends on their
angle.  No number of candidates is fixed, so crowded places are searched as well as
thin ones.

Vectors are dealt into shards of bounded size, each with a forest of its own, and
queries into blocks; every block meets every shard, and the nearest of all shards win.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.operators.ranking import top_n_per_group
from roadstar.session import cut_lineage, prepare

TREES = 24
BITS = 24
#: Largest chance that a nearer vector is missed when the ascent stops.
MISS_CHANCE = 0.02
SHARD_ROWS = 16_384
BLOCK_ROWS = 2_048


def _hash_strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """One row of ``BITS``-bit numbers per tree."""
    sides = (vectors @ planes > 0).reshape(len(vectors), TREES, BITS)
    return (sides @ (1 << np.arange(BITS)[::-1])).T


def search_forest(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                  k: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest ``vectors`` found for every query, as (query, vector, distance)."""
    planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], TREES * BITS))
    strings = _hash_strings(vectors, planes)
    orders = np.argsort(strings, axis=1, kind="stable")
    arrays = np.take_along_axis(strings, orders, 1)
    asked = _hash_strings(queries, planes)
    norms = np.linalg.norm(vectors, axis=1)
    shortest, longest = norms.min(), norms.max()
    query_norms = np.linalg.norm(queries, axis=1)
    low = np.empty((BITS + 1, TREES, len(queries)), np.int64)
    high = np.empty_like(low)
    for depth in range(BITS + 1):
        shift = BITS - depth
        start = asked >> shift << shift
        for tree in range(TREES):
            low[depth, tree] = np.searchsorted(arrays[tree], start[tree], "left")
            high[depth, tree] = np.searchsorted(arrays[tree], start[tree] + (1 << shift), "left")

    out = []
    for q in range(len(queries)):
        seen = np.zeros(len(vectors), bool)
        seen[ids == query_ids[q]] = True
        found, distances = np.empty(0, np.int64), np.empty(0)
        for depth in range(BITS, -1, -1):
            new = np.zeros(len(vectors), bool)
            for tree in range(TREES):
                new[orders[tree, low[depth, tree, q]:high[depth, tree, q]]] = True
            new = np.flatnonzero(new & ~seen)
            if len(new):
                seen[new] = True
                found = np.concatenate([found, new])
                distances = np.concatenate([distances, np.sqrt(((vectors[new] - queries[q]) ** 2).sum(1))])
                best = np.lexsort((ids[found], distances))[:k]
                found, distances = found[best], distances[best]
            if len(found) == k:
                # Widest angle at which a vector could still be nearer than the last one found.  It belongs to
                # the length at which a line from the origin touches the circle of that distance around the
                # query, or to the closest length that the shard has.
                asked_norm, last = query_norms[q], distances[-1]
                norm = np.clip(np.sqrt(max(asked_norm ** 2 - last ** 2, 0)), shortest, longest)
                cosine = (norm ** 2 + asked_norm ** 2 - last ** 2) / (2 * norm * asked_norm)
                same_side = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
                if (1 - same_side ** depth) ** TREES <= MISS_CHANCE:
                    break
        out.append((np.full(len(found), query_ids[q]), ids[found], distances))
    return tuple(np.concatenate(x) for x in zip(*out))


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL, not empty or all zero, finite throughout."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search_block(k: int, _key, shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
    if not len(shard) or not len(block):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    found = search_forest(np.stack(shard["vector"]).astype(np.float64), shard["vec_id"].to_numpy(),
                          np.stack(block["vector"]).astype(np.float64), block["query_id"].to_numpy(), k)
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest ``vectors`` (vec_id, embedding) found for each of ``queries`` (same columns).

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in double
    precision; ties go to the smaller vec_id.  A query is no neighbour of its own id.
    Vectors that are NULL, zero or not finite take no part, and only vectors of the
    same length are compared.  Ids that repeat are searched as often as they occur.
    """
    def ready(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select(
            F.col("vec_id").alias(name), F.col("embedding").cast("array<double>").alias("vector"),
            F.size("embedding").alias("length"))

    stored, asked = cut_lineage(ready(vectors, "vec_id")), cut_lineage(ready(queries, "query_id"))
    shards = -(-stored.count() // SHARD_ROWS)
    blocks = -(-asked.count() // BLOCK_ROWS)

    def dealt(df: DataFrame, name: str, own: str, parts: int, other: str, others: int) -> DataFrame:
        return df.withColumns({own: F.pmod(F.xxhash64(name), F.lit(max(parts, 1))).cast("int"),
                               other: F.explode(F.sequence(F.lit(0), F.lit(max(others, 1) - 1)))})

    keys = ["length", "shard", "block"]
    found = dealt(stored, "vec_id", "shard", shards, "block", blocks).groupBy(*keys).cogroup(
        dealt(asked, "query_id", "block", blocks, "shard", shards).groupBy(*keys)
    ).applyInPandas(lambda key, a, b: _search_block(k, key, a, b), "query_id long, vec_id long, score double")
    return top_n_per_group(found, ["query_id"], [F.col("score"), F.col("vec_id")], k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The ten nearest other embeddings of every embedding whose vec_id is divisible by 100."""
    prepare(spark)
    vectors = spark.read.parquet(f"{location}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
