"""Stratified sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstar.operators.ranking import top_n_per_group


def stratified_sample(df: DataFrame, stratum: str, n: int, seed: int,
                      identity: list[Column] | None = None) -> DataFrame:
    """Up to ``n`` rows of every stratum, uniformly at random without replacement.

    Each row gets a pseudo-random key: a seeded hash of ``identity`` (columns
    that tell row occurrences apart, such as file and row position), or
    ``rand(seed)`` when none are given.  The ``n`` smallest keys per stratum are
    kept through a partial top-n before the shuffle, so a huge stratum sends at
    most ``n`` rows per map task.  The same seed and input give the same sample.
    """
    if identity:
        key = F.xxhash64(F.lit(seed), *identity)
    else:
        key = F.rand(seed)
    keyed = df.withColumn("_sample_key", key)
    picked = top_n_per_group(keyed, [stratum], [F.col("_sample_key")], n, rank_col="_sample_rank")
    return picked.drop("_sample_key", "_sample_rank")
