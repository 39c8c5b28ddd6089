"""Top-n rows per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group in ``order``, numbered 1..n.

    Written as ``row_number() <= n`` so that Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: a large group ships at most ``n``
    rows from each map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
