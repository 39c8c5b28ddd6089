"""Stored monthly summaries of the counts, and yearly figures drawn from them alone.

A summary holds the number of count rows of one authority and month and two sketches: one
of its count points, one of the vehicles per row.  Summaries of different rows can be
merged, so new counts only add to the months they belong to, and any period is the merge
of its months.  Their size depends on authorities and months, not on the number of counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar import schemas
from roadstar.functions import counts as cf
from roadstar.session import prepare
from roadstar.sources import inputs
from roadstar.sources.warehouse import Warehouse

AUTH = schemas.COUNT_AUTHORITY
TABLE = "monthly_summaries"
#: Binary logarithm of the registers of a count point sketch; 12 gives a standard error of 1.6%.
POINT_REGISTERS = 12
#: Size of a vehicle sketch; 200 puts a percentile within about 1.3% of its rank.
FLOW_SIZE = 200


def monthly_summaries(counts: DataFrame) -> DataFrame:
    """One summary for each authority and month of ``counts``; rows without a valid date are left out."""
    month = F.trunc(cf.count_day(), "month")
    return counts.select(AUTH, month.alias("month"), "count_point_id", cf.vehicles().alias("vehicles")).where(
        "month IS NOT NULL").groupBy(AUTH, "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_agg("count_point_id", POINT_REGISTERS).alias("points"),
        F.kll_sketch_agg_bigint("vehicles", FLOW_SIZE).alias("flow"))


def merged(summaries: DataFrame) -> DataFrame:
    """One summary for each authority and month from several."""
    return summaries.groupBy(AUTH, "month").agg(
        F.sum("n_rows").alias("n_rows"), F.hll_union_agg("points").alias("points"),
        F.kll_merge_agg_bigint("flow", FLOW_SIZE).alias("flow"))


def store_summaries(wh: Warehouse, counts: DataFrame) -> None:
    """Summarise ``counts`` anew, in the place of all stored summaries."""
    fresh = monthly_summaries(counts)
    wh.replace(TABLE, fresh, schema=fresh.schema)


def add_to_summaries(wh: Warehouse, counts: DataFrame) -> None:
    """Add newly counted rows; earlier rows are not read again.  Each row is to be added once."""
    wh.replace(TABLE, merged(wh.read(TABLE).unionByName(monthly_summaries(counts))))


def rolling_year(summaries: DataFrame) -> DataFrame:
    """Figures of each month with counts and the eleven months before it, for each authority.

    Rows are exact; count points and percentiles of vehicles per row are estimates.
    """
    # A month counts towards itself and the eleven that follow; those without counts of their own are left out.
    reached = summaries.withColumn("source", F.col("month")).withColumn(
        "month", F.explode(F.transform(F.sequence(F.lit(0), F.lit(11)), lambda n: F.add_months("source", n))))
    own = F.max(F.col("month") == F.col("source"))
    year = reached.groupBy(AUTH, "month").agg(
        own.alias("counted"), F.sum("n_rows").alias("n_rows"), F.hll_union_agg("points").alias("points"),
        F.kll_merge_agg_bigint("flow", FLOW_SIZE).alias("flow")).where("counted")

    def flow(rank: float) -> F.Column:
        return F.kll_sketch_get_quantile_bigint("flow", F.lit(rank)).cast("double")

    return year.select(AUTH, "month", "n_rows", F.hll_sketch_estimate("points").cast("double").alias("count_points"),
                       flow(0.5).alias("p50"), flow(0.9).alias("p90"))


def rolling_year_traffic_stats(spark: SparkSession, location: str) -> DataFrame:
    """Store the summaries of all counts and report every rolling year from them."""
    wh = Warehouse.for_session(prepare(spark))
    store_summaries(wh, inputs.counts(spark, location))
    return rolling_year(wh.read(TABLE))
