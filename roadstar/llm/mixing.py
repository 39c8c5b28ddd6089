"""Mixing of document sources to target weights.

Every source gets a budget of words.  Its documents are put in a random but
repeatable order, running totals of their word counts are taken in slices of that
order, and the source is cut exactly where its budget ends.  A budget above the
source's size repeats the whole source first.

What the order decides is one cut per source, so applying a mixture to documents
needs no shuffle of their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar.operators.joins import broadcast_if_small
from roadstar.session import cut_lineage, prepare

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: A source is read at most this many times.
MOST_EPOCHS = 3


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def random_key(doc_id: Column, seed: int) -> Column:
    """A non-negative 63-bit key that orders documents at random, alike in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 1)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Targets for ``sizes`` (source, source_size), one row per source.

    The sum of all sizes is shared by weight.  A target stops at ``most_epochs``
    times its source's size, and the excess is shared again among the others.  In
    the order of size per weight the sources that stop come first, so two running
    sums find the level at which the rest share.  Adds ``target``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    position = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), position + 1)
                                .cast("double"))
    weighted = weighted.withColumn("cap", F.col("source_size") * most_epochs)
    in_order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.sum("cap").over(in_order.rowsBetween(
        Window.unboundedPreceding, 0)) + F.col("cap"))
        / F.sum("weight").over(in_order.rowsBetween(0, Window.unboundedFollowing)))
    levelled = weighted.withColumn("level", level).withColumn(
        "stops", F.col("cap") <= F.col("weight") * F.col("level"))
    shared = F.max(F.when(~F.col("stops"), F.col("level"))).over(everything)
    return levelled.withColumn(
        "target", F.when(F.col("stops"), F.col("cap").cast("double"))
        .otherwise(F.least(F.col("weight") * shared, F.col("cap").cast("double")))
    ).select("source", "source_size", "target")


def plan_mixture(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                 most_epochs: int = MOST_EPOCHS, seed: int = 17) -> DataFrame:
    """Where to cut each source of ``docs`` (doc_id, text, source).

    Returns one row per source: ``source``, ``source_size``, ``target``, ``epochs``
    (whole passes), ``cut_key`` and ``cut_words``.  After the whole passes the
    documents below ``cut_key`` are taken once more, and of the one at it the first
    ``cut_words`` words.  Without documents there are no rows.
    """
    sized = cut_lineage(docs.select(
        "source", random_key(F.col("doc_id"), seed).alias("key"), word_count(F.col("text")).alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    budgets = (
        source_targets(totals.select("source", "source_size"), weights, most_epochs)
        .withColumn("budget", F.round("target").cast("bigint"))
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.expr("budget div source_size"))
                    .otherwise(F.lit(0)))
        .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("source_size")))
    budgets = cut_lineage(budgets.alias("b").join(
        totals.select(F.col("source").alias("s"), F.ceil(F.sqrt("rows")).alias("slices")),
        F.col("b.source").eqNullSafe(F.col("s"))).drop("s"))

    placed = sized.join(
        broadcast_if_small(budgets.select(F.col("source").alias("s"), "slices", "rest")),
        F.col("source").eqNullSafe(F.col("s"))
    ).withColumn("slice", F.floor(F.col("key") / F.lit(2.0 ** 63) * F.col("slices")))
    by_slice = placed.groupBy("source", "slice", "rest").agg(F.sum("size").alias("slice_size"))
    upto = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice"))
    # The budget of a source ends in one slice; only that slice is put in order.  A source has
    # as many slices as a slice has rows, so neither sum runs over many rows.
    last = by_slice.withColumn("before_slice", upto - F.col("slice_size")).where(
        (F.col("before_slice") < F.col("rest")) & (F.col("rest") <= F.col("before_slice") + F.col("slice_size")))
    inside = placed.alias("p").join(
        broadcast_if_small(last.select(F.col("source").alias("s2"), F.col("slice").alias("k"), "before_slice")),
        F.col("p.source").eqNullSafe(F.col("s2")) & (F.col("p.slice") == F.col("k")))
    before = F.col("before_slice") - F.col("size") + F.sum("size").over(
        Window.partitionBy("source").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, 0))
    cuts = inside.withColumn("before", before).where(
        (F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("size"))
    ).select(F.col("source").alias("s3"), F.col("key").alias("cut_key"),
             (F.col("rest") - F.col("before")).alias("cut_words"))
    return cut_lineage(budgets.join(cuts, F.col("source").eqNullSafe(F.col("s3")), "left").select(
        "source", "source_size", "target", "epochs",
        F.coalesce("cut_key", F.lit(0)).alias("cut_key"), F.coalesce("cut_words", F.lit(0)).alias("cut_words")))


def with_plan(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` as column ``doc`` with its source's plan, its ``size``, the number of
    ``whole`` copies the mix takes and the words of a ``part`` copy after them."""
    keyed = docs.select(F.struct(*docs.columns).alias("doc"),
                        random_key(F.col("doc_id"), seed).alias("key"), word_count(F.col("text")).alias("size"))
    met = keyed.join(broadcast_if_small(plan), F.col("doc.source").eqNullSafe(F.col("source")))
    at_cut = F.col("key") == F.col("cut_key")
    whole = F.col("epochs") + F.when((F.col("key") < F.col("cut_key")) |
                                     (at_cut & (F.col("cut_words") >= F.col("size"))), 1).otherwise(0)
    part = F.when(at_cut & (F.col("cut_words") < F.col("size")), F.col("cut_words")).otherwise(F.lit(0))
    return met.withColumns({"whole": whole, "part": part})


def mixture_shares(spark: SparkSession, location: str) -> DataFrame:
    """What a mix of all documents to the target weights takes of each one.

    Returns doc_id, size (words), source_size, target (both of its source) and taken
    (words the mix takes, repeats counted).  A NULL source is a source of its own,
    last in order; a NULL text has no words.
    """
    prepare(spark)
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text", "source")
    taken = F.col("whole") * F.col("size") + F.col("part")
    return with_plan(docs, plan_mixture(docs)).select(
        F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                    most_epochs: int = MOST_EPOCHS, seed: int = 17) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row for each copy taken.

    The one document at which a source's budget ends is shortened to the words that
    still fit.  Documents without words are not part of a mix.
    """
    met = with_plan(docs, plan_mixture(docs, weights, most_epochs, seed), seed)
    text = F.col("doc.text")
    # Splitting off the first words leaves the rest of the text as the last piece.
    lead = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    pieces = F.split(text, SPACE, F.col("part").cast("int") + lead + 1)
    first_words = F.rtrim(F.left(text, F.length(text) - F.length(F.element_at(pieces, -1))))
    copies = met.where("size > 0 AND whole + part > 0").withColumn("copy", F.explode(F.sequence(
        F.lit(1), (F.col("whole") + F.when(F.col("part") > 0, 1).otherwise(0)).cast("int"))))
    taken = F.when(F.col("copy") > F.col("whole"), first_words).otherwise(text)
    columns = {"text": taken} | ({"n_chars": F.length(taken).cast("bigint")} if "n_chars" in docs.columns else {})
    return copies.select(*[columns.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
