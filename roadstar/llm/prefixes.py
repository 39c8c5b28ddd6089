"""Tree of the openings that conversations share.

Every different sequence of first turns is a node, below the sequence without its last
turn.  An Euler tour walks around the tree: each node has an arc that enters it and one
that leaves it, and each arc knows the next one.  Ranking this list gives running sums
along the tour, and the sum at a node's first arc less the one at its last arc is the sum
over its subtree.

The list is ranked in two steps.  Arcs are laid out by conversation, so most of the tour
runs within blocks of neighbouring rows, where it is summed at once.  What remains is a
much shorter list of block-to-block links; its sums are found by doubling pointers in
joins.  No step depends on how deep the tree is or on how many conversations share a node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar.operators.joins import BROADCAST_MAX_ROWS
from roadstar.session import cut_lineage, prepare

#: Characters by which turns of the same number and role are ordered, before their hash decides.
TIE_CHARS = 40
_NODE = ["depth", "name1", "name2"]
_ARC = ["conv_id", "depth", "leaving"]
_NEXT = ["next_conv", "next_depth", "next_leaving"]
_SUMS = ["leaves", "saved"]


def _in_ranges(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` dealt out by ranges of ``order``, with the number of the range."""
    return cut_lineage(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))


def _running(rows: DataFrame, group: str, order: list[str], totals: dict[str, tuple]) -> DataFrame:
    """``rows`` with running totals within each ``group``, along ``order``.

    ``totals`` gives ``F.sum`` or ``F.bit_xor`` and its input for each new column.  A group
    may be of any size: it is spread over ranges, and a range starts with what the ranges
    before it have of its first group, one row for each range.
    """
    ranged = _in_ranges(rows, [group, *order])
    split = ranged.groupBy("range").agg(F.min(group).alias(group)).select(group).distinct()
    parts = ranged.join(F.broadcast(split), group, "left_semi").groupBy(group, "range").agg(
        *[total(what).alias(name) for name, (total, what) in totals.items()])
    before = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(group, "range", *[total(name).over(before).alias(f"{name}_before") for name, (total, _) in totals.items()])
    here = Window.partitionBy("range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumns({name: total(what).over(here) for name, (total, what) in totals.items()})
    together = {F.sum: lambda a, b: a + b, F.bit_xor: lambda a, b: a.bitwiseXOR(b)}
    return summed.join(F.broadcast(carried), [group, "range"], "left").select(*rows.columns, *[
        together[total](F.col(name), F.coalesce(f"{name}_before", F.lit(0))).alias(name) for name, (total, _) in totals.items()])


def keyed_turns(turns: DataFrame) -> DataFrame:
    """Turns of ``turns`` (conv_id, turn, role, text) as conv_id, position, key1, key2, n_bytes.

    Positions count from 1 in the order of ``turn``, NULL first; turns of the same number
    come by role and text.  A NULL role or text is read as empty.  The keys tell different
    (role, text) apart.  Rows without a conv_id belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    keyed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"),
        role.alias("role"), F.substring(text, 1, TIE_CHARS).alias("start"), F.xxhash64(role, text).alias("key1"),
        F.xxhash64(text, role, F.lit(1)).alias("key2"), F.octet_length(text).cast("long").alias("n_bytes"))
    order = ["numbered", "turn", "role", "start", "key1", "key2"]
    return _running(keyed, "conv_id", order, {"position": (F.sum, F.lit(1))}).select(
        "conv_id", "position", "key1", "key2", "n_bytes")


def _nodes(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every node but the root, and the node at which each conversation ends."""
    place = {f"own{i}": F.xxhash64(f"key{i}", "position", F.lit(i)) for i in (1, 2)}
    named = _running(turns.withColumns(place).drop("key1", "key2"), "conv_id", ["position"],
                     {f"name{i}": (F.bit_xor, F.col(f"own{i}")) for i in (1, 2)}).withColumnRenamed("position", "depth")
    named = cut_lineage(named)
    nodes = named.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("n_bytes").alias("n_bytes"),
        *[F.min(F.col(f"name{i}").bitwiseXOR(F.col(f"own{i}"))).alias(f"above{i}") for i in (1, 2)])
    ends = named.groupBy("conv_id").agg(F.max(F.struct(*_NODE)).alias("end")).select("conv_id", "end.*")
    silent = conversations.join(ends, "conv_id", "left_anti").select("conv_id", *[F.lit(0).cast("long").alias(c) for c in _NODE])
    return nodes, ends.unionByName(silent)


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined conversations that end at each node, in ascending order.

    Neighbouring numbers are joined first; a node's parts then pass through one hash, in
    order, without being held together.
    """
    parts = ends.groupBy(*_NODE, F.shiftright("conv_id", 12).alias("part")).agg(
        F.concat_ws(",", F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))).alias("ids"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for rows in batches:
            done = []
            for *key, ids in zip(*(rows[c].tolist() for c in [*_NODE, "ids"])):
                if key == node:
                    digest.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*_NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*_NODE, "ends_sha256"])

    return parts.repartition(*_NODE).sortWithinPartitions(*_NODE, "part").select(*_NODE, "ids").mapInPandas(
        hashed, "depth long, name1 long, name2 long, ends_sha256 string")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the next node below the same one, by conv_id."""
    order = ["parent_conv_id", "depth", "conv_id"]
    ranged = _in_ranges(nodes, order)
    here = F.struct(*order)
    firsts = ranged.groupBy("range").agg(F.min(here).alias("first"))
    following = firsts.select("range", F.lead("first").over(Window.orderBy("range")).alias("first"))  # a row per range
    after = F.coalesce(F.lead(here).over(Window.partitionBy("range").orderBy(*order)), F.col("first"))
    met = ranged.join(F.broadcast(following), "range").withColumn("after", after)
    same = (F.col("after.parent_conv_id") == F.col("parent_conv_id")) & (F.col("after.depth") == F.col("depth"))
    return met.select(*nodes.columns, F.when(same, F.col("after.conv_id")).alias("sibling"))


def _summed_in_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Both arcs of every node, with sums over the tour from there to the end of the block
    and the arc that follows.  A block is one batch of nodes."""
    for nodes in batches:
        n = len(nodes)
        if not n:
            continue
        conv, depth = nodes["conv_id"].to_numpy(), nodes["depth"].to_numpy()
        child, sibling, parent = (nodes[c].to_numpy(np.float64, na_value=np.nan) for c in ("has_child", "has_sibling", "has_parent"))
        child, sibling, parent = child > 0, sibling > 0, parent > 0
        # First the entering arcs, then the leaving ones.
        to_conv = np.concatenate([np.where(child, nodes["child"], conv), np.where(sibling, nodes["sibling"], nodes["parent_conv_id"])])
        to_depth = np.concatenate([depth + child, np.where(sibling, depth, depth - 1)])
        to_leaving = np.concatenate([~child, ~sibling])
        found = pd.MultiIndex.from_arrays([conv, depth]).get_indexer(pd.MultiIndex.from_arrays([to_conv, to_depth]))
        follows = np.where(found >= 0, found + n * to_leaving, np.arange(2 * n))
        last = follows == np.arange(2 * n)
        weights = {"leaves": np.concatenate([~child, np.zeros(n)]).astype(np.int64),
                   "saved": np.concatenate([nodes["saving"], np.zeros(n)]).astype(np.int64)}
        sums = {c: np.where(last, 0, w) for c, w in weights.items()}
        while True:
            sums = {c: s + s[follows] for c, s in sums.items()}
            further = follows[follows]
            if np.array_equal(further, follows):
                break
            follows = further
        ends = np.concatenate([np.zeros(n, bool), ~sibling & ~parent])[follows]
        yield pd.DataFrame({
            "conv_id": np.tile(conv, 2), "depth": np.tile(depth, 2), "leaving": np.repeat([False, True], n),
            "next_conv": pd.array(to_conv[follows], dtype="Int64"), "next_depth": to_depth[follows], "next_leaving": to_leaving[follows],
            "over": ends, **{c: s + weights[c][follows] for c, s in sums.items()}})


def _ranked(arcs: DataFrame) -> DataFrame:
    """Sums from each arc to the end of the whole tour, given those within blocks."""
    named = lambda df, prefix: df.select(*[F.col(c).alias(prefix + c) for c in df.columns])
    onward = arcs.where("NOT over").select(*[F.col(n).alias(c) for n, c in zip(_NEXT, _ARC)]).distinct()
    heads = cut_lineage(arcs.join(onward, _ARC, "left_semi"))
    # The list keeps its length, so one look tells for all rounds whether every task can hold it.
    small = heads.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
    follows = [~F.col("over"), *[F.col(n) == F.col("f_" + c) for n, c in zip(_NEXT, _ARC)]]

    def far(columns: list[str]) -> DataFrame:
        ahead = named(heads.select(*columns), "f_")
        return F.broadcast(ahead) if small else ahead

    while not heads.where("NOT over").isEmpty():
        hopped = F.col("f_conv_id").isNotNull()
        heads = cut_lineage(heads.join(far(heads.columns), follows, "left").select(
            *_ARC, *[F.when(hopped, F.col("f_" + c)).otherwise(F.col(c)).alias(c) for c in [*_NEXT, "over"]],
            *[(F.col(c) + F.coalesce("f_" + c, F.lit(0))).alias(c) for c in _SUMS]))
    met = arcs.join(far([*_ARC, *_SUMS]), follows, "left")
    return met.select(*_ARC, *[(F.col(c) + F.coalesce("f_" + c, F.lit(0))).alias(c) for c in _SUMS])


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Nodes of the tree over ``turns``, as ``keyed_turns`` gives them, and ``conversations``
    (conv_id, each once), which may have no turn.

    Returns for every node:

    * conv_id: the smallest conversation that begins with it; its turn ``depth`` is the node's last
    * depth: its number of turns, 0 for the root that all conversations share
    * parent_conv_id: conv_id of the node above, NULL for the root
    * n_convs, n_children: conversations that begin with it, nodes right below it
    * n_leaves: nodes without children in its subtree, itself included
    * saved_tokens: bytes that storing each turn of its subtree once saves
    * ends_sha256: hash of the conversations that have no further turn

    Without conversations there is no node.
    """
    nodes, ends = _nodes(turns, conversations)
    top = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = top.select(*[F.lit(0).cast("long").alias(c) for c in _NODE], "conv_id", "n_convs", *[
        F.lit(0).cast("long").alias(c) for c in ("n_bytes", "above1", "above2")])
    nodes = cut_lineage(nodes.unionByName(root).join(_digests(ends), _NODE, "left"))
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("name1").alias("above1"), F.col("name2").alias("above2"),
                         F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(above, ["depth", "above1", "above2"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "ends_sha256", ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saving"))
    nodes = cut_lineage(_with_siblings(nodes))
    below = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"), F.min("conv_id").alias("child"))
    nodes = cut_lineage(nodes.join(below, ["conv_id", "depth"], "left").repartitionByRange("conv_id", "depth")
                        .sortWithinPartitions("conv_id", "depth"))
    present = lambda c: F.col(c).isNotNull().cast("int")
    known = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    arcs = cut_lineage(nodes.select(
        "conv_id", "depth", known("child"), known("sibling"), known("parent_conv_id"), "saving", present("child").alias("has_child"),
        present("sibling").alias("has_sibling"), present("parent_conv_id").alias("has_parent")).mapInPandas(
        _summed_in_blocks, "conv_id long, depth long, leaving boolean, next_conv long, next_depth long, next_leaving boolean, "
                           "over boolean, leaves long, saved long"))
    inside = _ranked(arcs).groupBy("conv_id", "depth").agg(
        *[F.sum(F.when(F.col("leaving"), -F.col(c)).otherwise(F.col(c))).alias(c) for c in _SUMS])
    return nodes.join(inside, ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def conversation_tree(spark: SparkSession, location: str) -> DataFrame:
    """Tree of the openings that the stored conversations share."""
    prepare(spark)
    turns = spark.read.parquet(f"{location}/conversations.parquet")
    return prefix_tree(keyed_turns(turns), turns.where("conv_id IS NOT NULL").select("conv_id").distinct())
