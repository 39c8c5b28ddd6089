"""The tree of shared openings against one built in memory."""

import collections
import hashlib
import random

import pytest

from roadstar.llm import prefixes

TURNS = "conv_id long, turn long, role string, text string, depth string, n_bytes string"


def plain_tree(rows, conversations):
    turns = collections.defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, children, ends = (collections.defaultdict(list) for _ in range(3))
    for conv in sorted(conversations):
        path = tuple(t[2:] for t in sorted(turns[conv]))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
        ends[path].append(conv)
    leaves, saved = collections.Counter(), collections.Counter()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = leaves[path] or 1
        if path:
            children[path[:-1]].append(path)
            saved[path] += (len(members[path]) - 1) * len(path[-1][1].encode())
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    return {(own[0], len(path)): (members[path[:-1]][0] if path else None, len(own), len(children[path]), leaves[path], saved[path],
                                  hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest()) for path, own in members.items()}


def tree_of(spark, rows, silent=()):
    turns = spark.createDataFrame([(*r, "?", "?") for r in rows], TURNS)
    conversations = sorted({r[0] for r in rows if r[0] is not None} | set(silent))
    found = prefixes.prefix_tree(prefixes.keyed_turns(turns), spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    got = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in found.collect()}
    assert got == plain_tree([r for r in rows if r[0] is not None], conversations)
    return got


def test_small_tree(spark):
    rows = [(1, 0, "user", "Hi"), (1, 1, "bot", "Hello"), (2, 0, "user", "Hi"), (2, 1, "bot", "Yes?"), (3, 5, "user", "Hi")]
    got = tree_of(spark, rows, silent=[9])
    assert got[1, 1][:5] == (1, 3, 2, 2, 4)  # three conversations start with "Hi"
    assert got[1, 0][:5] == (None, 4, 1, 2, 4)


def test_odd_rows(spark):
    tree_of(spark, [(7, None, None, None), (7, None, None, None), (7, 0, "user", ""), (7, 0, "a", "é"), (7, 0, "a", "d"), (None, 0, "user", "lost"),
                    (-3, 1, "user", "x" * 5000), (-3, 2, "user", None), (8, -1, "", ""), (8, 0, None, None), (2 ** 62, 0, "", "")])


@pytest.mark.parametrize("batch", [10_000, 7])
def test_random_tree(spark, batch):
    draw = random.Random(5)
    rows = [(c, t, "user", draw.choice("aab") * 3) for c in range(300) for t in range(draw.choice([1, 2, 5, 9]))]
    rows += [(1000, t, "user", "aaa") for t in range(700)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        tree_of(spark, rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_conversations(spark):
    assert tree_of(spark, []) == {}


def test_rounds_of_ranking_keep_their_partitions(spark, monkeypatch):
    """A made-up tour of twenty arcs, each in a block of its own."""
    sizes = []
    def cut(df):
        stored = df.checkpoint(eager=True)
        sizes.append(stored.rdd.getNumPartitions())
        return stored
    monkeypatch.setattr(prefixes, "cut_lineage", cut)
    arcs = spark.range(20).selectExpr(
        "id AS conv_id", "1L AS depth", "false AS leaving", "least(id + 1, 19) AS next_conv", "1L AS next_depth",
        "false AS next_leaving", "id = 19 AS over", "1L AS leaves", "id AS saved")
    sums = {r["conv_id"]: (r["leaves"], r["saved"]) for r in prefixes._ranked(arcs).collect()}
    assert sums == {i: (20 - i, sum(range(i, 20))) for i in range(20)}
    assert len(sizes) > 2 and max(sizes) == sizes[0]
