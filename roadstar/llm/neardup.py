"""Near-duplicates by SimHash fingerprints that differ in a few bits.

Two 64-bit fingerprints at most three bits apart are at most one bit apart in one of
their halves.  The anchors of a half are the words of a perfect Hamming code on 31 of
its bits, for either value of the last bit, so every half lies within one bit of exactly
one anchor, its home.  Each fingerprint is copied to all anchors within two bits: of two
halves one bit apart, one's home is always among the other's anchors.  So only
fingerprints that share an anchor are compared.

Equal fingerprints are merged first.  From each anchor come no pairs but a tree that
joins the fingerprints it links, so large groups of near copies stay small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.operators.graph import connected_components, undirected
from roadstar.operators.joins import broadcast_if_small
from roadstar.session import cut_lineage, prepare

#: Words in a shingle, and bits in which linked fingerprints may differ.
SHINGLE_WORDS = 3
MOST_BITS = 3
#: Copies compared in one group, and fingerprints at one anchor before they are split.
GROUP_ROWS = 200_000
HOT_ANCHOR = 20_000

_POSITIONS = np.arange(1, 32, dtype=np.uint64)
#: For each bit of a position, the half's bits whose positions have it.
_CHECKS = [int(sum(1 << (int(p) - 1) for p in _POSITIONS if int(p) >> k & 1)) for k in range(5)]


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of the word shingles of a text, as a signed 64-bit number.

    A bit is set if more than half of the shingles' hashes have it, repeats included.
    A shorter text is one shingle; a text without words has fingerprint zero.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()  # of bytes: ASCII letters and spaces only
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def anchors(halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All anchors within two bits of 32-bit ``halves``: index of the half, and anchor.

    The first ``len(halves)`` entries are the homes.
    """
    one = np.uint64(1)
    index = np.arange(len(halves))
    code, last = halves & np.uint64(2 ** 31 - 1), halves & np.uint64(2 ** 31)
    syndrome = np.zeros(len(halves), np.uint64)
    for k, check in enumerate(_CHECKS):
        syndrome |= (np.bitwise_count(code & np.uint64(check)).astype(np.uint64) & one) << np.uint64(k)
    off = syndrome > 0
    home = np.where(off, code ^ (one << (np.maximum(syndrome, one) - one)), code)
    who, where = [index, index], [home | last, home | (last ^ np.uint64(2 ** 31))]
    for p in _POSITIONS:
        q = p ^ syndrome  # flipping bits p and q gives another word of the code
        two = off & (q > p)
        who.append(index[two])
        where.append(code[two] ^ (one << (p - one)) ^ (one << (q[two] - one)) | last[two])
    return np.concatenate(who), np.concatenate(where)


def _copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        prints = rows["fingerprint"].to_numpy(np.int64)
        for half in (0, 1):
            who, where = anchors((prints.view(np.uint64) >> np.uint64(32 * half)) & np.uint64(2 ** 32 - 1))
            yield pd.DataFrame({"anchor": (where | np.uint64(half << 32)).astype(np.int64),
                                "home": np.arange(len(who)) < len(prints), "fingerprint": prints[who]})


def _roots(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Smallest member reachable from each of ``size`` members over the given links."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def linked(anchor: np.ndarray, home: np.ndarray, prints: np.ndarray, most_bits: int,
           block: int = 4_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that join the ``prints`` within ``most_bits`` of each other at their anchors.

    Each home is compared with all prints at its anchor, about ``block`` comparisons at
    a time; a block's links shrink to trees before the next one.
    """
    order = np.argsort(anchor, kind="stable")
    anchor, home, prints = anchor[order], home[order], prints[order]
    names, prints = np.unique(prints, return_inverse=True)
    homes = np.flatnonzero(home)
    first = np.searchsorted(anchor, anchor[homes], "left")
    count = np.searchsorted(anchor, anchor[homes], "right") - first
    homes, first, count = (x[count > 1] for x in (homes, first, count))
    tree = [np.empty(0, np.int64)] * 2
    ends = np.cumsum(count)
    at = 0
    while at < len(homes):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + block, "right")))
        n = count[at:upto]
        a = np.repeat(homes[at:upto], n)
        b = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[at:upto], n)
        a, b = prints[a], prints[b]
        near = np.bitwise_count((names[a] ^ names[b]).view(np.uint64)) <= most_bits
        near &= a != b
        root = _roots(np.concatenate([tree[0], a[near]]), np.concatenate([tree[1], b[near]]), len(names))
        member = np.flatnonzero(root != np.arange(len(names)))
        tree = [member, root[member]]
        at = upto
    return names[tree[0]], names[tree[1]]


def near_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``most_bits``."""
    if not 0 <= most_bits <= 3:
        raise ValueError("halves within one bit are only sure for at most 3 differing bits")
    copies = prints.select("fingerprint").mapInPandas(_copies, "anchor long, home boolean, fingerprint long")
    hot = cut_lineage(copies.groupBy("anchor").count().where(F.col("count") > HOT_ANCHOR).select(
        F.col("anchor").alias("hot"), F.ceil(F.col("count") / HOT_ANCHOR).cast("int").alias("parts")))
    copies = copies.withColumn("part", F.lit(0))
    if not hot.isEmpty():
        # The homes of a crowded anchor are dealt out; every part meets all its fingerprints.
        met = copies.join(broadcast_if_small(hot), F.col("anchor") == F.col("hot"), "left")
        own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1))).cast("int")
        met = met.withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
        copies = met.withColumn("home", F.col("home") & (F.col("part") == own)).select(
            "anchor", "home", "fingerprint", "part")
    groups = max(1, prints.count() * 33 // GROUP_ROWS)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        # A part is told apart from the others of its anchor by bits above the anchor's.
        place = rows["anchor"].to_numpy() | rows["part"].to_numpy().astype(np.int64) << 33
        a, b = linked(place, rows["home"].to_numpy(), rows["fingerprint"].to_numpy(), most_bits)
        return pd.DataFrame({"a": a, "b": b})

    return copies.groupBy(F.pmod(F.xxhash64("anchor", "part"), F.lit(groups)).alias("g")).applyInPandas(
        lambda rows: compare(rows), "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          most_bits: int = MOST_BITS) -> DataFrame:
    """Group documents whose fingerprints link, directly or over others.

    Returns doc_id, fingerprint (long) and component_id, the smallest doc_id of the
    group.  NULL and blank texts share fingerprint zero.  Rows without a doc_id take
    part and get their group's smallest one, NULL if it has none.
    """
    fingerprint = F.pandas_udf(lambda texts: pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64"), "long")
    prints = cut_lineage(docs.select("doc_id", fingerprint("text").alias("fingerprint")))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    labels = connected_components(undirected(near_links(distinct, most_bits), "a", "b"))
    rooted = distinct.join(labels, F.col("fingerprint") == F.col("vertex"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, fingerprint (16 hexadecimal
    digits) and component_id."""
    prepare(spark)
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest doc_id of each near-duplicate group.

    Rows without a doc_id stay, as nothing tells them apart.
    """
    dropped = near_duplicate_groups(docs).where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
