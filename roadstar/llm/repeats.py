"""Removing long passages that an earlier document already holds, byte for byte.

Every string of 50 bytes contains an anchor: the 20-byte string in it with the smallest
hash.  Equal strings have equal anchors at the same place, so only documents that share
an anchor can share a passage.  Two questions go round the cluster, each packed by
batches of documents and answered where all holders of a key meet:

1. For each anchor with the 30 bytes on either side: does an earlier document have it in
   the same surroundings (then all of them repeat), or another one in different ones?
2. In the second case, for each 50-byte string around the anchor: does an earlier
   document have it?

A batch asks once for what its documents share, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.session import prepare

PASSAGE = 50
ANCHOR = 20
REACH = PASSAGE - ANCHOR
#: Bytes of text in a batch of documents, and hashed at once.
BATCH_BYTES = 8_000_000
CHUNK_BYTES = 500_000
#: Surroundings of one anchor in a batch from which it counts as crowded.
CROWDED = 64

_LOW = np.uint64(2 ** 32 - 1)
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: Bytes sent of the two parts of a key.  The bucket stands for more of the first one.
FIRST_BYTES, SECOND_BYTES = 5, 4
#: Answers: nothing to do, an earlier document has it, look closer.
NEW, REPEATED, CLOSER = 0, 1, 2


def _mix(*parts: np.ndarray) -> np.ndarray:
    out = np.zeros_like(parts[0])
    for part in parts:
        out = (out ^ part) * _M1
        out ^= out >> np.uint64(32)
    return out * _M2


class Chunk:
    """Some documents side by side, 30 empty places around each, with the hashes of all
    20-byte strings."""

    def __init__(self, texts: list[bytes]):
        self.sizes = np.array([len(t) for t in texts])
        self.starts = REACH + np.concatenate([[0], np.cumsum(self.sizes[:-1] + REACH)])
        codes = np.frombuffer((b"\0" * REACH).join([b"", *texts, b""]), np.uint8).astype(np.uint64)
        codes += np.uint64(1)
        for start in np.append(self.starts - REACH, len(codes) - REACH):
            codes[start:start + REACH] = 0
        # Hashes of 2, 4, 8 and 16 bytes, each from two neighbours of half the length.
        levels = [codes * _M1]
        for size in (1, 2, 4, 8):
            last = levels[-1]
            both = last[:-size] * _M2
            both += last[size:]
            both ^= both >> np.uint64(31)
            levels.append(both)
        self.hashes = _mix(levels[4][:-4], levels[2][16:])

    def windows(self) -> np.ndarray:
        """Where 50-byte strings start that lie within a document."""
        count = np.maximum(self.sizes - PASSAGE + 1, 0)
        return np.arange(count.sum()) + np.repeat(self.starts - np.cumsum(count) + count, count)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of all anchors, ascending; the windows; and each window's anchor by number."""
        ranked = self.hashes & ~_LOW
        ranked |= np.arange(len(ranked), dtype=np.uint64)
        for size in (1, 2, 4, 8, 15):  # smallest of 2, 4, 8, 16 and 31 neighbours
            ranked = np.minimum(ranked[:-size], ranked[size:])
        windows = self.windows()
        found = (ranked[windows] & _LOW).astype(np.int64)
        fresh = np.append(True, found[1:] != found[:-1])[:len(found)]
        return found[fresh], windows, np.cumsum(fresh) - 1

    def document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def surroundings(self, p: np.ndarray) -> np.ndarray:
        return _mix(*(self.hashes[p + shift] for shift in (-30, -10, 10, 30)))

    def passages(self, p: np.ndarray) -> np.ndarray:
        return _mix(self.hashes[p], self.hashes[p + 20], self.hashes[p + 30])


class Question:
    """What a batch asks: keys of two parts, each with the document that has it.

    Of documents that share a key only the first one asks; the others repeat it.
    """

    def __init__(self, first: list[np.ndarray], second: list[np.ndarray], document: list[np.ndarray]):
        one, two, doc = (np.concatenate([np.empty(0, t), *x]) for x, t in
                         ((first, np.uint64), (second, np.uint64), (document, np.int64)))
        self.order = np.lexsort((doc, two, one))
        one, two, doc = one[self.order], two[self.order], doc[self.order]
        fresh = np.append(True, (one[1:] != one[:-1]) | (two[1:] != two[:-1])) if len(one) else np.empty(0, bool)
        self.asked = np.flatnonzero(fresh)
        self.key = np.cumsum(fresh) - 1
        self.later = doc != doc[self.asked][self.key] if len(one) else fresh
        self.one, self.two, self.doc = one[self.asked], two[self.asked], doc[self.asked]
        # A crowded anchor's surroundings are dealt out by both parts; one marker tells the other holders.
        group = np.cumsum(np.append(True, self.one[1:] != self.one[:-1])) - 1 if len(self.one) else self.asked
        size = np.bincount(group) if len(group) else group
        self.crowded = size[group] > CROWDED if len(group) else fresh
        self.markers = np.unique(self.one[self.crowded])

    def rows(self, batch: int, buckets: int, ids: np.ndarray) -> pd.DataFrame:
        one = np.concatenate([np.where(self.crowded, _mix(self.one, self.two), self.one), self.markers])
        two = np.concatenate([self.two, _mix(self.markers, np.full(len(self.markers), batch, np.uint64))])
        doc = np.concatenate([ids[self.doc], np.full(len(self.markers), ids.max())])
        bucket, cuts, order = self._dealt(one, buckets)
        base = int(ids.min())
        doc = (doc - base).view(np.uint64)
        width = max(1, (int(doc.max(initial=0)).bit_length() + 7) // 8)
        packed = [part[order].view(np.uint8).reshape(-1, 8)[:, :size] for part, size in (
            (one, FIRST_BYTES), (two, SECOND_BYTES), (doc, width))]
        return pd.DataFrame({"bucket": bucket, "batch": batch, "base": base} | {
            name: [part.tobytes() for part in np.split(data, cuts)] if len(bucket) else []
            for name, data in zip(("one", "two", "doc"), packed)})

    @staticmethod
    def _dealt(one: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bucket = ((one >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        present, starts = np.unique(bucket[order], return_index=True)
        return present, starts[1:], order

    def answers(self, buckets: int, replies: list[bytes]) -> np.ndarray:
        """Answer for each key as it was put in, from the replies by ascending bucket."""
        one = np.concatenate([np.where(self.crowded, _mix(self.one, self.two), self.one), self.markers])
        flags = np.empty(len(one), np.uint8)
        flags[self._dealt(one, buckets)[2]] = np.frombuffer(b"".join(replies), np.uint8)
        flags = flags[:len(self.one)]
        flags[self.crowded & (flags == NEW)] = CLOSER
        out = np.empty(len(self.order), np.uint8)
        out[self.order] = np.where(self.later, REPEATED, flags[self.key]) if len(self.order) else 0
        return out


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """Answer all questions about the keys of one bucket."""
    def wide(parts: list[bytes], width: int) -> np.ndarray:
        data = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, width)
        return np.pad(data, ((0, 0), (0, 8 - width))).view(np.uint64).ravel()

    one, two = wide(rows["one"], FIRST_BYTES), wide(rows["two"], SECOND_BYTES)
    doc = np.concatenate([wide([d], len(d) * FIRST_BYTES // len(o)).view(np.int64) + int(base)
                          for d, o, base in zip(rows["doc"], rows["one"], rows["base"])])
    order = np.lexsort((doc, two, one))
    one, two, doc = one[order], two[order], doc[order]
    new_one = np.append(True, one[1:] != one[:-1])
    new_both = np.append(True, two[1:] != two[:-1]) | new_one
    earliest = doc[np.flatnonzero(new_both)][np.cumsum(new_both) - 1]
    group = np.cumsum(new_one) - 1
    several = np.bincount(group, new_both)[group] > 1
    flags = np.empty(len(one), np.uint8)
    flags[order] = np.where(doc > earliest, REPEATED, np.where(several, CLOSER, NEW))
    cuts = np.cumsum([len(x) // FIRST_BYTES for x in rows["one"]])[:-1]
    return pd.DataFrame({"batch": rows["batch"], "bucket": rows["bucket"], "flags": [x.tobytes() for x in np.split(flags, cuts)]})


class Batch:
    """Documents in order of doc_id, with the questions they raise."""

    def __init__(self, rows: pd.DataFrame, buckets: int):
        rows = rows.sort_values("doc_id", kind="stable")
        self.buckets, self.number = buckets, int(rows["batch"].iloc[0])
        self.ids = rows["doc_id"].to_numpy(np.int64)
        self.rank = np.unique(self.ids, return_index=True, return_inverse=True)
        self.texts = [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in rows["text"]]
        cuts, size = [0], 0
        for i, text in enumerate(self.texts):
            if size > CHUNK_BYTES:
                cuts.append(i)
                size = 0
            size += len(text) + REACH
        self.cuts = list(zip(cuts, [*cuts[1:], len(self.texts)]))

    def chunks(self) -> Iterator[tuple[int, Chunk, np.ndarray, np.ndarray, np.ndarray]]:
        for start, end in self.cuts:
            chunk = Chunk(self.texts[start:end])
            yield start, chunk, *chunk.anchors()

    def _document(self, start: int, chunk: Chunk, p: np.ndarray) -> np.ndarray:
        return self.rank[1][self.rank[2][start + chunk.document(p)]]  # rows with one doc_id are one document

    def first_question(self) -> Question:
        """Ask for every anchor in its surroundings."""
        parts = [(c.hashes[p], c.surroundings(p), self._document(s, c, p)) for s, c, p, _, _ in self.chunks()]
        return Question(*map(list, zip(*parts)))

    def second_question(self, first: np.ndarray) -> tuple[Question, list]:
        """Ask for every window whose anchor needs a closer look.

        Also returns what ``removed`` needs of each chunk: the size of its text, where its
        documents are, its repeated anchors and the windows asked for.
        """
        parts, places, at = [], [], 0
        for s, c, p, windows, anchor in self.chunks():
            own = first[at:at + len(p)]
            at += len(p)
            w = windows[own[anchor] == CLOSER]
            keys = c.passages(w)
            parts.append((keys, _mix(keys, c.hashes[w]), self._document(s, c, w)))
            places.append((len(c.hashes), c.starts, c.sizes, p[own == REPEATED], w))
        return Question(*map(list, zip(*parts))), places

    @staticmethod
    def removed(places: list, second: np.ndarray) -> Iterator[np.ndarray]:
        """For each document, which bytes an earlier one already has."""
        at = 0
        for length, starts, sizes, p, w in places:
            repeated = w[second[at:at + len(w)] == REPEATED]
            at += len(w)
            marks = np.zeros(length + PASSAGE + REACH, np.int32)
            for begin, end in ((repeated, repeated + PASSAGE), (p - REACH, p + PASSAGE)):
                np.add.at(marks, begin, 1)
                np.add.at(marks, end, -1)
            covered = np.cumsum(marks) > 0
            for start, size in zip(starts, sizes):
                yield covered[start:start + size]


_ROWS = "bucket long, batch long, base long, one binary, two binary, doc binary, first binary"
_NO_ROWS = {"bucket": [], "batch": [], "base": [], "one": [], "two": [], "doc": [], "first": []}


def deduplicate_passages(docs: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Remove from each text of ``docs`` (doc_id, text) every byte covered by a 50-byte
    string that also starts in a document with a smaller doc_id.

    Texts are judged as they came in, so the order of removals does not matter.  Returns
    doc_id, n_bytes, n_removed, n_spans (removed runs) and kept, the remaining bytes.
    NULL texts are empty.  A NULL doc_id counts as the smallest; rows that repeat one
    doc_id do not count as earlier than each other.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = size // batch_bytes + 1
    buckets = batches // 4 + 1
    dealt = docs.select(F.coalesce("doc_id", F.lit(-2 ** 63)).alias("doc_id"), "text").withColumn(
        "batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)))

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        batch = Batch(rows, buckets)
        return batch.first_question().rows(batch.number, buckets, batch.ids).assign(first=None)

    def ask_closer(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame(_NO_ROWS)
        batch = Batch(rows, buckets)
        first = batch.first_question().answers(buckets, list(replies.sort_values("bucket")["flags"]))
        asked = batch.second_question(first)[0].rows(batch.number, buckets, batch.ids).assign(first=None)
        # The first answers travel along, so that they need not be kept or found out again.
        carried = pd.DataFrame({"bucket": [batch.number % buckets], "batch": batch.number, "base": 0, "one": None, "two": None,
                                "doc": None, "first": [first.tobytes()]})
        return pd.concat([asked.astype(object), carried.astype(object)])

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        asked, carried = rows[rows["first"].isna()], rows[rows["first"].notna()]
        found = [_answer(asked)] if len(asked) else []
        found.append(pd.DataFrame({"batch": carried["batch"], "bucket": -1, "flags": carried["first"]}))
        return pd.concat(found)

    def remove(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        out = {"doc_id": [], "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        if len(rows):
            batch = Batch(rows, buckets)
            carried, *second = replies.sort_values("bucket")["flags"]
            first = np.frombuffer(carried, np.uint8)
            question, places = batch.second_question(first)
            gone_bytes = batch.removed(places, question.answers(buckets, second))
            for doc, text, gone in zip(batch.ids, batch.texts, gone_bytes):
                runs = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].any())
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if runs else text
                for column, value in zip(out, (doc, len(text), len(text) - len(kept), runs, kept)):
                    out[column].append(value)
        return pd.DataFrame(out)

    replies = "batch long, bucket long, flags binary"
    first = dealt.groupBy("batch").applyInPandas(ask, _ROWS).groupBy("bucket").applyInPandas(answer, replies)
    both = dealt.groupBy("batch").cogroup(first.groupBy("batch")).applyInPandas(ask_closer, _ROWS)
    second = both.groupBy("bucket").applyInPandas(answer, replies)
    return dealt.groupBy("batch").cogroup(second.groupBy("batch")).applyInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    ).withColumn("doc_id", F.when(F.col("doc_id") != -2 ** 63, F.col("doc_id")))


def passages_removed(spark: SparkSession, location: str) -> DataFrame:
    """What passage removal takes from every document: doc_id, n_bytes, n_removed,
    n_spans and kept_sha256, the digest of the remaining bytes."""
    prepare(spark)
    found = deduplicate_passages(spark.read.parquet(f"{location}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
