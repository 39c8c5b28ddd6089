"""Aligning the tokens of two tokenizers over the same texts.

Every token points to the farthest-reaching token that overlaps it, or to itself if none
reaches farther.  Doubling these pointers until they rest leads each token to the last
one of its group: the stretch between two places where both tokenizers end a token.
The last tokens of a group end together and are linked.

Of two linked tokens the shorter one is a suffix of the longer one.  So the two
vocabularies alone bound how many different pairs can be linked, and the counts of all
pairs in the corpus fit into one small array.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.session import cut_lineage, prepare

#: Words aligned at once, characters of text read at once, and words whose alignment a task remembers.
PART_WORDS = 50_000
SLICE_CHARS = 2_000_000
KNOWN_WORDS = 250_000
#: The spaces at which texts are cut, and texts in which others occur.
_CUT = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
_UNEVEN = re.compile(r"\s\s|^\s|\s\Z")
#: How the byte-level tokenizer divides a text before it merges bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Tokenizers:
    """Files of a byte-level BPE (JSON) and of a SentencePiece model, and what their tokens spell."""

    byte_level: str
    pieces: str
    first: tuple[bytes, ...]
    second: tuple[bytes, ...]

    def encoders(self):
        """Functions that give a text's ids: with a space before it, and as the model adds one."""
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        ranks = {token: i for i, token in enumerate(self.first) if token}
        level = tiktoken.Encoding("byte_level", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        model = SentencePieceProcessor(model_file=self.pieces)
        return lambda text: level.encode_ordinary(" " + text), model.encode


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters for themselves, all others for the characters from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_tokenizers(byte_level: str | None = None, pieces: str | None = None) -> Tokenizers:
    """Read both vocabularies; by default the ones in the folder TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    byte_level = byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(byte_level, encoding="utf-8") as file:
        described = json.load(file)
    special = {t["content"] for t in described["added_tokens"]}
    entries, byte_of = described["model"]["vocab"], _byte_characters()
    first = [b""] * (max(entries.values()) + 1)
    for token, i in entries.items():
        if token not in special:
            first[i] = bytes(byte_of[c] for c in token)
    merged = [entries["".join(m.split(" ") if isinstance(m, str) else m)] for m in described["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("ids must follow the order of the merges")
    model = SentencePieceProcessor(model_file=pieces)
    second = [b"" if model.is_control(i) or model.is_unknown(i)
              else bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.vocab_size())]
    if any(re.search(rb"[^ ] ", token) for token in second):
        raise ValueError("a piece crosses words")
    return Tokenizers(byte_level, pieces, tuple(first), tuple(second))


def linkable_pairs(first: tuple[bytes, ...], second: tuple[bytes, ...]) -> np.ndarray:
    """All pairs of ids that can end together, as sorted numbers ``a * len(second) + b``."""
    def spelled(tokens):
        ids: dict[bytes, list[int]] = {}
        for i, token in enumerate(tokens):
            if token:
                ids.setdefault(token, []).append(i)
        return ids

    a_ids, b_ids = spelled(first), spelled(second)
    found = {a * len(second) + b for token, own in a_ids.items() for k in range(len(token))
             for b in b_ids.get(token[k:], ()) for a in own}
    found |= {a * len(second) + b for token, own in b_ids.items() for k in range(1, len(token))
              for a in a_ids.get(token[k:], ()) for b in own}
    return np.array(sorted(found), np.int64)


def token_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Last token of every group, in both rows of tokens, given where each token ends.

    Both rows cover the same bytes.
    """
    n = len(a_ends)
    over_a = np.searchsorted(b_ends, a_ends)  # the other row's token over the last byte
    over_b = np.searchsorted(a_ends, b_ends)
    own = np.arange(n, n + len(b_ends))
    points = np.concatenate([over_a + n, np.where(a_ends[over_b] > b_ends, over_b, own)])
    while True:
        further = points[points]
        if np.array_equal(further, points):
            break
        points = further
    last = np.unique(points) - n
    return over_b[last], last


def words_of(text: str | None) -> list[str]:
    """``text`` cut at the spaces where both tokenizers start a token whatever follows: those
    after anything but white space.  Every word lacks its first space."""
    if not text:
        return []
    return _CUT.split(text) if _UNEVEN.search(text) else text.split(" ")


@dataclass
class AlignedWords:
    """Tokens of words laid end to end: both rows of ids, where in each row a group has its
    last token, and how many groups end within every word.  Words that the tokens do not
    spell have none."""

    a: np.ndarray
    b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray
    groups: np.ndarray
    spelled: np.ndarray


class Aligner:
    """Aligns words; made once per task."""

    def __init__(self, tokenizers: Tokenizers):
        self.encode_a, self.encode_b = tokenizers.encoders()
        self.b_texts = tokenizers.second
        self.a_sizes = np.array([len(t) for t in tokenizers.first], np.int64)
        self.b_sizes = np.array([len(t) for t in tokenizers.second], np.int64)

    def align(self, words: list[str]) -> AlignedWords:
        a, b, spelled = [], [], np.ones(len(words), bool)
        for k, (word, pieces) in enumerate(zip(words, self.encode_b(words))):
            if b"".join(map(self.b_texts.__getitem__, pieces)) == b" " + word.encode("utf-8", "replace"):
                a.append(self.encode_a(word))
                b.append(pieces)
            else:
                spelled[k] = False
        a_until = np.zeros(len(words) + 1, np.int64)
        a_until[1:][spelled] = np.fromiter(map(len, a), np.int64, len(a))
        a, b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        if not len(a):
            return AlignedWords(a, b, a, b, a_until[1:], spelled)
        last_a, last_b = token_groups(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))
        return AlignedWords(a, b, last_a, last_b, np.diff(np.searchsorted(last_a, np.cumsum(a_until))), spelled)


class WordValues:
    """Looks up what ``value`` makes of each aligned word, and remembers the words seen lately."""

    def __init__(self, tokenizers: Tokenizers, value: Callable[[AlignedWords], list]):
        self.aligner, self.value = Aligner(tokenizers), value
        self.known: dict[str, object] = {}

    def of(self, texts: list[str | None]) -> Iterator[tuple[int, list]]:
        """Place of a text and the values of its words, in order; a long text comes in parts.

        A text that is NULL, empty or not spelled by the tokens does not come; but parts of
        a long text may have come before the one that is not spelled, which then has the
        value None.
        """
        waiting, new, size = [], set(), 0
        for place, text in enumerate(texts):
            words = words_of(text)
            for start in range(0, len(words), PART_WORDS):
                part = words[start:start + PART_WORDS]
                waiting.append((place, part))
                size += sum(map(len, part))
                new.update(part)
                if len(new) > PART_WORDS or size > SLICE_CHARS:
                    yield from self._values(waiting, new)
                    waiting, new, size = [], set(), 0
        yield from self._values(waiting, new)

    def _values(self, waiting, new):
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = [w for w in new if w not in self.known]
        if new:
            values = dict(zip(new, self.value(self.aligner.align(new))))
            self.known.update(values)
        for place, words in waiting:
            yield place, list(map(self.known.__getitem__, words))
def align_texts(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Token groups of every whole text in ``docs`` (doc_id, text): doc_id and token_groups.

    A group holds the ids of both tokenizers between two places where both end a token.
    Texts that are NULL, empty or not spelled by the tokens have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def groups_of(found: AlignedWords) -> list:
        groups = [{"first": a, "second": b} for a, b in
                  zip(np.split(found.a, found.last_a[:-1] + 1), np.split(found.b, found.last_b[:-1] + 1))]
        until = np.cumsum(found.groups)
        return [groups[end - n:end] if n else None for n, end in zip(found.groups, until)]

    @F.arrow_udf("array<struct<first: array<int>, second: array<int>>>")
    def groups(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        values = WordValues(shared.value, groups_of)
        for batch in batches:
            found: list[list] = [[] for _ in batch]
            for place, words in values.of(batch.to_pylist()):
                found[place] += words
            yield pa.array([[] if None in own else list(chain.from_iterable(own)) for own in found],
                           pa.list_(pa.struct({"first": pa.list_(pa.int32()), "second": pa.list_(pa.int32())})))

    return docs.select("doc_id", groups("text").alias("token_groups"))


class _Summaries:
    """For each word its groups written as ``a1,a2|b1;a3|b2,b3;``, the numbers of its linked
    pairs as bytes, and how many tokens it has in both rows."""

    def __init__(self, n_a: int, n_b: int, pairs: np.ndarray):
        self.n_a, self.n_b, self.pairs = n_a, n_b, pairs
        self.names = [b"%d%s" % (i, end) for n, ends in ((n_a, b",|"), (n_b, b",;"))
                      for end in (ends[:1], ends[1:]) for i in range(n)]
        self.sizes = np.array([len(x) for x in self.names], np.int64)

    def __call__(self, found: AlignedWords) -> list[tuple[bytes, bytes, int, int] | None]:
        last_a, last_b = found.last_a, found.last_b
        if not len(last_a):
            return [None] * len(found.groups)
        # Within a group the first row's tokens come before the second row's.
        a_size, b_size = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        a_at = np.arange(len(found.a)) + np.repeat(last_b + 1 - b_size, a_size)
        b_at = np.arange(len(found.b)) + np.repeat(last_a + 1, b_size)
        names = np.empty(len(found.a) + len(found.b), np.int64)
        names[a_at], names[b_at] = found.a, found.b + 2 * self.n_a
        names[a_at[last_a]] += self.n_a
        names[b_at[last_b]] += self.n_b
        written = b"".join(map(self.names.__getitem__, names.tolist()))
        linked = np.searchsorted(self.pairs, found.a[last_a] * self.n_b + found.b[last_b]).astype(np.int32).tobytes()

        until = np.cumsum(found.groups)
        a_until, b_until = (np.concatenate([[0], last + 1])[until] for last in (last_a, last_b))
        end = np.concatenate([[0], np.cumsum(self.sizes[names])])[a_until + b_until].tolist()
        counts = [np.diff(x, prepend=0).tolist() for x in (a_until, b_until)]
        return [(written[i:j], linked[4 * (g - n):4 * g], a, b) if n else None
                for i, j, g, n, a, b in zip([0, *end], end, until.tolist(), found.groups.tolist(), *counts)]


_ALIGNED = pa.schema({"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(),
                      "groups_sha256": pa.string(), "links": pa.binary(), "pair": pa.int32(), "uses": pa.int64()})


def link_statistics(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """How both tokenizers divide every whole text of ``docs`` (doc_id, text), and how usual
    the links between their tokens are.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links (one per group), n_best
    (links whose pair is the commonest of its second token in all ``docs``, ties
    included), count_sum (over links, how often their pair is linked in all ``docs``) and
    groups_sha256.  Texts that are NULL, empty or not spelled by the tokens have zeros
    and an empty groups_sha256.  Repeated rows count each time.

    Texts are encoded once.  Each document keeps its links as numbers of pairs, and the
    counts of all pairs return to the documents as one array.
    """
    spark = docs.sparkSession
    pairs = linkable_pairs(tokenizers.first, tokenizers.second)
    shared = spark.sparkContext.broadcast((tokenizers, pairs))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies, known = shared.value
        summaries = WordValues(vocabularies, _Summaries(len(vocabularies.first), len(vocabularies.second), known))
        uses = np.zeros(len(known), np.int64)
        for batch in batches:
            n = batch.num_rows
            sizes, digests, links, whole = np.zeros((3, n), np.int64), [None] * n, [[] for _ in range(n)], np.ones(n, bool)
            for place, words in summaries.of(batch.column("text").to_pylist()):
                if None in words:
                    whole[place] = False
                    continue
                written, linked, a, b = zip(*words)
                written, linked = b"".join(written), b"".join(linked)
                sizes[:, place] += sum(a), sum(b), len(linked) // 4
                if not digests[place]:
                    digests[place] = hashlib.sha256()
                else:
                    digests[place].update(b";")
                digests[place].update(written[:-1])
                links[place].append(linked)
            sizes *= whole
            linked = [b"".join(own) if ok else b"" for own, ok in zip(links, whole)]
            uses += np.bincount(np.frombuffer(b"".join(linked), np.int32), minlength=len(known))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), *map(pa.array, sizes),
                pa.array([d.hexdigest() if d and ok else "" for d, ok in zip(digests, whole)]),
                pa.array(linked, pa.binary()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64())], schema=_ALIGNED)
        used = np.flatnonzero(uses)
        columns = [pa.nulls(len(used), field.type) for field in list(_ALIGNED)[:-2]]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(used, pa.int32()), pa.array(uses[used])], schema=_ALIGNED)

    found = cut_lineage(docs.select("doc_id", "text").mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary, pair int, uses long"))
    totals = found.where("pair IS NOT NULL").groupBy("pair").agg(F.sum("uses").alias("uses")).toPandas()
    counts = np.zeros(len(pairs), np.int64)
    counts[totals["pair"].to_numpy(np.int64)] = totals["uses"]
    second = pairs % len(tokenizers.second)
    most = np.zeros(len(tokenizers.second), np.int64)
    np.maximum.at(most, second, counts)
    usual = spark.sparkContext.broadcast((counts, counts == most[second]))

    @F.arrow_udf("struct<n_best: long, count_sum: long>")
    def rated(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        uses, best = usual.value
        for batch in batches:
            own = [np.frombuffer(x.as_py(), np.int32) for x in batch]
            yield pa.StructArray.from_arrays([pa.array([int(np.count_nonzero(best[x])) for x in own], pa.int64()),
                                              pa.array([int(uses[x].sum()) for x in own], pa.int64())], ["n_best", "count_sum"])

    return found.where("pair IS NULL").withColumn("rated", rated("links")).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "rated.n_best", "rated.count_sum", "groups_sha256")


def token_alignment(spark: SparkSession, location: str) -> DataFrame:
    """How two public tokenizers agree on every document."""
    prepare(spark)
    return link_statistics(spark.read.parquet(f"{location}/documents.parquet"), read_tokenizers())
