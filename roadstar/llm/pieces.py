"""Encoding texts to SentencePiece ids and back, with a given BPE model.

A batch's new words are joined to one text and indexed by a suffix array.  Every piece
of the vocabulary is looked up there by binary search, which gives all places where it
occurs at once.  These occurrences are the edges over the text, laid out by position.
Relaxing them means to take, in every word at the same time, the best-scored edge that
spans two neighbouring symbols, until none is left: the order in which byte-pair
encoding merges.  Characters without a piece become bytes.

The ids equal those of the SentencePiece library for models with byte fallback, a
leading space and no other normalisation.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.session import prepare

SPACE = "▁"
#: Letters, other marks and line ends, with the spaces before them.  Every piece fits into
#: one such word (checked when a vocabulary is read), so no merge crosses words.
WORD = re.compile(f"{SPACE}*[^\\W\\d_²]+|{SPACE}*(?:[^\\w{SPACE}\n]|[\\d_²])+|{SPACE}+|\n")
#: Texts that are read back from their ids at once.
SLICE_TEXTS = 500
#: Words whose ids a task remembers, characters of text read and indexed at once, and the length from
#: which a word is merged on its own.
KNOWN_WORDS = 200_000
SLICE_CHARS = 1_000_000
INDEX_CHARS = 200_000
LONG_WORD = 64

_NONE = np.int64(2 ** 62)


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id; ``ranks`` orders them from best to worst score, and bytes have an id each."""

    pieces: tuple[str, ...]
    ranks: np.ndarray
    byte_ids: tuple[int, ...]

    def texts(self) -> list[bytes]:
        """What each id stands for."""
        out = [p.replace(SPACE, " ").encode() if r >= 0 else b"" for p, r in zip(self.pieces, self.ranks)]
        for value, i in enumerate(self.byte_ids):
            out[i] = bytes([value])
        return out


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model file; by default the one in the folder TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(model.vocab_size())
    pieces = tuple(model.id_to_piece(i) for i in ids)
    plain = np.array([not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in ids])
    if not all(WORD.fullmatch(p) for p, used in zip(pieces, plain) if used):
        raise ValueError("a piece crosses words")
    ranks = np.unique([-model.get_score(i) for i in ids], return_inverse=True)[1]
    return Vocabulary(pieces, np.where(plain, ranks, -1), tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256)))


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Start of every suffix, in the order of their first ``depth`` codes."""
    rank = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    size, order = 1, np.argsort(rank, kind="stable")
    while size < depth:
        key = rank * (len(codes) + 1)
        key[:-size] += rank[size:] + 1
        order = np.argsort(key)
        key = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        size *= 2
    return order


class Encoder:
    """Encodes texts and remembers the words seen lately."""

    def __init__(self, vocabulary: Vocabulary, known_words: int = KNOWN_WORDS):
        self.vocabulary, self.known_words = vocabulary, known_words
        self.known: dict[str, bytes] = {}
        used = np.flatnonzero(vocabulary.ranks >= 0)
        self.ids = used
        self.lengths = np.array([len(vocabulary.pieces[i]) for i in used])
        self.longest = int(self.lengths.max())
        self.codes = np.zeros((len(used), self.longest), np.int64)
        for row, i in enumerate(used):
            self.codes[row, :self.lengths[row]] = [ord(c) for c in vocabulary.pieces[i]]
        self.ranks = np.append(vocabulary.ranks, _NONE)  # the last one stands for "no piece"

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of every text; NULL and empty texts have none."""
        out, start, size = [], 0, 0
        for i, text in enumerate(texts):
            size += len(text or "")
            if size > SLICE_CHARS or i == len(texts) - 1:
                out += self._encode_slice(texts[start:i + 1])
                start, size = i + 1, 0
        return out

    def _encode_slice(self, texts: list[str | None]) -> list[np.ndarray]:
        words = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > self.known_words:
            self.known.clear()
        batch, size = [], 0
        for word in set().union(*words).difference(self.known):
            batch.append(word)
            size += len(word) + 1
            if size > INDEX_CHARS:
                self._learn(batch)
                batch, size = [], 0
        if batch:
            self._learn(batch)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), np.int32) for w in words]

    def edges(self, codes: np.ndarray) -> np.ndarray:
        """Piece that covers ``codes[start:start + length]``, by start and length, or -1."""
        order = suffix_array(codes, self.longest)
        padded = np.append(codes, np.zeros(self.longest, codes.dtype))
        low, high = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), len(codes))
        for depth in range(self.longest):
            rows = np.flatnonzero((self.lengths > depth) & (low < high))
            wanted, bounds = self.codes[rows, depth], []
            for side in (np.less, np.less_equal):
                a, b = low[rows], high[rows]
                while (a < b).any():
                    middle = (a + b) // 2
                    below = side(padded[order[np.minimum(middle, len(codes) - 1)] + depth], wanted) & (a < b)
                    a, b = np.where(below, middle + 1, a), np.where(below | (a >= b), b, middle)
                bounds.append(a)
            low[rows], high[rows] = bounds
        count = np.maximum(high - low, 0)
        places = order[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)]
        table = np.full((len(codes), self.longest + 1), -1, np.int32)
        table[places, np.repeat(self.lengths, count)] = np.repeat(self.ids, count)
        return table

    def _learn(self, words: list[str]) -> None:
        """Add the ids of ``words`` to the known ones."""
        text = "\0".join(words) + "\0"
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
        ends = starts + sizes
        table = self.edges(codes)

        def best(start, end):
            """Order in which to merge what lies between start and end: by score, then from the left."""
            length = end - start
            piece = table[start, np.minimum(length, self.longest)]
            rank = np.where(length <= self.longest, self.ranks[piece], _NONE)
            return np.where(rank < _NONE, (rank << 32) + start, _NONE)

        at = np.arange(len(codes))
        until, previous, symbol = at + 1, at - 1, codes >= 0
        symbol[ends] = False
        pair = np.full(len(codes), _NONE)
        inner = np.flatnonzero(symbol[:-1] & symbol[1:])
        pair[inner] = best(inner, inner + 2)
        for start, end in zip(starts[sizes > LONG_WORD], ends[sizes > LONG_WORD]):
            self._merge_alone(int(start), int(end), pair, best, until, previous, symbol)

        while True:
            first = np.minimum.reduceat(pair, starts)
            word = np.flatnonzero(first < _NONE)
            if not len(word):
                break
            left = first[word] & 0xFFFFFFFF
            middle = until[left]
            right = until[middle]
            until[left], symbol[middle], pair[middle] = right, False, _NONE
            more = right < ends[word]
            pair[left] = _NONE
            previous[right[more]] = left[more]
            pair[left[more]] = best(left[more], until[right[more]])
            before = left > starts[word]
            pair[previous[left[before]]] = best(previous[left[before]], right[before])

        begins = np.flatnonzero(symbol)
        ids = table[begins, until[begins] - begins]
        out = [[i] for i in ids.tolist()] if (ids < 0).any() else None
        if out:
            for k in np.flatnonzero(ids < 0):
                char = text[begins[k]].encode("utf-8", "replace")
                out[k] = [self.vocabulary.byte_ids[b] for b in char]
            counts = np.fromiter(map(len, out), np.int64, len(out))
            ids = np.fromiter((i for part in out for i in part), np.int32, counts.sum())
        else:
            counts = np.ones(len(ids), np.int64)
        totals = np.concatenate([[0], np.cumsum(counts)]) * 4
        data = ids.astype(np.int32).tobytes()
        cuts = totals[np.searchsorted(begins, np.append(starts, len(codes)))].tolist()
        for k, w in enumerate(words):
            self.known[w] = data[cuts[k]:cuts[k + 1]]

    @staticmethod
    def _merge_alone(start, end, pair, best, until, previous, symbol) -> None:
        """Merge one long word with a heap, so that its time does not grow with its square."""
        heap = [(int(p), i, int(until[until[i]])) for i, p in enumerate(pair[start:end].tolist(), start) if p < _NONE]
        heapq.heapify(heap)
        pair[start:end] = _NONE
        while heap:
            _, left, right = heapq.heappop(heap)
            middle = int(until[left])
            if not symbol[left] or middle >= end or until[middle] != right or middle >= right:
                continue  # one of the two symbols has been merged meanwhile
            until[left], symbol[middle] = right, False
            if right < end:
                previous[right] = left
                fresh = [(left, int(until[right]))]
            else:
                fresh = []
            if left > start:
                fresh.append((int(previous[left]), right))
            for a, b in fresh:
                order = int(best(np.int64(a), np.int64(b)))
                if order < _NONE:
                    heapq.heappush(heap, (order, a, b))


def decode(ids: list[int] | None, texts: list[bytes]) -> str:
    """The text that ``ids`` stand for; bytes that are no UTF-8 become U+FFFD."""
    joined = b"".join(map(texts.__getitem__, ids or ()))
    return joined[joined[:1] == b" ":].decode("utf-8", "replace")


def _as_lists(found: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*found, np.empty(0, np.int32)]).astype(np.int32))


def with_pieces(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """``docs`` with the ids of every whole text as an array; a column of that name gives way."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for batch in batches:
            yield _as_lists(encoder.encode(batch.to_pylist()))

    return docs.withColumn(ids, encode_texts(F.col(text)))


def with_decoded(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text that each array of ids stands for; NULL reads as empty, and a
    column of that name gives way."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = shared.value.texts()
        for batch in batches:
            yield pa.array([decode(x.values.to_numpy().tolist() if x.is_valid else None, texts) for x in batch], pa.string())

    return encoded.withColumn(text, decode_ids(F.col(ids)))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Texts of ``docs`` (doc_id, text) as ids and back: doc_id, piece_ids and decoded.

    Both ways share one Python worker with one vocabulary, and a batch's texts are passed
    over in small slices, so a task holds little besides its ids and texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<piece_ids: array<int>, decoded: string>")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, texts = Encoder(shared.value, KNOWN_WORDS * 3 // 5), shared.value.texts()
        for batch in batches:
            ids, decoded = [], []
            for start in range(0, len(batch), SLICE_TEXTS):
                found = encoder.encode(batch.slice(start, SLICE_TEXTS).to_pylist())
                ids.append(_as_lists(found))
                decoded.append(pa.array([decode(x.tolist(), texts) for x in found], pa.string()))
            if ids:
                yield pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(decoded)], ["piece_ids", "decoded"])
            else:
                yield pa.array([], pa.struct({"piece_ids": pa.list_(pa.int32()), "decoded": pa.string()}))

    return docs.select("doc_id", there_and_back("text").alias("coded")).select("doc_id", "coded.*")


def encoded_documents(spark: SparkSession, location: str, model: str | None = None) -> DataFrame:
    """Every document as piece ids, and the text read back from them.

    Returns doc_id, piece_ids, n_pieces and decoded.  The text comes back unchanged but
    for U+2581, which stands for a space in pieces.
    """
    prepare(spark)
    docs = spark.read.parquet(f"{location}/documents.parquet")
    return round_trip(docs, read_vocabulary(model)).select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "decoded")
