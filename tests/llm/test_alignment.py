"""Token groups against a walk over the tokens of each whole text."""

import collections
import hashlib
import os

import numpy as np
import pytest

from roadstar.llm import alignment
from tests.llm.test_corpus import texts_of


@pytest.fixture(scope="module")
def tokenizers():
    return alignment.read_tokenizers()


@pytest.fixture(scope="module")
def plain_groups(tokenizers):
    """Groups of a text, from the libraries' own encodings."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    level = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    level.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def groups(text):
        a, b = level.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
        if not text or b"".join(tokenizers.second[i] for i in b) != b" " + text.encode():
            return []
        a_ends = np.cumsum([len(tokenizers.first[i]) for i in a])
        b_ends = np.cumsum([len(tokenizers.second[i]) for i in b])
        out, i, j = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            x, y = int(np.searchsorted(a_ends, end)) + 1, int(np.searchsorted(b_ends, end)) + 1
            out.append((a[i:x], b[j:y]))
            i, j = x, y
        return out

    return groups


@pytest.fixture(scope="module")
def uneven_docs(spark, odd_docs):
    """Made-up texts with uneven white space, special tokens' names and characters that no piece spells."""
    texts = ["  a  b \n\n c \t x\r\n  ", "one \u2581 two", "\n", " ", "<s> <|endoftext|> </s>x", "don't  DON'T it's ", ";\r x", "a\x85 b\x1c c"]
    extra = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return odd_docs.select("doc_id", "text").union(extra)


def test_groups_equal_a_walk_over_whole_texts(uneven_docs, no_docs, tokenizers, plain_groups):
    found = {r["doc_id"]: [(g["first"], g["second"]) for g in r["token_groups"]] for r in alignment.align_texts(uneven_docs, tokenizers).collect()}
    assert found == {i: plain_groups(text) for i, text in texts_of(uneven_docs).items()}
    assert alignment.align_texts(no_docs, tokenizers).count() == 0


def check_statistics(docs, tokenizers, plain_groups):
    groups = {i: plain_groups(text) for i, text in texts_of(docs).items()}
    links = collections.Counter((a[-1], b[-1]) for own in groups.values() for a, b in own)
    most = collections.Counter()
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    got = {r["doc_id"]: r.asDict() for r in alignment.link_statistics(docs, tokenizers).collect()}
    for i, own in groups.items():
        named = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        assert got.pop(i) == {
            "doc_id": i, "n_a": sum(len(a) for a, _ in own), "n_b": sum(len(b) for _, b in own), "n_groups": len(own), "n_links": len(own),
            "n_best": sum(links[a[-1], b[-1]] == most[b[-1]] for a, b in own), "count_sum": sum(links[a[-1], b[-1]] for a, b in own),
            "groups_sha256": hashlib.sha256(named.encode()).hexdigest() if own else ""}
    assert not got


def test_link_statistics_equal_counts_over_all_texts(uneven_docs, no_docs, tokenizers, plain_groups):
    check_statistics(uneven_docs, tokenizers, plain_groups)
    assert alignment.link_statistics(no_docs, tokenizers).count() == 0


def test_long_texts_in_parts(monkeypatch, uneven_docs, tokenizers, plain_groups):
    monkeypatch.setattr(alignment, "PART_WORDS", 3)
    docs = uneven_docs.collect()
    values = alignment.WordValues(tokenizers, lambda found: list(map(int, found.groups)))
    totals = collections.Counter()
    for place, groups in values.of([r["text"] for r in docs]):
        totals[place] += sum(groups)
    assert [totals[i] for i, r in enumerate(docs) if "\u2581" not in (r["text"] or "")] == [
        len(plain_groups(r["text"] or "")) for r in docs if "\u2581" not in (r["text"] or "")]
