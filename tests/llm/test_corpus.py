"""Corpus operators against brute force, exact round trips and held-out labels."""

import collections
import hashlib
import os
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadstar.llm import (classifier, credentials, extraction, fingerprints, mixing, neardup, neighbours, pieces,
                          quotations, repeats)
from tests.conftest import data_dir

def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_encoding_equals_the_library_and_comes_back(spark, odd_docs, no_docs):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    vocabulary = pieces.read_vocabulary()
    coded = pieces.with_decoded(pieces.with_pieces(odd_docs, vocabulary), vocabulary).collect()
    assert len(coded) == odd_docs.count()
    for row in coded:
        assert row["piece_ids"] == library.encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "")
    assert pieces.with_pieces(no_docs, vocabulary).count() == 0
    both = {r["doc_id"]: r for r in pieces.round_trip(odd_docs, vocabulary).collect()}
    assert all((both[r["doc_id"]]["piece_ids"], both[r["doc_id"]]["decoded"]) == (r["piece_ids"], r["decoded"]) for r in coded)
    assert len(both) == len(coded) and pieces.round_trip(no_docs, vocabulary).count() == 0


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # a stops at 30; b and c share the other 1,480 as 2 to 1, and the source without a name has no words.
    assert got == {"a": 30.0, "b": pytest.approx(1480 * 2 / 3), "c": pytest.approx(1480 / 3), None: 0.0}


def test_mixture_takes_each_target_exactly(spark, odd_docs, no_docs):
    shares = mixing.with_plan(odd_docs, mixing.plan_mixture(odd_docs)).selectExpr(
        "doc.doc_id", "source", "size", "target", "whole * size + part AS taken").collect()
    taken = collections.Counter()
    for r in shares:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts_of(odd_docs)[r["doc_id"]]))
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[r["source"]] - r["target"]) <= 0.5 for r in shares)
    mixed = mixing.mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(taken.values())
    assert mixing.mixed_documents(no_docs).count() == 0


def test_main_text_leaves_out_the_rest_of_a_page():
    page = ("<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><ul><li><a href=/>Menu</a></ul></nav>"
            "<div class='ad'>Buy this</div><article><h1>Head &amp; line</h1><p>First  <b>long</b>\n paragraph with words."
            "<p>Short.<div class='comments'>Nice!</div></article><footer>&copy; me</footer>")
    assert extraction.main_text(page) == "Head & line\n\nFirst long paragraph with words.\n\nShort."
    assert [extraction.main_text(x) for x in (None, "", "<p>", "plain")] == ["", "", "", "plain"]


def test_main_text_keeps_ordinary_blocks_beside_a_very_long_one():
    blocks = [f"{i} " + "word " * (1200 if i == 10 else 60) for i in range(20)]
    page = "<body>" + "".join(f"<div>{b}</div>" for b in blocks)
    assert extraction.main_text(page).split("\n\n") == [b.strip() for b in blocks]
    cells = [str(i) for i in range(12)]
    table = "<table><tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</table>"
    assert extraction.main_text(f"<article><p>{blocks[10]}</p>{table}</article>").split("\n\n") == [blocks[10].strip(), *cells]


def test_main_text_survives_omitted_tags_and_wrappers():
    text = "An article of several words that says something."
    side = "<div class=sidebar>Other pages</div><div class=comments><div class=comment>Nice!</div></div>"
    for page in (f"<html><head><title>T</title><meta charset=utf-8><body><article><p>{text}</article>",
                 f"<head><title>T</title><p>{text}", f"<title>T</title><p>{text}",
                 f"<div class='content has-sidebar'><article><p>{text}</article>{side}</div>",
                 f"<div class='has-nav'><div class='page has-sidebar'><p>{text}</p>{side}</div></div>",
                 f"<form id=page><div><p>{text}</p></div>{side}</form>"):
        assert extraction.main_text(page) == text


def test_main_text_keeps_short_blocks_and_drops_side_parts_of_any_element():
    long = "word " * 60
    blocks = [long if i % 5 == 0 else f"Short {i}." for i in range(16)]
    assert extraction.main_text("<body>" + "".join(f"<div>{b}</div>" for b in blocks)).split("\n\n") == [b.strip() for b in blocks]
    page = (f"<article><p>{long}</p><section id='related-work'><p>Kept.</p></section><section id='Social_history'>Too.</section>"
            "<ul class='menu'><li>Home<ul><li>Inner</ul><li>More</ul><p class='advert'>Buy!<p>Last.<ul class='comments'><li>Nice!</ul></article>")
    assert extraction.main_text(page).split("\n\n") == [long.strip(), "Kept.", "Too.", "Last."]


def test_unclosed_elements_take_time_in_proportion():
    started = time.process_time()
    assert extraction.main_text("<div>a</b>" * 60_000).count("a") == 60_000
    assert time.process_time() - started < 30


def test_replies_are_linked_over_quotes(spark):
    # Made-up mails: 2 answers 0 although 1 came between, 3 quotes 2 and, within it, 0.
    rows = [(7, 0, "user", "Shall we meet on Monday?"), (7, 1, None, "Something else."),
            (7, 2, "assistant", "On Friday, Kim wrote:\n> shall we   meet on Monday?\nYes, at ten."),
            (7, 3, "user", ">> Shall we meet on Monday?\n> Yes, at ten.\nGood."), (None, 4, "user", "> lost"), (7, None, "user", None)]
    got = {r["turn"]: r for r in quotations.chat_turns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert [(got[t]["parent"], got[t]["start"], got[t]["depth"], got[t]["text"]) for t in range(4)] == [
        (None, 0, 0, "Shall we meet on Monday?"), (None, 1, 0, "Something else."), (0, 0, 1, "Yes, at ten."), (2, 0, 2, "Good.")]
    assert got[4]["text"] == "" and got[None]["text"] == "" and len(got) == 6


def test_repeated_lines_do_not_outvote_the_answered_message(spark):
    # Made-up mails: 0 and 2 share a greeting and a signature, 4 and 5 are the same.
    mail = lambda own: f"Hello all,\n{own}\nKind regards"
    quote = lambda text: "\n".join("> " + line for line in text.split("\n"))
    texts = [mail("The room is booked."), "Fine.", mail("The room is too small."), quote(mail("The room is too small.")) + "\nA larger one?",
             "Thanks", "Thanks", "> Thanks\nWelcome.", quote(mail("The room is booked.")) + "\nWhich one?"]
    rows = [(1, i, "user", t) for i, t in enumerate(texts)]
    links = quotations.reply_links(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r["turn"]: r["parent"] for r in links} == {3: 2, 6: 5, 7: 0}


def test_quality_is_learned_for_held_out_documents(spark):
    scores = classifier.quality_scores(spark, data_dir("sf0.01")).where("held_out")
    labels = spark.read.parquet(data_dir("sf0.01") + "/labels.parquet")
    right = scores.join(labels, "doc_id").select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_quality_without_labels(spark, odd_docs):
    weights = classifier.fit_quality(odd_docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r["score"] for r in classifier.with_score(odd_docs, weights).collect()} == {0.5}


def check_removed(docs, batch_bytes):
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeats.deduplicate_passages(docs, batch_bytes=batch_bytes).collect()}
    seen = set()
    for doc_id, text in sorted(texts_of(docs).items()):
        data = text.encode()
        own = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {j for i, s in enumerate(own) if s in seen for j in range(i, i + 50)}
        seen.update(own)
        assert got.pop(doc_id) == bytes(b for j, b in enumerate(data) if j not in gone)
    assert not got


def test_repeated_passages_equal_brute_force(spark, odd_docs, no_docs):
    check_removed(odd_docs, 5000)
    assert repeats.deduplicate_passages(no_docs).count() == 0


def test_passage_in_every_document(spark):
    digest = lambda kind, i: hashlib.new(kind, b"%d" % i).hexdigest()
    check_removed(spark.createDataFrame([
        (i, digest("md5", i) + "licensed to everyone under the usual terms of this year" + digest("sha1", i))
        for i in range(600)], "doc_id long, text string"), 20_000)


def test_fingerprints_estimate_the_weighted_jaccard_similarity(spark, odd_docs, no_docs):
    sampler = fingerprints.Sampler(samples=2000)
    a, b = "a b c d e " * 30 + " ".join(map(str, range(100))), "a b c d e " * 10 + " ".join(map(str, range(40, 140)))
    shingles = lambda t: collections.Counter(zip(*(t.split()[i:] for i in range(5))))
    x, y = shingles(a), shingles(b)
    true = sum((x & y).values()) / sum((x | y).values())
    assert abs(fingerprints.likeness(*sampler.signatures([a, b])) - true) < 0.05
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(odd_docs).collect()}
    texts = texts_of(odd_docs)
    for i, text in texts.items():
        changed = fingerprints.edited(text, texts[(i + 1) % len(texts)])
        assert bytes(found[i]["edited_sha256"]) == hashlib.sha256(changed.encode()).digest()
    assert found[6]["fingerprint"] == found[8]["fingerprint"]
    assert fingerprints.fingerprint_documents(no_docs).count() == 0


@pytest.mark.parametrize("singles", [30, 200_000])
def test_weights_count_in_texts_of_any_length(singles):
    # Ten repeated terms hold a quarter of the larger weights, whatever the length.
    sampler = fingerprints.Sampler(samples=1500)
    random = np.random.default_rng(8)
    terms = np.sort(random.integers(0, 2 ** 63, singles + 10, np.uint64) * np.uint64(2))
    heavy = random.permutation(len(terms))[:10]
    weights = np.ones((2, len(terms)), np.int64)
    weights[0, heavy], weights[1, heavy] = singles // 30, singles // 15
    a, b = (sampler._draw([terms], [w]) for w in weights)
    true = np.minimum(*weights).sum() / np.maximum(*weights).sum()
    assert abs(fingerprints.likeness(a, b)[0] - true) < 0.04


def test_every_close_half_shares_an_anchor():
    random = np.random.default_rng(3)
    halves = random.integers(0, 2 ** 32, 300, np.uint64)
    halves = np.concatenate([halves, halves ^ (np.uint64(1) << random.integers(0, 32, 300).astype(np.uint64))])
    who, where = neardup.anchors(halves)
    reached = collections.defaultdict(set)
    for i, anchor in zip(who, where):
        reached[int(i)].add(int(anchor))
    assert all(int(where[i]) in reached[i + 300] for i in range(300))


@pytest.mark.parametrize("hot", [20_000, 10])
def test_fingerprint_links_equal_brute_force(spark, monkeypatch, hot):
    monkeypatch.setattr(neardup, "HOT_ANCHOR", hot)
    random = np.random.default_rng(4)
    prints = random.integers(-2 ** 63, 2 ** 63, 100)
    for _ in range(3):
        prints = np.unique(np.concatenate([prints, prints ^ (1 << random.integers(0, 63, len(prints)))]))
    near = np.bitwise_count((prints[:, None] ^ prints[None]).view(np.uint64)) <= 3
    links = neardup.near_links(spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")).collect()
    place = {int(p): i for i, p in enumerate(prints)}
    a, b = (np.array([place[r[k]] for r in links]) for k in "ab")
    assert (neardup._roots(a, b, len(prints)) == neardup._roots(*np.nonzero(near), len(prints))).all()


def test_near_duplicates_keep_one_of_each_group(spark, odd_docs, no_docs):
    kept = {r["doc_id"] for r in neardup.without_near_duplicates(odd_docs).collect()}
    assert {0, 3, 4, 6} <= kept and not {1, 2, 5, 8} & kept
    assert neardup.without_near_duplicates(no_docs).count() == 0


def test_secrets_are_found_and_masked(spark, no_docs):
    # Made-up credentials.
    key = "k7Qz0xVb93LmTq2RfYw8Js4Hd6Np1Gc5"
    texts = ["é password: 'hunter2-hunter2' ok", f"id {key} end", "AKIA" + "Q7" * 8 + " token=short", "0f" * 20,
             "an internationalizationofeverything word", None, "token=secret:abcdefgh"]
    words = [" ".join(["ordinary internationalization responsibilities of the communication"] * 20)] * 5
    docs = spark.createDataFrame(list(enumerate(texts + words)), "doc_id long, text string")
    found = {r["i"]: r["s"] for r in credentials.with_spans(docs).select(
        F.col("doc.doc_id").alias("i"), credentials._listed(F.col("spans")).alias("s")).collect()}
    assert [found[i] for i in range(7)] == ["assign:2:28", "random:3:35", "access:0:20", "hex:0:40", "", "", ""]
    masked = texts_of(credentials.masked_documents(docs))
    assert masked[0] == "é [secret]' ok" and masked[1] == "id [secret] end" and masked[4] == texts[4]
    assert credentials.masked_documents(no_docs).count() == 0


def test_secrets_that_go_on_after_a_pattern_are_masked_whole(spark):
    # Made-up credentials.
    key = "k7Qz0xVb93LmTq2RfYw8Js4Hd6Np1Gc5"
    texts = [f"id {'AKIA' + 'Q7' * 8}/{key} end", f"id {'0f' * 16}{key} end", f"token={key} end"]
    words = ["ordinary internationalization responsibilities of the communication"] * 5
    docs = spark.createDataFrame(list(enumerate(texts + words)), "doc_id long, text string")
    masked = texts_of(credentials.masked_documents(docs))
    assert [masked[i] for i in range(3)] == ["id [secret] end", "id [secret] end", "[secret] end"]


def test_characters_that_no_document_has_are_not_random(spark):
    docs = spark.createDataFrame([("ordinary internationalization responsibilities of the communication",)] * 5, "text string")
    gains = credentials.transition_gains(docs)
    tokens = spark.createDataFrame([("=" * 30,), ("_" * 30,), ("-=" * 15,)], "t string")
    assert [r[0] for r in tokens.select(credentials.random_gain(F.col("t"), gains)).collect()] == pytest.approx([0, 0, 0])


def test_neighbours_reach_most_of_the_nearest(spark):
    vectors = spark.read.parquet(data_dir("sf0.1") + "/embeddings.parquet").select("vec_id", "embedding")
    extra = spark.createDataFrame([(-1, None), (-2, [0.0] * 64), (-3, [float("nan")] * 64), (-4, [1.0, None])],
                                  "vec_id long, embedding array<float>")
    rows = vectors.collect()
    ids, data = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    found = collections.defaultdict(list)
    for r in neighbours.nearest(vectors.union(extra), vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["score"], r["vec_id"]))
    hits = []
    for q in np.flatnonzero(ids % 100 == 0):
        distance = np.sqrt(((data - data[q]) ** 2).sum(1))
        distance[q] = np.inf
        best = set(ids[np.lexsort((ids, distance))[:10]])
        assert found[ids[q]] == sorted(found[ids[q]]) and len(found[ids[q]]) == 10
        hits.append(len(best & {v for _, v in found[ids[q]]}) / 10)
    assert np.mean(hits) >= 0.9


def test_neighbours_of_mixed_lengths():
    random = np.random.default_rng(6)
    units = lambda n: (x := random.standard_normal((n, 64))) / np.linalg.norm(x, axis=1, keepdims=True)
    queries = 10 * units(50)
    # For each query ten vectors in its own direction at distance 6, and ten of its length at distance 5.
    aside = units(500)
    along = np.repeat(queries / 10, 10, 0)
    aside -= (aside * along).sum(1, keepdims=True) * along
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    vectors = np.concatenate([16 * along, 10 * (0.875 * along + np.sqrt(1 - 0.875 ** 2) * aside),
                              units(2000) * random.uniform(5, 20, (2000, 1))])
    asked, found, _ = neighbours.search_forest(vectors, np.arange(len(vectors)), queries, -1 - np.arange(50), 10)
    nearest = [set(np.argsort(((vectors - q) ** 2).sum(1))[:10]) for q in queries]
    assert np.mean([v in nearest[-1 - q] for q, v in zip(asked, found)]) >= 0.98


def test_fixed_patterns_equal_a_scan_with_regular_expressions(spark):
    # Made-up credentials between and inside other words, up to hundreds in a text.
    rng = np.random.default_rng(5)
    parts = ["é ", "\n", "token=", "API-key ", "apikey: ", "PassWord' = ", "AKIA", "ABCDEFGH12345678", "0123456789abcdef",
             "deadbeefdeadbeef", "/", "secret", "😀", "words "]
    texts = ["".join(rng.choice(parts, size)) for size in (0, 1, 5, 20, 60, 200, 900, 3000) for _ in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = credentials.with_spans(docs).select("doc.doc_id", credentials._listed(F.col("base")).alias("spans")).collect()
    assert len(found) == len(texts)
    for row in found:
        expected = []
        for rank, (kind, (pattern, group, least)) in enumerate(credentials.BASE.items()):
            expected += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
                         for m in re.finditer(pattern, texts[row["doc_id"]], re.ASCII) if len(m[group]) >= least]
        assert row["spans"] == ",".join(span for _, _, span in sorted(expected))


def test_tokens_that_patterns_cover_are_not_judged_again(spark):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(60):
        cuts = sorted(rng.choice(400, 2 * (i % 30), replace=False).tolist())
        tokens = [(a, b, "random", "") for a, b in zip(cuts[::2], cuts[1::2])]
        base = sorted((a, a + int(rng.integers(1, 40)), "hex", "") for a in rng.integers(0, 400, i % 23).tolist())
        rows.append((tokens, base))
    span = "array<struct<start:int,end:int,kind:string,token:string>>"
    got = spark.createDataFrame(rows, f"tokens {span}, base {span}").withColumn(
        "left", credentials.not_covered(F.col("tokens"), F.col("base"))).collect()
    for row in got:
        covered = {i for b in row["base"] for i in range(b["start"], b["end"])}
        assert [tuple(s) for s in row["left"]] == [
            tuple(s) for s in row["tokens"] if not covered.issuperset(range(s["start"], s["end"]))]


def test_very_long_tokens_and_very_many_secrets_take_seconds(spark):
    # Made-up strings of random letters and digits.
    rng = np.random.default_rng(7)
    letters = np.array(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"))
    one, many = "".join(rng.choice(letters, 1_000_000)), " ".join(["0f" * 16] * 50_000)
    words = ["ordinary internationalization responsibilities of the communication"] * 5
    docs = spark.createDataFrame(list(enumerate([one, many, *words])), "doc_id long, text string")
    start = time.time()
    masked = texts_of(credentials.masked_documents(docs))
    assert masked[1] == " ".join(["[secret]"] * 50_000) and masked[0] in (one, "[secret]") and masked[2] == words[0]
    assert time.time() - start < 120
