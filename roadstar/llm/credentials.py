"""Finding and masking credentials in texts, with Spark's own functions only.

Three fixed patterns find assigned secrets, cloud access keys and long hexadecimal
strings.  Beyond them, two character Markov models, one of machine-made random
strings and one of ordinary words and identifiers, judge every long token: a token
that the random model explains much better is reported as well.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.session import prepare

#: Kind, pattern, group whose length counts, least length.  Order of kinds breaks ties.
ASSIGN = (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8)
# Runs of a class are maximal, so a least length may stand in the pattern itself.
ACCESS = (r"AKIA[A-Z0-9]{12,}", 0, 0)
HEX = (r"[0-9a-f]{32,}", 0, 0)
BASE = {"assign": ASSIGN, "access": ACCESS, "hex": HEX}
KIND_ORDER = ("assign", "access", "hex", "random")

#: Tokens that the models judge.
LONG_TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
#: Least gain of the random model over the ordinary one, in nats per character.
LEAST_GAIN = 1.0
#: Code points in each block of a text that is masked.
BLOCK = 4096
#: Strings that teach the random model.
RANDOM_STRINGS = 1000


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running_states(items: Column, first: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The states after each of ``items``, where ``step(state, item)`` gives the next state.

    Appending to an array copies it.  States are therefore gathered in blocks of the root
    of their number, so that rows with very many items stay fast.
    """
    def states(items: Column) -> Column:
        side = F.greatest(F.ceil(F.sqrt(F.size(items))), F.lit(1)).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), side),
                             lambda at: F.slice(items, at, side))
        # Every block begins with the last state of the block before.
        done = F.aggregate(blocks, F.array(F.array(first)), lambda done, block: F.concat(done, F.array(F.aggregate(
            block, F.slice(F.element_at(done, -1), -1, 1),
            lambda states, item: F.concat(states, F.array(step(F.element_at(states, -1), item)))))))
        return F.flatten(F.transform(done, lambda block: F.slice(block, F.lit(2), F.size(block))))

    return _with(items, states)


def find_spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, kind, token).

    Positions count code points, the end is exclusive.  The text between matches and
    the matches themselves add up to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    rows = F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("found"), counted.alias("counted"))

    def span(start: Column, end: Column, token: Column) -> Column:
        return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"), F.lit(kind).alias("kind"),
                        token.cast("string").alias("token"))

    def step(last: Column, row: Column) -> Column:
        start = last["end"] + F.length(row["gap"])
        return span(start, start + F.coalesce(F.length(row["found"]), F.lit(0)),
                    F.when(F.length(row["counted"]) >= least, row["found"]))

    spans = F.filter(running_states(rows, span(F.lit(0), F.lit(0), F.lit(None)), step), lambda s: s["token"].isNotNull())
    none = F.expr("CAST(array() AS array<struct<start:int,end:int,kind:string,token:string>>)")
    return F.when(text.rlike(pattern), spans).otherwise(none)


def not_covered(tokens: Column, base: Column) -> Column:
    """The spans among ``tokens`` with a character outside all spans of ``base``.

    Tokens are met at their end and the others at their start, while the state keeps
    the last stretch (low, high) that the others cover without a gap.
    """
    met = F.array_sort(F.concat(
        F.transform(base, lambda b: F.struct(b["start"].alias("at"), F.lit(False).alias("judged"), b.alias("span"))),
        F.transform(tokens, lambda s: F.struct(s["end"].alias("at"), F.lit(True).alias("judged"), s.alias("span")))))
    first = F.expr("named_struct('low', 0, 'high', 0, "
                   "'left', CAST(NULL AS struct<start:int,end:int,kind:string,token:string>))")

    def step(last: Column, event: Column) -> Column:
        span, judged = event["span"], event["judged"]
        low = F.when(judged | (span["start"] <= last["high"]), last["low"]).otherwise(span["start"])
        high = F.when(judged, last["high"]).otherwise(F.greatest(last["high"], span["end"]))
        inside = (last["low"] <= span["start"]) & (span["end"] <= last["high"])
        return F.struct(low.alias("low"), high.alias("high"), F.when(judged & ~inside, span).alias("left"))

    left = F.filter(running_states(met, first, step), lambda state: state["left"].isNotNull())
    return F.when(F.size(base) == 0, tokens).otherwise(F.transform(left, lambda state: state["left"]))


def transition_gains(docs: DataFrame) -> np.ndarray:
    """Log-likelihood gain of random over ordinary for every pair of ASCII characters.

    The long words of all documents teach the ordinary model, but those that look like
    secrets themselves, and digests in Base64 the random one.  Pairs that a model lacks are
    judged by how common their second character is; characters that both lack gain nothing.
    Only the pair counts, at most 128 x 128 for each model, leave the cluster.
    """
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9+/_=-]{4,}"), F.lit(0))).alias("t"))
    # Texts repeat their words, so each distinct one is judged and taken apart once.
    ordinary = words.groupBy("t").agg(F.count(F.lit(1)).alias("n"))
    for pattern, _, _ in BASE.values():
        ordinary = ordinary.where(~F.col("t").rlike(pattern))
    # Words with a letter between digits; possessive, so that very long words take one pass.
    ordinary = ordinary.where(~F.col("t").rlike(r"[0-9a-f]{16,}|^[^0-9]*+[0-9][^a-z]*+[a-z][^0-9]*+[0-9]"))
    random = docs.sparkSession.range(RANDOM_STRINGS).select(
        F.rtrim(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))), F.lit("=")).alias("t"), F.lit(1).cast("bigint").alias("n"))
    both = ordinary.withColumn("random", F.lit(0)).unionByName(random.withColumn("random", F.lit(1)))
    pairs = both.select("random", "n", F.explode(F.regexp_extract_all("t", F.lit("(?=(..))"), F.lit(1))).alias("pair"))
    counts = np.zeros((2, 128, 128))
    for row in pairs.groupBy("random", "pair").agg(F.sum("n").alias("n")).collect():
        counts[row["random"], ord(row["pair"][0]), ord(row["pair"][1])] = row["n"]

    def shares(counts: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
        total = counts.sum(-1, keepdims=True)
        return np.where(total > 0, counts / np.maximum(total, 1), otherwise)

    alone = shares(counts.sum(1, keepdims=True), 1 / 128)
    chance = 0.9 * shares(counts, alone) + 0.09 * alone + 0.01 / 128
    return np.log(chance[1] / chance[0]).ravel()


def random_gain(token: Column, gains: np.ndarray) -> Column:
    """Mean log-likelihood gain per character of ``token`` being random."""
    table = F.lit(gains)
    # Stretches that share one character, so that only one stretch's pairs are held at a time.
    stretches = F.regexp_extract_all(token, F.lit("(?=(.{2,4097})).{1,4096}"), F.lit(1))
    pairs = lambda stretch: F.regexp_extract_all(stretch, F.lit("(?=(..))"), F.lit(1))
    total = F.aggregate(stretches, F.lit(0.0), lambda total, stretch: F.aggregate(
        pairs(stretch), total, lambda sum_, pair: sum_ + F.get(
            table, F.ascii(pair) * 128 + F.ascii(F.substring(pair, 2, 1)))))
    return total / (F.length(token) - 1)


def with_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as column ``doc`` with ``base`` (spans of the fixed patterns) and
    ``spans`` (also those the models add), both in order of start, then of kind.

    A model's span is left out if those of the patterns cover all of it.  NULL texts have none.
    """
    gains = transition_gains(docs.select(F.col(text).alias("text")))
    body = F.coalesce(F.col("doc")[text], F.lit(""))
    found = docs.select(F.struct(*docs.columns).alias("doc"))
    found = found.withColumns({kind: find_spans(body, kind, *rule) for kind, rule in BASE.items()})
    found = found.withColumn("long", find_spans(body, "random", LONG_TOKEN))

    def before(a: Column, b: Column) -> Column:
        rank = [F.array_position(F.array(*map(F.lit, KIND_ORDER)), x["kind"]) for x in (a, b)]
        return (F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise((rank[0] - rank[1]).cast("int")))

    found = found.withColumn("base", F.array_sort(F.concat(*BASE), before))
    found = found.withColumn("long", F.filter("long", lambda s: random_gain(s["token"], gains) >= LEAST_GAIN))
    added = _with(F.col("long"), lambda long: not_covered(long, F.col("base")))
    return found.withColumn("spans", F.array_sort(F.concat("base", added), before))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """The secrets of every document as ``kind:start:end``.

    Returns doc_id, the number of spans of each fixed pattern (n_assign, n_access,
    n_hex), base_sha256 (digest of their list) and spans (all spans).  A span covers
    the whole match, in code points.  Texts without secrets have an empty list.
    """
    prepare(spark)
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    found = with_spans(docs)
    return found.select(
        F.col("doc.doc_id").alias("doc_id"),
        *[F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in BASE],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def masked_documents(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; nothing else changes
    but ``n_chars``, where there is one."""
    found = with_spans(docs)
    body = F.col("doc.text")
    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def part(blocks: Column, start: Column, end: Column) -> Column:
        """The text from ``start`` to ``end``, without counting from its beginning."""
        block = F.floor(start / BLOCK).cast("int")
        near = F.array_join(F.slice(blocks, block + 1, F.floor(end / BLOCK).cast("int") - block + 1), "")
        return F.substring(near, start - block * BLOCK + 1, end - start)

    def mask_in(blocks: Column) -> Column:
        def step(last: Column, s: Column) -> Column:
            out = F.concat(part(blocks, last["at"], s["start"]), F.lit(mask))
            return F.struct(F.greatest(last["at"], s["end"]).alias("at"),
                            F.when(s["start"] >= last["at"], out).otherwise("").alias("out"))

        return _with(running_states(F.col("spans"), first, step), lambda states: F.concat(
            F.array_join(F.transform(states, lambda state: state["out"]), ""),
            part(blocks, F.element_at(states, -1)["at"], F.length(body))))

    masked = _with(F.regexp_extract_all(body, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)), mask_in)
    text = F.when(F.size("spans") > 0, masked).otherwise(body)
    columns = {"text": text} | ({"n_chars": F.when(F.size("spans") > 0, F.length(text).cast("bigint"))
                                 .otherwise(F.col("doc.n_chars"))} if "n_chars" in docs.columns else {})
    return found.select(*[columns.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
