"""Language identification by compression.

For every language zstandard gets a raw-content dictionary: excerpts from documents known
to be in it.  A text is compressed with each dictionary, and the one that makes it
smallest names the language.  Only letters count, in lower case.  When two languages do
almost equally well the answer is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.operators.ranking import top_n_per_group
from roadstar.session import prepare

#: What a dictionary is made of: excerpts of so many documents, of so many characters each.
EXCERPTS = 250
EXCERPT_CHARS = 300
#: Languages that can be told apart, the commonest first.
MOST_LANGUAGES = 200
#: Bytes compressed at a time, so that a text is measured against the dictionary more than against itself.
BLOCK_BYTES = 2048
LEVEL = 6
#: An answer stands if the next best language takes at least this share more bytes.
LEAST_MARGIN = 0.02
#: What texts without letters and rejected answers are called.
UNDETERMINED = "und"

_OTHERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> str:
    """The letters of a text in lower case, with one space for anything between them."""
    return _OTHERS.sub(" ", (text or "").lower()).strip()


class Languages:
    """Compressors for languages, given with their excerpts, the likeliest language first."""

    def __init__(self, dictionaries: list[tuple[str, bytes]]):
        import zstandard

        self.names = [name for name, _ in dictionaries]
        self.compressors = []
        for _, content in dictionaries:
            parameters = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, dict_size=len(content), source_size=BLOCK_BYTES, write_content_size=False,
                format=zstandard.FORMAT_ZSTD1_MAGICLESS)
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=parameters)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters))

    def judge(self, text: str | None) -> tuple[str, float, float]:
        """Nearest language, how sure that is (0 to 1), and the share by which the next one is larger.

        Of equally near languages the first one counts.
        """
        said = letters(text)
        if not self.names or not any(map(str.isalpha, said)):
            return UNDETERMINED, 0.0, 0.0
        data = said.encode("utf-8", "replace")
        blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = np.array([sum(len(c.compress(block)) for block in blocks) for c in self.compressors], float)
        best = int(sizes.argmin())
        excess = sizes / sizes[best] - 1
        margin = np.partition(excess, 1)[1] if len(excess) > 1 else 1.0
        # A language that takes LEAST_MARGIN more bytes is half as likely.
        return self.names[best], float(1 / np.exp2(-excess / LEAST_MARGIN).sum()), float(margin)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the third that no dictionary may read."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def learn_languages(docs: DataFrame) -> list[tuple[str, bytes]]:
    """Dictionaries from ``docs`` (doc_id, text, lang), the commonest language first.

    Reads documents outside the held-out third that have a doc_id, a language and a
    letter.  Which ones give an excerpt, and where it starts, depends on their doc_id.
    """
    known = docs.where(F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & ~held_out() & F.col("text").rlike(r"\p{L}"))
    common = [r["lang"] for r in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect()]
    draw = F.xxhash64("doc_id")
    start = F.pmod(draw, F.greatest(F.length("text") - EXCERPT_CHARS + 1, F.lit(1))) + 1
    excerpts = top_n_per_group(
        known.where(F.col("lang").isin(common)).select("lang", draw.alias("draw"), F.substring("text", start, F.lit(EXCERPT_CHARS)).alias("excerpt")),
        ["lang"], [F.col("draw"), F.col("excerpt")], EXCERPTS)
    texts: dict[str, list[str]] = {}
    for row in excerpts.orderBy("lang", "draw", "excerpt").collect():
        texts.setdefault(row["lang"], []).append(letters(row["excerpt"]))
    return [(lang, " ".join(texts[lang]).encode("utf-8", "replace")) for lang in common]


def identify(docs: DataFrame, dictionaries: list[tuple[str, bytes]]) -> DataFrame:
    """Language of every whole text in ``docs`` (doc_id, text).

    Returns doc_id, language (``und`` where the answer is rejected), nearest (the best
    language in any case, ``und`` only for texts that are NULL or have no letter), score
    (0 to 1, higher is surer) and margin.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    @F.pandas_udf("nearest string, score double, margin double")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages = Languages(shared.value)
        for texts in batches:
            yield pd.DataFrame([languages.judge(t) for t in texts], columns=["nearest", "score", "margin"])

    found = docs.select("doc_id", judged("text").alias("found")).select("doc_id", "found.*")
    return found.withColumn("language", F.when(F.col("margin") >= LEAST_MARGIN, F.col("nearest")).otherwise(UNDETERMINED))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Language of every document, learned from two thirds of them.

    Returns doc_id, held_out (never used for learning), lang_pred, score and accepted
    (whether the margin is wide enough to rely on).
    """
    prepare(spark)
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text", "lang")
    return identify(docs, learn_languages(docs)).select(
        "doc_id", held_out().alias("held_out"), F.col("nearest").alias("lang_pred"), "score",
        (F.col("margin") >= LEAST_MARGIN).alias("accepted"))
