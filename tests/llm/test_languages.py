"""Languages of held-out documents, and of texts that leave little to go by."""

from pyspark.sql import functions as F

from roadstar.llm import languages
from tests.conftest import data_dir


def test_languages_of_held_out_documents(spark):
    found = languages.document_languages(spark, data_dir("sf0.01")).where("held_out")
    known = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "lang")
    right = found.join(known, "doc_id").select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.min("score"), F.max("score"))
    share, least, most = right.first()
    assert share > 0.98 and 0 <= least <= most <= 1


def test_narrow_margins_are_rejected(spark, odd_docs, no_docs):
    english, german = "the cat sat on the mat with another hat ", "der Hund und die Katze sind nicht im Haus "
    known = spark.createDataFrame([(i, text * 5, lang) for i, (text, lang) in enumerate([(english, "en"), (german, "de")] * 10)],
                                  "doc_id long, text string, lang string")
    learned = languages.learn_languages(known)
    assert sorted(name for name, _ in learned) == ["de", "en"]
    texts = ["THE CAT! sat on the mat, with another hat.", "und die Katze sind nicht im Haus", "xyzzy", "123 !", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in languages.identify(rows, learned).collect()}
    assert [got[i]["language"] for i in range(6)] == ["en", "de", "und", "und", "und", "und"]
    assert got[2]["nearest"] == learned[0][0] and got[3]["nearest"] == got[4]["nearest"] == "und"
    assert languages.identify(odd_docs, learned).count() == odd_docs.count()
    assert languages.identify(no_docs, learned).count() == 0


def test_without_known_languages(spark, odd_docs):
    learned = languages.learn_languages(odd_docs.withColumn("lang", F.lit(None).cast("string")))
    assert learned == []
    assert {r["nearest"] for r in languages.identify(odd_docs, learned).collect()} == {"und"}
