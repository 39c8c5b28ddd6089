import pytest

DOCS = "doc_id long, text string, source string, size string, taken string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: NULLs, empty, repeated and long texts, and column names that results use too."""
    shared = " ".join(f"shared{i}" for i in range(60))
    texts = [None, "", "   ", "one", "A b c d e f", "a B c d e f", shared, "before " + shared + " after", shared,
             "x" * 3000, "word " * 4000, "naïve 日本 😀\n\ttext", "a b c d e f g h"]
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i % 3}", "?", "?") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
