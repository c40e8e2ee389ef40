import pytest

# Rows made up for the tests: nulls, empty and blank texts, repeats, and columns with names that operators use too.
ODD = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "One"), (6, "one two three four five six"),
       (7, "one  two three\tfour five six"), (8, "漢字 Привет ünïcode 😀 é"), (9, "x" * 50_000), (10, "x" * 50_000)]


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(i, text, None, "s", None, 1.0, i) for i, text in ODD]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, worst double, start long")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture(scope="session")
def make_documents(spark):
    def make(*texts):
        return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return make
