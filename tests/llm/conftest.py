import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table of texts, or of (id, text) pairs, with columns
    that clash with the operators' own."""

    def make(*texts):
        rows = [x if isinstance(x, tuple) else (i, x) for i, x in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", None, "x") for i, t in rows], "doc_id long, text string, source string, hash string, start string")

    return make
