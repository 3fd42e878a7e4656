import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a table of documents from texts, or from (id, text) pairs."""
    def make(texts, first_id=0):
        rows = [t if isinstance(t, tuple) else (first_id + i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", "made-up", len(t or "")) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long")
    return make
