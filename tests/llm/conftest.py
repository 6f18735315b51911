import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text) pairs made up by a test."""
    def build(rows):
        return spark.createDataFrame([(i, t, "en", "made-up", len(t or "")) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long")
    return build
