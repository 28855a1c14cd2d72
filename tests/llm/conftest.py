import pytest


@pytest.fixture
def documents(spark):
    """Makes a documents table from (doc_id, text) pairs, with columns whose names clash with the operators' own."""
    def make(*rows):
        return spark.createDataFrame(
            [(doc_id, text, "en", "web", len(text or ""), "x", 7) for doc_id, text in rows],
            "doc_id long, text string, lang string, source string, n_chars long, count string, target int")
    return make
