import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (doc_id, text[, lang[, source]]) rows; an extra column clashes with result names."""

    def build(rows):
        full = [(*r, *([None] * (4 - len(r))), "extra") for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, score string")

    return build
