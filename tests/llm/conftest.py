import pytest

DOCS = "doc_id long, text string, source string"


@pytest.fixture
def docs(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, source) rows."""
    def build(*rows):
        return spark.createDataFrame([(*row, "a")[:3] for row in rows], DOCS)
    return build


@pytest.fixture
def odd_rows():
    """Rows that every operator must take: NULL and empty texts, repeated rows and ids, one very long word."""
    return [(1, None, None), (2, "", "a"), (3, " \n\t ", "a"), (4, "one two three", "b"), (4, "one two three", "b"),
            (4, "other words here", "b"), (5, "x" * 200_000, "a"), (None, "one two three", None), (6, "é ü ß \0", "a")]
