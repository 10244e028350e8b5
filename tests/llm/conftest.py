import os

import pytest

from tests.conftest import data_dir, scratch, spark

__all__ = ["data_dir", "scratch", "spark"]

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text, source) rows, with more columns whose names operators use inside."""

    def make(rows):
        full = [(i, t, None, s, None, 1, 2) for i, t, s in rows]
        return spark.createDataFrame(full, DOCUMENTS + ", key int, _key int").repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Invented rows with nulls, blanks, repeated rows and ids, and a long text without spaces."""
    return make_docs(
        [
            (1, None, "a"),
            (2, "", "a"),
            (3, " \n\t ", None),
            (4, "one two three four five six seven\nsome more words", None),
            (4, "one two three four five six seven\nsome more words", None),
            (4, "another text under the same id", "b"),
            (None, "one two three four five six seven", "b"),
            (5, "x" * 30_000, "c"),
            (6, "çà 漢字 🙂 naïve ΣΑΣ", "c"),
        ]
    )


@pytest.fixture(scope="session")
def no_docs(make_docs, spark, odd_docs):
    return spark.createDataFrame([], odd_docs.schema)
