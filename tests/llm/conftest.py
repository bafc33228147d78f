import pytest

# Made-up documents with everything that is odd: nulls, blanks, repeated rows, ties, a long text.
ODD = [
    (1, "The quick brown fox jumps over the lazy dog and runs away from it", "en", "a", "x"),
    (2, "the QUICK brown fox jumps over the lazy dog and runs away from it", "en", "a", "x"),
    (3, None, None, None, None),
    (4, "", "en", "a", "x"),
    (5, " \t\n\n ", "de", None, "x"),
    (6, "one", "de", "b", None),
    (7, "ñandú über Straße\nñandú über Straße\n\nund so weiter " * 3, "de", "b", "x"),
    (8, "a long text of many words that repeat and repeat again \n" * 3000, "en", "c", "x"),
    (9, "The quick brown fox jumps over the lazy dog and runs away from it", "fr", "c", "x"),
    (9, "The quick brown fox jumps over the lazy dog and runs away from it", "fr", "c", "x"),
]


@pytest.fixture(scope="session")
def odd(spark):
    """Odd documents with an extra column whose name clashes with results."""
    return spark.createDataFrame(ODD, "doc_id long, text string, lang string, source string, shard string")


@pytest.fixture(scope="session")
def sample(spark):
    import os

    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
