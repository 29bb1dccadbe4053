import pytest

SCHEMA = "doc_id long, text string, lang string, source string, id string, key string, score string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents made up for the tests: nulls, empty and long texts, repeats, and columns named like internal ones."""
    texts = [
        None, "", "  \n\t ", "One word.", "one WORD.", "Ünïcode ŒUVRE stays", "ünïcode œuvre stays", "x" * 70_000,
        " ".join(f"word{i % 977} of" for i in range(30_000)), "ends here. And begins again! 5 km", "tab\tand\x0bfeed", None,
    ]
    rows = [(i, t, "en" if i % 2 else None, "s" if i % 3 else None, "x", None, "y") for i, t in enumerate(texts)]
    rows += [(None, "a row without an id", "en", None, None, None, None), (3, "One word.", "en", "s", "x", "x", "x")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
