import pytest

# Made-up rows: nulls, blanks, white space only, repeated rows, ties and odd characters.
ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "the quick brown fox",
    "the quick brown fox",
    "The  quick\nbrown fox ",
    "naïve café – 漢字 😀\x85 x",
    "...!!! 123",
    "\n\nlast line\n",
]


@pytest.fixture(scope="session")
def odd_rows(spark):
    """Odd texts with a null id, a repeated id, and columns named like the operators' results."""
    ids = [1, 2, 3, 4, 4, 6, 7, None, 9]
    rows = [(i, t, "x", 0.5, None) for i, t in zip(ids, ODD_TEXTS, strict=True)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, predicted double, row string").repartition(3)


@pytest.fixture(scope="session")
def no_rows(odd_rows):
    return odd_rows.limit(0)
