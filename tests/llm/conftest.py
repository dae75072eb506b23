from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, n_lines string, digest string"

#: Made-up texts with what real corpora also hold: NULLs, blanks, repeats, long lines and runs.
ODD_TEXTS = [
    (1, "one two three four five six seven eight nine ten\n" * 3),
    (1, "one two three four five six seven eight nine ten\n" * 3),
    (2, None),
    (3, ""),
    (4, " \n\t\n "),
    (5, "word"),
    (None, "a text without an id, twice"),
    (None, "a text without an id, twice"),
    (6, "x" * 50_000),
    (7, "0 " * 20_000),
    (8, "é\U0001f600 ñ\n" * 40),
    (9, "one two three four five six seven eight nine ten\n" * 3 + "eleven"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd rows, with extra columns named like some that the operators make."""
    return spark.createDataFrame([(i, t, "extra", "more") for i, t in ODD_TEXTS], DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
