import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Make a documents table from texts; other columns are made up."""
    def make(texts, first_id=0, **columns):
        rows = [(first_id + i, t, columns.get("lang", "en"), f"site{i % 12}", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENT)
    return make


@pytest.fixture()
def prose():
    """Made-up text of a given number of words."""
    rng = random.Random(5)
    return lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture()
def odd_rows(spark, prose):
    """Made-up rows at the edges: nulls in every column, empty and long texts,
    repeats, and columns whose names the operators also use."""
    same = prose(80)
    rows = [(1, None, None, None, None), (None, same, "en", "a", 1), (2, "", "en", "a", 0), (3, " \n\t ", "en", None, 4),
            (4, same, "en", "b", 1), (4, same, "en", "b", 1), (5, prose(30_000), None, "c", 1), (6, "12 % 34", "de", "c", 7),
            (7, "x", "en", "a", 1), (8, "é ü " * 60, "de", "a", 1)]
    return spark.createDataFrame([(*r, "own", 7, 0.5) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, "
                                 "label string, rank int, score double")
