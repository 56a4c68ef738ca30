"""Small made-up corpora with odd rows: nulls, empty and long texts, repeats, clashing extra columns."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, size int, id string, shard string"
WORDS = {
    "en": "the house and water with people over there while many boats were slowly passing through".split(),
    "de": "das haus und wasser mit leuten dort während viele schiffe langsam über den fluss fahren".split(),
    "fr": "la maison et eau avec des gens tandis que beaucoup de bateaux passaient lentement près".split(),
}


@pytest.fixture(scope="session")
def corpus() -> list[tuple]:
    """Rows of invented prose in three languages, near copies of a few, and the odd rows."""
    draw = random.Random(4)
    rows: list[tuple] = []
    for i in range(120):
        lang = ("en", "de", "fr")[i % 3]
        words = [draw.choice(WORDS[lang]) + str(draw.randrange(40)) * (j % 3 == 0) for j in range(draw.randrange(20, 90))]
        rows.append((i, " ".join(words), lang, f"s{i % 4}", 1, "x", "y"))
    for i in range(120, 150):
        words = rows[i % 10][1].split()
        words[draw.randrange(len(words))] = f"edit{i}"
        rows.append((i, " ".join(words), rows[i % 10][2], None, 2, None, None))
    long = " ".join(draw.choice(WORDS["en"]) for _ in range(30_000))
    odd = [(150, None), (151, ""), (152, " \t\n"), (153, "One"), (154, "one"), (155, "12 34 !!"), (156, long), (0, rows[0][1]), (None, rows[1][1])]
    return rows + [(i, t, None, "s0", None, None, None) for i, t in odd]


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
