"""Small document tables for the text-corpus operators."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi xo zu".split()


def prose(seed: int, words: int, lines: int = 1) -> str:
    """Invented prose: words of one to four syllables."""
    r = random.Random(seed)
    text = ["".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(words)]
    size = -(-words // lines)
    return "\n".join(" ".join(text[i:i + size]) for i in range(0, words, size))


@pytest.fixture(scope="session")
def table(spark):
    """A ``documents`` table from (doc_id, text) pairs, with columns whose names the operators use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, t, "node", 1.5, "x") for i, t in rows],
                                     "doc_id bigint, text string, node string, score double, line string").repartition(3)

    return make


#: Rows that every operator has to take: nulls, blanks, repeated rows, one long text, and texts without letters.
ODD = [(1, None), (2, ""), (3, " \n\t\n"), (4, prose(4, 30)), (4, prose(4, 30)), (None, prose(5, 30)), (6, "x"), (7, "12 34 ?!"),
       (8, prose(8, 20_000, 50)), (9, "\n".join([prose(9, 12)] * 3)), (10, "é" * 3000)]
