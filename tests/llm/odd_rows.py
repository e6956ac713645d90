"""Small tables with odd rows for all operators on documents and vectors."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row_id string, item string, score double, size int"


def sentence(seed: int, words: int = 40) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(["the", "house", "river", "stone", "walks", "under", "green", "hills"]) + str(draw.randrange(50))
                    for _ in range(words))


def document(id, text, lang="en", source="web"):
    return (id, text, lang, source, len(text or ""), "other", None, None, 7)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, letterless, very long and repeated texts; null and repeated ids; columns with clashing names."""
    long = sentence(1, 60_000)
    rows = [document(i, sentence(i)) for i in range(10, 40)]
    rows += [document(1, None), document(2, ""), document(3, " \n\t"), document(4, "12 34 %%"), document(5, long),
             document(6, sentence(10)), document(6, sentence(10)), document(7, sentence(11) + " more"), document(7, sentence(12)),
             document(None, sentence(13), None, None), document(8, "one"), document(9, "one", None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def odd_vectors(spark):
    """Random vectors with near and exact copies, and all kinds that can't be compared."""
    import numpy as np

    draw = np.random.default_rng(0)
    x = draw.normal(size=(60, 12))
    x[20:30] = x[:10] + 0.05 * draw.normal(size=(10, 12))
    x[30:35] = x[5]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(100, None), (101, []), (102, [0.0] * 12), (103, [1.0, None] * 6), (104, [float("nan")] * 12), (105, [1.0, 2.0]),
             (106, [2.0, 4.0]), (None, x[7].tolist()), (50, x[50].tolist()), (150, [float("inf")] * 12)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")
