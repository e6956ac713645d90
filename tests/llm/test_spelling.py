"""Spelling variants against a search of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from cellarsync.llm.spelling import spelling_variants, word_counts
from odd_rows import no_docs, odd_docs


def near(a: str, b: str) -> bool:
    """Whether one edit turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def expected(counts: dict[str, int], least: int = 2, times: int = 10) -> set:
    counts = {w: n for w, n in counts.items() if n >= least}
    others = {w: sorted((v for v in counts if near(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= times * counts[w] else None for w, v in others.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(others[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


def test_variants_match_all_pairs(spark):
    draw = random.Random(4)
    words = {"".join(draw.choices("aabé", k=draw.randrange(1, 9))): round(10 ** draw.uniform(0, 5)) for _ in range(900)}
    words |= {"aaaaaaa" * 300: 5, "aaaaaaa" * 300 + "a": 900, "ab" * 2000: 7, "ba" + "ab" * 1999: 70}
    found = spelling_variants(spark.createDataFrame([*words.items(), (None, 9)], "word string, n long")).collect()
    assert len(found) == len({r.word for r in found}) and {tuple(r) for r in found} == expected(words)
    assert max(len(r.root) for r in found) == 4000


def test_words_are_counted_over_whole_texts(spark, odd_docs, no_docs):
    long = "Straße ABCdefg x" * 100_000 + "Überläufer-überläufer"
    docs = spark.createDataFrame([(long,), (None,), ("",), ("ABCDEFG1234567 École-normale",)], "text string")
    counts = Counter(w.translate({c: c + 32 for c in range(65, 91)}) for (t,) in docs.collect()
                     for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7)
    assert {tuple(r) for r in word_counts(docs).collect()} == set(counts.items())
    assert word_counts(odd_docs).count() == 0 and word_counts(odd_docs, shortest=5).count() > 0
    assert spelling_variants(word_counts(no_docs)).count() == 0
