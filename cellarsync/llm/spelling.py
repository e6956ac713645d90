"""Group spelling variants: words that differ by one letter from a far more frequent one.

Comparing all words with each other is out of the question, so words meet through the
rotations of their letters.  With an end mark added, every rotation of a word is a row.
Sorted, the rotations that agree but for their last letter stand together: these are words
with one letter replaced, for the rotation that begins after a letter ends with it.  The
word without that letter has a rotation that equals their common beginning, so insertions
and deletions stand there too.  Such a range holds at most one word for each letter of the
alphabet, whatever the corpus.  One pass over each range counts the neighbours of its
members and finds the most frequent; pairs are never written.

A rotation is named by 128-bit fingerprints of what comes before and after the edited place,
so a word of m letters takes about 2m short rows and not m**2 letters.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarsync.functions.ranking import global_row_number
from cellarsync.llm import text_arrays as T
from cellarsync.llm.characters import code_points
from cellarsync.session import ensure_checkpoint_dir, materialize, ship_package

LETTERS = "A-Za-zÀ-ÿ"
SMALL = {upper: upper + 32 for upper in range(65, 91)}
_PIECE = 1 << 20  # letters of a text that are split into words at a time
_MOST_WORDS = 1 << 18  # counted in a task before they are handed on
_BASES = np.random.default_rng(3).integers(1, 1 << 62, 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _count(shortest: int):
    words, other = re.compile(f"[{LETTERS}]{{{shortest},}}"), re.compile(f"[^{LETTERS}]")

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                text, start = (value.as_py() or "").translate(SMALL), 0
                while start < len(text):
                    gap = other.search(text, start + _PIECE)
                    end = gap.start() if gap else len(text)
                    counts.update(words.findall(text, start, end))
                    start = end
                if len(counts) > _MOST_WORDS:
                    yield table(counts)
                    counts.clear()
        yield table(counts)
    return run


def word_counts(docs: DataFrame, text: str = "text", shortest: int = 7) -> DataFrame:
    """(word, n): how often each run of at least ``shortest`` Latin letters occurs; A-Z count as a-z.

    Texts are read whole.  Null texts have no words.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(text).cast("string").alias("text"))
    return texts.mapInArrow(_count(shortest), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _fingerprints(points: np.ndarray, bounds: np.ndarray, base: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """For every place in every word, hashes of the letters before it and of those from it on.

    A word of m letters has m + 1 places.
    """
    sizes = np.diff(bounds)
    powers = np.full(int(sizes.max(initial=0)) + 1, base)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    place = np.arange(len(points)) - np.repeat(bounds[:-1], sizes)
    code = T.mix(points.astype(np.uint64) * base + base)
    words = np.repeat(np.arange(len(sizes)), sizes + 1)
    at = np.arange(len(words)) - words  # a place's offset in the letters of all words

    def running(values: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    ahead = running(code * powers[place])
    behind = running(code * powers[np.repeat(sizes, sizes) - 1 - place])
    return ahead[at] - ahead[bounds[:-1]][words], behind[bounds[1:]][words] - behind[at]


def _rotations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (a, b, number, whole, first) of words (number, word).

    a and b name what two near words have in common.  ``whole`` marks rotations of the full
    word; the others lack their last letter, and ``first`` tells whether it begins a run of
    equal letters: taking any letter of a run away gives the same word, which counts once.
    """
    for batch in T.slices(batches, 1, 1 << 18):
        points, bounds = code_points(batch.column(1))
        sizes = np.diff(bounds)
        word = np.repeat(np.arange(len(sizes)), sizes + 1)
        place = np.arange(len(word)) - (bounds[:-1] + np.arange(len(sizes)))[word]
        last = place == sizes[word]  # no letter follows this place
        first = np.ones(len(points), bool)
        first[1:] = points[1:] != points[:-1]
        first[bounds[:-1][sizes > 0]] = True
        keys = []
        for base in _BASES:
            before, after = _fingerprints(points, bounds, base)
            shape = place.astype(np.uint64) * base  # where the end mark stands
            length = sizes[word].astype(np.uint64)
            whole = T.mix(T.mix(before + shape) + after + length * np.uint64(3))
            cut = T.mix(T.mix(before + shape)[~last] + after[np.flatnonzero(~last) + 1] + (length[~last] - np.uint64(1)) * np.uint64(3))
            keys.append(np.concatenate([whole, cut]).view(np.int64))
        number = batch.column(0).to_numpy()[word]
        yield pa.record_batch({
            "a": keys[0], "b": keys[1], "number": np.concatenate([number, number[~last]]),
            "whole": np.arange(len(keys[0])) < len(word), "first": np.concatenate([np.zeros(len(word), bool), first])})


def near_words(numbered: DataFrame) -> DataFrame:
    """(number, n_near, best) of all words (number, word) that have a near word; ``best`` is the smallest number of one."""
    rotations = numbered.select("number", "word").mapInArrow(
        _rotations, "a long, b long, number long, whole boolean, first boolean")
    range_ = Window.partitionBy("a", "b").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rotations.select(
        "number", "whole", "first", F.count("*").over(range_).alias("members"),
        F.count_if("whole").over(range_).alias("wholes"), F.count_if("first").over(range_).alias("firsts"),
        F.first("number").over(range_).alias("least"), F.nth_value("number", 2).over(range_).alias("second"),
    ).where("members > 1")
    near = F.when(F.col("whole"), F.col("firsts")).otherwise(
        F.col("members") - F.col("wholes") - 1 + F.when(F.col("first"), F.col("wholes")).otherwise(0))
    best = F.when(F.col("least") == F.col("number"), F.col("second")).otherwise(F.col("least"))
    return rows.groupBy("number").agg(F.sum(near).alias("n_near"), F.min(best).alias("best"))


def spelling_variants(words: DataFrame, least: int = 2, times: int = 10) -> DataFrame:
    """One row per word that occurs ``least`` times: word, form, root, n, n_near, form_n.

    ``words`` holds distinct words and their counts (word, n); null words are left out.  Two
    words are near if one inserted, deleted or replaced code point turns one into the other.
    ``form`` is the most frequent near word, the first in code-point order among equals, if it
    is at least ``times`` as frequent as the word, else null.  ``root`` is the end of the chain
    of forms, the word itself without one.
    """
    if times < 2:
        raise ValueError("times must be 2 or more, or chains of forms need not end")
    spark = words.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    kept = words.select("word", "n").where(F.col("word").isNotNull() & (F.col("n") >= least))
    numbered = materialize(global_row_number(kept, [F.desc("n"), F.asc("word")], "number"), "words")
    found = materialize(near_words(numbered), "near-words")
    target = numbered.select(F.col("number").alias("best"), F.col("n").alias("best_n"), F.col("word").alias("best_word"))
    forms = materialize(
        found.join(numbered.select("number", "n"), "number").join(target, "best").where(F.col("best_n") >= times * F.col("n"))
        .select("number", F.col("best").alias("root"), F.col("best_word").alias("form"), F.col("best_n").alias("form_n")), "forms")
    roots = forms.select("number", "root")
    # Counts grow along a chain, which bounds its length; each round doubles the steps taken.
    steps = math.log(max(numbered.agg(F.max("n")).first()[0] or 1, 1), times)
    for _ in range(math.ceil(math.log2(steps + 1))):
        further = roots.select(F.col("number").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(further, "root", "left").select(
            "number", F.coalesce("further", "root").alias("root")), "roots")
    names = numbered.select(F.col("number").alias("root"), F.col("word").alias("root_word"))
    return (numbered.join(found.select("number", "n_near"), "number", "left")
            .join(forms.select("number", "form", "form_n"), "number", "left")
            .join(roots.join(names, "root").select("number", "root_word"), "number", "left")
            .select("word", "form", F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
