"""Language identification by naive Bayes over hashed character n-grams.

Labelled texts are counted into a matrix of languages by hashed n-grams of one to three
letters.  Its smoothed log-probabilities are broadcast; tasks look up the n-grams of many
texts at once and add them up per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsync.llm import text_arrays as T
from cellarsync.llm.characters import code_points, small_letters
from cellarsync.session import ship_package

BUCKETS = 1 << 16
UNKNOWN = "und"
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def ngram_buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For each n from 1 to 3 the bucket of the n-gram ending at each character, the texts' bounds, and letter flags.

    All characters but letters count as one; bucket 0 stands for n-grams that end in two of them.
    """
    points, bounds = code_points(texts)
    letters = small_letters()[points]
    begins = bounds[:-1][bounds[:-1] < len(letters)]
    blank, value, shifted, out = letters == 0, np.zeros(len(letters), np.uint32), letters, []
    for n, factor in enumerate(_FACTORS):
        if n:
            shifted = np.concatenate([np.zeros(min(1, len(letters)), np.uint32), shifted[:-1]])
            shifted[begins] = 0
            if n == 1:
                blank &= shifted == 0
        value = (value + shifted + np.uint32(1)) * factor
        bucket = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
        out.append(np.where(blank, np.uint32(0), np.maximum(bucket, np.uint32(1))))
    return out, bounds, letters != 0


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in T.slices(batches, 1):
        grams, bounds, _ = ngram_buckets(batch.column(1))
        for i, language in enumerate(batch.column(0).to_pylist()):
            seen = totals.setdefault(language, np.zeros(BUCKETS + 1, np.int64))
            for g in grams:
                seen[:BUCKETS] += np.bincount(g[bounds[i]:bounds[i + 1]], minlength=BUCKETS)
            seen[BUCKETS] += 1  # texts
    for language, seen in totals.items():
        at = np.flatnonzero(seen)
        yield pa.record_batch({"language": [language] * len(at), "bucket": at, "times": seen[at]})


def learn(texts: DataFrame, text: str, language: str, rows: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Languages in order and their log-probabilities per bucket; the last row has the priors.

    Learns from about ``rows`` rows with a language, drawn by a hash of the text; from all if there are fewer.
    """
    known = texts.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    share = rows / max(1, known.count())
    drawn = known if share >= 1 else known.where(F.shiftrightunsigned(F.xxhash64(text), 1) < int(share * (1 << 63)))
    counts = drawn.select(F.col(language).cast("string"), F.col(text).cast("string")).mapInArrow(
        _count, "language string, bucket long, times long")
    found = counts.groupBy("language", "bucket").agg(F.sum("times").alias("times")).toPandas()
    names = sorted(found["language"].unique())
    table = np.zeros((BUCKETS + 1, len(names)))
    table[found["bucket"], np.searchsorted(names, found["language"])] = found["times"]
    model = np.log((table + 0.5) / (table[1:-1].sum(axis=0) + 0.5 * BUCKETS)) if names else table
    model[0] = 0  # blanks say nothing
    if names:
        model[-1] = np.log(table[-1] / table[-1].sum())
    return [str(n) for n in names], model


def _predict(names: list[str], model, column: int = 1):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str], np.ndarray]]:
        table = np.ascontiguousarray(model.value.T)
        for batch in T.slices(batches, column, 2 << 20):
            grams, bounds, letters = ngram_buckets(batch.column(column))
            known = T.per_text(np.logical_or, letters, bounds, False) & bool(names)
            scores = np.stack([row[-1] + sum(T.per_text(np.add, row[g], bounds, 0.0) for g in grams) for row in table] or
                              [np.zeros(batch.num_rows)], axis=1)
            best = scores.argmax(axis=1)  # of equals, the first in alphabetical order
            share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
            yield batch, [names[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, share, 0.0)
    return run


def _report(predict):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, language, score in predict(batches):
            yield pa.record_batch({"row_id": batch.column(0), "lang_pred": language, "score": score})
    return run


def _select(predict, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, score in predict(batches):
            yield batch.filter(pa.array(score >= least))
    return run


def _lettered(column: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, column, 2 << 20):
            _, bounds, letters = ngram_buckets(batch.column(column))
            yield batch.filter(pa.array(T.per_text(np.logical_or, letters, bounds, False)))
    return run


def identify(docs: DataFrame, train: Column, id: str = "doc_id", text: str = "text", language: str = "lang",
             rows: int = 20_000) -> DataFrame:
    """One row per document: id, lang_pred and score, the probability of the predicted language.

    Learns from rows where ``train`` holds and ``language`` isn't null; predicts from the text
    alone.  A text that is null or has no letter gets ``und`` and 0, as do all if nothing is labelled.
    """
    ship_package(docs.sparkSession)
    names, model = learn(docs.where(train), text, language, rows)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    chosen = docs.select(F.col(id).cast("long"), F.col(text).cast("string"))
    return chosen.mapInArrow(_report(_predict(names, shared)), "row_id long, lang_pred string, score double").withColumnRenamed("row_id", id)


def keep_identified(docs: DataFrame, text: str = "text", language: str = "lang", least: float = 0.5, rows: int = 20_000) -> DataFrame:
    """The documents whose language is told with a probability of ``least`` or more, with all their columns.

    Learns from the documents' own languages; if none has one, no language can be told from
    another, and all stay.  Texts that are null or have no letter go in any case.
    """
    ship_package(docs.sparkSession)
    docs = docs.withColumn(text, F.col(text).cast("string"))
    names, model = learn(docs, text, language, rows)
    if not names:
        return docs.mapInArrow(_lettered(docs.columns.index(text)), docs.schema)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(_select(_predict(names, shared, docs.columns.index(text)), least), docs.schema)
