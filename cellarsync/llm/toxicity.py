"""Toxicity categories by a chain of linear classifiers.

Each category has a logistic regression over the words of a text, and over the
probabilities that the categories before it in the chain have given the text.  While
learning, those probabilities come from models that haven't seen the text (out of fold),
so later models learn how far to trust earlier ones.

Words are letters alone, in small letters.  Every word counts as itself and by its first
four letters, for languages that inflect; both are hashed, and the hashes that tell the
last category apart best are the features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsync.llm import text_arrays as T
from cellarsync.session import ship_package

BITS = 20
FOLDS = 3
_LETTERS = T.byte_codes(bytes(b for b in range(128) if not chr(b).isalpha()))


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers per text, and their texts' numbers."""
    data, offsets = T.utf8(texts)
    hashes, bounds, starts = T.word_hashes(data, offsets, _LETTERS, places=True)
    padded = np.concatenate([data, np.full(4, 32, np.uint8)])
    prefix = np.zeros(len(starts), np.uint64)
    alive = np.ones(len(starts), bool)
    for k in range(4):
        code = _LETTERS[padded[starts + k]]
        alive &= code != 0
        prefix += code * np.uint64(2 * k + 1) * alive
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)).astype(np.uint64)
    both = np.concatenate([hashes, T.mix(prefix)]) >> np.uint64(64 - BITS)
    keys = np.unique((np.concatenate([text, text]) << np.uint64(BITS)) | both)
    return (keys & np.uint64((1 << BITS) - 1)).astype(np.int64), (keys >> np.uint64(BITS)).astype(np.int64)


def _presence(texts: pa.Array, columns: np.ndarray) -> np.ndarray:
    """0-1 matrix of texts by chosen features (``columns``: the place of each feature, or -1)."""
    feature, text = word_features(texts)
    place = columns[feature]
    out = np.zeros((len(texts), columns.max(initial=-1) + 1), np.float32)
    out[text[place >= 0], place[place >= 0]] = 1
    return out


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 200, ridge: float = 1e-4) -> np.ndarray:
    """Weights (the last one for the constant) by accelerated gradient descent on balanced classes."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    weight = (np.where(y > 0, 0.5 / share, 0.5 / (1 - share)) / len(y)).astype(np.float32)
    v = np.random.default_rng(5).normal(size=x.shape[1]).astype(np.float32)
    for _ in range(8):  # the largest curvature bounds the step
        v = x.T @ (weight * (x @ v))
        top = float(np.linalg.norm(v)) or 1.0
        v /= top
    w = last = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        ahead = w + k / (k + 3) * (w - last)
        p = 1 / (1 + np.exp(-(x @ ahead)))
        last, w = w, ahead - (x.T @ (weight * (p - y)) + ridge * ahead) / (0.3 * top + ridge)
    return w


def _chance(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


@dataclass
class Chain:
    """Weights of one linear model per category, in the order of the chain."""

    columns: np.ndarray
    weights: list[np.ndarray]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        x = _presence(texts, self.columns)
        for w in self.weights:
            x = np.hstack([x, _chance(x, w).astype(np.float32)[:, None]])
        return x[:, x.shape[1] - len(self.weights):]


def fit_chain(x: np.ndarray, y: np.ndarray, columns: np.ndarray) -> Chain:
    """Learn the categories ``y`` (one column each) in order; each model sees the earlier ones' out-of-fold output."""
    fold = np.arange(len(x)) % FOLDS
    weights = []
    for target in y.T:
        weights.append(_logistic(x, target))
        unseen = np.empty(len(x), np.float32)
        for k in range(FOLDS):
            rest = fold != k
            unseen[~rest] = _chance(x[~rest], _logistic(x[rest], target[rest]) if rest.any() else weights[-1])
        x = np.hstack([x, unseen[:, None]])
    return Chain(columns, weights)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with each feature, in all and in the last category."""
    for batch in T.slices(batches, 1):
        feature, text = word_features(batch.column(1))
        marked = np.array([x[-1] for x in batch.column(2).to_pylist()])[text]
        seen, toxic = np.bincount(feature), np.bincount(feature, marked)
        at = np.flatnonzero(seen)
        yield pa.record_batch({"feature": at, "texts": seen[at], "marked": toxic[at].astype(np.int64)})


def _rows(columns: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, 1):
            bits = np.packbits(_presence(batch.column(1), columns).astype(bool), axis=1)
            yield pa.record_batch({"bits": T.binary_column(bits.ravel(), np.arange(len(bits) + 1) * bits.shape[1]),
                                   "labels": batch.column(2)})
    return run


def _score(chain: Chain | None, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, 1):
            p = chain.probabilities(batch.column(1)) if chain else np.zeros((batch.num_rows, len(names)))
            yield pa.record_batch({"row_id": batch.column(0), **{n: c.astype(np.float64) for n, c in zip(names, p.T)}})
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: dict[str, Column], id: str = "doc_id",
                   text: str = "text", rows: int = 12_000, features: int = 1000) -> DataFrame:
    """One row per document: id and a probability per category, in the order of the chain.

    ``labels`` has ids of labelled documents; ``categories`` names the chain's members and says
    how each is read from a labelled document (columns of ``labels`` and the text); null counts
    as no.  Learns from at most ``rows`` labels, drawn by a hash of the id.  Null texts are
    scored as empty ones; without labels all probabilities are 0.
    """
    ship_package(docs.sparkSession)
    names = list(categories)
    known = labels.withColumnRenamed(id, "row_id").where("row_id IS NOT NULL")
    sample = F.broadcast(known.orderBy(F.xxhash64("row_id"), *known.columns).limit(rows))
    texts = docs.select(F.col(id).cast("long").alias("row_id"), F.col(text).cast("string").alias("text"))
    marks = F.array(*[F.coalesce(c.cast("boolean"), F.lit(False)).cast("int") for c in categories.values()])
    learned = texts.join(sample, "row_id").select("row_id", "text", marks.alias("labels"))
    tally = learned.mapInArrow(_tally, "feature long, texts long, marked long").groupBy("feature").agg(
        F.sum("texts").alias("texts"), F.sum("marked").alias("marked")).toPandas()  # at most 2**BITS rows
    n = learned.agg(F.count("*"), F.sum(F.element_at("labels", -1))).first()
    chain = None
    if n[0]:
        inside, outside = tally["marked"] / max(1, n[1]), (tally["texts"] - tally["marked"]) / max(1, n[0] - n[1])
        gain = (inside - outside).abs() / np.sqrt((inside + outside) / 2 + 10 / n[0])
        columns = np.full(1 << BITS, -1)
        best = tally["feature"][gain.sort_values(ascending=False, kind="stable").index[:features]].to_numpy()
        columns[best] = np.arange(len(best))
        data = learned.mapInArrow(_rows(columns), "bits binary, labels array<int>").toPandas()
        bits = np.frombuffer(b"".join(data["bits"]), np.uint8).reshape(len(data), -1)
        x = np.unpackbits(bits, axis=1, count=len(best)).astype(np.float32)
        chain = fit_chain(x, np.array(data["labels"].tolist(), np.float32), columns)
    out = texts.mapInArrow(_score(chain, names), "row_id long, " + ", ".join(f"`{n}` double" for n in names))
    return out.withColumnRenamed("row_id", id)
