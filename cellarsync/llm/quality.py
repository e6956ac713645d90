"""Text quality by a generalised additive model with pairwise interactions.

A text is measured once: shares of kinds of characters, repeated words and so on.  The
model is a sum of lookup tables, one per measure and a few over pairs of measures, fitted
by boosting: round after round, each measure in turn adds a small tree of at most four
leaves over its bins.  Scoring adds up bins and needs no trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsync.llm import text_arrays as T
from cellarsync.session import materialize, ship_package

MEASURES = [
    "log_bytes", "letters", "capitals", "digits", "symbols", "bars", "exclamations", "stops", "line_ends",
    "word_length", "repeated_words", "distinct_words", "commonest_word", "short_lines",
]
BINS = 32
_CODES = T.byte_codes(T.WHITE_SPACE)


def _flags(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


_LETTERS = _flags(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
_CAPITALS = _flags(bytes(range(65, 91)))
_KINDS = [_LETTERS, _CAPITALS, _flags(b"0123456789"), _flags(b"#$%&*+/<=>@[\\]^_`{}~"), _flags(b"|"), _flags(b"!"),
          _flags(b".,;:?"), _flags(b"\n")]


def measure(texts: pa.Array) -> np.ndarray:
    """A row of ``MEASURES`` per text; an empty text has zeros."""
    data, offsets = T.utf8(texts)
    size = np.diff(offsets)
    count = [T.per_text(np.add, kind[data].astype(np.int64), offsets, 0) for kind in _KINDS]
    full = np.maximum(size, 1)
    # Capitals beyond ASCII are two bytes: C3 followed by 80 to 9E in Latin scripts.
    accented = np.zeros(len(data), np.int64)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] < 0x9F)
    capitals = count[1] + 2 * T.per_text(np.add, accented, offsets, 0)
    hashes, bounds = T.word_hashes(data, offsets, _CODES)
    words = np.diff(bounds)
    some = np.maximum(words, 1)
    text = np.repeat(np.arange(len(words)), words)
    again = np.zeros(len(hashes), np.int64)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    keys, times = np.unique((text.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12)), return_counts=True)
    owner = (keys >> np.uint64(52)).astype(np.int64)
    distinct = np.bincount(owner, minlength=len(words))
    most = np.zeros(len(words), np.int64)
    np.maximum.at(most, owner, times)
    solid = size - count[7]
    return np.stack([
        np.log1p(size), count[0] / full, capitals / np.maximum(count[0], 1), *(c / full for c in count[2:7]),
        count[7] / some, solid / some, T.per_text(np.add, again, bounds, 0) / some, distinct / np.sqrt(some),
        most / some, count[7] / np.maximum(count[6], 1)], axis=1).astype(np.float64) * (size > 0)[:, None]


@dataclass
class AdditiveModel:
    """Log-odds as a sum of table entries: ``single[f, bin]`` and, for each of ``pairs``, ``double[k, bin, bin]``."""

    edges: np.ndarray
    base: float
    single: np.ndarray
    pairs: list[tuple[int, int]]
    double: np.ndarray

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, "right") for e, column in zip(self.edges, x.T)])

    def probability(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        score = self.base + sum(table[at] for table, at in zip(self.single, b))
        score = score + sum(table[b[i], b[j]] for table, (i, j) in zip(self.double, self.pairs))
        return 1 / (1 + np.exp(-score))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _split(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Best gain and place of one cut of a histogram."""
    g, w = gradient.cumsum()[:-1], weight.cumsum()[:-1]
    rest, heavy = gradient.sum() - g, weight.sum() - w
    gain = g * _leaf(g, w) + rest * _leaf(rest, heavy) - gradient.sum() * _leaf(gradient.sum(), weight.sum())
    best = int(gain.argmax())
    return float(gain[best]), best + 1


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values per bin of a tree of so many levels of cuts."""
    if depth == 0 or len(gradient) < 2:
        return np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))
    _, cut = _split(gradient, weight)
    return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)])


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of a tree that cuts one measure, then each side by the other."""
    best = (-np.inf, gradient)
    for turn in (False, True):
        g, w = (gradient.T, weight.T) if turn else (gradient, weight)
        for cut in range(4, len(g), 4):
            parts = [(g[:cut].sum(0), w[:cut].sum(0)), (g[cut:].sum(0), w[cut:].sum(0))]
            values = [_tree(a, b, 1) for a, b in parts]
            gain = sum(float((a * v).sum()) for (a, _), v in zip(parts, values))
            if gain > best[0]:
                out = np.concatenate([np.tile(values[0], (cut, 1)), np.tile(values[1], (len(g) - cut, 1))])
                best = (gain, out.T if turn else out)
    return best


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, pairs: int = 4, rate: float = 0.15) -> AdditiveModel:
    """Boost the tables of single measures, then those of the pairs that still explain most."""
    features = x.shape[1]
    edges = np.stack([np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1]) for c in x.T])
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model = AdditiveModel(edges, float(np.log(mean / (1 - mean))), np.zeros((features, BINS)), [], np.zeros((0, BINS, BINS)))
    b = model.bins(x)
    score = np.full(len(y), model.base)

    def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-score))
        return np.bincount(at, y - p, size), np.bincount(at, p * (1 - p), size)

    for _ in range(rounds):
        for f in range(features):
            step = rate * _tree(*sums(b[f], BINS))
            model.single[f] += step
            score += step[b[f]]
    flat = {(i, j): b[i] * BINS + b[j] for i, j in combinations(range(features), 2)}
    square = lambda at: [h.reshape(BINS, BINS) for h in sums(at, BINS * BINS)]
    gains = {pair: _pair_tree(*square(at))[0] for pair, at in flat.items()}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:pairs]
    model.double = np.zeros((len(model.pairs), BINS, BINS))
    for _ in range(rounds // 3):
        for k, pair in enumerate(model.pairs):
            step = rate * _pair_tree(*square(flat[pair]))[1]
            model.double[k] += step
            score += step.ravel()[flat[pair]]
    return model


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in T.slices(batches, 1):
        yield pa.record_batch({"row_id": batch.column(0), **dict(zip(MEASURES, measure(batch.column(1)).T))})


def _scored(model: AdditiveModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([batch.column(name).to_numpy() for name in MEASURES], axis=1)
            score = model.probability(x) if model else np.full(len(x), 0.5)
            yield pa.record_batch({"row_id": batch.column(0), "score": score})
    return run


def score_quality(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality",
                  rows: int = 20_000) -> DataFrame:
    """One row per document: id and score, the probability that its label is 1.

    ``labels`` has id and label; null ids and labels don't count.  Learns from at most ``rows``
    labelled documents, drawn by a hash of the id.  Null texts are scored as empty ones.
    Without any label all documents score 0.5.
    """
    ship_package(docs.sparkSession)
    chosen = docs.select(F.col(id).cast("long").alias("row_id"), F.col(text).cast("string").alias("text"))
    measured = materialize(chosen.mapInArrow(_measured, "row_id long, " + ", ".join(f"{m} double" for m in MEASURES)), "measures")
    known = labels.select(F.col(id).cast("long").alias("row_id"), F.col(label).cast("double").alias("label")).dropna()
    sample = known.orderBy(F.xxhash64("row_id"), "row_id", "label").limit(rows)
    data = measured.join(F.broadcast(sample), "row_id").limit(2 * rows).toPandas()  # ids can repeat
    model = fit(data[MEASURES].to_numpy(), data["label"].to_numpy()) if len(data) else None
    return measured.mapInArrow(_scored(model), "row_id long, score double").withColumnRenamed("row_id", id)
