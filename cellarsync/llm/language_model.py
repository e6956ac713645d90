"""Score texts with a word-pair language model by deleted interpolation.

The probability of a word mixes three estimates: the same for all words, the word's share of
all tokens, and its share of what follows the word before it.  How much each counts depends
on how often the word before was seen, in buckets by powers of two.  Expectation-maximisation
learns these weights from counts without the token that is being predicted.

Counts cover the whole corpus, and looking each one up by a join would move every token
twice.  Texts are therefore handled in chunks of a few megabytes.  A chunk sends each
distinct word and pair once, sorted and cut into ranges of hashes; a task adds up one range
over all chunks and answers with totals in the same order.  Then each chunk meets its totals
and is scored.  A range covers a fixed amount of text, and once there are thousands of ranges
chunks grow with them, so the number of parts stays in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsync.llm import text_arrays as T
from cellarsync.session import materialize, release_shuffles, ship_package

BUCKETS = 24  # of the context's count
STEPS = 8  # per power of ten, to which probabilities are rounded while weights are learned
_CODES = T.byte_codes(T.WHITE_SPACE)
_EDGE = np.uint64(0x5851F42D4C957F2D)  # ends every text, and so stands before the next one's first word
_LOW = np.uint64(0xFFFF)
RANGE_BYTES = 16 << 20  # of text for each range of hashes
CHUNK_BYTES = 4 << 20  # of text in a chunk at least
PART_BYTES = 1 << 10  # of a chunk's text for each range at least


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys; for each token the place of its word and of its pair; the texts' bounds.

    Words have odd 64-bit keys.  Pairs have 48 bits and end in zeros: a rare clash hardly moves a score.
    """
    hashes, bounds = T.word_hashes(*T.utf8(texts), _CODES)
    tokens = np.insert(hashes, bounds[1:], _EDGE)
    before = np.concatenate([[_EDGE], tokens[:-1]])
    pairs = T.mix(before * np.uint64(3) + tokens) & ~_LOW
    keys, places = np.unique(np.concatenate([tokens | np.uint64(1), pairs]), return_inverse=True)
    return keys, places[:len(tokens)], places[len(tokens):], bounds + np.arange(len(bounds))


def _squeeze(values: np.ndarray) -> bytes:
    """Compressed 64-bit numbers, their first bytes together, then their second ones and so on."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def _widen(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _chunks(most_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.random.default_rng()
        for batch in T.slices(batches, 2, most_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(batch)
            yield pa.record_batch({"chunk": [int(names.integers(1 << 62))], "texts": pa.array([sink.getvalue().to_pybytes()], pa.binary())})
    return run


def _rows(texts: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(texts.as_buffer()).read_next_batch()


def _parts(ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each chunk's distinct keys and how often training texts hold them, cut into ranges."""
        cuts = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
        for chunk, texts in ((c, t) for batch in batches for c, t in zip(*batch.columns)):
            rows = _rows(texts)
            keys, words, pairs, bounds = _grams(rows.column(2))
            learned = np.repeat(rows.column(1).to_numpy(zero_copy_only=False), np.diff(bounds))
            times = np.bincount(words[learned], minlength=len(keys)) + np.bincount(pairs[learned], minlength=len(keys))
            edge = [0, *np.searchsorted(keys, cuts).tolist(), len(keys)]
            parts = [(r, a, b) for r, (a, b) in enumerate(zip(edge, edge[1:])) if b > a]
            yield pa.record_batch({
                "chunk": [chunk.as_py()] * len(parts), "part": [r for r, _, _ in parts], "n": [b - a for _, a, b in parts],
                "keys": pa.array([_squeeze(keys[a:b]) for _, a, b in parts], pa.binary()),
                "times": pa.array([_squeeze(times[a:b].astype(np.uint64)) for _, a, b in parts], pa.binary())})
    return run


def _total(table: pa.Table) -> pa.Table:
    """Totals of one range of keys for each chunk that asked, and a row with the range's words and tokens."""
    n = table["n"].to_pylist()
    keys = np.concatenate([_widen(k, m) for k, m in zip(table["keys"].to_pylist(), n)])
    times = np.concatenate([_widen(t, m) for t, m in zip(table["times"].to_pylist(), n)])
    distinct, place = np.unique(keys, return_inverse=True)
    total = np.bincount(place, times, len(distinct)).astype(np.uint64)
    cuts = np.cumsum(n)[:-1]
    words = total[distinct & np.uint64(1) == 1]
    return pa.table({
        "chunk": pa.chunked_array([*table["chunk"].chunks, pa.array([-1])]),
        "part": pa.array([*table["part"].to_pylist(), table["part"][0].as_py()], pa.int64()), "n": [*n, 0],
        "totals": pa.array([*map(_squeeze, np.split(total[place], cuts)), None], pa.binary()),
        "words": [0] * len(n) + [int((words > 0).sum())], "tokens": [0] * len(n) + [int(words.sum())]})


def _met(table: pa.Table) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's rows and, for each token, the counts of its word, its pair and the word before; the texts' bounds."""
    table = table.sort_by("part")
    rows = _rows(table["texts"][0])
    totals = np.concatenate([_widen(t, n) for t, n in zip(table["totals"].to_pylist()[1:], table["n"].to_pylist()[1:])])
    keys, words, pairs, bounds = _grams(rows.column(2))
    totals = totals.astype(np.int64)
    word = totals[words]
    edge = totals[np.searchsorted(keys, _EDGE | np.uint64(1))]
    return rows, word, totals[pairs], np.concatenate([[edge], word[:-1]]), bounds


def _bucket(context: np.ndarray) -> np.ndarray:
    """0 for a word never seen, then one bucket for each power of two."""
    return np.minimum(np.frexp(context.astype(float))[1], BUCKETS - 1)


def _held_out(tokens: int):
    def run(table: pa.Table) -> pa.Table:
        """Training tokens by bucket and rounded estimates, each made without the token itself."""
        rows, word, pair, context, bounds = _met(table)
        learned = np.repeat(rows.column(1).to_numpy(zero_copy_only=False), np.diff(bounds))
        word, pair, context = (x[learned] - 1 for x in (word, pair, context))
        with np.errstate(divide="ignore"):
            single = np.log10(word / max(1, tokens - 1))
            double = np.log10(pair / np.maximum(context, 1))
        levels = [np.where(np.isfinite(x), np.round(-STEPS * x), -1).astype(np.int64) for x in (single, double)]
        # One number for all three sorts much faster; 64-bit counts have less than 20 digits, so levels stay below 1023.
        cells, n = np.unique((_bucket(context).astype(np.int64) << 20) + (levels[0] + 1 << 10) + levels[1] + 1, return_counts=True)
        return pa.table({"bucket": cells >> 20, "single": (cells >> 10 & 1023) - 1, "double": (cells & 1023) - 1, "n": n})
    return run


def learn_weights(cells: np.ndarray, n: np.ndarray, words: int, rounds: int = 50) -> np.ndarray:
    """Weights of the three estimates per bucket, from rows (bucket, single, double) that stand for ``n`` tokens each."""
    estimate = np.where(cells[:, 1:] >= 0, 10.0 ** (-cells[:, 1:] / STEPS), 0)
    estimate = np.column_stack([np.full(len(cells), 1 / (words + 1)), estimate])
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(rounds):
        part = weights[cells[:, 0]] * estimate
        part *= (n / part.sum(axis=1))[:, None]
        # One token more for each estimate keeps buckets without tokens, and rare estimates, in play.
        total = np.stack([np.bincount(cells[:, 0], p, BUCKETS) for p in part.T], axis=1) + 1
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


def _score(weights: np.ndarray, words: int, tokens: int):
    def run(table: pa.Table) -> pa.Table:
        rows, word, pair, context, bounds = _met(table)
        mixed = weights[_bucket(context)]
        p = mixed[:, 0] / (words + 1) + mixed[:, 1] * word / max(1, tokens) + mixed[:, 2] * pair / np.maximum(context, 1)
        base = np.log10((word + 1) / (tokens + words + 1))
        return pa.table({
            "row_id": rows.column(0), "n_tokens": np.diff(bounds), "n_known": np.add.reduceat((word > 0).astype(np.int64), bounds[:-1]),
            "train_tokens": np.full(rows.num_rows, tokens), "base_score": np.add.reduceat(base, bounds[:-1]),
            "score": np.add.reduceat(np.log10(p), bounds[:-1])})
    return run


def score_texts(docs: DataFrame, train: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, n_tokens, n_known, train_tokens, base_score and score.

    Words are split at ASCII white space, A-Z count as a-z, and every text ends in one more token;
    a null text has that one alone.  Counts come from all rows where ``train`` holds.  ``base_score``
    is the log10 probability by single words, with one added to each count; ``score`` is the
    model's, with mixture weights learned from all training tokens.
    Without training rows all words are equally likely.
    """
    ship_package(docs.sparkSession)
    chosen = docs.select(F.col(id).cast("long").alias("row_id"), F.coalesce(train, F.lit(False)).alias("train"),
                         F.col(text).cast("string").alias("text"))
    ranges = max(64, (chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES)
    # Keys take up more room than all else, so they are never written, only shuffled.
    chunks = materialize(chosen.mapInArrow(_chunks(max(CHUNK_BYTES, ranges * PART_BYTES)), "chunk long, texts binary"), "chunks")
    parts = chunks.mapInArrow(_parts(ranges), "chunk long, part long, n long, keys binary, times binary")
    totals = materialize(parts.groupBy("part").applyInArrow(
        _total, "chunk long, part long, n long, totals binary, words long, tokens long"), "totals")
    release_shuffles(docs.sparkSession)
    words, tokens = totals.where("chunk = -1").agg(F.sum("words"), F.sum("tokens")).first()
    words, tokens = words or 0, tokens or 0
    both = chunks.select("chunk", F.lit(-1).cast("long").alias("part"), F.lit(0).cast("long").alias("n"), "texts",
                         F.lit(None).cast("binary").alias("totals")).unionByName(
        totals.where("chunk >= 0").select("chunk", "part", "n", F.lit(None).cast("binary").alias("texts"), "totals"))
    cells = both.groupBy("chunk").applyInArrow(_held_out(tokens), "bucket long, single long, double long, n long")
    cells = cells.groupBy("bucket", "single", "double").agg(F.sum("n").alias("n")).toPandas()
    cells = cells.sort_values(["bucket", "single", "double"])  # sums of floats depend on the order
    release_shuffles(docs.sparkSession)
    weights = learn_weights(cells[["bucket", "single", "double"]].to_numpy(np.int64), cells["n"].to_numpy(float), words)
    return both.groupBy("chunk").applyInArrow(_score(weights, words, tokens), (
        "row_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")).withColumnRenamed("row_id", id)
