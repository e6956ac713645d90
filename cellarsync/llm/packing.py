"""Pack documents into sequences of a fixed number of tokens.

Documents longer than a sequence are cut; what doesn't fill a sequence is to be packed.
Only lengths matter for that, so the corpus comes down to a histogram of at most
``capacity`` counts.  Patterns of two or three lengths that fill a sequence are enumerated,
and non-negative least squares finds how often to use each so that together they use up the
histogram.  The repeats are rounded down, and the rest is packed best fit first.

The plan says how often each pattern occurs.  Pieces of a length are numbered, spread over
many tasks, and take the places of their length in turn.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarsync.llm.text_arrays import slices
from cellarsync.llm.tokens import encoder
from cellarsync.session import materialize, ship_package

GROUPS = 256  # in which the pieces of one length are numbered


def _patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Sets of one to three lengths that fill a sequence exactly, each padded with zeros and in falling order."""
    there = np.zeros(capacity + 1, bool)
    there[lengths] = True
    there[0] = True  # no document
    a, b = np.meshgrid(lengths, np.append(0, lengths), indexing="ij")
    c = capacity - a - b
    fits = (a >= b) & (b >= c) & (c >= 0)
    fits[fits] = there[c[fits]]
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def _repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 600) -> np.ndarray:
    """How often to use each pattern: non-negative least squares by accelerated projected gradients.

    Errors count relative to the size of a length's class, long lengths more than short ones,
    which the residual packing places with ease.
    """
    weight = np.arange(len(counts)) / np.maximum(counts, 1.0) / len(counts)
    weight[0] = 0
    n = len(counts)
    reach = np.bincount(patterns.ravel(), minlength=n)  # bounds the curvature
    step = 1 / np.maximum((weight * reach)[patterns].sum(axis=1), 1e-12)
    x = last = np.zeros(len(patterns))
    for k in range(steps):
        ahead = x + k / (k + 3) * (x - last)
        used = np.bincount(patterns.ravel(), np.repeat(ahead, 3), n)
        last, x = x, np.maximum(0, ahead - step * (weight * (used - counts))[patterns].sum(axis=1))
    return x


def plan_patterns(counts: np.ndarray, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """(repeats, lengths) of sequences that hold ``counts[n]`` pieces of each length n, all of them."""
    counts = counts.astype(np.int64).copy()
    counts[0] = 0
    plan: list[tuple[int, tuple[int, ...]]] = []
    patterns = _patterns(np.flatnonzero(counts), capacity)
    if len(patterns):
        wanted = _repeats(patterns, counts.astype(float))
        for k in np.argsort(-wanted, kind="stable"):
            parts, needs = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
            times = int(min(np.floor(wanted[k] + 0.5), (counts[parts] // needs).min()))
            if times > 0:
                counts[parts] -= times * needs
                plan.append((times, tuple(patterns[k][patterns[k] > 0].tolist())))
    # Open sequences by room left; equal ones are one entry, so the work doesn't grow with the corpus.
    rooms: list[int] = []
    open_: dict[int, dict[tuple[int, ...], int]] = {}

    def put(room: int, parts: tuple[int, ...], times: int) -> None:
        if room not in open_:
            insort(rooms, room)
            open_[room] = {}
        open_[room][parts] = open_[room].get(parts, 0) + times

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(capacity // length, left)
                put(capacity - each * length, (length,) * each, left // each)
                left %= each
                continue
            room = rooms[at]
            parts, there = next(iter(open_[room].items()))
            times, each = min(there, left), 1
            if there < left:
                each = min(room // length, left // there)
            open_[room].pop(parts)
            if there > times:
                open_[room][parts] = there - times
            if not open_[room]:
                del open_[room], rooms[at]
            put(room - each * length, parts + (length,) * each, times)
            left -= times * each
    return plan + [(times, parts) for group in open_.values() for parts, times in group.items()]


def _encode(capacity: int, end: int, layout):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, 1 << 20):  # arrays of its letters and ids take many times a text's room
            ids, bounds = encoder(layout.value).encode(batch.column(1))
            stops = bounds[1:]
            ids = np.insert(ids, stops, np.uint32(end)).astype("<u4")
            size = np.diff(bounds) + 1
            pieces = -(-size // capacity)
            row = np.repeat(np.arange(len(size)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = (size - 1) % capacity + 1  # the first piece takes what the others leave
            length = np.where(piece == 0, first[row], capacity)
            start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
            cuts = np.concatenate([[0], np.cumsum(length)])
            # A few pieces at a time: the ids take more room than the texts.
            for low in range(0, len(row), 1024):
                part = slice(low, low + 1024)
                high = min(low + 1024, len(row))
                offsets = ((cuts[low:high + 1] - cuts[low]) * 4).astype(np.int32)
                values = pa.Array.from_buffers(pa.binary(), high - low, [
                    None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(ids[cuts[low]:cuts[high]]))])
                yield pa.record_batch({
                    "row_id": batch.column(0).take(pa.array(row[part])), "piece": piece[part].astype(np.int32),
                    "start": start[part], "length": length[part], "ids": values})
    return run


def token_pieces(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", capacity: int = 1024,
                 end: int = 2) -> DataFrame:
    """(id, piece, start, length, ids): every document's tokens, each piece of at most ``capacity``.

    ``ids`` are unsigned 32-bit little-endian numbers: those of the text, by the byte-level BPE
    tokenizer in the file ``tokenizer``, then ``end``.  Only longer documents are cut, so that all
    pieces but the first are full.  A null text is an empty one; names of special tokens in a
    text become these tokens.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        layout = docs.sparkSession.sparkContext.broadcast(file.read())
    chosen = docs.select(F.col(id).cast("long"), F.col(text).cast("string"))
    return chosen.mapInArrow(_encode(capacity, end, layout), (
        "row_id long, piece int, start long, length long, ids binary")).withColumnRenamed("row_id", id)


def _places(plan: list[tuple[int, tuple[int, ...]]]) -> pa.Table:
    """For each pattern and each length in it: which numbers of that length take these places."""
    rows, taken, sequence = [], {}, 0
    for times, parts in plan:
        offset = 0
        for length in sorted(set(parts), reverse=True):
            each = parts.count(length)
            first = taken.get(length, 0)
            rows.append((length, first, first + times * each, each, sequence, offset))
            taken[length] = first + times * each
            offset += each * length
        sequence += times
    names = ["length", "first", "stop", "each", "sequence", "offset"]
    table = pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, zip(*rows) if rows else [[]] * 6)})
    return table.sort_by([("length", "ascending"), ("first", "ascending")])


def _assign(places):
    """Pandas UDF: the place of the piece with a number among those of its length."""
    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, first, each, sequence, offset = (
            places.value[c].to_numpy() for c in ("length", "first", "each", "sequence", "offset"))
        size, number = size.to_numpy(), number.to_numpy()
        top = np.int64(1) << np.int64(44)
        at = np.searchsorted(length * top + first, size * top + number, "right") - 1
        within = number - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + within // each[at], "offset": offset[at] + within % each[at] * size})

    return place


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """The pieces with sequence_id and offset; their tokens fill each sequence from 0 without gaps.

    ``pieces`` needs a column ``length`` from 1 to ``capacity``; all others are kept, but for older
    ones named sequence_id or offset.  Full pieces are sequences of their own.  Which of equal
    lengths goes where is arbitrary.
    """
    ship_package(pieces.sparkSession)
    row = F.struct(*[c for c in pieces.columns if c not in ("sequence_id", "offset")])
    pieces = materialize(pieces.select(row.alias("row"), F.col("length").cast("long").alias("length"), (
        F.rand(0) * GROUPS).cast("int").alias("_group")), "pieces")
    full, rest = pieces.where(F.col("length") == capacity), pieces.where(F.col("length") < capacity)
    full = full.drop("_group").withColumns({
        "sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    counts = rest.groupBy("length", "_group").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0)))  # capacity x GROUPS rows at most
    starts = materialize(starts, "starts")
    histogram = np.zeros(capacity + 1, np.int64)
    for row in starts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    spark = pieces.sparkSession
    places = spark.sparkContext.broadcast(_places(plan_patterns(histogram, capacity)))
    within = Window.partitionBy("length", "_group").orderBy(F.lit(0))
    numbered = rest.withColumn("_rank", F.row_number().over(within)).join(
        F.broadcast(starts.select("length", "_group", "_before")), ["length", "_group"])
    numbered = numbered.withColumn("number", F.col("_before") + F.col("_rank") - 1).drop("_before", "_rank", "_group")
    # Only lengths and numbers go to Python; the rows, which may hold all token ids, stay where they are.
    placed = numbered.withColumn("_place", _assign(places)("length", "number")).select("row", "length", "_place.*")
    return full.unionByName(placed).select("row.*", "sequence_id", "offset")
