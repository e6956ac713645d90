"""Exact search for the vectors of highest inner product, by columnar branch and bound.

Vectors are stored column by column.  Scores grow by a block of dimensions at a time; after
each block, what the other dimensions can still add is bounded by the lengths of the
remaining parts, and candidates that can't reach the best k any more are compacted away.

Queries and candidates are cut into blocks of bounded size, and a task compares one block
of queries with one of candidates.  It returns k rows per query at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarsync.session import materialize, ship_package

BLOCK = 8192  # vectors
QUERIES = 1024  # compared at a time
DIMENSIONS = 16  # in a block


def _rests(columns: np.ndarray, steps: range) -> np.ndarray:
    """For each step, the length of each vector's part from there on."""
    return np.stack([np.sqrt((columns[s:] ** 2).sum(axis=0)) for s in steps])


def best_of_block(queries: np.ndarray, columns: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int):
    """(query number, candidate number, score) of the k best per query, of equals those with the smaller ids.

    ``columns`` has a row per dimension and a column per candidate; a candidate whose id is the
    query's in ``own`` is left out.
    """
    steps = range(0, len(columns), DIMENSIONS)
    far, near = _rests(columns, steps), _rests(queries.T, steps)
    # The first block is one product for all queries; candidates differ between queries only after it.
    first = queries[:, :DIMENSIONS] @ columns[:DIMENSIONS]
    out = []
    for q, (query, partial) in enumerate(zip(queries, first)):
        alive = np.flatnonzero(ids != own[q])
        score = partial[alive]
        for block, start in enumerate(steps[1:], 1):
            if len(alive) > k:
                reach = far[block, alive] * near[block, q]
                floor = np.partition(score - reach, len(score) - k)[len(score) - k]
                slack = 1e-9 * (abs(floor) + reach)  # of rounding
                keep = score + reach >= floor - slack
                alive, score = alive[keep], score[keep]
            score = score + query[start:start + DIMENSIONS] @ columns[start:start + DIMENSIONS, alive]
        best = np.lexsort((ids[alive], -score))[:k]
        out.append((np.full(len(best), q), alive[best], score[best]))
    return [np.concatenate(c) for c in zip(*out)]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors of one length, stored by dimension; vectors with null or non-finite components go."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def block(size: int) -> pa.RecordBatch:
        ids, rows = (np.concatenate(c) for c in zip(*held.pop(size)))
        return pa.record_batch({"size": pa.array([size], pa.int32()), "ids": [ids.tobytes()],
                                "columns": [np.ascontiguousarray(rows.T).tobytes()]})

    for batch in batches:
        for low in range(0, batch.num_rows, BLOCK):
            part = batch.slice(low, BLOCK)
            vectors = part.column(1)
            lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            values = vectors.flatten().to_numpy(zero_copy_only=False)
            starts = np.cumsum(lengths) - lengths
            for size in np.unique(lengths[lengths > 0]).tolist():
                at = np.flatnonzero(lengths == size)
                rows = values[starts[at][:, None] + np.arange(size)]
                fine = np.isfinite(rows).all(axis=1)
                if fine.any():
                    held.setdefault(size, []).append((part.column(0).to_numpy()[at[fine]], rows[fine]))
                    if sum(len(i) for i, _ in held[size]) >= BLOCK:
                        yield block(size)
    yield from map(block, list(held))


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, own, asked, ids, columns in zip(*(batch.column(i).to_pylist() for i in range(5))):
                own, ids = np.frombuffer(own, np.int64), np.frombuffer(ids, np.int64)
                asked, columns = (np.frombuffer(x).reshape(size, -1) for x in (asked, columns))
                for low in range(0, len(own), QUERIES):
                    part = slice(low, low + QUERIES)
                    q, c, score = best_of_block(asked.T[part], columns, ids, own[part], k)
                    yield pa.record_batch({"query_id": own[part][q], "vec_id": ids[c], "score": score})
    return run


def top_k(queries: DataFrame, vectors: DataFrame, k: int, query_id: str = "query_id", id: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k vectors of highest inner product, ties to smaller ids.

    Compared are vectors of equal length, but for a query's own id.  Vectors that are null or
    empty, hold a null or non-finite component or have no id take no part.  Inner products are
    exact for whole numbers below 2**53 in sum.  Rows that repeat a query's id count as one
    query, rows that repeat a vector's id and score as one result.
    """
    ship_package(vectors.sparkSession)
    blocks = []
    for rows, name in ((queries, query_id), (vectors, id)):
        chosen = rows.where(F.col(name).isNotNull()).select(F.col(name).cast("long"), F.col(vector).cast("array<double>"))
        full = chosen.repartition(max(1, -(-chosen.count() // BLOCK)))
        packed = materialize(full.mapInArrow(_pack, "size int, ids binary, columns binary"), "blocks")
        blocks.append(packed.repartition(max(1, packed.count())))
    # Every block of queries meets every block of candidates.  Tasks fetch the blocks of their pair, so that none is
    # copied for each of the others, nor sent through the driver.
    asked = blocks[0].select("size", F.col("ids").alias("own"), F.col("columns").alias("asked"))
    pairs = asked.join(blocks[1].hint("shuffle_replicate_nl"), "size")
    found = pairs.select("size", "own", "asked", "ids", "columns").mapInArrow(_search(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("query_id").alias(query_id), "rank", F.col("vec_id").alias(id), "score")
