"""Near-duplicate vectors by cross-polytope hashing after fast Hadamard rotations.

A vector is turned at random (sign flips and a fast Hadamard transform, three times) and
hashed to the axis it then points along most: its nearest corner of the cross-polytope.
Three such hashes make a table key.  Multiprobing adds the keys with the second nearest
corner in one of the three places, for vectors that lie near a border.

In a slot every vector first meets one centre.  What lies within the limit of it is done:
all that it could be linked with lies near that centre too.  Vectors around one topic share
slots without being alike, so those that are left in a slot are compared with each other,
in cells of bounded size.  All cosines are in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsync.llm.linking import compared_cells, first_connected, label_rows, link_all, slot_members
from cellarsync.llm.text_arrays import binary_column, mix
from cellarsync.session import materialize, ship_package

TABLES = 10
TURNS = 3  # hashes in a key
_SLICE = 2048  # vectors turned at a time
_FEW = 16  # vectors in a cell that are compared row by row, for all such cells at once
_SLACK = 1e-9  # of rounding, where a cosine only decides what is compared again


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of the last axis, whose length is a power of two."""
    n, half = x.shape[-1], 1
    while half < n:
        pairs = x.reshape(*x.shape[:-1], n // (2 * half), 2, half)
        x = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2)
        x = x.reshape(*x.shape[:-3], n)
        half *= 2
    return x


def probe_keys(vectors: np.ndarray) -> np.ndarray:
    """Table keys of unit vectors: for each table the main key and one per second choice."""
    rows, dims = vectors.shape
    size = 1 << max(0, dims - 1).bit_length()
    padded = np.zeros((rows, size))
    padded[:, :dims] = vectors
    signs = np.random.default_rng(3).choice([-1.0, 1.0], (TABLES, TURNS, 3, size))
    out = np.empty((rows, TABLES, TURNS + 1), np.uint64)
    for t in range(TABLES):
        best = np.empty((2, rows, TURNS), np.uint64)
        for k in range(TURNS):
            x = padded
            for flip in signs[t, k]:
                x = _hadamard(x * flip)
            order = np.argsort(-np.abs(x), axis=1)[:, :2] if size > 1 else np.zeros((rows, 2), int)
            negative = np.take_along_axis(x, order, 1) < 0
            best[:, :, k] = (2 * order + negative).T
        places = np.uint64(2 * size) ** np.arange(TURNS, dtype=np.uint64)
        main = best[0] @ places
        out[:, t, 0] = main
        for k in range(TURNS):
            out[:, t, k + 1] = main - best[0, :, k] * places[k] + best[1, :, k] * places[k]
        out[:, t] = mix(out[:, t] * np.uint64(TABLES) + np.uint64(t))
    return out.reshape(rows, -1)


def unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of the vectors: row numbers and unit vectors, of those that have a direction."""
    column = column.cast(pa.list_(pa.float64()))
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)  # null components become NaN
    starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    for n in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == n)
        x = values[starts[rows][:, None] + np.arange(n)]
        fine = np.isfinite(x).all(axis=1) & (x != 0).any(axis=1)
        x, rows = x[fine], rows[fine]
        x = x / np.abs(x).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
        yield rows, x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, _SLICE):
            batch = whole.slice(start, _SLICE)
            left = np.ones(batch.num_rows, bool)
            for rows, x in unit_vectors(batch.column(1)):
                left[rows] = False
                codes = np.random.default_rng(4).integers(1, 1 << 63, x.shape[1], dtype=np.uint64)
                item = mix((mix((x + 0.0).view(np.uint64)) * (2 * codes + np.uint64(1))).sum(axis=1, dtype=np.uint64))
                keys = probe_keys(x).view(np.int64)
                yield pa.record_batch({
                    "row_id": batch.column(0).take(pa.array(rows)), "item": item.view(np.int64),
                    "keys": pa.array(list(keys), pa.list_(pa.int64())),
                    "vector": binary_column(x.ravel(), np.arange(len(x) + 1) * x.shape[1])})
            rest = np.flatnonzero(left)
            yield pa.record_batch({
                "row_id": batch.column(0).take(pa.array(rest)), "item": pa.nulls(len(rest), pa.int64()),
                "keys": pa.nulls(len(rest), pa.list_(pa.int64())), "vector": pa.nulls(len(rest), pa.binary())})


def _close(cosine: float):
    def linked(rows: pa.Table) -> np.ndarray:
        vectors = [np.frombuffer(v) for v in rows["vector"].to_pylist()]
        size = np.array([len(v) for v in vectors])
        out = np.zeros((len(vectors), len(vectors)), bool)
        for n in np.unique(size):
            at = np.flatnonzero(size == n)
            x = np.stack([vectors[i] for i in at])
            out[np.ix_(at, at)] = x @ x.T >= cosine
        return out
    return linked


def _to_centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each member's cosine to its slot's centre, and its size in bytes."""
    for batch in batches:
        a, b = (batch.column(i).to_pylist() for i in (3, 4))
        cosines = [float(np.frombuffer(x) @ np.frombuffer(y)) if len(x) == len(y) else -1.0 for x, y in zip(a, b)]
        yield pa.record_batch({**{k: batch.column(k) for k in ("key", "id", "centre")},
                               "cosine": pa.array(cosines, pa.float64()), "weight": pa.array(map(len, a), pa.int64())})


def _meet(cosine: float):
    """Pairs (id, centre) that connect what is linked within each cell."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("cluster", "x", "y")])
        ids, names = table["id"].to_numpy(), np.stack([table[c].to_numpy() for c in ("cluster", "x", "y")])
        cell = np.concatenate([[0], np.cumsum((names[:, 1:] != names[:, :-1]).any(axis=0))])
        vectors = [np.frombuffer(v) for v in table["vector"].to_pylist()]
        size = np.array([len(v) for v in vectors])
        pairs = [np.empty((2, 0), np.int64)]
        for n in np.unique(size):
            at = np.flatnonzero(size == n)
            x, own = np.stack([vectors[i] for i in at]), cell[at]
            starts = np.flatnonzero(np.diff(own, prepend=-1))
            sizes = np.diff(starts, append=len(own))
            few = np.repeat(sizes <= _FEW, sizes)
            for step in range(1, min(_FEW, len(own))):
                i = np.flatnonzero(few[step:] & (own[step:] == own[:-step]))
                i = i[np.einsum("ij,ij->i", x[i], x[i + step]) >= cosine]
                pairs.append(ids[at[np.stack([i, i + step])]])
            for start, end in zip(starts[sizes > _FEW], (starts + sizes)[sizes > _FEW]):
                near = x[start:end] @ x[start:end].T >= cosine
                np.fill_diagonal(near, False)
                some = np.flatnonzero(near.any(axis=1))
                member = ids[at[start + some]]
                pairs.append(np.stack([member, member[first_connected(near[np.ix_(some, some)])]]))
        return pa.table(dict(zip(("id", "centre"), np.concatenate(pairs, axis=1))))
    return run


def _candidates(items: DataFrame, payload: DataFrame, cosine: float) -> DataFrame:
    """Pairs (id, centre) that connect all vectors that share a slot and are linked."""
    other = payload.select(F.col("id").alias("centre"), F.col("vector").alias("other"))
    members = materialize(slot_members(items.select("id", "keys")), "members")
    met = members.join(payload, "id").join(other, "centre").select("key", "id", "centre", "vector", "other")
    met = materialize(met.mapInArrow(_to_centre, "key long, id long, centre long, cosine double, weight long"), "met")
    # Two vectors closer than the limit lie within twice its angle of a centre near either.
    near = met.where(F.col("cosine") >= 2 * cosine * cosine - 1 - _SLACK).select("id", "centre")
    left = met.where(F.col("cosine") < cosine + _SLACK).select(F.col("key").alias("cluster"), "id", "weight")
    cells = compared_cells(left, 1024, 1 << 25).join(payload, "id")
    return near.unionByName(cells.groupBy("bin").applyInArrow(_meet(cosine - _SLACK), "id long, centre long"))


def near_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """One row per vector: id, n_links, component_id and kept.

    Links join vectors of equal length whose cosine is at least ``cosine``; equal vectors
    are linked.  Null, empty and zero vectors, and those with a null or non-finite
    component, are linked with nothing.  Each link is verified; at a cosine of 0.95 the
    tables miss fewer than one pair in a thousand, however the vectors are spread.  Ids as in ``minhash.near_duplicates``.
    """
    ship_package(vectors.sparkSession)
    chosen = vectors.select(F.col(id).cast("long").alias("row_id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = materialize(chosen.mapInArrow(_hash, "row_id long, item long, keys array<long>, vector binary"), "hashed")
    items = materialize(rows.where("item IS NOT NULL").groupBy(F.col("item").alias("id")).agg(
        F.min("row_id").alias("first"), F.count("*").alias("copies"), F.first("keys").alias("keys"),
        F.first("vector").alias("vector")).withColumn("weight", F.lit(1)), "items")
    payload = items.select("id", "vector")
    near = _candidates(items, payload, cosine)
    linked = link_all(items, near, payload, _close(cosine), 512, 1 << 20)
    return label_rows(rows.select("row_id", "item"), items, linked).select(
        F.col("row_id").alias(id), "n_links", "component_id", "kept")
