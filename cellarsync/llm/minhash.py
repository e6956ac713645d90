"""Near-duplicate texts by MinHash with tensored banding.

A table key of plain banding needs its own min-hashes.  Here two small collections of
bands are computed, and every pair of a band from the first and one from the second is a
key: 2 x 8 bands of 2 min-hashes make 64 tables of 4, from 32 min-hashes instead of 256.
Two texts of similarity 0.8 share a key with a probability above 0.999.

Texts with the same set of shingles are one item from the start, so a text copied by a
third of all rows costs no more than a single one.  Which items to compare comes from the
tables (see ``merging``); a link is confirmed on full sets, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsync.llm import text_arrays as T
from cellarsync.llm.linking import label_rows
from cellarsync.llm.merging import merge_similar, popular_centres
from cellarsync.session import materialize, ship_package

BANDS = 8  # in each of the two collections
MIN_HASHES = 4 * BANDS
ROUGH = MIN_HASHES // 2  # equal min-hashes of a pair that is worth confirming; similar ones have fewer once in 10,000 pairs
_FACTORS = np.random.default_rng(2).integers(1, 1 << 62, MIN_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES = T.byte_codes(T.WHITE_SPACE)


def _sets(batch: pa.RecordBatch, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    return T.shingle_sets(*T.word_hashes(*T.utf8(batch.column(1)), _CODES), shingle)


def _items(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A 64-bit hash of each set, whatever its size; null for an empty one."""
    total = T.mix(T.per_text(np.add, T.mix(values), bounds, np.uint64(0)))
    return pa.array(total.view(np.int64), mask=np.diff(bounds) == 0)


def _lists(values: np.ndarray) -> pa.Array:
    flat = pa.array(values.ravel())
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), flat)


def _sketches(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, 1):
            values, bounds = _sets(batch, shingle)
            hashes = np.stack([T.per_text(np.minimum, values * f, bounds, np.uint64(0)) for f in _FACTORS], axis=1)
            bands = T.mix(hashes[:, 0::2] * np.uint64(3) + T.mix(hashes[:, 1::2]))
            yield pa.record_batch({
                "row_id": batch.column(0), "item": _items(values, bounds), "size": np.diff(bounds),
                "bands": _lists(bands.view(np.int64)), "marks": _lists((hashes >> np.uint64(40)).astype(np.int16))})
    return run


def _shingles(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, 1):
            values, bounds = _sets(batch, shingle)
            yield pa.record_batch({"id": _items(values, bounds), "shingles": T.binary_column(values, bounds)})
    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pairs whose sets (sorted, without repeats) share ``percent`` of their union."""
        for batch in batches:
            linked = []
            for x, y in zip(batch["shingles_a"], batch["shingles_b"]):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = np.concatenate([x, y])
                both.sort(kind="stable")  # merges the two sorted runs
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return run


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per document: id, n_shingles, component_id and kept.

    Documents are linked when their sets of ``shingle``-word runs share at least
    ``percent`` of their union; words are split at ASCII white space, A-Z count as a-z.
    A text of fewer words is one shingle.  Null, empty and blank texts have none and are
    linked with nothing.  ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the document that bears it.  Rows that repeat an id count as documents
    with that id.  A null id names no component; such a row is kept only if its component
    has no id at all.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id).cast("long").alias("row_id"), F.col(text).cast("string").alias("text"))
    rows = materialize(texts.mapInArrow(_sketches(shingle), (
        "row_id long, item long, size long, bands array<long>, marks array<short>")), "sketches")
    items = materialize(rows.where("item IS NOT NULL").groupBy(F.col("item").alias("id")).agg(
        F.min("row_id").alias("first"), F.count("*").alias("copies"), F.first("size").alias("weight"),
        F.first("bands").alias("bands"), F.first("marks").alias("marks")), "items")

    keys = F.expr(f"flatten(transform(slice(bands, 1, {BANDS}), (a, i) -> "
                  f"transform(slice(bands, {BANDS + 1}, {BANDS}), (b, j) -> xxhash64(a, b, i, j))))")
    keyed = items.select("id", F.col("weight").alias("size"), keys.alias("keys"), "marks")
    pairs = popular_centres(keyed)
    ends = [items.select(F.col("id").alias(x), F.col("marks").alias(f"marks_{x}"), F.col("weight").alias(f"size_{x}")) for x in "ab"]
    equal = F.expr("size(filter(zip_with(marks_a, marks_b, (a, b) -> a = b), x -> x))")
    sizes = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    centres = pairs.join(ends[0], "a").join(ends[1], "b").where(sizes).select("a", "b", equal.alias("equal")).where(f"equal >= {ROUGH}")

    def sets(ids: DataFrame) -> DataFrame:
        wanted = items.join(ids, "id", "left_semi").select("first").distinct()
        chosen = texts.join(wanted, F.col("row_id").eqNullSafe(F.col("first")), "left_semi").select("row_id", "text")
        found = chosen.mapInArrow(_shingles(shingle), "id long, shingles binary").dropDuplicates(["id"])
        return materialize(found, "shingles")

    def confirmed(pairs: DataFrame) -> DataFrame:
        found = sets(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
        for x in "ab":
            pairs = pairs.join(found.select(F.col("id").alias(x), F.col("shingles").alias(f"shingles_{x}")), x)
        return pairs.mapInArrow(_confirm(percent), "a long, b long")

    merged = merge_similar(keyed, centres, ROUGH, percent, confirmed, sets)
    return label_rows(rows.select("row_id", "item", F.col("size").alias("n_shingles")), items, merged.withColumn("links", F.lit(1))).select(
        F.col("row_id").alias(id), "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns; others stay as they are.

    Rows are told apart by id and text, so rows that repeat an id with another text aren't lost,
    and of rows that repeat both, one stays.
    """
    key = "near_duplicate_key"
    while key in docs.columns:
        key += "_"
    keyed = docs.withColumn(key, F.xxhash64(id, text))
    found = near_duplicates(keyed, key, text, shingle, percent).where("kept").select(key)
    return keyed.join(found, key, "left_semi").dropDuplicates([key]).select(*docs.columns)
