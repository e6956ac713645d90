"""Turn texts into fill-in-the-middle examples, cut between words.

A text is a row of units: a word with the white space before it, or white space that ends
the text.  Two cuts make it prefix, middle and suffix, which are put in another order
behind markers, so that a model learns to fill gaps.

Cuts are drawn as numbers of units.  To find them, the bytes of many texts are laid out in
blocks of fixed size, and a Fenwick tree over the blocks holds their counts of units and
code points.  Going down the tree by halving steps leads to the block of a cut and adds up
what lies before it; only that block is then looked at byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsync.llm import text_arrays as T
from cellarsync.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 256  # bytes
_SPACE = np.isin(np.arange(256), list(T.WHITE_SPACE))


class UnitIndex:
    """Finds the n-th unit of texts that lie one after another in an array of bytes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        blocks = len(data) // BLOCK + 1
        ends = np.zeros((2, blocks * BLOCK), bool)  # last bytes of units; first bytes of code points
        space = _SPACE[data]
        ends[0, :max(len(data) - 1, 0)] = ~space[:-1] & space[1:]
        ends[0, offsets[1:][np.diff(offsets) > 0] - 1] = True
        ends[1, :len(data)] = (data & 0xC0) != 0x80
        self._cells = ends.reshape(2, blocks, BLOCK)
        self._tree = np.zeros((2, blocks + 1), np.int64)
        self._tree[:, 1:] = self._cells.sum(axis=2)
        step = 1
        while 2 * step <= blocks:
            self._tree[:, 2 * step::2 * step] += self._tree[:, step::2 * step][:, :blocks // (2 * step)]
            step *= 2
        self.units = np.diff(np.concatenate([[0], np.cumsum(ends[0], dtype=np.int64)])[offsets])

    def ends_of(self, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and code points up to the end of the ``nth`` units, counted from 1 over all texts; 0 is the start."""
        blocks = self._tree.shape[1] - 1
        block, left, points = np.zeros(len(nth), np.int64), nth.astype(np.int64), np.zeros(len(nth), np.int64)
        for step in 1 << np.arange(blocks.bit_length() - 1, -1, -1):
            further = np.minimum(block + step, blocks)
            skip = (block + step <= blocks) & (self._tree[0, further] < left)
            left -= self._tree[0, further] * skip
            points += self._tree[1, further] * skip
            block += step * skip
        place = (np.cumsum(self._cells[0, block], axis=1, dtype=np.int16) < left[:, None]).sum(axis=1) + 1
        points += (self._cells[1, block] & (np.arange(BLOCK) < place[:, None])).sum(axis=1)
        return np.where(nth > 0, block * BLOCK + place, 0), np.where(nth > 0, points, 0)


def _draws(ids: list[int | None], seed: int) -> np.ndarray:
    """Four whole numbers below 2**32 for each id."""
    digests = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids)
    return np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)


def _transform(seed: int, percent: int, suffix_first: int):
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    p, s, m = markers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, 1):
            data, offsets = T.utf8(batch.column(1))
            index = UnitIndex(data, offsets)
            units, draws = index.units, _draws(batch.column(0).to_pylist(), seed)
            before = np.cumsum(units) - units
            cuts = np.sort(draws[:, :2] % (units[:, None] + 1), axis=1) + before[:, None]
            (_, start), (a, first), (b, second) = (index.ends_of(n) for n in (before, cuts[:, 0], cuts[:, 1]))
            # A cut before a text's first unit is where the text before it ends, which is the same place.
            texts, forms = [], []
            for i in range(batch.num_rows):
                low, high = offsets[i], offsets[i + 1]
                text = data[low:high].tobytes()
                form = "plain" if draws[i, 2] % 100 >= percent else "spm" if draws[i, 3] % 100 < suffix_first else "psm"
                if not text or (form != "plain" and any(x in text for x in markers)):
                    form = "plain"
                if form != "plain":
                    x, y = a[i] - low, b[i] - low
                    text = (p + text[:x] + s + text[y:] if form == "psm" else s + text[y:] + p + text[:x]) + m + text[x:y]
                texts.append(text)
                forms.append(form)
            plain = np.array([f == "plain" for f in forms], bool)
            yield pa.record_batch({
                "id": batch.column(0), "n_units": units, "form": pa.array(forms, pa.string()),
                "prefix_chars": pa.array(first - start, mask=plain), "middle_chars": pa.array(second - first, mask=plain),
                "output": pa.array(texts, pa.binary()).cast(pa.string())})
    return run


def fill_in_middle(docs: DataFrame, id: str = "doc_id", text: str = "text", seed: int = 42, percent: int = 50,
                   suffix_first: int = 80) -> DataFrame:
    """One row per document: id, n_units, form, prefix_chars, middle_chars and output.

    ``percent`` of the documents are transformed, ``suffix_first`` percent of these with the
    suffix before the prefix (form 'spm', else 'psm').  Draws depend on ``seed`` and the id
    alone, so rows that repeat an id and a text give equal outputs.  Null texts count as empty.
    Empty texts and texts that hold a marker stay as they are (form 'plain'), with null lengths.
    Other columns don't matter and aren't returned.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    found = rows.mapInArrow(_transform(seed, percent, suffix_first), (
        "id long, n_units long, form string, prefix_chars long, middle_chars long, output string"))
    return found.withColumnRenamed("id", id)


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    part = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
