"""Texts as NumPy arrays, taken straight from the UTF-8 bytes of an Arrow column.

Hashing every word of a text in Python objects costs more than all the work done on
the hashes.  Here the bytes of many texts are one array: words are found by comparing
neighbouring bytes and hashed by one multiplication and one addition per byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_PIECE = 1 << 20  # bytes hashed at a time
_VALUE_BITS = 52  # of a shingle; the other bits tell the texts of a slice apart
MAX_ROWS = 1 << (64 - _VALUE_BITS)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each text begins (one more offset ends the last); null reads as ''."""
    texts = texts.fill_null("") if texts.null_count else texts
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: int, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches again, cut so that a part holds few texts and bytes; a longer text stands alone, whole."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1
            end = min(max(end, start + 1), start + MAX_ROWS, batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def byte_codes(separators: bytes) -> np.ndarray:
    """A random 64-bit code per byte, the same for A-Z and a-z; separators have 0."""
    codes = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_tables: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    if not _tables or len(_tables[0]) < n:
        n = max(n, 2 * _PIECE)
        _tables[:] = [_powers(_FACTOR, n), _powers(pow(_FACTOR, -1, 1 << 64), n)]
    return _tables


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits look random."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def run_hashes(values: np.ndarray, starts: np.ndarray, code: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """64-bit hashes of the runs of values that begin at ``starts``; what has code 0 doesn't count."""
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + _PIECE)))
        low, high = starts[i], starts[j] if j < len(starts) else len(values)
        power, inverse = _power_tables(high - low)
        at = starts[i:j] - low
        hashes[i:j] = np.add.reduceat(code(values[low:high]) * power[:high - low], at) * inverse[at]
        i = j
    return mix(hashes)


def word_hashes(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray, places: bool = False) -> tuple[np.ndarray, ...]:
    """64-bit hashes of all words in order, and for each text the index of its first word (and one more).

    With ``places``, also the byte at which each word starts.
    """
    inside = (codes != 0)[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    hashes = run_hashes(data, starts, lambda part: codes[part])
    return (hashes, np.searchsorted(starts, offsets), *([starts] if places else []))


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct runs of ``width`` words, sorted, and where each text's set begins.

    A text of fewer words has its whole sequence as its one shingle; one without words has none.
    """
    words = np.diff(bounds)
    text = np.repeat(np.arange(len(words)), words)
    place = np.arange(len(hashes))
    left = bounds[1:][text] - place
    value = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        n = len(hashes) - k
        if n > 0:
            value[:n] += hashes[k:] * np.uint64((2 * k + 3) ** 25 % (1 << 64)) * (left[:n] > k)
    whole = (left >= width) | (place == bounds[:-1][text])
    keys = (text[whole].astype(np.uint64) << np.uint64(_VALUE_BITS)) | (mix(value[whole]) >> np.uint64(64 - _VALUE_BITS))
    keys = np.unique(keys)
    sizes = np.bincount((keys >> np.uint64(_VALUE_BITS)).astype(np.int64), minlength=len(words))
    return keys & np.uint64((1 << _VALUE_BITS) - 1), np.concatenate([[0], np.cumsum(sizes)])


def per_text(ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray, empty) -> np.ndarray:
    """``ufunc`` reduced over the values of each text; ``empty`` where a text has none."""
    out = np.full(len(bounds) - 1, empty, values.dtype)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = ufunc.reduceat(values, bounds[:-1][full])
    return out


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per text, holding its slice of ``values``."""
    values = np.ascontiguousarray(values)
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])
