"""Unicode classes of characters as lookup tables, and texts as arrays of code points."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa

from cellarsync.llm.text_arrays import utf8

OTHER, LETTER, NUMBER, SPACE = range(4)
_WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def classes() -> np.ndarray:
    """OTHER, LETTER, NUMBER or SPACE for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    out[_WHITE] = SPACE
    return out


@lru_cache(maxsize=1)
def small_letters() -> np.ndarray:
    """The small form of every letter, 0 for all other code points."""
    letters = np.flatnonzero(classes() == LETTER)
    out = np.zeros(sys.maxunicode + 1, np.uint32)
    out[letters] = [ord(low) if len(low := chr(c).lower()) == 1 else c for c in letters]
    return out


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All code points of a string column and where each text begins (one more offset ends the last)."""
    data, offsets = utf8(texts)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return points, before[offsets]
