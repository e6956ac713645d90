"""Token ids of many texts by a byte-level BPE tokenizer.

The tokenizer first cuts a text into words, numbers, signs and spaces, and then encodes
each piece by itself.  The cuts are found here for whole batches of texts with NumPy, and
every distinct piece is encoded once.  The ids are those that the tokenizer gives to whole
texts, at a tenth of the time.  Names of added tokens, such as ``<|endoftext|>``, have ids of
their own wherever they stand, and the text on either side is cut by itself.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from cellarsync.llm.characters import LETTER, SPACE, classes, code_points
from cellarsync.llm.text_arrays import run_hashes

_ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]  # cut off behind an apostrophe
_MOST_KNOWN = 600_000  # pieces


def piece_starts(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the pieces begin: runs of letters, of numbers or of signs, each with one blank before it, and spaces."""
    n = len(points)
    kind = classes()[points]
    begins = np.zeros(n + 1, bool)
    begins[bounds] = True
    first = begins[:n] | np.concatenate([[True], kind[1:] != kind[:-1]])[:n]
    solid = kind != SPACE
    # The last space before a word leaves the run of spaces; a blank joins the word.
    last = np.flatnonzero(~solid[:-1] & solid[1:] & ~begins[1:n]) if n else np.empty(0, int)
    first[last] = True
    first[last[points[last] == 32] + 1] = False
    quote = np.flatnonzero(first & (points == 39))
    ends = bounds[np.searchsorted(bounds, quote, "right")] if len(quote) else quote
    for ending in _ENDINGS:
        fits = quote + len(ending) < ends
        for k, letter in enumerate(ending, 1):
            fits[fits] = points[quote[fits] + k] == ord(letter)
        at = quote[fits]
        first[at + 1] = False
        after = at + len(ending) + 1
        within = after < ends[fits]
        after = after[within]
        first[after[kind[after] == LETTER]] = True
        quote, ends = quote[~fits], ends[~fits]
    return np.flatnonzero(first)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Encoder:
    """Encodes texts by the vocabulary and merges of a tokenizer file, given as its JSON text."""

    def __init__(self, layout: str):
        file = json.loads(layout)
        before, model = file["pre_tokenizer"] or {}, file["model"]
        ids = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if (before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True)
                or file["normalizer"] or ids != sorted(ids)):
            raise ValueError("a byte-level BPE tokenizer is needed, with ids in the order of its merges")
        letters = _byte_letters()
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in file["added_tokens"]):
            raise ValueError("added tokens must stand for their names alone")
        special = self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.names = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        ranks = {bytes(letters[c] for c in token): id for token, id in model["vocab"].items() if token not in special}
        self.separator = ranks[b"\0"]
        self.pieces = tiktoken.Encoding("pieces", pat_str=r"[^\x00]+|\x00", mergeable_ranks=ranks, special_tokens={})
        self._forget()

    def _added(self, texts: pa.Array, bounds: np.ndarray) -> np.ndarray:
        """Where names of added tokens begin and end, in characters of all texts together."""
        named = np.zeros(len(texts), bool)
        for name in self.special:
            named |= pc.match_substring(texts, name).fill_null(False).to_numpy(zero_copy_only=False)
        spans = [(bounds[i] + m.start(), bounds[i] + m.end())
                 for i in np.flatnonzero(named) for m in self.names.finditer(texts[i].as_py())]
        return np.array(spans, np.int64).reshape(-1, 2)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids as unsigned 32-bit numbers, and where each text's ids begin (one more offset ends the last)."""
        points, bounds = code_points(texts)
        added = self._added(texts, bounds)
        starts = piece_starts(points, np.union1d(bounds, added) if len(added) else bounds)
        if len(added):  # each name is one piece
            starts = starts[np.searchsorted(added[:, 0], starts) == np.searchsorted(added[:, 1], starts, "right")]
        factor = np.uint64(0xD6E8FEB86659FD93)
        hashes = run_hashes(points, starts, lambda part: (part.astype(np.uint64) + np.uint64(1)) * factor)
        distinct, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > _MOST_KNOWN:
            self._forget()
        keys = distinct.tolist()
        number = np.fromiter((self.known.get(key, -1) for key in keys), np.int64, len(keys))
        new = np.flatnonzero(number < 0)
        if len(new):
            ends = np.append(starts[1:], len(points))
            text = points.tobytes().decode("utf-32-le")
            self._learn([text[a:b] for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist())])
            number[new] = np.arange(len(self.known), len(self.known) + len(new))
            self.known.update(zip(distinct[new].tolist(), number[new].tolist()))
        begin, size = self.begin[number][inverse], self.size[number][inverse]
        total = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        place = np.arange(total[-1]) + np.repeat(begin - total[:-1], size)
        return self.flat[place], total[np.searchsorted(starts, bounds)]

    def _forget(self) -> None:
        self.known: dict[int, int] = {}  # the number of each piece met so far, by its hash
        self.begin, self.size, self.flat = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)

    def _learn(self, pieces: list[str]) -> None:
        """Append the ids of new pieces, encoded as one text with zeros between them."""
        odd = {i: [self.special[piece]] if piece in self.special else self.pieces.encode_ordinary(piece)
               for i, piece in enumerate(pieces) if "\0" in piece or piece in self.special}
        joined = np.array(self.pieces.encode_ordinary("\0".join("" if i in odd else p for i, p in enumerate(pieces)) + "\0"), np.uint32)
        cut = np.flatnonzero(joined == self.separator)
        begin, size = np.concatenate([[0], cut[:-1] + 1]), np.diff(cut, prepend=-1) - 1
        for i, ids in odd.items():
            begin[i], size[i] = len(joined), len(ids)
            joined = np.concatenate([joined, np.array(ids, np.uint32)])
        self.begin, self.size = np.concatenate([self.begin, begin + len(self.flat)]), np.concatenate([self.size, size])
        self.flat = np.concatenate([self.flat, joined])


@lru_cache(maxsize=2)
def encoder(layout: str) -> Encoder:
    """One encoder per tokenizer and process."""
    return Encoder(layout)
