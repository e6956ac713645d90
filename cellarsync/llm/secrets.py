"""Secrets in source code, configuration and prose.

Three patterns find what is known by its look: an assignment to a sensitive name, a cloud
access key, a long run of hex digits.  Beyond them, assignments are lexed wherever they
stand (``name = "x"``, ``"name": "x"``, ``name: x``, ``export NAME=x``, ``name: type = "x"``,
``table["name"] = "x"``), names are followed
through constants (``KEY = "x"`` and later ``client_secret = KEY``), and each literal is
scored by the most sensitive name that it reaches.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsync.llm.text_arrays import slices
from cellarsync.session import ship_package

KINDS = ["assign", "access", "hex", "literal"]
_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# A type between a name and its value: str, string[], Optional[str], str | None, &'static str.
_TYPE = (r"""&?(?:'\w++\x20)?[A-Za-z_][\w.]*+(?:\[[^\]="'\n]{0,60}\]++|<[^>="'\n]{0,60}>++)*+"""
         r"""(?:\x20*+\|\x20*+[A-Za-z_][\w.]*+(?:\[\])*+)*+""")
_PAIR = re.compile(
    r"""(?a)(?<![\w.$-])(?P<name>[A-Za-z_$][\w.$-]*+)(?:["']\]?)?"""
    rf"""(?:(?:[?!]?\x20*+:\x20*+(?P<type>{_TYPE})|\x20++string)(?=\x20++=|=\x20*+["'])\x20*+(?==))?"""
    r"""\x20*+(?::=|=>|[:=])(?!=)\x20*+"""
    r"""(?:"(?P<double>[^"\\\n]*+(?:\\.[^"\\\n]*+)*+)"|'(?P<single>[^'\\\n]*+(?:\\.[^'\\\n]*+)*+)'|(?P<bare>[^\s"'#;,(){}\[\]]++))""")
_NAME = re.compile(r"(?a)[A-Za-z_$][\w.$]*\Z")
_TURN = re.compile(r"(?a)[a-z](?=[A-Z\d])|[A-Z](?=[a-z\d])|\d(?=[A-Za-z])")
_PARTS = re.compile(r"(?a)[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")

# How sensitive a part of a name is; the sum over its parts counts.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "token": 1.0, "apikey": 1.0,
    "credential": 1.0, "credentials": 1.0, "private": 0.6, "auth": 0.5, "access": 0.4, "api": 0.4, "client": 0.3,
    "encryption": 0.6, "signing": 0.6, "key": 0.5, "pass": 1.0, "salt": 0.6,
}
# Names with these parts are common; they are secret if what they hold looks drawn at random.
KEYS = {"key", "auth"}
# What these hold may have several words.
PHRASES = {"passphrase", "phrase", "password", "passwd", "pwd"}
PLACEHOLDERS = {"changeme", "example", "none", "null", "true", "false", "placeholder", "redacted", "undefined", "xxxxxxxx"}
LIMIT = 0.9


def _randomness(literal: str, phrase: bool = False) -> float:
    """0 for what can't be a secret, near 1 for long and varied literals; only a ``phrase`` may have blanks inside."""
    if len(literal) < 6 or literal.lower() in PLACEHOLDERS or literal[0] in "$<{%" or not phrase and " " in literal.strip():
        return 0.0
    shares = [n / len(literal) for n in Counter(literal).values()]
    return min(1.0, -sum(p * math.log2(p) for p in shares) / 2.5)


def _drawn(literal: str) -> bool:
    """Whether small letters, capitals and digits take turns more often than in words and numbers."""
    turns = len(_TURN.findall(literal)) / max(1, len(literal) - 1)
    return len(literal) >= 8 and turns >= (0.2 if any(c.isdigit() for c in literal) else 0.4)


def _score(name: str, literal: str) -> float:
    """How likely a literal under this name is a secret."""
    parts = {part.lower() for part in _PARTS.findall(name)}
    sensitivity = sum(SENSITIVE.get(part.lower(), 0.0) for part in _PARTS.findall(name))
    if sensitivity < 1 and parts & KEYS and _drawn(literal):
        sensitivity = 1.0
    return sensitivity and sensitivity * _randomness(literal, bool(parts & PHRASES))


def lexed_literals(text: str) -> list[tuple[int, int, float]]:
    """(start, end, score) of the literals that reach a sensitive name, directly or through constants."""
    if "=" not in text and ":" not in text:
        return []
    literals: dict[str, tuple[int, int]] = {}  # what each name holds at this point of the text
    found: dict[tuple[int, int], float] = {}
    for match in _PAIR.finditer(text):
        span = match.span(match.lastgroup)
        value = text[slice(*span)]
        if match.lastgroup == "bare" and _NAME.match(value) and value in literals:
            span = literals[value]
        literals[match["name"]] = span
        # In "note: db_pwd = x" what looks like a type is the name.
        score = max(_score(name, text[slice(*span)]) for name in (match["name"], match["type"] or ""))
        if score >= LIMIT:
            found[span] = max(score, found.get(span, 0.0))
    return [(*span, score) for span, score in found.items()]


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) by start and then kind; positions count characters, the end is exclusive.

    ``assign``, ``access`` and ``hex`` are the patterns' matches; ``literal`` are lexed literals that
    lie in none of them.
    """
    text = text or ""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    known = sorted((start, end) for _, start, end in spans)
    furthest = list(accumulate((end for _, end in known), max))  # end of all spans up to each one
    for start, end, _ in lexed_literals(text):
        before = bisect_right(known, (start, len(text)))
        if not before or furthest[before - 1] < end:
            spans.append(("literal", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str | None) -> str | None:
    """The text with ``[kind]`` in place of its secrets; overlapping ones become one mark."""
    spans = find_secrets(text)
    if not spans:
        return text
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def _join(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1):
        found = [find_secrets(text) for text in batch.column(1).to_pylist()]
        count = {k: [sum(s[0] == k for s in spans) for spans in found] for k in KINDS}
        base = [_join([s for s in spans if s[0] != "literal"]) for spans in found]
        yield pa.record_batch({
            "row_id": batch.column(0), **{f"n_{k}": pa.array(n, pa.int64()) for k, n in count.items()},
            "base_sha256": [hashlib.sha256(b.encode()).hexdigest() for b in base],
            "spans": [_join(spans) for spans in found]})


def scan_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, counts per kind, a digest of the patterns' spans, and all spans.

    Spans read ``kind:start:end``, joined by commas.  Null texts are scanned as empty ones.
    """
    ship_package(docs.sparkSession)
    found = docs.select(F.col(id).cast("long"), F.col(text).cast("string")).mapInArrow(
        _scan, "row_id long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string")
    return found.withColumnRenamed("row_id", id)


def _redact(column: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column):
            clean = pa.array([redact(t) for t in batch.column(column).to_pylist()], pa.string())
            yield batch.set_column(column, batch.schema.names[column], clean)
    return run


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with all secrets in ``text`` replaced by the names of their kinds."""
    ship_package(docs.sparkSession)
    docs = docs.withColumn(text, F.col(text).cast("string"))
    return docs.mapInArrow(_redact(docs.columns.index(text)), docs.schema)
