"""Fill-in-the-middle examples against a plain Python statement of the same rules."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cellarsync.llm import text_arrays as T
from cellarsync.llm.fill_in_middle import UnitIndex, fill_in_middle, restored
from odd_rows import no_docs, odd_docs, sentence

UNITS = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def expected(id, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if id is None else id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = UNITS.findall(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(docs):
    found = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form")))
    rows = sorted(((r.doc_id, r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) for r in found.collect()), key=repr)
    texts = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert rows == sorted(((i, *expected(i, t)) for i, t in texts), key=repr)
    assert sorted(r.back for r in found.collect()) == sorted(t or "" for _, t in texts)


def test_examples_match_plain_python(spark):
    draw = random.Random(5)
    signs = [*" \n\t\x0b\x1f\xa0aé€😀.", "<", "P>", "<S", ">", "word", "  "]
    rows = [(i, "".join(draw.choices(signs, k=draw.randrange(60)))) for i in range(1500)]
    rows += [(i, sentence(i, 2000)) for i in range(1500, 1540)] + [(2000, "<P>"), (2001, "see <M> here"), (2002, " "), (2003, None)]
    check(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))


def test_odd_rows(odd_docs, no_docs):
    check(odd_docs)
    assert fill_in_middle(no_docs).count() == 0


def test_every_unit_is_found():
    texts = ["", "a b", " ", "é " * 700, None, "x" * 1000, "", "\n\n end\n"]
    data, offsets = T.utf8(pa.array(texts, pa.string()))
    index = UnitIndex(data, offsets)
    units = [u for t in texts for u in UNITS.findall(t or "")]
    assert index.units.tolist() == [len(UNITS.findall(t or "")) for t in texts]
    places, points = index.ends_of(np.arange(len(units) + 1))
    assert places.tolist() == np.cumsum([0, *(len(u.encode()) for u in units)]).tolist()
    assert points.tolist() == np.cumsum([0, *(len(u) for u in units)]).tolist()
