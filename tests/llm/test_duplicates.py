"""Near-duplicates against comparing every pair."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cellarsync.llm.merging import joined_slots, open_slots
from cellarsync.llm.minhash import drop_near_duplicates, near_duplicates
from cellarsync.llm.vector_dedup import near_vectors
from conftest import data_root
from odd_rows import no_docs, odd_docs, odd_vectors


def groups(items, linked):
    """Smallest id reachable from each row, by repeated minima over links."""
    label = [id for id, _ in items]
    links = [(i, j) for i, j in combinations(range(len(items)), 2) if linked(items[i][1], items[j][1])]
    least = lambda a, b: b if a is None else a if b is None else min(a, b)
    while True:
        old = list(label)
        for i, j in links:
            label[i] = label[j] = least(label[i], label[j])
        if label == old:
            degree = [0] * len(items)
            for i, j in links:
                degree[i] += 1
                degree[j] += 1
            return label, degree


def shingles(text, k):
    words = (text or "").encode().lower().split()
    return frozenset(zip(*(words[i:] for i in range(k)))) if len(words) >= k else frozenset([tuple(words)] if words else [])


@pytest.mark.parametrize("width", [2, 5])
def test_documents_match_all_pairs(spark, odd_docs, width):
    real = spark.read.parquet(f"{data_root()}/odd/documents.parquet").limit(300)
    docs = odd_docs.select("doc_id", "text").unionByName(real.selectExpr("doc_id + 1000 AS doc_id", "text")).collect()
    items = [(r.doc_id, shingles(r.text, width)) for r in docs]
    label, _ = groups(items, lambda a, b: bool(a) and 100 * len(a & b) >= 80 * len(a | b))
    want = sorted((i or -1, len(s), c or -1) for (i, s), c in zip(items, label))
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), shingle=width).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id or -1) for r in found) == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None)


def test_texts_of_stock_passages_are_told_apart(spark):
    """Every text is made of a few of 80 passages, so all share slots with many; each of 200 has a near copy."""
    draw = np.random.default_rng(6)
    passages = [" ".join(f"w{x}" for x in draw.integers(0, 1 << 30, 12)) for _ in range(80)]
    texts = [" ".join(passages[i] for i in draw.choice(80, 8, replace=False)) for _ in range(12_000)]
    texts += [" ".join(t.split()[:-4]) + " one two three four" for t in texts[:200]]
    docs = spark.createDataFrame(pa.table({"doc_id": np.arange(len(texts)), "text": texts}))
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, shingle=2).collect()}
    assert sum(found[12_000 + i] == found[i] for i in range(200)) >= 198
    sets = {i: shingles(texts[i], 2) for i in range(len(texts))}
    groups_ = {}
    for i, c in found.items():
        groups_.setdefault(c, []).append(i)
    for members in groups_.values():  # a member of a group has a link in it
        assert len(members) == 1 or all(any(i != j and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) for j in members)
                                        for i in members)


def test_many_copies_just_short_of_a_link(spark):
    """Copies of one text with 1 to 13 of 120 words changed: some are linked with many others, some with none."""
    draw = np.random.default_rng(9)
    base = [f"w{x}" for x in draw.integers(0, 1 << 30, 120)]
    texts = []
    for i in range(700):
        words = list(base)
        for at in draw.choice(120, draw.integers(1, 14), replace=False):
            words[at] = f"x{draw.integers(0, 1 << 30)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(pa.table({"doc_id": np.arange(len(texts)), "text": texts}))
    label, degree = groups([(i, shingles(t, 2)) for i, t in enumerate(texts)], lambda a, b: 100 * len(a & b) >= 80 * len(a | b))
    assert min(degree) == 0 and max(degree) > 50
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, shingle=2).collect()} == dict(enumerate(label))


def test_like_items_meet_in_a_slot_of_any_size(spark):
    """A thousand items share one slot and no band; the sketches of two agree in half their places."""
    draw = np.random.default_rng(3)
    marks = draw.integers(0, 1 << 15, (1000, 32), dtype=np.int16)
    marks[700, :16] = marks[20, :16]
    items = spark.createDataFrame(pa.table({
        "id": np.arange(1000), "size": np.full(1000, 50), "keys": [[7]] * 1000,
        "bands": list(draw.integers(0, 1 << 60, (1000, 16))), "marks": list(marks)}))
    found = open_slots(items, items.limit(0).selectExpr("id", "id AS component"), 16, 80)
    assert {r.id for r in found.collect()} == {20, 700}


def test_slots_with_the_same_items_are_compared_once(spark):
    """Of 300 items, two thirds meet in each of 20 slots; 20 other slots have one item in common and no other."""
    held = [(i, key, 0) for key in range(20) for i in range(300) if (i + key) % 3]
    held += [(i, key, 1000) for key in range(100, 120) for i in (1000, 2 * key + 1001, 2 * key + 1002)]
    members = spark.createDataFrame(held, "id long, key long, low long")
    found = joined_slots(members, members.groupBy("key", "low").count().withColumnRenamed("count", "n")).collect()
    assert len(found) == len(set(found)) == 300 + 60
    clusters = {}
    for r in found:
        clusters.setdefault(r.cluster, set()).add(r.id)
    assert sorted(map(len, clusters.values())) == [3] * 20 + [300]
    for key in {k for _, k, _ in held}:  # whoever shares a slot is still compared
        slot = {i for i, k, _ in held if k == key}
        assert any(slot <= c for c in clusters.values())


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [r.text for r in kept.collect()]
    assert len(texts) == len(set(texts)) == odd_docs.select("text").distinct().count() - 1  # "... more" is near one of them
    assert drop_near_duplicates(no_docs).count() == 0


def test_vectors_match_all_pairs(spark, odd_vectors):
    def close(a, b):
        if not a or not b or len(a) != len(b) or None in a or None in b:
            return False
        a, b = np.array(a), np.array(b)
        with np.errstate(all="ignore"):
            return bool(a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.95)

    items = [(r.vec_id, r.embedding) for r in odd_vectors.collect()]
    label, degree = groups(items, close)
    found = near_vectors(odd_vectors).collect()
    assert sorted((r.vec_id or -1, r.n_links, r.component_id) for r in found) == sorted(
        (i or -1, n, c) for (i, _), n, c in zip(items, degree, label))
    assert near_vectors(odd_vectors.limit(0)).count() == 0


def test_near_vectors_of_one_topic_are_linked(spark):
    """Vectors at a mutual cosine of about 0.6 share slots without being alike; each of 300 has one near copy."""
    draw = np.random.default_rng(2)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    x = unit(np.sqrt(0.6) * unit(draw.normal(size=64)) + np.sqrt(0.4) * unit(draw.normal(size=(30_000, 64))))
    x[-300:] = unit(x[:300] + 0.28 * unit(draw.normal(size=(300, 64))))
    vectors = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "embedding": list(x)}))
    products = x[:300] @ x.T >= 0.95
    found = {r.vec_id: r.n_links for r in near_vectors(vectors).where("n_links > 0").collect()}
    want = {i: int(n) - 1 for i, n in enumerate(products.sum(axis=1)) if n > 1}
    assert len(want) > 290
    assert sum(found.get(i) == n for i, n in want.items()) >= 0.99 * len(want)
