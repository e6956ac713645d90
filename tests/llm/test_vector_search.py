"""Exact search against all inner products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cellarsync.llm import queries as jobs
from cellarsync.llm.vector_search import best_of_block, top_k
from odd_rows import odd_vectors


def test_matches_all_products(odd_vectors):
    whole = odd_vectors.withColumn("embedding", F.transform("embedding", lambda x: F.floor(4 * x).cast("double")))
    rows = {r.vec_id: r.embedding for r in whole.collect() if r.vec_id is not None and r.embedding
            and None not in r.embedding and np.isfinite(r.embedding).all()}
    queries = whole.where("vec_id % 5 = 0").withColumnRenamed("vec_id", "query_id")
    found = [(r.query_id, r["rank"], r.vec_id, r.score) for r in top_k(queries, whole, 5).collect()]
    want = []
    for q in (q for q in rows if q % 5 == 0):
        scores = sorted((-float(np.dot(rows[q], v)), i) for i, v in rows.items() if i != q and len(v) == len(rows[q]))
        want += [(q, k, i, -s) for k, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(found) == sorted(want)
    assert top_k(queries.limit(0), whole, 5).count() == top_k(queries, whole.limit(0), 5).count() == 0


def test_bounds_drop_no_winner():
    draw = np.random.default_rng(1)
    x = np.floor(draw.normal(size=(3000, 64)) * draw.exponential(30, (3000, 1)))
    ids = np.arange(3000)
    q, c, score = best_of_block(x[:50], np.ascontiguousarray(x.T), ids, ids[:50], 7)
    for i in range(50):
        s = x @ x[i]
        s[i] = -np.inf
        assert c[q == i].tolist() == np.lexsort((ids, -s))[:7].tolist()


def test_non_finite_embeddings_take_no_part(spark, odd_vectors, tmp_path):
    bad = [(200 + i, [x] + [1.0] * 11) for i, x in enumerate([float("inf"), float("-inf"), float("nan"), None])]
    whole = odd_vectors.unionByName(spark.createDataFrame(bad, odd_vectors.schema))
    whole.write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = {r.vec_id: np.floor(256 * np.array(r.embedding)) for r in whole.collect() if r.vec_id is not None and r.embedding
            and None not in r.embedding and np.isfinite(r.embedding).all()}
    want = []
    for q in (q for q in rows if q % 50 == 0):
        scores = sorted((-int(rows[q] @ v), i) for i, v in rows.items() if i != q and len(v) == len(rows[q]))
        want += [(q, k, i, -s) for k, (s, i) in enumerate(scores[:5], 1)]
    found = [(r.query_id, r["rank"], r.vec_id, r.score) for r in jobs.nearest_vectors(spark, str(tmp_path)).collect()]
    assert sorted(found) == sorted(want)


def test_no_vectors_pass_through_the_driver(odd_vectors):
    """Blocks of queries, once for every block of candidates, outgrow the driver if they are broadcast."""
    found = top_k(odd_vectors.withColumnRenamed("vec_id", "query_id"), odd_vectors, 5)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
