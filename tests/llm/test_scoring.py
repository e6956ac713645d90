"""Language, quality, toxicity and likelihood of texts: held-out accuracy and exact counts."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellarsync.llm import language_model, queries
from cellarsync.llm.language import identify, keep_identified
from cellarsync.llm.language_model import score_texts
from cellarsync.llm.quality import score_quality
from cellarsync.llm.toxicity import score_toxicity
from conftest import data_root
from odd_rows import no_docs, odd_docs, sentence


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = queries.document_languages(spark, sf001).where("held_out").join(docs, "doc_id").where("lang IS NOT NULL")
    right, n = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right / n > 0.97


def test_languages_of_odd_rows(odd_docs, no_docs):
    found = identify(odd_docs, F.lit(True)).collect()
    assert len(found) == odd_docs.count()
    assert {r.lang_pred for r in found if r.doc_id in (1, 2, 3, 4)} == {"und"}
    assert all(r.score == 0 if r.lang_pred == "und" else 0 < r.score <= 1 for r in found)
    kept = keep_identified(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count() - 4
    assert {r.lang_pred for r in identify(odd_docs, F.lit(False)).collect()} == {"und"}
    assert identify(no_docs, F.lit(True)).count() == 0


def test_documents_without_any_language_stay(odd_docs):
    kept = keep_identified(odd_docs.withColumn("lang", F.lit(None).cast("string")))
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count() - 4  # those without letters


@pytest.mark.parametrize("query, label", [("document_quality", "quality"), ("document_toxicity", "toxic")])
def test_labels_of_held_out_documents(spark, query, label):
    folder = f"{data_root()}/sf0.1"
    found = getattr(queries, query)(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    wrong, n = found.agg(F.sum((F.col("predicted") != F.col(label)).cast("int")), F.count("*")).first()
    assert n > 500 and wrong / n < 0.03


def test_scores_of_odd_rows(spark, odd_docs, no_docs):
    labels = odd_docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS quality", "CAST(doc_id % 2 AS int) AS toxic")
    kinds = {"any": F.col("toxic") == 1}
    for score in (lambda d, l: score_quality(d, l), lambda d, l: score_toxicity(d, l, kinds).withColumnRenamed("any", "score")):
        found = score(odd_docs, labels).collect()
        assert len(found) == odd_docs.count() and all(0 <= r.score <= 1 for r in found)
        assert len({r.score for r in score(odd_docs, labels.limit(0)).collect()}) == 1
        assert score(no_docs, labels).count() == 0


def test_likelihood_matches_counting(odd_docs, no_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    train = F.coalesce(F.col("doc_id"), F.lit(0)) % 3 != 0
    split = lambda text: [*(text or "").encode().lower().split(), None]
    seen = Counter(w for r in rows if (r.doc_id or 0) % 3 for w in split(r.text))
    total = sum(seen.values())
    want = sorted((r.doc_id or 0, len(w := split(r.text)), sum(x in seen for x in w), total, round(sum(
        math.log10((seen[x] + 1) / (total + len(seen) + 1)) for x in w), 4)) for r in rows)
    found = score_texts(odd_docs, train).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == want
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)
    assert score_texts(no_docs, train).count() == 0
    assert {r.n_known for r in score_texts(odd_docs, F.lit(False)).collect()} == {0}


def test_weights_come_from_all_training_texts(spark, monkeypatch):
    """In 40 partitions, and so in 40 chunks: each training token counts once, and scores repeat."""
    learned = []
    learn = language_model.learn_weights
    monkeypatch.setattr(language_model, "learn_weights", lambda cells, n, words: learned.append(n.sum()) or learn(cells, n, words))
    docs = spark.createDataFrame([(i, sentence(i)) for i in range(400)], "doc_id long, text string").repartition(40)
    first, second = (sorted(map(tuple, score_texts(docs, F.col("doc_id") % 4 != 0).collect())) for _ in range(2))
    assert first == second
    assert learned == [first[0][3]] * 2 == [300 * 41] * 2


def test_little_is_written_beside_the_texts(spark, monkeypatch):
    """Keys of words and pairs take more room than the texts; what is written holds texts and counts alone."""
    written = []
    write = language_model.materialize

    def measured(table, name):
        done = write(table, name)
        written.append(sum(os.path.getsize(f.removeprefix("file://")) for f in done.inputFiles()))
        return done

    monkeypatch.setattr(language_model, "materialize", measured)
    docs = spark.createDataFrame([(i, sentence(i)) for i in range(4000)], "doc_id long, text string").repartition(2)
    assert score_texts(docs, F.col("doc_id") % 4 != 0).count() == 4000
    assert sum(written) < docs.agg(F.sum(F.length("text"))).first()[0]


def test_model_beats_single_words_on_held_out_documents(spark, sf001):
    base, score = queries.document_likelihood(spark, sf001).where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.95 * base
