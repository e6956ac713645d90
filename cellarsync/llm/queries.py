"""Jobs over the tables of a folder: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarsync.llm import (
    fill_in_middle, language, language_model, minhash, mixing, packing, quality, secrets, toxicity, url_filter, vector_dedup,
    vector_search,
)
from cellarsync.llm.url_filter import Rule

# Words that tell kinds of abuse apart in documents labelled as toxic.
INSULTS = ["clown", "idiot", "loser", "moron", "stupid"]
CONTEMPT = ["disgusting", "pathetic", "scum", "trash", "worthless"]

SITE_RULES = [
    Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(id: str, folds: int) -> Column:
    """A document's fold, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id).cast("string")), F.lit(0)) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    held_out = fold("doc_id", 4) == 2
    found = language.identify(_table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose word pairs agree to four fifths."""
    return minhash.near_duplicates(_table(spark, folder, "documents"), shingle=2)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    found = vector_dedup.near_vectors(_table(spark, folder, "embeddings"))
    return found.select("vec_id", "n_links", "component_id", "kept")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels of four of five folds."""
    held_out = fold("doc_id", 5) == 0
    found = quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Insults, contempt and toxicity at large of every document, learned from the labels of four of five folds.

    Labels say only whether a document is toxic; the two kinds before it in the chain are toxic
    documents with such words.
    """
    held_out = fold("doc_id", 5) == 0
    toxic = F.col("toxic") == 1
    kinds = {name: toxic & F.col("text").rlike(rf"(?i)\b({'|'.join(words)})\b")
             for name, words in (("insult", INSULTS), ("contempt", CONTEMPT))}
    labels = _table(spark, folder, "labels").where(~held_out).where("toxic IS NOT NULL").select("doc_id", "toxic")
    found = toxicity.score_toxicity(_table(spark, folder, "documents"), labels, kinds | {"score": toxic})
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                        "insult", "contempt")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the patterns' spans, and all spans."""
    found = secrets.scan_secrets(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_literal")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with small sources read up to twice: one row for each reading of a document."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "source", "mix_weight", "mix_pass", "mix_block", "mix_order")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; token ids as a checksum."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(_table(spark, folder, "documents"), path)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings of highest inner product with every fiftieth one, in whole steps of 1/256.

    Embeddings with a null or non-finite component take no part.
    """
    # floor() makes whole numbers of NaN and infinity, so these become null before it.
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.transform(
        F.col("embedding").cast("array<double>"),
        lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x).cast("double"))).alias("embedding"))
    queries = vectors.where("vec_id % 50 = 0").select(F.col("vec_id").alias("query_id"), "embedding")
    found = vector_search.top_k(queries, vectors, k=5)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a model of six of seven folds."""
    held_out = fold("doc_id", 7) == 2
    found = language_model.score_texts(_table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a training example, half of them with a gap to fill: where it was cut, and checksums of both texts."""
    found = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return found.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, by their URLs: the site rules, and for other sites what trees learned from them."""
    return url_filter.filter_urls(_table(spark, folder, "pages"), SITE_RULES)
