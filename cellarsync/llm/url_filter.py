"""Allow or block web pages by their URLs: by rules first, then by a classifier.

A rule names a host and the beginning of a path, and decides for the pages of that host and
its subdomains.  What no rule covers is judged by gradient-boosted trees.  They see lexical
features alone: lengths, depth, digits, entropy, parameters, and how pages with the same last
part of the host were labelled.  By default they learn from the pages that rules decide.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsync.session import materialize

SUFFIX_GROUPS = 4096  # hashed, so that the table of suffixes stays small
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str  # in small letters; stands for its subdomains too
    path: str = "/"  # what the page's path starts with


def host_of(url: Column) -> Column:
    """What follows the first '://' up to '/', '?', '#' or the end, A-Z as a-z; empty without '://' or URL."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _CAPITALS, _SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to '?', '#' or the end; empty without '://' or URL."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r))]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe how a URL is written; a null URL counts as an empty one."""
    url = F.coalesce(url, F.lit(""))
    size = F.length(url)
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    counts = F.transform(F.array_distinct(F.split(url, "")), lambda c: (size - F.length(F.replace(url, c, F.lit("")))).cast("double"))
    spread = F.aggregate(F.filter(counts, lambda n: n > 0), F.lit(0.0), lambda total, n: total + n * F.log2(n))
    return {
        "url_length": size, "host_length": F.length(host), "path_length": F.length(path), "query_length": F.length(query),
        "depth": F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit(""))),
        "host_parts": F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))),
        "digit_ratio": _share(size - F.length(F.translate(url, "0123456789", "")), size),
        "entropy": F.when(size > 0, F.log2(size) - _share(spread, size)).otherwise(0.0),
        "parameters": F.when(F.length(query) > 0, F.length(query) - F.length(F.replace(query, F.lit("&"), F.lit(""))) + 1).otherwise(0),
        "extension": F.length(F.regexp_extract(path, r"\.([A-Za-z0-9]{1,5})\z", 1)),
        "fragment": F.contains(url, F.lit("#")).cast("int"),
    }


def filter_urls(pages: DataFrame, rules: Sequence[Rule], id: str = "page_id", url: str = "url", blocked: Column | None = None,
                most_rows: int = 200_000, trees: int = 20, depth: int = 4) -> DataFrame:
    """One row per page: id, host, path, rule, verdict, and score, the classifier's probability of 'block'.

    ``rules`` become one expression, so they should be some hundreds at most; among rules of
    equal length the first in order of verdict, host and path wins.  ``rule`` reads like
    'example.com/en/' and is null where none fits.  ``blocked``, a condition on ``pages`` that
    may be null, labels the pages to learn from; by default the rules do.  Suffix statistics
    cover all labelled pages; trees learn from a sample of about ``most_rows`` of them.  Where
    all labels agree, or there are none, nothing can be learned: then every page without a rule
    gets that label, or 'allow', and the score is 1 or 0.  Null URLs, and those without '://',
    have an empty host and path, fit no rule and are judged like others.
    """
    link, label = F.col(url).cast("string"), F.lit(None).cast("boolean") if blocked is None else blocked
    rows = pages.select(F.col(id).alias("id"), link.alias("url"), host_of(link).alias("host"), path_of(link).alias("path"),
                        label.alias("label"))
    rows = rows.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    if blocked is None:
        rows = rows.withColumn("label", F.col("found.verdict") == "block")
    suffix = F.pmod(F.xxhash64(F.regexp_extract("host", r"([^.]*)\z", 1)), F.lit(SUFFIX_GROUPS))
    features = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    rows = materialize(rows.select(
        "id", "host", "path", "found", F.col("label").cast("double").alias("label"), suffix.alias("suffix"),
        F.xxhash64("id", "url").alias("draw"), *(c.cast("double").alias(name) for name, c in features.items())), "url-features")
    labelled = rows.where("label IS NOT NULL")
    total, least, most = labelled.agg(F.count("*"), F.min("label"), F.max("label")).first()
    result = ["id", "host", "path", F.col("found.rule").alias("rule")]
    if not total or least == most:
        scored = rows.select(*result, "found", F.lit(most or 0.0).alias("score"))
    else:
        # Two pages of each kind are added, so that rare suffixes say little.
        groups = labelled.groupBy("suffix").agg(((F.sum("label") + 2) / (F.count("*") + 4)).alias("suffix_share"),
                                                F.log1p(F.count("*")).alias("suffix_pages"))
        groups = materialize(groups, "url-suffixes")
        assembler = VectorAssembler(inputCols=[*features, "suffix_share", "suffix_pages"], outputCol="features")
        full = assembler.transform(rows.join(F.broadcast(groups), "suffix", "left").fillna({"suffix_share": 0.5, "suffix_pages": 0.0}))
        share = min(1.0, most_rows / total)
        chosen = full.where("label IS NOT NULL").where((F.col("draw") / 2.0 ** 64 + 0.5) <= share).select("label", "features")
        model = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7).fit(chosen)
        scored = model.transform(full).select(*result, "found", vector_to_array("probability")[1].alias("score"))
    verdict = F.coalesce("found.verdict", F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
    return scored.select(F.col("id").alias(id), "host", "path", "rule", verdict.alias("verdict"), "score")
