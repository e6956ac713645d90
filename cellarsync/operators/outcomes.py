"""Totals of the rows that cleaning keeps and rejects, at every level at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarsync.operators.clean import (
    clean_erp, clean_links, clean_web, erp_valid, is_product, link_valid, type_erp, type_links, type_web, web_valid,
)
from cellarsync.sources.extracts import Extracts


def file_outcomes(ex: Extracts) -> DataFrame:
    """(source, source_file, outcome, rows): each file's rows by 'kept' or the reason why they aren't.

    Which valid rows are kept shows in the clean tables; a file's other valid rows are
    duplicates, copies of kept ones included.
    """
    sources = {"erp": (type_erp(ex.erp), F.lit(True), erp_valid(), clean_erp(ex.erp, keep_position=True)),
               "shop": (type_web(ex.shop), is_product(), web_valid(), clean_web(ex.shop, keep_position=True)),
               "links": (type_links(ex.links), F.lit(True), link_valid(), clean_links(ex.links, keep_position=True))}
    out = None
    for source, (typed, product, valid, clean) in sources.items():
        outcome = F.when(~F.coalesce(product, F.lit(False)), "not_product").when(~valid, "invalid").otherwise("duplicate")
        rows = typed.groupBy("source_file", outcome.alias("outcome")).agg(F.count("*").alias("rows"))
        kept = clean.groupBy("source_file").agg(F.count("*").alias("rows"))
        spared = kept.select("source_file", F.lit("duplicate").alias("outcome"), (-F.col("rows")).alias("rows"))
        part = rows.unionByName(spared).unionByName(kept.withColumn("outcome", F.lit("kept"))).withColumn("source", F.lit(source))
        out = part if out is None else out.unionByName(part)
    return out.groupBy("source", "source_file", "outcome").agg(F.sum("rows").alias("rows")).where("rows > 0")


def row_outcome_totals(ex: Extracts) -> DataFrame:
    """Rows per outcome and in all, for each file, each source and the whole run, with their share of the level's rows."""
    source, file, outcome = F.col("source"), F.col("source_file"), F.col("outcome")
    totals = file_outcomes(ex).groupingSets(
        [[source, file, outcome], [source, file], [source, outcome], [source], [outcome], []], source, file, outcome).agg(
        F.sum("rows").alias("rows"), F.grouping("source").alias("no_source"), F.grouping("source_file").alias("no_file"),
        F.grouping("outcome").alias("no_outcome")).where("rows > 0")
    level = F.when(F.col("no_source") == 1, "run").when(F.col("no_file") == 1, "source").otherwise("file")
    named = totals.select(level.alias("level"), "source", "source_file",
                          F.when(F.col("no_outcome") == 1, "all").otherwise(outcome).alias("outcome"), "rows")
    whole = F.max("rows").over(Window.partitionBy("level", "source", "source_file"))
    return named.withColumn("share", F.col("rows") / whole)
