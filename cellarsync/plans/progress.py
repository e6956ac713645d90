"""A month's delivery followed file by file, from summaries saved per landed file.

A file is read once.  What is kept of it is its number of rows and two sketches, of its keys
(HyperLogLog) and of its prices (KLL), which can be merged.  Figures up to any file come from
merging the summaries of the files before it, in blocks, so no task merges those of all files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellarsync.functions.ranking import global_row_number
from cellarsync.functions.text import SQL_TRIM, normalize_text, parse_double
from cellarsync.operators.profiles import RANKED
from cellarsync.session import ensure_checkpoint_dir
from cellarsync.sources.extracts import SOURCES, Extracts
from cellarsync.sources.layers import LayeredTable

KEY_PRECISION = 14  # keys are off by 0.8% (one standard deviation)
RANK_PRECISION = 1024  # ranks are off by about 0.3%
BLOCK = 1024  # files
SUMMARY = "file_name string, source string, landed_at timestamp, rows bigint, keys binary, prices binary"


def summarise_files(ex: Extracts, files: DataFrame) -> DataFrame:
    """One summary for each of ``files`` (file_name, source, landed_at), from its rows in the extracts."""
    out = None
    for source, (_, key) in SOURCES.items():
        rows = ex.by_source(source).join(
            files.where(F.col("source") == source).select(F.col("file_name").alias("source_file")), "source_file", "left_semi")
        prices = F.lit(None).cast("binary")
        if source == "erp":
            price = parse_double("price", RANKED.erp_text)
            prices = F.kll_sketch_agg_double(F.when(price > 0, price), RANK_PRECISION)
        part = rows.groupBy(F.col("source_file").alias("file_name")).agg(
            F.count("*").alias("rows"), F.hll_sketch_agg(normalize_text(key, SQL_TRIM), KEY_PRECISION).alias("keys"), prices.alias("prices"))
        part = files.where(F.col("source") == source).select("file_name", "source", "landed_at").join(part, "file_name", "left")
        out = part if out is None else out.unionByName(part)
    return out.withColumn("rows", F.coalesce("rows", F.lit(0).cast("bigint")))


def _both(merge, a: str, b: str) -> Column:
    return F.when(F.col(a).isNull(), F.col(b)).when(F.col(b).isNull(), F.col(a)).otherwise(merge(F.col(a), F.col(b)))


def _totals(over: Callable[[Column], Column], suffix: str = "") -> list[Column]:
    """Merged rows, keys and prices; a sketch is null where there is none to merge."""
    merged = {"rows": F.sum("rows"), "keys": F.hll_union_agg("keys"), "prices": F.kll_merge_agg_double("prices")}
    return [F.when(over(F.count(name)) > 0, over(total)).alias(f"{name}{suffix}") for name, total in merged.items()]


def progress(summaries: DataFrame) -> DataFrame:
    """Rows, distinct keys and price quartiles up to each file of its source, in the order of landing."""
    numbered = global_row_number(summaries, [F.asc("source"), F.asc("landed_at"), F.asc("file_name")], "number")
    blocks = numbered.withColumn("block", F.floor(F.col("number") / BLOCK))
    within = Window.partitionBy("source", "block").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = blocks.groupBy("source", "block").agg(*_totals(lambda c: c))
    whole = whole.select("source", "block", *_totals(lambda c: c.over(before), "_before"))
    upto = blocks.select("file_name", "source", "landed_at", "block", *_totals(lambda c: c.over(within)))
    keys = _both(F.hll_union, "keys", "keys_before")
    prices = _both(F.kll_sketch_merge_double, "prices", "prices_before")
    found = upto.join(whole, ["source", "block"]).select(
        "file_name", "source", "landed_at", (F.col("rows") + F.coalesce("rows_before", F.lit(0))).alias("rows_so_far"),
        F.coalesce(F.hll_sketch_estimate(keys), F.lit(0)).cast("bigint").alias("keys_so_far"), prices.alias("prices"))
    priced = (F.col("source") == "erp") & (F.kll_sketch_get_n_double("prices") > 0)
    return found.select("file_name", "source", "landed_at", "rows_so_far", "keys_so_far", *[
        F.when(priced, F.kll_sketch_get_quantile_double("prices", F.lit(rank))).alias(name)
        for name, rank in (("q1_so_far", 0.25), ("q3_so_far", 0.75))])


def delivery_progress(spark: SparkSession, ex: Extracts, state_root: str) -> DataFrame:
    """Summarise the landed files that have no saved summary yet, save these, and follow the delivery."""
    ensure_checkpoint_dir(spark)
    saved = LayeredTable(spark, f"{state_root.rstrip('/')}/summaries", ["file_name"], StructType.fromDDL(SUMMARY))
    new = ex.landed_files.join(saved.read(), "file_name", "left_anti").select("file_name", "source", "landed_at")
    if not new.isEmpty():
        saved.write(summarise_files(ex, new), saved.next_layer())
        saved.compact()
    return progress(saved.read())
