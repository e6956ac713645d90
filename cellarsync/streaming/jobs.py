"""Streaming versions of the cleaning, orphan, landing and revenue jobs.

Raw extracts are read with ``readStream`` from their landing folder, in any
order and in any batches; nothing is dropped for arriving late (no watermark
discards rows: per-key state is one row per key, per-hour state one row per
source and hour).  State lives in the checkpoint folder, so a stopped job
resumes where it left off; the clean tables are upsert tables keyed on the
business key, and their final content equals the batch jobs over the whole
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarsync.operators.clean import (
    ERP_COLUMNS, LINK_COLUMNS, WEB_COLUMNS, candidates_erp, candidates_links, candidates_web, erp_valid,
    link_valid, type_erp, type_links, type_web, web_valid,
)
from cellarsync.operators.profiles import RANKED
from cellarsync.operators.reconcile import consolidate, orphan_link_rows
from cellarsync.operators.revenue import product_revenue, total_revenue
from cellarsync.sources.extracts import SCHEMAS
from cellarsync.streaming.upsert import UpsertTable, run_upsert_stream


def landed_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` landing under ``folder``, be they files or folders of part files.

    Fails if there is none at the start.
    """
    path = f"{folder.rstrip('/')}/{glob or f'{table}*.parquet'}"
    there = spark.read.parquet(path).schema
    reader = spark.readStream.schema(SCHEMAS.get(table) or there)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _best_per_key(cands: DataFrame, key: str, order: list, payload: list[str]) -> DataFrame:
    """Streaming aggregation keeping, per key, the row that sorts first on ``order``."""
    return cands.groupBy(key).agg(F.min(F.struct(*order, *[F.col(c) for c in payload])).alias("best"))


def _flatten(table: DataFrame, key: str, payload: list[str]) -> DataFrame:
    return table.select(*[F.col(f"best.{c}").alias(c) for c in payload])


def erp_upserts(raw: DataFrame) -> DataFrame:
    order = [F.col("source_file"), F.col("source_row")]
    return _best_per_key(candidates_erp(raw), "product_id", order, ERP_COLUMNS)


def web_upserts(raw: DataFrame) -> DataFrame:
    order = [
        F.when(F.col("post_status") == "publish", 0).otherwise(1).alias("status_rank"),
        F.bitwise_not("total_sales").alias("fewest_sales"), F.col("source_file"), F.col("source_row"),
    ]
    return _best_per_key(candidates_web(raw), "sku", order, WEB_COLUMNS)


def link_upserts(raw: DataFrame) -> DataFrame:
    order = [F.col("source_file"), F.col("source_row")]
    return _best_per_key(candidates_links(raw), "product_id", order, LINK_COLUMNS)


STREAMS = {
    "erp": ("erp_stock", "product_id", erp_upserts, ERP_COLUMNS),
    "web": ("shop_posts", "sku", web_upserts, WEB_COLUMNS),
    "links": ("product_links", "product_id", link_upserts, LINK_COLUMNS),
}


def maintain_clean_table(spark: SparkSession, landing: str, which: str, state_root: str,
                         files_per_batch: int | None = None, glob: str | None = None) -> DataFrame:
    """Run the upsert stream for one source until caught up; returns the current clean table."""
    table_name, key, upserts, payload = STREAMS[which]
    table = UpsertTable(spark, f"{state_root}/{which}_clean", [key])
    source = landed_stream(spark, landing, table_name, glob, files_per_batch)
    run_upsert_stream(upserts(source), table, f"{state_root}/_checkpoints/{which}_clean")
    return _flatten(table.read(), key, payload)


def stream_orphan_links(spark: SparkSession, landing: str, state_root: str, erp_raw: DataFrame,
                        shop_raw: DataFrame, files_per_batch: int | None = None,
                        glob: str | None = None) -> DataFrame:
    """Clean links maintained from the link stream, flagged against the batch clean ERP and web tables."""
    from cellarsync.operators.clean import clean_erp, clean_web

    links = maintain_clean_table(spark, landing, "links", state_root, files_per_batch, glob)
    return orphan_link_rows(links, clean_erp(erp_raw), clean_web(shop_raw))


def landing_flags(raw: DataFrame, source: str) -> DataFrame:
    """(source, landed_at, invalid) for each raw row, with the batch validation rules."""
    if source == "erp":
        typed, invalid = type_erp(raw, RANKED, keep=("landed_at",)), ~erp_valid()
    elif source == "shop":
        typed, invalid = type_web(raw, RANKED, keep=("landed_at",)), (F.col("post_type") == "product") & ~web_valid()
    else:
        typed, invalid = type_links(raw, RANKED, keep=("landed_at",)), ~link_valid()
    return typed.select(F.lit(source).alias("source"), "landed_at", invalid.alias("invalid"))


def landing_metrics_updates(erp: DataFrame, shop: DataFrame, links: DataFrame) -> DataFrame:
    """Streaming counts of rows and invalid rows per source and landing hour (UTC)."""
    flags = landing_flags(erp, "erp").unionByName(landing_flags(shop, "shop")).unionByName(
        landing_flags(links, "links"))
    return (
        flags.groupBy("source", F.window("landed_at", "1 hour").alias("w"))
        .agg(F.count("*").alias("rows"), F.count_if("invalid").alias("invalid_rows"))
        .select("source", F.col("w.start").alias("window_start"),
                F.struct("rows", "invalid_rows").alias("best"))
    )


def stream_landing_metrics(spark: SparkSession, landing: str, state_root: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Hourly landing counts kept current as files of the three sources arrive."""
    table = UpsertTable(spark, f"{state_root}/landing_metrics", ["source", "window_start"], reduce=F.max)
    updates = landing_metrics_updates(
        landed_stream(spark, landing, "erp_stock", files_per_batch=files_per_batch),
        landed_stream(spark, landing, "shop_posts", files_per_batch=files_per_batch),
        landed_stream(spark, landing, "product_links", files_per_batch=files_per_batch),
    )
    run_upsert_stream(updates, table, f"{state_root}/_checkpoints/landing_metrics")
    return table.read().select("source", "window_start", "best.rows", "best.invalid_rows")


def stream_total_revenue(spark: SparkSession, landing: str, state_root: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Keep the three clean tables current from their streams, then total the revenue they give."""
    from cellarsync.plans.pipeline import run_concurrently

    erp, web, links = run_concurrently([
        lambda w=which: maintain_clean_table(spark, landing, w, state_root, files_per_batch)
        for which in ("erp", "web", "links")
    ])
    return total_revenue(product_revenue(consolidate(erp, links, web)))
