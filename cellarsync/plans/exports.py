"""Publishing a run's outputs once its gates have passed.

Consolidated and revenue tables are written as Parquet sorted across files;
premium and ordinary segments as CSV sorted by price.  Every output replaces
the previous run's, and the returned manifest counts rows from the written
files, not from the plan.  An audited run publishes its catalog as workbooks and a
dashboard besides, each time in a new folder that its manifest names.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsync.functions.frames import with_row
from cellarsync.operators.reconcile import CONSOLIDATED_COLUMNS
from cellarsync.operators.revenue import REVENUE_COLUMNS, revenue_order
from cellarsync.operators.segment import ORDINARY, PREMIUM
from cellarsync.session import materialize
from cellarsync.sources.audit import write_audit
from cellarsync.sources.csv import read_csv, write_csv
from cellarsync.sources.stages import StageStore
from cellarsync.sources.workbook import write_workbooks

CONSOLIDATED_ORDER = ["product_id"]


def segment_order() -> list:
    return [F.col("unit_price").desc_nulls_last(), F.col("product_id").asc()]


def ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def export_segment_csvs(scored: DataFrame, root: str, bom: bool = False) -> DataFrame:
    """Premium and ordinary rows as sorted CSV; returns (segment, rows_written) read back."""
    spark = scored.sparkSession
    schema = ddl(scored)
    out = None
    for segment, name in ((PREMIUM, "premium"), (ORDINARY, "ordinary")):
        path = f"{root.rstrip('/')}/{name}"
        write_csv(scored.filter(F.col("segment") == segment), path, order_by=segment_order(), bom=bom)
        written = read_csv(spark, path, schema).agg(F.count("*").alias("rows_written"))
        row = written.select(F.lit(segment).alias("segment"), "rows_written")
        out = row if out is None else out.unionByName(row)
    return out


def export_results(run, root: str, bom: bool = False) -> DataFrame:
    """Write consolidated, revenue, premium and ordinary outputs; returns (output, rows)."""
    from cellarsync.plans.pipeline import run_concurrently

    spark = run.consolidated.sparkSession
    root = root.rstrip("/")
    _, _, seg = run_concurrently([
        lambda: run.consolidated.orderBy(*CONSOLIDATED_ORDER).write.mode("overwrite").parquet(f"{root}/consolidated"),
        lambda: run.revenue.orderBy(*revenue_order()).write.mode("overwrite").parquet(f"{root}/revenue"),
        lambda: export_segment_csvs(run.scored, root, bom=bom),
    ])
    counts = (
        spark.read.parquet(f"{root}/consolidated").agg(F.count("*").alias("rows"))
        .select(F.lit("consolidated").alias("output"), "rows")
        .unionByName(spark.read.parquet(f"{root}/revenue").agg(F.count("*").alias("rows"))
                     .select(F.lit("revenue").alias("output"), "rows"))
        .unionByName(seg.select(F.when(F.col("segment") == PREMIUM, "premium").otherwise("ordinary").alias("output"),
                                F.col("rows_written").alias("rows")))
    )
    return counts


def publish_workbooks(run, store: StageStore) -> DataFrame:
    """Publish consolidated and revenue as workbooks and both segments as CSV, all in a new folder.

    Returns (output, rows, path), which is also written as the stage 'published'.
    """
    root = store.new_version("outputs")
    books = {
        "consolidated": write_workbooks(run.consolidated, f"{root}/consolidated", CONSOLIDATED_COLUMNS, sheet="catalog",
                                        prefix="catalog", order_by=CONSOLIDATED_ORDER),
        "revenue": write_workbooks(run.revenue, f"{root}/revenue", REVENUE_COLUMNS, sheet="revenue", prefix="revenue",
                                   order_by=revenue_order()),
    }
    out = export_segment_csvs(run.scored, root).select(
        F.when(F.col("segment") == PREMIUM, "premium").otherwise("ordinary").alias("output"), F.col("rows_written").alias("rows"))
    for output, files in books.items():
        out = out.unionByName(files.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")).select(F.lit(output).alias("output"), "rows"))
    return store.write(out.withColumn("path", F.concat(F.lit(f"{root}/"), "output")), "published")


def publish_audited(run, targets: DataFrame, gates: DataFrame, store: StageStore) -> DataFrame:
    """Publish a run's six outputs and its gate report; returns (output, rows, path).

    Consolidated rows become workbooks; revenue, both segments and the dashboard CSV with a
    header; the summary one JSON record.  The manifest is the last to be written, so the
    previous run's outputs count until all new ones are complete.
    """
    from cellarsync.plans.pipeline import expected_vs_actual

    spark, root = store.spark, store.path(f"_exports/published-{time.time_ns():020d}")
    books = write_workbooks(run.consolidated, f"{root}/consolidated", CONSOLIDATED_COLUMNS, sheet="catalog",
                            prefix="catalog", order_by=CONSOLIDATED_ORDER)
    write_csv(run.revenue, f"{root}/revenue", order_by=revenue_order())
    segments = export_segment_csvs(run.scored, root)
    figures = materialize(run.actual_figures(), "figures")
    dashboard = materialize(expected_vs_actual(targets, figures), "dashboard")
    write_csv(dashboard, f"{root}/dashboard", order_by=["metric"])
    write_audit(dashboard.agg(F.collect_list(F.struct("*")).alias("dashboard")).transform(
        with_row, figures.agg(F.collect_list(F.struct("*")).alias("actual_figures"))), f"{root}/summary")
    write_audit(gates, f"{root}/gates")

    def line(output: str, rows: DataFrame, count=F.count("*")) -> DataFrame:
        return rows.agg(F.coalesce(count, F.lit(0)).cast("bigint").alias("rows")).select(F.lit(output).alias("output"), "rows")

    manifest = (
        line("consolidated", books, F.sum("rows"))
        .unionByName(line("revenue", read_csv(spark, f"{root}/revenue", ddl(run.revenue))))
        .unionByName(segments.select(F.when(F.col("segment") == PREMIUM, "premium").otherwise("ordinary").alias("output"),
                                     F.col("rows_written").alias("rows")))
        .unionByName(line("dashboard", read_csv(spark, f"{root}/dashboard", ddl(dashboard))))
        .unionByName(line("summary", spark.read.text(f"{root}/summary")))
    )
    return store.write(manifest.withColumn("path", F.concat(F.lit(f"{root}/"), "output")), "published")
