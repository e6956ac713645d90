"""The physical plans are the ones wanted at scale: pruned scans, partial top-1, no Python in the core."""

from __future__ import annotations

from pyspark.sql import functions as F

from cellarsync.operators.clean import type_erp
from cellarsync.plans.pipeline import Reconciliation
from cellarsync.session import run_folder
from cellarsync.sources.extracts import Extracts, read_extracts
from cellarsync.sources.stages import StageStore, _bucketed
from conftest import assert_same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_before_the_shuffle(spark, sf001):
    plan = _plan(Reconciliation(read_extracts(spark, sf001, with_logs=False)).web)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    r = Reconciliation(read_extracts(spark, sf001, with_logs=False))
    plan = r.consolidated._jdf.queryExecution().executedPlan().toString()
    assert "post_content" not in plan and "post_excerpt" not in plan
    assert "ReadSchema" in r.consolidated._jdf.queryExecution().toString() or "FileScan" in plan


def test_core_path_has_no_python_and_no_single_partition(spark, sf001):
    r = Reconciliation(read_extracts(spark, sf001, with_logs=False))
    plan = _plan(r.revenue)
    for marker in ("PythonUDF", "ArrowEvalPython", "MapInArrow", "SinglePartition"):
        assert marker not in plan


def test_join_chain_shuffles_four_times_without_broadcasts(spark, sf001):
    """At scale no side is broadcast: the dedup windows' partitioning is reused by the joins."""
    keep = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(Reconciliation(read_extracts(spark, sf001, with_logs=False)).revenue)
    finally:
        for k, v in keep.items():
            spark.conf.set(k, v)
    assert plan.count("Exchange hashpartitioning") == 4
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_each_number_cell_is_trimmed_once(spark, sf001):
    raw = read_extracts(spark, sf001, with_logs=False).erp
    plan = type_erp(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("trim(") <= 5


def test_frequent_sku_is_split_in_staged_runs(spark):
    n = 40_000
    ex = Extracts(spark, "unused", with_logs=False)
    rows = spark.range(n).select(F.lit("f").alias("source_file"), F.col("id").alias("source_row"),
                                 F.col("id").cast("string").alias("key"))
    ex.__dict__["erp"] = rows.selectExpr("*", "key AS product_id", "'1' AS onsale_web", "'2' AS price",
                                         "'3' AS stock_quantity", "'instock' AS stock_status")
    ex.__dict__["shop"] = rows.selectExpr("*", "key AS sku", "key AS post_title", "'publish' AS post_status",
                                          "'product' AS post_type", "'1' AS total_sales")
    ex.__dict__["links"] = rows.selectExpr("*", "key AS product_id", "if(source_row % 2 = 0, '7', key) AS id_web")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    keep = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        store = StageStore(spark, run_folder(spark, "frequent-sku"))
        joined = Reconciliation(ex).staged(store, resume=False, until="links_clean").consolidated
        assert len(joined.collect()) == n
        assert "skew=true" in _plan(joined)
    finally:
        for k, v in keep.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_stages_stored_by_key_join_without_a_shuffle(spark, sf001):
    store = StageStore(spark, run_folder(spark, "by-key"))
    ex = read_extracts(spark, sf001, with_logs=False)
    Reconciliation(ex).staged(store, resume=False, until="links_clean")
    keep = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for table in ("erp_clean", "links_clean"):  # as another session would find them
            spark.sql(f"DROP TABLE {_bucketed(store._written[table][-1])[0]}")
        joined = store.read("erp_clean").join(store.read("links_clean"), "product_id")
        plan = _plan(joined)
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert_same_rows(joined.collect(), Reconciliation(ex).erp.join(Reconciliation(ex).links, "product_id").collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", keep)
