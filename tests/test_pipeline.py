"""Runs stop before export on a failed gate and resume to the same result after a stop."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from conftest import assert_same_rows
from cellarsync.operators.profiles import AUDITED, RANKED
from cellarsync.operators.quality import QualityGateError
from cellarsync.plans import pipeline
from cellarsync.sources.extracts import Extracts, read_extracts

ERP = ("erp_line_id bigint, source_file string, source_row bigint, landed_at timestamp, product_id string, "
       "onsale_web string, price string, stock_quantity string, stock_status string")
SHOP = ("shop_line_id bigint, source_file string, source_row bigint, landed_at timestamp, sku string, "
        "post_title string, post_status string, post_type string, total_sales string")
LINKS = "source_file string, source_row bigint, landed_at timestamp, product_id string, id_web string"


def _tiny(spark, price: str) -> Extracts:
    ex = Extracts(spark, "unused", with_logs=False)
    ex.__dict__["erp"] = spark.createDataFrame(
        [(1, "e.xlsx", 2, None, "1", "1", price, "3", "instock"),
         (2, "e.xlsx", 3, None, "2", "1", "12.0", "3", "instock")], ERP)
    ex.__dict__["shop"] = spark.createDataFrame(
        [(1, "s.xlsx", 2, None, "A", "Wine A", "publish", "product", "4"),
         (2, "s.xlsx", 3, None, "B", "Wine B", "publish", "product", "5")], SHOP)
    ex.__dict__["links"] = spark.createDataFrame(
        [("l.xlsx", 2, None, "1", "A"), ("l.xlsx", 3, None, "2", "B")], LINKS)
    return ex


def test_failed_error_gate_writes_no_export(spark):
    root = tempfile.mkdtemp(prefix="run-")
    with pytest.raises(QualityGateError, match="negative_revenue"):
        pipeline.run(spark, _tiny(spark, "-5"), AUDITED, stage_root=f"{root}/stages",
                     export_root=f"{root}/exports", enforce_gates=True)
    assert not os.path.exists(f"{root}/exports")


def test_passing_run_exports_everything(spark):
    root = tempfile.mkdtemp(prefix="run-")
    result = pipeline.run(spark, _tiny(spark, "7.5"), RANKED, stage_root=f"{root}/stages",
                          export_root=f"{root}/exports")
    assert {r.output: r.rows for r in result.exports.collect()} == {
        "consolidated": 2, "revenue": 2, "premium": 0, "ordinary": 2}


def test_resume_rebuilds_incomplete_stage(spark, sf001):
    ex = read_extracts(spark, sf001)
    root = tempfile.mkdtemp(prefix="resume-")
    pipeline.run(spark, ex, RANKED, stage_root=root, resume=False, until="consolidated")
    os.remove(glob.glob(f"{root}/consolidated/*/_SUCCESS")[0])  # as if the stop hit while this stage was being written
    resumed = pipeline.run(spark, ex, RANKED, stage_root=root, resume=True)
    fresh = pipeline.run(spark, ex, RANKED, stage_root=tempfile.mkdtemp(prefix="fresh-"), resume=False)
    assert_same_rows(resumed.run.scored.collect(), fresh.run.scored.collect())
    assert "consolidated" in resumed.completed and "scores" in resumed.completed


def test_changed_input_is_not_answered_from_old_stages(spark, sf001):
    folder, stages = tempfile.mkdtemp(prefix="input-"), tempfile.mkdtemp(prefix="stages-")
    for table in ("erp_stock", "shop_posts", "product_links", "landed_files", "run_targets"):
        spark.read.parquet(f"{sf001}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    before = pipeline.run(spark, read_extracts(spark, folder), RANKED, stage_root=stages).run.scored
    n = before.count()
    half = spark.read.parquet(f"{sf001}/erp_stock.parquet").where("erp_line_id % 2 = 0")
    half.write.mode("overwrite").parquet(f"{folder}/erp_stock.parquet")
    after = pipeline.run(spark, read_extracts(spark, folder), RANKED, stage_root=stages).run.scored
    fresh = pipeline.run(spark, read_extracts(spark, folder), RANKED, stage_root=tempfile.mkdtemp(prefix="fresh-")).run.scored
    assert_same_rows(after.collect(), fresh.collect())
    assert before.count() == n > after.count()  # the earlier result stays readable


def test_doubled_catalog_rows_fail_the_staged_gate(spark, monkeypatch):
    real = pipeline.consolidate
    monkeypatch.setattr(pipeline, "consolidate", lambda *tables: real(*tables).unionByName(real(*tables)))
    root = tempfile.mkdtemp(prefix="run-")
    with pytest.raises(QualityGateError, match="row_count_equal"):
        pipeline.run(spark, _tiny(spark, "7.5"), RANKED, stage_root=f"{root}/stages", export_root=f"{root}/exports")
    assert not os.path.exists(f"{root}/exports")
