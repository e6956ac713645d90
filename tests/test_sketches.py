"""Approximate jobs stay within their stated error bounds; input validation rejects bad landings."""

from __future__ import annotations

import os

import pytest

DATASETS = ["sf0.01", "odd"]


def test_rejected_inputs_stop_the_run(spark):
    from cellarsync.plans.pipeline import InputRejected, check_inputs
    from cellarsync.sources.extracts import Extracts

    # Made-up landing log: the only ERP file lacks a required column.
    ex = Extracts(spark, "unused")
    ex.__dict__["landed_files"] = spark.createDataFrame(
        [("e.xlsx", "erp", None, "Sheet1", 10, ["product_id", "price"]),
         ("s.xlsx", "shop", None, "Sheet1", 10, ["sku", "post_title", "post_type", "total_sales"]),
         ("l.xlsx", "links", None, "Sheet1", 10, ["product_id", "id_web"])],
        "file_name string, source string, landed_at timestamp, sheet_name string, byte_size bigint, "
        "header array<string>")
    ex.__dict__["erp"] = spark.createDataFrame([("e.xlsx", 2, None, "1", "9")],
                                               "source_file string, source_row bigint, landed_at timestamp, "
                                               "product_id string, price string")
    ex.__dict__["shop"] = spark.createDataFrame([("s.xlsx", 2, "A", "t", "product", "1")],
                                                "source_file string, source_row bigint, sku string, "
                                                "post_title string, post_type string, total_sales string")
    ex.__dict__["links"] = spark.createDataFrame([("l.xlsx", 2, "1", "A")],
                                                 "source_file string, source_row bigint, product_id string, "
                                                 "id_web string")
    with pytest.raises(InputRejected, match="e.xlsx"):
        check_inputs(ex)
