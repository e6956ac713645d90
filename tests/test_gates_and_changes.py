"""Every error check can fail, and link, title and revenue reports hold on small made-up tables."""

from __future__ import annotations

from random import Random

import pytest
from cellarsync.operators import quality
from cellarsync.operators.reconcile import link_changes
from cellarsync.operators.revenue import core_revenue_products

WEB, LINKS, ERP = "sku string, post_type string", "product_id bigint, id_web string", "product_id bigint, price double"


def _failed(checks) -> set[str]:
    return {r.check_name for r in checks.collect() if r.severity == "error" and not r.passed}


@pytest.mark.parametrize("rows, expected", [
    ([("A", "product"), ("A", "product")], {"unique_sku"}),
    ([("A", "page")], {"non_product"}),
    ([(None, "product"), ("", "product")], {"null_sku"}),
    ([("A", "product")], set()),
])
def test_web_checks(spark, rows, expected):
    assert _failed(quality.web_checks(spark.createDataFrame(rows, WEB))) == expected


def test_erp_and_link_checks(spark):
    erp = spark.createDataFrame([(1, None), (1, 2.0)], ERP)
    assert _failed(quality.erp_checks(erp)) == {"unique_product_id", "null_price"}
    links = spark.createDataFrame([(1, "A"), (1, "")], LINKS)
    assert _failed(quality.link_checks(links)) == {"unique_product_id", "null_keys"}


def test_join_checks(spark):
    erp, web = spark.createDataFrame([(1, 2.0)], ERP), spark.createDataFrame([("A", "product")], WEB)
    valid = spark.createDataFrame([(1, "B"), (2, "A")], LINKS)
    assert _failed(quality.join_checks(valid, erp, web, valid.limit(1))) == {
        "valid_without_erp", "valid_without_web", "row_count_equal"}


def test_swapping_two_landings_swaps_added_and_removed(spark):
    before = spark.createDataFrame([(1, "A"), (1, "A"), (2, "A"), (3, "B"), (5, "E")], LINKS)
    after = spark.createDataFrame([(1, "A"), (2, "B"), (2, "a"), (4, "D"), (5, "E")], LINKS)
    found = {r.product_id: tuple(r)[1:] for r in link_changes(before, after).collect()}
    assert found == {2: ("re-pointed", ["A"], ["B", "a"]), 3: ("removed", ["B"], []), 4: ("added", [], ["D"])}
    back = {r.product_id: (r.added_ids, r.removed_ids) for r in link_changes(after, before).collect()}
    assert back == {k: v[1:] for k, v in found.items()}


@pytest.mark.parametrize("revenues, taken", [([50.0, 40.0, 5.0, 5.0], 2), ([0.0, 0.0], 0), ([], 0), ([1.0] * 10, 8)])
def test_core_products_across_blocks(spark, revenues, taken):
    schema = "product_id bigint, sku string, post_title string, unit_price double, quantity bigint, revenue double"
    revenue = spark.createDataFrame([(i, str(i), "t", r, 1, r) for i, r in enumerate(revenues)], schema)
    found = sorted(core_revenue_products(revenue, block=3).collect())
    assert [r.revenue_rank for r in found] == list(range(1, taken + 1))
    assert [r.cumulative_share for r in found] == sorted(r.cumulative_share for r in found)
