"""Literal edge cases of the reading, dedup, scoring and gate rules, on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellarsync.functions.quantiles import exact_quantiles
from cellarsync.functions.text import normalize_text, parse_double, parse_whole
from cellarsync.operators import quality
from cellarsync.operators.clean import clean_erp, clean_web
from cellarsync.operators.profiles import AUDITED, FIRST_SEEN, RANKED
from cellarsync.operators.reconcile import join_coverage
from cellarsync.operators.segment import score

ERP_SCHEMA = ("source_file string, source_row bigint, product_id string, onsale_web string, price string, "
              "stock_quantity string, stock_status string")
WEB_SCHEMA = ("source_file string, source_row bigint, sku string, post_title string, post_status string, "
              "post_type string, total_sales string")


def test_number_reading(spark):
    rows = [("4115.0",), ("3.5",), ("-2.5",), ("1e3",), ("12,50",), ("€12",), ("\t8",), (" 7 ",), (" 9 ",),
            ("N/A",), ("",), (None,), ("0x10",), ("nan",)]
    df = spark.createDataFrame(rows, "s string")
    got = [tuple(r) for r in df.select(parse_whole("s").alias("w"), parse_double("s").alias("d")).collect()]
    assert got == [(4115, 4115.0), (4, 3.5), (-3, -2.5), (1000, 1000.0), (None, None), (None, None), (None, None),
                   (7, 7.0), (9, 9.0), (None, None), (None, None), (None, None), (None, None), (None, None)]


@pytest.mark.parametrize("profile,expected", [
    (RANKED, ["A", "NaN", "None"]),
    (FIRST_SEEN, ["A", "None"]),
    (AUDITED, ["A", "NaN"]),
])
def test_sku_tokens(spark, profile, expected):
    df = spark.createDataFrame([(" A ",), ("",), ("NaN",), ("None",)], "sku string")
    got = [r[0] for r in df.select(normalize_text("sku", profile.web_key_text)).collect()]
    assert [g for g in got if g is not None] == expected


def test_bad_first_row_loses_key_only_when_dedup_runs_first(spark):
    erp = spark.createDataFrame([
        ("f1", 2, "7", "1", "bad", "3", "instock"),
        ("f1", 3, "7", "1", "12.5", "3", "instock"),
    ], ERP_SCHEMA)
    assert [r.price for r in clean_erp(erp, RANKED).collect()] == [12.5]
    assert [r.price for r in clean_erp(erp, AUDITED).collect()] == [12.5]
    assert clean_erp(erp, FIRST_SEEN).count() == 0


def test_web_survivor(spark):
    web = spark.createDataFrame([
        ("f1", 2, "S1", "Wine", "draft", "product", "99"),
        ("f1", 3, "S1", "Wine", "publish", "product", "3"),
        ("f1", 4, "S1", "Wine", "publish", "product", "7"),
        ("f1", 5, "S1", "Wine", "publish", "attachment", "500"),
    ], WEB_SCHEMA)
    assert [r.total_sales for r in clean_web(web, RANKED).collect()] == [7]
    assert [r.total_sales for r in clean_web(web, AUDITED).collect()] == [7.0]
    assert [r.total_sales for r in clean_web(web, FIRST_SEEN).collect()] == [99.0]


def _revenue(spark, prices):
    return spark.createDataFrame(
        [(i, f"S{i}", "t", float(p), 1, float(p)) for i, p in enumerate(prices)],
        "product_id bigint, sku string, post_title string, unit_price double, quantity bigint, revenue double")


def test_quartiles_interpolate(spark):
    row = exact_quantiles(_revenue(spark, [1, 2, 4, 8]), "unit_price", [0.25, 0.75], ["q1", "q3"]).first()
    assert (row.q1, row.q3) == (1.75, 5.0)


def test_quartiles_empty(spark):
    row = exact_quantiles(_revenue(spark, [1]).limit(0), "unit_price", [0.25], ["q1"]).first()
    assert row.q1 is None


def _premium(spark, prices, profile):
    scored = score(_revenue(spark, prices), profile, with_quartiles=profile.premium_needs_fence)
    return sorted(r.unit_price for r in scored.filter(F.col("segment") == "PREMIUM").collect())


def test_premium_rules(spark):
    assert _premium(spark, [10, 11, 12, 13, 14, 23], RANKED) == [23.0]
    assert _premium(spark, [10, 11, 12, 13, 14, 23], AUDITED) == []
    assert _premium(spark, [10] * 6 + [20] * 4 + [30], RANKED) == []
    assert _premium(spark, [10] * 6 + [20] * 4 + [30], AUDITED) == [30.0]
    assert _premium(spark, list(range(10, 18)) + [30, 200], RANKED) == [200.0]


def test_equal_prices_give_null_z_and_no_premium(spark):
    scored = score(_revenue(spark, [10, 10, 10]), RANKED).collect()
    assert all(r.z_score is None and r.segment == "ORDINAIRE" for r in scored)


def test_zero_prices_scored_but_left_out_of_ranked_statistics(spark):
    rows = score(_revenue(spark, [0, 10, 20]), RANKED).collect()
    assert len(rows) == 3 and rows[0].mean_price == 15.0
    assert score(_revenue(spark, [0, 10, 20]), FIRST_SEEN).first().mean_price == 10.0


def test_zscore_value(spark):
    from cellarsync.operators.segment import zscore

    df = spark.createDataFrame([(225.0, 32.493137254901946, 27.791042941002914)], "p double, m double, s double")
    assert round(df.select(zscore(F.col("p"), F.col("m"), F.col("s"))).first()[0], 6) == 6.926939


def test_gates_fail_and_stop(spark):
    erp = spark.createDataFrame([(1, 1, 10.0, 1, "instock"), (1, 1, -5.0, 1, "instock"), (2, 1, None, 1, "x")],
                                "product_id bigint, onsale_web bigint, price double, stock_quantity bigint, "
                                "stock_status string")
    checks = {r.check_name: r for r in quality.erp_checks(erp).collect()}
    assert checks["unique_product_id"].observed == 1 and not checks["unique_product_id"].passed
    assert checks["null_price"].observed == 1
    assert checks["negative_price"].severity == "warning" and not checks["negative_price"].passed
    with pytest.raises(quality.QualityGateError, match="unique_product_id"):
        quality.enforce(quality.quality_report({"erp": quality.erp_checks(erp)}))


def test_warnings_do_not_stop(spark):
    erp = spark.createDataFrame([(1, 1, -10.0, 1, "instock")],
                                "product_id bigint, onsale_web bigint, price double, stock_quantity bigint, "
                                "stock_status string")
    quality.enforce(quality.quality_report({"erp": quality.erp_checks(erp)}))


@pytest.mark.parametrize("unknown,pct,passed", [(["X", "X"], 5.0, True), (["X", "Y"], 10.0, False)])
def test_join_coverage_threshold(spark, unknown, pct, passed):
    links = spark.createDataFrame([(i, f"S{i}") for i in range(18)] + [(18, unknown[0]), (19, unknown[1])],
                                  "product_id bigint, id_web string")
    erp = spark.createDataFrame([(i,) for i in range(20)], "product_id bigint")
    web = spark.createDataFrame([(f"S{i}",) for i in range(18)], "sku string")
    row = join_coverage(links, erp, web).first()
    assert (row.pct_bad_web, row.passed) == (pct, passed)


@pytest.mark.parametrize("most", [[], [12.5 + i / 1e6 for i in range(3000)]])
def test_quartiles_agree_with_sorting(spark, most):
    import random

    rng = random.Random(7)
    prices = [round(rng.uniform(0.5, 400), 2) for _ in range(500)] + [12.5] * 40 + [1e6] + most
    ordered = sorted(prices)

    def exact(p):
        pos = p * (len(ordered) - 1)
        lo, hi = int(pos // 1), -int(-pos // 1)
        return ordered[lo] + (pos - lo) * (ordered[hi] - ordered[lo])

    row = exact_quantiles(_revenue(spark, prices), "unit_price", [0.25, 0.5, 0.75], ["a", "b", "c"],
                          buckets=16).first()
    assert [round(row.a, 9), round(row.b, 9), round(row.c, 9)] == [round(exact(p), 9) for p in (0.25, 0.5, 0.75)]


def test_timestamps_coerced(spark):
    from cellarsync.functions.text import parse_timestamp

    df = spark.createDataFrame([("2024-03-26 22:23:37",), ("26/03/2024 22:23",), ("0000-00-00 00:00:00",), ("",)],
                               "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert [g.isoformat() if g else None for g in got] == ["2024-03-26T22:23:37", "2024-03-26T22:23:00", None, None]


def test_shape_and_dispersion_gates(spark):
    empty = spark.createDataFrame([], "product_id bigint")
    rows = {r.check_name: r for r in quality.table_shape_checks(empty, ["product_id", "sku"]).collect()}
    assert rows["min_rows"].observed == 1 and rows["expected_columns"].observed == 1
    flat = spark.createDataFrame([(10.0, 0.0)], "mean_price double, std_price double")
    assert not quality.dispersion_check(flat).first().passed
    spread = spark.createDataFrame([(10.0, 2.0)], "mean_price double, std_price double")
    assert quality.dispersion_check(spread).first().passed


def test_line_breaks_and_numbers_out_of_range_are_not_read(spark):
    from cellarsync.functions.text import normalize_text, parse_double, parse_whole

    rows = spark.createDataFrame([("12\n",), ("A \n",), ("1e999",), ("-1e999",), (" 7 ",)], "c string")
    got = [tuple(r) for r in rows.select(normalize_text("c"), parse_double("c"), parse_whole("c")).collect()]
    assert got == [("12\n", None, None), ("A \n", None, None), ("1e999", None, None), ("-1e999", None, None), ("7", 7.0, 7)]
    assert [r[0] for r in rows.select(parse_double(rows.c)).collect()] == [None] * 4 + [7.0]
