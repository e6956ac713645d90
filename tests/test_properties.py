"""Properties: the reading rules agree with a plain-Python statement of them, cleaning
is idempotent, and results do not depend on how the input is partitioned."""

from __future__ import annotations

import math
import os
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import example, given, HealthCheck, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import assert_same_rows
from cellarsync.functions.text import parse_double, parse_whole
from cellarsync.operators.clean import clean_erp, clean_links, clean_web
from cellarsync.operators.profiles import RANKED
from cellarsync.plans.pipeline import Reconciliation
from cellarsync.sources.extracts import Extracts, read_extracts

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def _trim(s: str) -> str:
    start, end = 0, len(s)
    while start < end and unicodedata.category(s[start]) == "Zs":
        start += 1
    while end > start and unicodedata.category(s[end - 1]) == "Zs":
        end -= 1
    return s[start:end]


def ref_whole(s):
    t = None if s is None else _trim(s)
    if not t or not NUMBER.fullmatch(t):
        return None
    try:
        d = Decimal(t).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return int(d) if -(2 ** 63) <= d < 2 ** 63 else None


def ref_double(s):
    t = None if s is None else _trim(s)
    d = float(t) if t and NUMBER.fullmatch(t) else None
    return None if d is not None and math.isinf(d) else d


cells = st.lists(st.one_of(st.none(), st.text(alphabet="0123456789+-.eE ,\t x", max_size=10)),
                 min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=cells)
@example(values=["0E40", "0E38", "0.0e50", "-0e99", "1e29", "9e999", "0x", "1E18", "00.5e1", "-9223372036854775808"])
def test_number_rules_match_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(parse_whole("s").alias("w"), parse_double("s").alias("d")).collect()
    for v, row in zip(values, got):
        assert row.w == ref_whole(v), v
        want = ref_double(v)
        assert row.d == want, v


def _as_raw(clean, columns):
    """Clean rows written back as text cells with a source position, as if landed again."""
    return clean.select(
        F.lit("again.xlsx").alias("source_file"), F.monotonically_increasing_id().alias("source_row"),
        *[F.col(c).cast("string").alias(c) for c in columns],
    )


def test_cleaning_is_idempotent(spark, odd):
    ex = read_extracts(spark, odd, with_logs=False)
    erp = clean_erp(ex.erp)
    cols = ["product_id", "onsale_web", "price", "stock_quantity", "stock_status"]
    assert_same_rows(clean_erp(_as_raw(erp, cols)).collect(), erp.collect())
    links = clean_links(ex.links)
    assert_same_rows(clean_links(_as_raw(links, ["product_id", "id_web"])).collect(), links.collect())


def test_results_do_not_depend_on_partitioning(spark, sf001):
    ex = read_extracts(spark, sf001, with_logs=False)
    shuffled = Extracts(spark, sf001, with_logs=False)
    shuffled.__dict__["erp"] = ex.erp.repartition(7, "price")
    shuffled.__dict__["shop"] = ex.shop.repartition(3, "post_title")
    shuffled.__dict__["links"] = ex.links.repartition(5)
    a, b = Reconciliation(ex, RANKED), Reconciliation(shuffled, RANKED)
    assert_same_rows(b.scored.collect(), a.scored.collect())
    assert_same_rows(clean_web(shuffled.shop).collect(), clean_web(ex.shop).collect())


def test_segments_cover_revenue_once(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/odd"
    r = Reconciliation(read_extracts(spark, root, with_logs=False), RANKED)
    seg = r.scored.groupBy("product_id").agg(F.count("*").alias("n"), F.collect_set("segment").alias("s"))
    assert seg.filter((F.col("n") != 1) | (F.size("s") != 1)).count() == 0
    assert seg.count() == r.revenue.count()
