"""Jobs that follow landings one after another, over tables split into many files that land at many times."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from cellarsync.operators.drift import price_drift
from cellarsync.operators.price_history import price_history, price_when_linked
from cellarsync.operators.revenue import money_sum
from cellarsync.plans import duckdb_sql as S
from cellarsync.plans import queries as Q
from cellarsync.plans.deliveries import MaintainedCatalog
from cellarsync.plans.progress import delivery_progress
from cellarsync.sources.extracts import SCHEMAS, Extracts, read_extracts, read_table
from cellarsync.streaming.catalog import follow_workbooks
from cellarsync.streaming.overdue import follow_overdue_links

TABLES = ("erp_stock", "shop_posts", "product_links")
START = dt.datetime(2026, 11, 1)


@pytest.fixture(scope="module")
def many_files(spark, odd, tmp_path_factory):
    """The odd tables as if they had come in 13 files per source, up to four days apart, some at the same time."""
    root = str(tmp_path_factory.mktemp("landings"))
    logs = []
    for table, source in zip(TABLES, ("erp", "shop", "links")):
        number = F.pmod(F.hash(F.col("source_row") * 7), F.lit(13))
        rows = read_table(spark, odd, table).withColumns({
            "source_file": F.format_string(f"{source}_%02d.xlsx", number),
            "landed_at": F.lit(START) + F.make_dt_interval(hours=F.pmod(number * 31, F.lit(8)) * 12)})
        if table == "erp_stock":  # prices that repeat, change and, in one file, are a hundred times too high
            price = F.when(number == 5, F.col("source_row") % 90 * 100).otherwise(F.col("source_row") % 40 + 1).cast("string")
            rows = rows.withColumns({"price": F.when(F.col("source_row") % 3 == 0, F.col("price")).otherwise(price),
                                     "product_id": (F.col("source_row") % 300 + 1000).cast("string")})
        rows.coalesce(1).write.parquet(f"{root}/{table}.parquet")
        logs.append(spark.read.parquet(f"{root}/{table}.parquet").select(
            F.col("source_file").alias("file_name"), F.lit(source).alias("source"), "landed_at").distinct())
    log = logs[0].unionByName(logs[1]).unionByName(logs[2]).unionByName(
        spark.createDataFrame([("erp_00a.xlsx", "erp", START), ("zz.xlsx", "shop", START)], "file_name string, source string, landed_at timestamp"))
    log.withColumns({"sheet_name": F.lit("Sheet1"), "byte_size": F.lit(1).cast("bigint"), "header": F.array(F.lit("sku"))}).coalesce(1).write.parquet(
        f"{root}/landed_files.parquet")
    for table in ("run_targets", "previous_links"):
        read_table(spark, odd, table).write.parquet(f"{root}/{table}.parquet")
    return root


def folder_views(root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in (*TABLES, "landed_files", "previous_links"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{root}/{table}.parquet/*.parquet'")
    return con


@pytest.mark.parametrize("name", ["erp_price_history", "price_when_linked", "price_drift_gate", "row_outcome_totals",
                                  "revenue_survivor_range", "overdue_orphan_links"])
def test_jobs_match_sql_over_many_files(spark, many_files, name):
    got = getattr(Q, name)(spark, many_files).collect()
    assert len(got) > 5
    assert_same_rows(got, folder_views(many_files).execute(getattr(S, name.upper())).fetchall())


def test_drift_finds_the_file_with_another_unit(spark, many_files):
    found = price_drift(read_table(spark, many_files, "erp_stock"), max_drift=0.3).collect()
    assert [r.source_file for r in found if not r.passed and r.earlier_prices > 500] == ["erp_05.xlsx"]


def test_empty_tables(spark):
    erp, links = (spark.createDataFrame([], SCHEMAS[t]) for t in ("erp_stock", "product_links"))
    assert price_drift(erp).count() == price_history(erp).count() == price_when_linked(links, erp).count() == 0


def test_progress_is_close_and_reads_each_file_once(spark, many_files, tmp_path):
    ex, state = read_extracts(spark, many_files), str(tmp_path)
    early = Extracts(spark, many_files)
    early.__dict__["landed_files"] = ex.landed_files.where(F.col("landed_at") < F.lit(START + dt.timedelta(days=2)))
    first = {r.file_name: r for r in delivery_progress(spark, early, state).collect()}
    # The second delivery's tables lack the rows of the first: only saved summaries can stand for them.
    late = Extracts(spark, many_files)
    for name in ("erp", "shop", "links"):
        late.__dict__[name] = getattr(ex, name).where(F.col("landed_at") >= F.lit(START + dt.timedelta(days=2)))
    found = {r.file_name: r for r in delivery_progress(spark, late, state).collect()}
    assert 0 < len(first) < len(found) == ex.landed_files.count() and all(found[k] == r for k, r in first.items())
    con = folder_views(many_files)
    for source, table, key in (("erp", "erp_stock", "product_id"), ("shop", "shop_posts", "sku"), ("links", "product_links", "product_id")):
        for name, r in found.items():
            if r.source != source:
                continue
            rows, keys, prices = con.execute(
                f"""SELECT count(*), count(DISTINCT {S._t(key)}), {f"list({S._num(S._t('price'))})" if source == "erp" else "[]"}
                FROM {table} WHERE (landed_at AT TIME ZONE 'UTC', source_file) <= (?, ?)""", [r.landed_at, name]).fetchone()
            assert r.rows_so_far == rows and abs(r.keys_so_far - keys) <= 0.05 * keys
            prices = sorted(p for p in prices or [] if p and p > 0)
            for share, q in ((0.25, r.q1_so_far), (0.75, r.q3_so_far)):
                if prices:
                    ranks = [i + 1 for i, p in enumerate(prices) if p == q]
                    assert min(abs(i - share * len(prices)) for i in ranks) <= 0.01 * len(prices) + 1
                else:
                    assert q is None


def without_late(spark, root: str, late: bool | None = None) -> SimpleNamespace:
    """The extracts without a few late rows, or only these."""
    rows = {t: read_table(spark, root, t) for t in TABLES}
    if late is not None:
        rows = {t: df.where((F.col("source_row") % 400 == 7) == late) for t, df in rows.items()}
    return SimpleNamespace(erp=rows["erp_stock"], shop=rows["shop_posts"], links=rows["product_links"])


def test_merge_touches_affected_products_alone(spark, sf001, tmp_path):
    catalog = MaintainedCatalog(spark, str(tmp_path))
    catalog.merge(without_late(spark, sf001, late=False), 0)
    before = {r.product_id: r for r in catalog.catalog().collect()}
    late = without_late(spark, sf001, late=True)
    changes = catalog.merge(late, 1).collect()
    assert_same_rows(catalog.catalog().collect(), duck(sf001).execute(S.CONSOLIDATE_CATALOG).fetchall())
    after = {r.product_id: r for r in catalog.catalog().collect()}
    assert {r.product_id for r in changes} == {k for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    for which, rows in (("erp", late.erp), ("web", late.shop), ("links", late.links)):
        assert catalog.clean[which].layer(1).count() <= rows.count()  # no row of another key was written
    # The same delivery again, under its old number and under a new one.
    assert_same_rows(catalog.merge(late, 1).collect(), changes)
    assert catalog.merge(late, 2).count() == 0


def test_interrupted_merge_can_be_repeated(spark, sf001, tmp_path, monkeypatch):
    catalog = MaintainedCatalog(spark, str(tmp_path))
    catalog.merge(without_late(spark, sf001, late=False), 0)
    late = without_late(spark, sf001, late=True)
    with monkeypatch.context() as patch:
        patch.setattr(catalog._catalog, "write", lambda *_: (_ for _ in ()).throw(OSError("stopped for the test")))
        with pytest.raises(OSError):
            catalog.merge(late, 1)
    assert MaintainedCatalog(spark, str(tmp_path)).merge(late, 1).count() > 0
    assert_same_rows(catalog.catalog().collect(), duck(sf001).execute(S.CONSOLIDATE_CATALOG).fetchall())


def test_layers_are_compacted(spark, tmp_path):
    from cellarsync.sources.layers import GONE, LayeredTable

    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    table = LayeredTable(spark, str(tmp_path / "t"), ["k"], rows.schema)
    assert table.read().count() == 0
    table.write(rows, 0)
    for n in range(1, 5):
        table.write(spark.createDataFrame([(2, f"b{n}", n == 4), (2 + n, "new", False)], f"k long, v string, {GONE} boolean"), n)
        table.compact(after=3)
    assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (3, "new"), (4, "new"), (5, "new"), (6, "new")]
    assert sorted(map(tuple, table.read(before=4).collect())) == [(1, "a"), (2, "b3"), (3, "new"), (4, "new"), (5, "new")]
    assert table._complete("base") == [2]


def test_alerts_are_raised_once_and_in_time(spark, tmp_path):
    landing, day = str(tmp_path / "in"), dt.timedelta(hours=24)

    def land(table: str, rows: list[dict]) -> None:
        base = {"source_file": "made-up.xlsx", "source_row": 2, "onsale_web": "1", "price": "5", "stock_quantity": "1",
                "stock_status": "instock", "post_title": "x", "post_type": "product", "total_sales": "1"}
        names = spark.createDataFrame([], SCHEMAS[table]).columns
        values = [tuple((base | r).get(n) for n in names) for r in rows]
        spark.createDataFrame(values, SCHEMAS[table]).write.parquet(f"{landing}/{table}-{len(list(tmp_path.glob('in/*')))}.parquet")

    def alerts(until):
        found = follow_overdue_links(spark, landing, str(tmp_path / "state"), until=until)
        return sorted((r.product_id, r.id_web, r.missing_erp, r.missing_web) for r in found.collect())

    land("product_links", [{"product_id": str(p), "id_web": w, "landed_at": START} for p, w in ((1, "a"), (2, "b"), (3, "c"))])
    land("erp_stock", [{"product_id": "1", "landed_at": START + day}, {"product_id": "2", "landed_at": START}])
    land("shop_posts", [{"sku": "a", "landed_at": START - day}, {"sku": "x", "landed_at": START}])
    assert alerts(START + day) == []  # a match may still land in this moment
    assert alerts(START + 1.5 * day) == [(2, "b", False, True), (3, "c", True, True)]
    land("shop_posts", [{"sku": "b", "landed_at": START + 1.6 * day}])
    land("product_links", [{"product_id": "9", "id_web": "a", "landed_at": START + 1.7 * day}])
    assert alerts(START + 2 * day) == [(2, "b", False, True), (3, "c", True, True)]
    assert alerts(None) == [(2, "b", False, True), (3, "c", True, True), (9, "a", True, False)]


def test_streams_notice_a_replaced_table(spark, odd, tmp_path):
    root = tmp_path / "tables"
    erp = read_table(spark, odd, "erp_stock")
    erp.coalesce(1).write.parquet(f"{root}/erp_stock.parquet")
    assert Q.stream_clean_erp(spark, str(root)).count() == Q.clean_erp(spark, str(root)).count()
    erp.limit(100).coalesce(1).write.mode("overwrite").parquet(f"{root}/erp_stock.parquet")
    assert_same_rows(Q.stream_clean_erp(spark, str(root)).collect(), Q.clean_erp(spark, str(root)).collect())


def test_link_edits(spark, odd):
    from cellarsync.session import ensure_checkpoint_dir
    from pathlib import Path

    assert_same_rows(Q.link_edit_effects(spark, odd).collect(), duck(odd).execute(S.LINK_EDIT_EFFECTS).fetchall())
    made = max(Path(ensure_checkpoint_dir(spark).removeprefix("file:")).glob("cellarsync-runs/link-edits-*"), key=lambda p: p.stat().st_mtime)
    assert all(len(list(stage.glob("version-*"))) == 1 for stage in made.iterdir() if stage.name != "_audit")
    outputs = next(made.glob("outputs/version-*"))
    assert {p.name for p in outputs.iterdir()} == {"consolidated", "revenue", "premium", "ordinary"}
    assert list(outputs.glob("consolidated/*.xlsx")) and list(outputs.glob("revenue/*.xlsx"))


def test_totals_hold_amounts_of_any_size(spark):
    def total(*amounts):
        return spark.createDataFrame([(a,) for a in amounts], "revenue double").agg(money_sum("revenue")).first()[0]
    assert total(0.1, 0.2, None) == pytest.approx(0.3) and total(1e29, 5.0) == 1e29 and total(float("inf"), 1.0) == float("inf")


def test_catalog_from_workbooks_in_any_order(spark, tmp_path):
    from cellarsync.sources.workbook import write_workbooks

    def land(name, columns, rows):
        df = spark.createDataFrame([(name, i + 2, *r) for i, r in enumerate(rows)],
                                   "source_file string, source_row long, " + ", ".join(f"{c} string" for c in columns))
        write_workbooks(df, str(tmp_path / "in"), columns, file_column="source_file", row_column="source_row")
        return {r.product_id: (r.price, r.sku) for r in follow_workbooks(spark, str(tmp_path / "in"), str(tmp_path / "state")).collect()}

    erp, web = ["stock_status", "price", "product_id", "onsale_web", "stock_quantity"], ["sku", "post_title", "post_type", "total_sales"]
    assert land("links_2.xlsx", ["product_id", "id_web"], [("1", "a"), ("2", "b")]) == {}
    assert land("shop_1.xlsx", web, [("a", "A", "product", "1"), ("b", "B", "page", "1")]) == {}
    assert land("erp_2.xlsx", erp, [("instock", "5", "1", "1", "1"), ("instock", "6", "2", "1", "1")]) == {1: (5.0, "a")}
    assert land("erp_1.xlsx", erp, [("instock", "7", "1", "1", "1")]) == {1: (7.0, "a")}  # comes first in source order
    assert land("links_1.xlsx", ["product_id", "id_web"], [("1", "gone")]) == {}
