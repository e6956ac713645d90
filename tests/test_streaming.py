"""Streams that stop part way and restart end with the batch answer, nothing missed or doubled."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from conftest import assert_same_rows
from cellarsync.operators.clean import clean_erp, clean_web
from cellarsync.sources.extracts import read_extracts
from cellarsync.streaming.jobs import maintain_clean_table, stream_landing_metrics


def _land(root: str, table: str, landing: str, parts: int, start: int, stop: int) -> None:
    """Copy slices of a table into the landing folder as separate files, newest rows first."""
    t = pq.read_table(f"{root}/{table}.parquet")
    n = t.num_rows
    for i in range(start, stop):
        lo, hi = n * i // parts, n * (i + 1) // parts
        pq.write_table(t.slice(n - hi, hi - lo), f"{landing}/{table}-{i:03d}.parquet")


def test_clean_tables_survive_restart(spark, sf001):
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    for table in ("erp_stock", "shop_posts"):
        _land(sf001, table, landing, 6, 0, 3)
    maintain_clean_table(spark, landing, "erp", state, files_per_batch=1)
    maintain_clean_table(spark, landing, "web", state, files_per_batch=1)
    for table in ("erp_stock", "shop_posts"):
        _land(sf001, table, landing, 6, 3, 6)
    erp = maintain_clean_table(spark, landing, "erp", state, files_per_batch=2)
    web = maintain_clean_table(spark, landing, "web", state, files_per_batch=2)
    ex = read_extracts(spark, sf001, with_logs=False)
    assert_same_rows(erp.collect(), clean_erp(ex.erp).collect())
    assert_same_rows(web.collect(), clean_web(ex.shop).collect())


def test_landing_metrics_count_every_row_once(spark, sf001):
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    for table in ("erp_stock", "shop_posts", "product_links"):
        _land(sf001, table, landing, 4, 0, 2)
    stream_landing_metrics(spark, landing, state, files_per_batch=1)
    for table in ("erp_stock", "shop_posts", "product_links"):
        _land(sf001, table, landing, 4, 2, 4)
    got = stream_landing_metrics(spark, landing, state).collect()
    total = sum(r.rows for r in got)
    ex = read_extracts(spark, sf001, with_logs=False)
    assert total == ex.erp.count() + ex.shop.count() + ex.links.count()
    assert os.path.isdir(f"{state}/_checkpoints/landing_metrics")


def test_compacted_table_reads_the_same(spark, sf001):
    from cellarsync.streaming.upsert import UpsertTable

    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    _land(sf001, "product_links", landing, 5, 0, 5)
    links = maintain_clean_table(spark, landing, "links", state, files_per_batch=1).collect()
    table = UpsertTable(spark, f"{state}/links_clean", ["product_id"])
    before = table.read().collect()
    table.compact()
    assert table.snapshot() == max(table.batches())
    assert_same_rows(table.read().collect(), before)
    from cellarsync.operators.clean import clean_links

    assert_same_rows(links, clean_links(read_extracts(spark, sf001, with_logs=False).links).collect())


def test_streams_read_tables_that_are_folders(spark, sf001):
    import tempfile

    from cellarsync.streaming.jobs import maintain_clean_table

    landing = tempfile.mkdtemp(prefix="landing-")
    raw = spark.read.parquet(f"{sf001}/erp_stock.parquet")
    raw.repartition(3).write.parquet(f"{landing}/erp_stock.parquet")
    whole, parts = (maintain_clean_table(spark, folder, "erp", state_root=tempfile.mkdtemp(prefix="state-")).count()
                    for folder in (sf001, landing))
    assert whole == parts > 0
