"""Links that still lack their ERP product or their shop SKU some time after they landed.

The three tables are read as streams, of which only the first landing of each link, product
and SKU is kept.  Rows may be read in any order: whether a match was in time is decided from
landing times, once all rows up to the deadline have been read.  Alerts are written as they
are raised and are never raised again, also after a restart.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellarsync.operators.clean import erp_valid, is_product, link_valid, type_erp, type_links, type_web, web_valid
from cellarsync.plans.pipeline import run_concurrently
from cellarsync.sources.layers import LayeredTable
from cellarsync.streaming.jobs import landed_stream
from cellarsync.streaming.upsert import UpsertTable, run_upsert_stream

ALERTS = "product_id bigint, id_web string, linked_at timestamp, missing_erp boolean, missing_web boolean"


def first_landings(rows: DataFrame, valid: Column, keys: list[str]) -> DataFrame:
    return rows.where(valid).groupBy(*keys).agg(F.min("landed_at").alias("best"))


def overdue_links(links: DataFrame, products: DataFrame, skus: DataFrame, hours: int, until: datetime | None) -> DataFrame:
    """Links (product_id, id_web, best) whose product or SKU didn't land within ``hours``, as far as due before ``until``."""
    due = F.col("linked_at") + F.make_dt_interval(hours=F.lit(hours))
    rows = links.withColumnRenamed("best", "linked_at").where(F.lit(True) if until is None else due < F.lit(until))
    found = (rows.join(products.withColumnRenamed("best", "erp_at"), "product_id", "left")
             .join(skus.select(F.col("sku").alias("id_web"), F.col("best").alias("web_at")), "id_web", "left"))
    late = {f"missing_{side}": ~F.coalesce(F.col(f"{side}_at") <= due, F.lit(False)) for side in ("erp", "web")}
    return found.withColumns(late).where("missing_erp OR missing_web").select(
        "product_id", "id_web", "linked_at", "missing_erp", "missing_web")


def follow_overdue_links(spark: SparkSession, landing: str, state_root: str, hours: int = 24, until: datetime | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Read what has landed since the last call, raise the alerts that are due, and return all alerts so far.

    ``until`` is the time up to which every landing is there to be read; links whose time runs out
    later wait for another call.  Without it, all links have had their time.
    """
    sources = {"erp_stock": (type_erp, erp_valid(), ["product_id"]), "shop_posts": (type_web, is_product() & web_valid(), ["sku"]),
               "product_links": (type_links, link_valid(), ["product_id", "id_web"])}

    def follow(name: str) -> DataFrame:
        read, valid, keys = sources[name]
        table = UpsertTable(spark, f"{state_root}/first_{name}", keys)
        rows = read(landed_stream(spark, landing, name, files_per_batch=files_per_batch), keep=("landed_at",))
        run_upsert_stream(first_landings(rows, valid, keys), table, f"{state_root}/_checkpoints/first_{name}")
        return table.read()

    products, skus, links = run_concurrently([lambda n=name: follow(n) for name in sources])
    alerts = LayeredTable(spark, f"{state_root}/overdue", ["product_id", "id_web"], StructType.fromDDL(ALERTS))
    raised = alerts.read()
    new = overdue_links(links, products, skus, hours, until).join(raised, ["product_id", "id_web"], "left_anti")
    alerts.write(new, alerts.next_layer())
    alerts.compact()
    return alerts.read()
