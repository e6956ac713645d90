"""Unit prices over time, as the ERP files landed, and the price in force at a given moment.

A product's periods come from comparing each landed price with the one before it.  The
price in force is found without pairing moments with periods: both are put into one order
of time per product, and each moment takes the last price before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarsync.operators.clean import erp_valid, link_valid, type_erp, type_links


def landed_prices(raw_erp: DataFrame) -> DataFrame:
    """(product_id, landed_at, price): what each landing states; of several rows the first in source order counts."""
    rows = type_erp(raw_erp, keep=("landed_at",)).where(erp_valid())
    first = F.min(F.struct("source_file", "source_row", "price")).alias("first")
    return rows.groupBy("product_id", "landed_at").agg(first).select("product_id", "landed_at", "first.price")


def price_history(raw_erp: DataFrame) -> DataFrame:
    """(product_id, price, valid_from, valid_to): the longest periods with one price; the current one has no end."""
    order = Window.partitionBy("product_id").orderBy("landed_at")
    changes = landed_prices(raw_erp).withColumn("before", F.lag("price").over(order)).where("before IS NULL OR before != price")
    return changes.select("product_id", "price", F.col("landed_at").alias("valid_from"),
                          F.lead("landed_at").over(order).alias("valid_to"))


def landed_links(raw_links: DataFrame) -> DataFrame:
    """(product_id, id_web, linked_at): every distinct link with the first landing of its rows."""
    rows = type_links(raw_links, keep=("landed_at",)).where(link_valid())
    return rows.groupBy("product_id", "id_web").agg(F.min("landed_at").alias("linked_at"))


def price_when_linked(raw_links: DataFrame, raw_erp: DataFrame) -> DataFrame:
    """Every link with the price in force when it landed and the current one; null where there is none.

    A price that landed at the same moment is in force.
    """
    prices = landed_prices(raw_erp).select("product_id", F.lit(None).cast("string").alias("id_web"), F.col("landed_at").alias("at"), "price")
    links = landed_links(raw_links).select("product_id", "id_web", F.col("linked_at").alias("at"), F.lit(None).cast("double").alias("price"))
    upto = Window.partitionBy("product_id").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("product_id").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Links have no price, so the last price that isn't null is the one in force.
    rows = prices.unionByName(links).select(
        "product_id", "id_web", F.col("at").alias("linked_at"),
        F.last("price", ignorenulls=True).over(upto).alias("price_then"),
        F.last("price", ignorenulls=True).over(whole).alias("price_now"))
    return rows.where("id_web IS NOT NULL")
