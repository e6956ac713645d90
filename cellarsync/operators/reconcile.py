"""Joining the three clean sources through the link table.

All joins are single-column equi-joins on ``product_id`` or ``id_web = sku``.
SKUs compare as exact text.  Semi and anti joins are written as such so the
planner never builds an outer join just to test for a match.  Adaptive
execution picks the join algorithm at run time.  It splits frequent keys where
the joined tables are read from files, as in staged runs; tables straight from
deduplication keep their partitioning, which saves a shuffle but isn't split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsync.functions.frames import with_row
from cellarsync.functions.text import ANY_WHITESPACE
from cellarsync.operators.clean import ERP_COLUMNS, LINK_COLUMNS, WEB_COLUMNS

CONSOLIDATED_COLUMNS = ERP_COLUMNS + ["id_web"] + WEB_COLUMNS
ANY_WS = ANY_WHITESPACE


def _erp_keys(erp: DataFrame) -> DataFrame:
    return erp.select("product_id").distinct()


def _web_keys(web: DataFrame) -> DataFrame:
    return web.select(F.col("sku").alias("id_web")).distinct()


def valid_links(links: DataFrame, erp: DataFrame, web: DataFrame) -> DataFrame:
    """Clean links whose product is a clean ERP product and whose SKU is a clean web SKU."""
    return (
        links.select(*LINK_COLUMNS)
        .join(_erp_keys(erp), "product_id", "left_semi")
        .join(_web_keys(web), "id_web", "left_semi")
        .select(*LINK_COLUMNS)
    )


def consolidate(erp: DataFrame, links: DataFrame, web: DataFrame) -> DataFrame:
    """ERP joined to links on product_id, then to web on id_web = sku.

    An inner join through clean links equals a join through valid links, so
    the valid-link filter is not repeated here.  A SKU named by several
    products appears once per product with its full sales.
    """
    return (
        erp.select(*ERP_COLUMNS)
        .join(links.select(*LINK_COLUMNS), "product_id")
        .join(web.select(*WEB_COLUMNS), F.col("id_web") == F.col("sku"))
        .select(*CONSOLIDATED_COLUMNS)
    )


def orphan_link_rows(links: DataFrame, erp: DataFrame, web: DataFrame) -> DataFrame:
    """Clean link rows missing the ERP side, the web side, or both."""
    flagged = (
        links.select(*LINK_COLUMNS)
        .join(_erp_keys(erp).withColumn("_in_erp", F.lit(True)), "product_id", "left")
        .join(_web_keys(web).withColumn("_in_web", F.lit(True)), "id_web", "left")
        .select(
            "product_id", "id_web",
            F.col("_in_erp").isNull().alias("missing_erp"),
            F.col("_in_web").isNull().alias("missing_web"),
        )
    )
    return flagged.filter(F.col("missing_erp") | F.col("missing_web"))


def orphan_link_keys(links: DataFrame, erp: DataFrame, web: DataFrame) -> DataFrame:
    """Distinct link keys absent from their source: set differences per side."""
    erp_side = (
        links.select("product_id").distinct()
        .join(_erp_keys(erp), "product_id", "left_anti")
        .select(F.lit("erp").alias("side"), F.col("product_id").cast("string").alias("link_key"))
    )
    web_side = (
        links.select("id_web").distinct()
        .join(_web_keys(web), "id_web", "left_anti")
        .select(F.lit("web").alias("side"), F.col("id_web").alias("link_key"))
    )
    return erp_side.unionByName(web_side)


def join_coverage(links: DataFrame, erp: DataFrame, web: DataFrame, max_web_pct: float = 5.0) -> DataFrame:
    """Orphan key counts and the web orphan percentage (keys over link rows)."""
    keys = orphan_link_keys(links, erp, web).agg(
        F.count_if(F.col("side") == "erp").alias("bad_join_erp"),
        F.count_if(F.col("side") == "web").alias("bad_join_web"),
    )
    rows = links.agg(F.count("*").alias("link_rows"))
    pct = F.coalesce(F.round(F.try_divide(F.col("bad_join_web") * 100.0, F.col("link_rows")), 2), F.lit(0.0))
    return (
        keys.transform(with_row, rows)
        .withColumn("pct_bad_web", pct.cast("double"))
        .withColumn("passed", (F.col("bad_join_erp") == 0) & (F.col("pct_bad_web") <= max_web_pct))
        .select("bad_join_erp", "bad_join_web", "link_rows", "pct_bad_web", "passed")
    )


def key_presence_matrix(erp: DataFrame, links: DataFrame, web: DataFrame) -> DataFrame:
    """How many keys sit on one side only or on both, for each key space."""

    def presence(space: str, left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        lk = left.select(F.col(key).alias("k")).distinct().withColumn("in_left", F.lit(True))
        rk = right.select(F.col(key).alias("k")).distinct().withColumn("in_right", F.lit(True))
        return (
            lk.join(rk, "k", "full")
            .groupBy(
                F.coalesce("in_left", F.lit(False)).alias("in_left"),
                F.coalesce("in_right", F.lit(False)).alias("in_right"),
            )
            .agg(F.count("*").alias("keys"))
            .select(F.lit(space).alias("key_space"), "in_left", "in_right", "keys")
        )

    return presence("product_id", erp, links, "product_id").unionByName(
        presence("sku", links, web.withColumnRenamed("sku", "id_web"), "id_web")
    )


def unmatched_erp_products(erp: DataFrame, links: DataFrame, valid: DataFrame) -> DataFrame:
    """Clean ERP products absent from valid links, with the reason."""
    return (
        erp.select("product_id", "price", "stock_quantity")
        .join(valid.select("product_id"), "product_id", "left_anti")
        .join(links.select("product_id", "id_web"), "product_id", "left")
        .select(
            "product_id",
            F.when(F.col("id_web").isNull(), "no_link").otherwise("unknown_sku").alias("reason"),
            "id_web", "price", "stock_quantity",
        )
    )


def unlinked_web_products(web: DataFrame, links: DataFrame) -> DataFrame:
    """Clean web products that no clean link names."""
    return (
        web.join(links.select(F.col("id_web").alias("sku")).distinct(), "sku", "left_anti")
        .select("sku", "post_title", "post_status", "total_sales")
    )


def shared_sku_links(valid: DataFrame, web: DataFrame, revenue: DataFrame) -> DataFrame:
    """SKUs named by two or more valid links, with the revenue counted for them."""
    per_link = valid.join(revenue.select("product_id", "revenue"), "product_id", "left")
    grouped = (
        per_link.groupBy("id_web")
        .agg(
            F.count("*").alias("products"),
            F.array_sort(F.collect_list("product_id")).alias("product_ids"),
            F.sum("revenue").alias("revenue_counted"),
        )
        .filter(F.col("products") >= 2)
    )
    return (
        grouped.join(web.select(F.col("sku").alias("id_web"), F.col("total_sales").alias("quantity")), "id_web", "left")
        .select("id_web", "products", "product_ids", "quantity", "revenue_counted")
    )


def _loose_key(col: str) -> F.Column:
    """A SKU with surrounding whitespace of any kind and a trailing '.0' removed."""
    return F.regexp_replace(F.regexp_replace(F.col(col), ANY_WHITESPACE, ""), r"\.0\z", "")


def link_key_repairs(links: DataFrame, web: DataFrame) -> DataFrame:
    """Links whose SKU matches no web SKU exactly but matches one once formatting is undone.

    Keys compare exactly elsewhere; this lists the near misses (padding, a spreadsheet's
    trailing '.0') with the web SKU they were meant for, so the link table can be fixed.
    """
    orphans = links.select(*LINK_COLUMNS).join(_web_keys(web), "id_web", "left_anti")
    web_keys = web.select(F.col("sku").alias("matching_sku")).distinct().withColumn("_k", _loose_key("matching_sku"))
    matched = orphans.withColumn("_k", _loose_key("id_web")).join(web_keys, "_k")
    spaced = (F.regexp_replace("id_web", ANY_WS, "") != F.col("id_web")) | (
        F.regexp_replace("matching_sku", ANY_WS, "") != F.col("matching_sku"))
    decimal = F.col("id_web").rlike(r"\.0\s*$") | F.col("matching_sku").rlike(r"\.0\s*$")
    repair = (F.when(spaced & decimal, "whitespace_and_decimal").when(spaced, "whitespace")
              .otherwise("trailing_decimal"))
    return matched.select("product_id", "id_web", "matching_sku", repair.alias("repair"))


def link_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Products whose set of web keys differs between two landings of the link table.

    Both take clean candidate links (product_id, id_web), in which rows can repeat.
    """
    def pairs(links: DataFrame, old: int) -> DataFrame:
        return links.select(*LINK_COLUMNS, F.lit(old).alias("_old"), F.lit(1 - old).alias("_new"))

    changed = pairs(before, 1).unionByName(pairs(after, 0)).groupBy(*LINK_COLUMNS).agg(
        F.max("_old").alias("_old"), F.max("_new").alias("_new")).where("_old != _new")
    listed = changed.groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("_old") == 1, F.col("id_web")))).alias("removed_ids"),
        F.array_sort(F.collect_list(F.when(F.col("_new") == 1, F.col("id_web")))).alias("added_ids"))
    change = (F.when(F.size("removed_ids") == 0, "added").when(F.size("added_ids") == 0, "removed")
              .otherwise("re-pointed"))
    return listed.select("product_id", change.alias("change"), "removed_ids", "added_ids")
