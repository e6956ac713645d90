"""Revenue per product and its rollups.

Revenue is unit price times units sold, per consolidated product.  Totals are
summed as ``decimal(38,10)`` so the figure does not depend on the order in
which partitions are merged.  Amounts that a decimal total can't hold are summed
as doubles beside it, so none is left out and none stops a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsync.functions.frames import with_row
from cellarsync.functions.ranking import global_row_number
from cellarsync.operators.profiles import RANKED, Profile

REVENUE_COLUMNS = ["product_id", "sku", "post_title", "unit_price", "quantity", "revenue"]
MONEY = "decimal(38,10)"
MOST_EXACT = 1e17  # 10**11 amounts below this fit into a total of type MONEY


def fit_for_revenue(profile: Profile = RANKED):
    """Rows that enter revenue: non-null price and sales, and non-negative unless kept."""
    present = F.col("price").isNotNull() & F.col("total_sales").isNotNull()
    if profile.keep_negative_revenue:
        return present
    return present & (F.col("price") >= 0) & (F.col("total_sales") >= 0)


def product_revenue(consolidated: DataFrame, profile: Profile = RANKED) -> DataFrame:
    """One row per consolidated product fit for revenue, revenue unrounded."""
    return consolidated.filter(fit_for_revenue(profile)).select(
        "product_id", "sku", "post_title",
        F.col("price").alias("unit_price"),
        F.col("total_sales").alias("quantity"),
        (F.col("price") * F.col("total_sales")).alias("revenue"),
    )


def money_sum(col: str):
    """Sum of a double money column, 0.0 when empty; order matters only to amounts of 10**17 and more."""
    exact = F.abs(F.col(col)) < MOST_EXACT
    return (F.coalesce(F.sum(F.when(exact, F.col(col).try_cast(MONEY))).cast("double"), F.lit(0.0))
            + F.coalesce(F.sum(F.when(~exact, F.col(col))), F.lit(0.0)))


def total_revenue(revenue: DataFrame) -> DataFrame:
    return revenue.agg(F.count("*").alias("rows_used"), money_sum("revenue").alias("total_revenue"))


def negative_revenue_products(consolidated: DataFrame) -> DataFrame:
    return consolidated.filter((F.col("price") < 0) | (F.col("total_sales") < 0)).select(
        "product_id", "sku", "price", "total_sales", (F.col("price") * F.col("total_sales")).alias("revenue")
    )


def revenue_order() -> list:
    """Revenue descending, ties by product_id ascending: a total order on revenue rows."""
    return [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()]


def revenue_ranking(revenue: DataFrame) -> DataFrame:
    """Every revenue row with its position by revenue descending, ties by product_id."""
    ranked = global_row_number(revenue.select(*REVENUE_COLUMNS), revenue_order(), "revenue_rank")
    return ranked.select("revenue_rank", *REVENUE_COLUMNS)


def top_revenue_products(revenue: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest-revenue products (a distributed top-k, then numbering of k rows)."""
    top = revenue.orderBy(*revenue_order()).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(*revenue_order())
    return top.select(
        F.row_number().over(w).cast("bigint").alias("revenue_rank"), "product_id", "sku", "post_title", "revenue"
    )


def core_revenue_products(revenue: DataFrame, share: float = 0.8, block: int = 100_000) -> DataFrame:
    """The fewest best sellers that bring in ``share`` of all revenue.

    Revenue is summed per block of ranks first; only blocks that begin below the share are
    then summed row by row, each in a task of its own.  Shares don't depend on the unit of
    money, so amounts too large for an exact total are all counted in a larger unit.
    """
    from pyspark.sql import Window

    unit = revenue.agg(F.greatest(F.max("revenue") / MOST_EXACT, F.lit(1.0)).alias("_unit"))
    ranked = revenue_ranking(revenue).select("revenue_rank", "product_id", "revenue").transform(with_row, unit).withColumns({
        "_block": F.floor((F.col("revenue_rank") - 1) / block), "_money": (F.col("revenue") / F.col("_unit")).try_cast(MONEY)})
    ranked = ranked.drop("_unit")
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    sums = ranked.groupBy("_block").agg(F.sum("_money").alias("_sum"))
    sums = sums.withColumn("_above", F.coalesce(F.sum("_sum").over(before), F.lit(0).cast(MONEY)))
    sums = sums.transform(with_row, sums.agg(F.sum("_sum").cast("double").alias("_total")))
    sums = sums.where(F.col("_above") < share * F.col("_total")).drop("_sum")
    within = Window.partitionBy("_block").orderBy("revenue_rank")
    taken = ranked.join(sums, "_block").withColumn("_upto", F.col("_above") + F.sum("_money").over(within))
    return taken.where((F.col("_upto") - F.col("_money")).cast("double") < share * F.col("_total")).select(
        "revenue_rank", "product_id", "revenue", (F.col("_upto").cast("double") / F.col("_total")).alias("cumulative_share"))


def revenue_by_product_grouped(revenue: DataFrame) -> DataFrame:
    """Group by (product_id, post_title): first price, summed units and revenue."""
    return (
        revenue.filter(F.col("product_id").isNotNull() & F.col("post_title").isNotNull())
        .groupBy("product_id", "post_title")
        .agg(
            F.min(F.struct(F.col("product_id"), F.col("sku"), F.col("unit_price"))).getField("unit_price").alias("unit_price"),
            F.sum("quantity").alias("quantity"),
            F.sum("revenue").alias("revenue"),
        )
    )


def revenue_by_segment(segments: DataFrame) -> DataFrame:
    """Products, units and revenue per segment with the segment's revenue share."""
    per = segments.groupBy("segment").agg(
        F.count("*").alias("products"),
        F.sum("quantity").alias("quantity"),
        F.sum("revenue").alias("revenue"),
        F.avg("unit_price").alias("mean_unit_price"),
    )
    total = segments.agg(F.sum("revenue").alias("_total"))
    return per.transform(with_row, total).select(
        "segment", "products", "quantity", "revenue",
        F.when(F.col("_total") != 0, F.try_divide(F.col("revenue"), F.col("_total"))).alias("revenue_share"),
        "mean_unit_price",
    )


def survivor_range(erp_rows: DataFrame, link_rows: DataFrame, web: DataFrame, revenue: DataFrame) -> DataFrame:
    """Products whose revenue depends on which of their valid ERP and link rows is kept, with the range it lies in.

    ``erp_rows`` and ``link_rows`` are the rows that cleaning chooses from, ``web`` and ``revenue``
    the chosen web rows and the resulting revenue.  A product's price and the sales of a SKU that
    it may be linked to can be combined freely, so the extremes of both give those of revenue.
    Negative prices or sales and unknown SKUs mean no revenue.
    """
    earns = F.col("price") >= 0
    prices = erp_rows.groupBy("product_id").agg(
        F.min(F.when(earns, F.col("price"))).alias("low_price"), F.max(F.when(earns, F.col("price"))).alias("high_price"),
        F.max(~earns).alias("no_price"))
    sales = web.select(F.col("sku").alias("id_web"), F.when(F.col("total_sales") >= 0, F.col("total_sales")).alias("sold"))
    sold = link_rows.select("product_id", "id_web").distinct().join(sales, "id_web", "left").groupBy("product_id").agg(
        F.min("sold").alias("low_sales"), F.max("sold").alias("high_sales"), F.max(F.col("sold").isNull()).alias("no_sales"))
    low = F.when(F.col("no_price") | F.col("no_sales"), 0.0).otherwise(F.col("low_price") * F.col("low_sales"))
    high = F.coalesce(F.col("high_price") * F.col("high_sales"), F.lit(0.0))
    ranges = prices.join(sold, "product_id").select("product_id", low.alias("lowest_revenue"), high.alias("highest_revenue"))
    return ranges.where("lowest_revenue != highest_revenue").join(revenue.select("product_id", "revenue"), "product_id", "left").select(
        "product_id", F.coalesce("revenue", F.lit(0.0)).alias("revenue"), "lowest_revenue", "highest_revenue")
