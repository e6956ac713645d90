"""Price statistics, outlier rules and the premium / ordinary split.

Statistics are global one-row aggregates (partial aggregation on every
executor, one tiny final merge) attached to each row through a broadcast of
that single row.  Quartiles are exact and interpolated, computed without
holding all distinct prices in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsync.functions.frames import with_row
from cellarsync.functions.quantiles import exact_quantiles
from cellarsync.operators.profiles import RANKED, Profile
from cellarsync.operators.revenue import REVENUE_COLUMNS

PREMIUM = "PREMIUM"
ORDINARY = "ORDINAIRE"

SEGMENT_COLUMNS = REVENUE_COLUMNS + [
    "mean_price", "std_price", "q1", "q3", "iqr", "z_score", "upper_fence", "segment",
]


def stats_population(revenue: DataFrame, profile: Profile = RANKED) -> DataFrame:
    """The revenue rows whose price enters the statistics under ``profile``."""
    p = F.col("unit_price")
    if profile.stats_prices == "positive":
        return revenue.filter(p > 0)
    if profile.stats_prices == "non_negative":
        return revenue.filter(p >= 0)
    return revenue.filter(p.isNotNull())


def price_stats(revenue: DataFrame, profile: Profile = RANKED) -> DataFrame:
    """One row: n_prices, mean_price and std_price (population or sample)."""
    std = F.stddev_pop if profile.ddof == 0 else F.stddev_samp
    return stats_population(revenue, profile).agg(
        F.count("unit_price").alias("n_prices"),
        F.avg("unit_price").alias("mean_price"),
        std("unit_price").alias("std_price"),
    )


def price_quartiles(revenue: DataFrame, profile: Profile = RANKED) -> DataFrame:
    """One row: exact q1, q3, iqr and both fences."""
    q = exact_quantiles(stats_population(revenue, profile), "unit_price", [0.25, 0.75], ["q1", "q3"])
    k = profile.iqr_k
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "q1", "q3", iqr.alias("iqr"),
        (F.col("q1") - k * iqr).alias("lower_fence"),
        (F.col("q3") + k * iqr).alias("upper_fence"),
    )


def zscore(price: Column, mean: Column, std: Column) -> Column:
    """(price - mean) / std, null when std is null or zero."""
    return F.when(std != 0, F.try_divide(price - mean, std))


def score(revenue: DataFrame, profile: Profile = RANKED, with_quartiles: bool = True) -> DataFrame:
    """Attach statistics, z-score, fence, both outlier flags and the segment to each row."""
    stats = price_stats(revenue, profile).drop("n_prices")
    if with_quartiles:
        stats = stats.transform(with_row, price_quartiles(revenue, profile).drop("lower_fence"))
    scored = revenue.transform(with_row, stats).withColumn(
        "z_score", zscore(F.col("unit_price"), F.col("mean_price"), F.col("std_price"))
    )
    z_flag = F.coalesce(F.col("z_score") > profile.z_threshold, F.lit(False))
    scored = scored.withColumn("is_z_outlier", z_flag)
    if with_quartiles:
        scored = scored.withColumn(
            "is_iqr_outlier", F.coalesce(F.col("unit_price") > F.col("upper_fence"), F.lit(False))
        )
    rule = F.col("is_z_outlier")
    if profile.premium_needs_fence:
        if not with_quartiles:
            return scored
        rule = rule & F.col("is_iqr_outlier")
    return scored.withColumn("segment", F.when(rule, PREMIUM).otherwise(ORDINARY))


def price_zscores(revenue: DataFrame, profile: Profile = RANKED) -> DataFrame:
    return score(revenue, profile, with_quartiles=False).select("product_id", "unit_price", "z_score", "is_z_outlier")


def iqr_outliers(revenue: DataFrame, profile: Profile = RANKED) -> DataFrame:
    fence = price_quartiles(revenue, profile).select("upper_fence")
    return revenue.transform(with_row, fence).select(
        "product_id", "unit_price", "upper_fence",
        F.coalesce(F.col("unit_price") > F.col("upper_fence"), F.lit(False)).alias("is_iqr_outlier"),
    )


def price_segments(revenue: DataFrame, profile: Profile = RANKED) -> DataFrame:
    """Every revenue row scored and labelled PREMIUM or ORDINAIRE."""
    return score(revenue, profile).select(*SEGMENT_COLUMNS)


def segment_metrics(scored: DataFrame, stats: DataFrame) -> DataFrame:
    """Counts by rule and by segment, with mean and deviation rounded to 4 places."""
    counts = scored.agg(
        F.count("*").alias("total_count"),
        F.count_if(F.col("segment") == PREMIUM).alias("premium_count"),
        F.count_if(F.col("segment") == ORDINARY).alias("ordinary_count"),
        F.count_if(F.col("z_score") > 2).alias("z_outlier_count"),
        F.count_if(F.col("unit_price") > F.col("upper_fence")).alias("iqr_outlier_count"),
    )
    return counts.transform(with_row, stats.select(
        F.round("mean_price", 4).alias("mean_price"), F.round("std_price", 4).alias("std_price")
    ))


def split_segments(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The premium and ordinary rows as two tables."""
    return scored.filter(F.col("segment") == PREMIUM), scored.filter(F.col("segment") == ORDINARY)


def score_changes(first: DataFrame, final: DataFrame) -> DataFrame:
    """Products whose presence, revenue or segment differs between two runs' scored rows."""
    def side(scored: DataFrame, name: str) -> DataFrame:
        return scored.select("product_id", F.col("revenue").alias(f"{name}_revenue"),
                             F.col("segment").alias(f"{name}_segment"))

    both = side(first, "first").join(side(final, "final"), "product_id", "full")
    same = (F.col("first_revenue").eqNullSafe(F.col("final_revenue"))
            & F.col("first_segment").eqNullSafe(F.col("final_segment")))
    return both.where(~same).select("product_id", "first_revenue", "first_segment", "final_revenue", "final_segment")


def link_edit_effects(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Products whose presence, SKU, revenue or segment differs between the scored rows of two runs."""
    figures = ["sku", "revenue", "segment"]
    before = previous.select("product_id", *[F.col(c).alias(f"previous_{c}") for c in figures])
    both = before.join(current.select("product_id", *figures), "product_id", "full")
    same = F.lit(True)
    for c in figures:
        same = same & F.col(c).eqNullSafe(F.col(f"previous_{c}"))
    return both.where(~same).select("product_id", *[f"previous_{c}" for c in figures], *figures)
