"""Profiles and audit figures of the raw extracts and of each stage.

Every figure is a small aggregation over a whole table, so each table is
scanned once per report and only one-row or few-row results move.  Figures
about samples ("the first ten unreadable values") use a per-group
``row_number`` limit, which Spark applies partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarsync.functions.frames import with_row
from cellarsync.functions.ranking import global_row_number
from cellarsync.functions.text import SQL_TRIM, normalize_text, unreadable_number
from cellarsync.operators.clean import (
    candidates_erp, erp_valid, link_valid, web_valid, candidates_links, candidates_web, type_erp,
    type_links, type_web,
)
from cellarsync.sources.extracts import REQUIRED_COLUMNS, SOURCES, Extracts, business_columns

# Numeric raw columns checked for unreadable values, per source.
NUMERIC_COLUMNS = {
    "erp": ["product_id", "onsale_web", "price", "stock_quantity"],
    "shop": ["total_sales", "rating_count", "average_rating"],
    "links": ["product_id"],
}


def _stack(df: DataFrame, pairs: list[tuple[str, str]], names: tuple[str, str]) -> DataFrame:
    """Unpivot a one-row frame: ``pairs`` are (label, column) and become rows."""
    body = ", ".join(f"'{label}', CAST(`{col}` AS BIGINT)" for label, col in pairs)
    return df.selectExpr(f"stack({len(pairs)}, {body}) AS ({names[0]}, {names[1]})")


def input_manifest(ex: Extracts) -> DataFrame:
    """Row count, column count and business column names per raw source."""
    out = None
    for source in SOURCES:
        df = ex.by_source(source)
        cols = business_columns(df)
        row = df.agg(F.count("*").alias("rows")).select(
            F.lit(source).alias("source"), "rows", F.lit(len(cols)).cast("bigint").alias("columns"),
            F.array(*[F.lit(c) for c in cols]).alias("column_names"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def _shop_products_raw(shop: DataFrame) -> DataFrame:
    return shop.filter(F.col("post_type") == "product")


def row_fingerprint(cols: list[str]) -> F.Column:
    """SHA-256 of a row's business cells in a canonical JSON encoding.

    Counting distinct fingerprints instead of distinct rows shuffles 32 bytes per
    row rather than every cell (shop rows carry kilobytes of HTML).  Null cells
    are omitted from the encoding and strings are quoted, so different rows
    encode differently; a SHA-256 collision among even 10^12 rows has
    probability below 10^-50.
    """
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def raw_duplicate_rows(ex: Extracts) -> DataFrame:
    """Surplus rows per source: on the raw key, and over all business columns."""
    out = None
    for source, (_, key) in SOURCES.items():
        df = ex.by_source(source)
        keyed = _shop_products_raw(df) if source == "shop" else df
        key_part = keyed.agg((F.count("*") - F.count_distinct(F.struct(key))).alias("key_surplus"))
        cols = business_columns(df)
        row_part = df.agg((F.count("*") - F.count_distinct(row_fingerprint(cols))).alias("row_surplus"))
        row = key_part.transform(with_row, row_part).select(F.lit(source).alias("source"), "key_surplus", "row_surplus")
        out = row if out is None else out.unionByName(row)
    return out


def duplicate_keys(ex: Extracts) -> DataFrame:
    """Distinct raw key values occurring in two or more rows, per source."""
    out = None
    for source, (_, key) in SOURCES.items():
        df = ex.by_source(source)
        keyed = _shop_products_raw(df) if source == "shop" else df
        row = (
            keyed.groupBy(key).agg(F.count("*").alias("_n"))
            .agg(F.count_if(F.col("_n") > 1).alias("duplicated_keys"))
            .select(F.lit(source).alias("source"), "duplicated_keys")
        )
        out = row if out is None else out.unionByName(row)
    return out


def missing_value_profile(ex: Extracts) -> DataFrame:
    """Null cells per business column of each raw source, columns with none left out."""
    out = None
    for source in SOURCES:
        df = ex.by_source(source)
        cols = business_columns(df)
        counts = df.agg(F.count("*").alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = counts.select(
            F.lit(source).alias("source"), "_rows",
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_cells")) for c in cols])).alias("e"),
        ).select("source", "e.column_name", "e.null_cells", "_rows")
        row = long.filter(F.col("null_cells") > 0).select(
            "source", "column_name", "null_cells", F.try_divide(F.col("null_cells"), F.col("_rows")).alias("null_share")
        )
        out = row if out is None else out.unionByName(row)
    return out


def unreadable_cells(ex: Extracts) -> DataFrame:
    """One row per present-but-unreadable numeric cell, with its source position."""
    out = None
    for source, cols in NUMERIC_COLUMNS.items():
        df = ex.by_source(source)
        cells = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                     unreadable_number(c, SQL_TRIM).alias("bad"))
            for c in cols
        ])
        rows = df.select(
            F.lit(source).alias("source"), "source_file", "source_row",
            F.explode(F.filter(cells, lambda s: s["bad"])).alias("e"),
        ).select("source", "e.column_name", "source_file", "source_row", "e.raw_value")
        out = rows if out is None else out.unionByName(rows)
    return out


def bad_value_samples(ex: Extracts, n: int = 10) -> DataFrame:
    """The first ``n`` unreadable values per source and column, in source order."""
    w = Window.partitionBy("source", "column_name").orderBy("source_file", "source_row")
    return (
        unreadable_cells(ex)
        .withColumn("sample_rank", F.row_number().over(w).cast("bigint"))
        .filter(F.col("sample_rank") <= n)
        .select("source", "column_name", "sample_rank", "source_file", "source_row", "raw_value")
    )


def coercion_report(ex: Extracts, n: int = 10) -> DataFrame:
    """Present and unreadable counts per numeric column, with the first ``n`` failures."""
    counts = None
    for source, cols in NUMERIC_COLUMNS.items():
        df = ex.by_source(source)
        agg = df.agg(*[
            F.struct(
                F.count_if(normalize_text(c, SQL_TRIM).isNotNull()).alias("present"),
                F.count_if(unreadable_number(c, SQL_TRIM)).alias("failed"),
            ).alias(c)
            for c in cols
        ])
        long = agg.select(F.explode(F.array(*[
            F.struct(F.lit(source).alias("source"), F.lit(c).alias("column_name"),
                     F.col(c)["present"].alias("present"), F.col(c)["failed"].alias("failed"))
            for c in cols
        ])).alias("e")).select("e.*")
        counts = long if counts is None else counts.unionByName(long)
    samples = (
        bad_value_samples(ex, n)
        .groupBy("source", "column_name")
        .agg(F.array_sort(F.collect_list(F.struct("sample_rank", "raw_value"))).alias("_s"))
        .select("source", "column_name", F.transform("_s", lambda s: s["raw_value"]).alias("samples"))
    )
    return counts.join(samples, ["source", "column_name"], "left").select(
        "source", "column_name", "present", "failed",
        F.coalesce("samples", F.array().cast("array<string>")).alias("samples"),
    )


def invalid_flags(ex: Extracts) -> DataFrame:
    """Every raw row with its source, file and whether validation drops it."""
    erp = type_erp(ex.erp).select(F.lit("erp").alias("source"), "source_file", (~erp_valid()).alias("invalid"))
    links = type_links(ex.links).select(F.lit("links").alias("source"), "source_file", (~link_valid()).alias("invalid"))
    web = type_web(ex.shop).select(
        F.lit("shop").alias("source"), "source_file",
        ((F.col("post_type") == "product") & ~web_valid()).alias("invalid"),
    )
    return erp.unionByName(web).unionByName(links)


def invalid_row_counts(ex: Extracts, consolidated: DataFrame) -> DataFrame:
    """Rows dropped by validation per source, and consolidated rows unfit for revenue."""
    per_source = invalid_flags(ex).groupBy("source").agg(F.count_if("invalid").alias("invalid_rows"))
    revenue = consolidated.agg(
        F.count_if((F.col("price") < 0) | (F.col("total_sales") < 0)).alias("invalid_rows")
    ).select(F.lit("revenue").alias("source"), "invalid_rows")
    return per_source.unionByName(revenue)


def negative_value_counts(erp: DataFrame, web: DataFrame) -> DataFrame:
    return erp.agg(
        F.count_if(F.col("price") < 0).alias("negative_price"),
        F.count_if(F.col("stock_quantity") < 0).alias("negative_stock"),
    ).transform(with_row, web.agg(F.count_if(F.col("total_sales") < 0).alias("negative_sales")))


def _surplus(df: DataFrame, key: str) -> F.Column:
    return F.count("*") - F.count_distinct(F.struct(key))


def cleaning_metrics(ex: Extracts, erp: DataFrame, web: DataFrame, links: DataFrame,
                     valid: DataFrame, consolidated: DataFrame) -> DataFrame:
    """Per-stage audit figures as long ``(stage, metric, value)`` rows."""
    erp_m = ex.erp.agg(F.count("*").alias("raw_rows")).transform(with_row, erp.agg(
        F.count("*").alias("clean_rows"),
        _surplus(erp, "product_id").alias("duplicates_remaining"),
        sum((F.count_if(F.col(c).isNull()) for c in erp.columns), F.lit(0)).alias("null_critical"),
        F.count_if(F.col("price") < 0).alias("negative_price"),
        F.count_if(F.col("stock_quantity") < 0).alias("negative_stock"),
    ))
    typed_web = type_web(ex.shop)
    web_m = typed_web.agg(
        F.count("*").alias("raw_rows"),
        F.count_if((F.col("post_type") == "product") & web_valid()).alias("products_rows_after_filter"),
        F.count_if(F.col("sku").isNull()).alias("sku_null_or_empty"),
    ).transform(with_row, web.agg(
        F.count("*").alias("clean_rows_after_dedup"),
        _surplus(web, "sku").alias("duplicates_remaining"),
        F.count_if(F.col("post_type").isNull() | (F.col("post_type") != "product")).alias("non_product_rows_after_clean"),
    ))
    link_m = ex.links.agg(F.count("*").alias("raw_rows")).transform(with_row, links.agg(
        F.count("*").alias("clean_rows"),
        _surplus(links, "product_id").alias("duplicates_remaining"),
        (F.count_if(F.col("product_id").isNull()) + F.count_if(F.col("id_web").isNull())).alias("null_keys"),
    ))
    join_m = valid.agg(F.count("*").alias("valid_rows")).transform(with_row, 
        consolidated.agg(F.count("*").alias("rows_final"))
    ).withColumn("columns", F.lit(len(consolidated.columns)))

    def long(stage: str, df: DataFrame, metrics: list[str]) -> DataFrame:
        return _stack(df, [(m, m) for m in metrics], ("metric", "value")).select(
            F.lit(stage).alias("stage"), "metric", "value")

    return (
        long("erp", erp_m, ["raw_rows", "clean_rows", "duplicates_remaining", "null_critical",
                            "negative_price", "negative_stock"])
        .unionByName(long("web", web_m, ["raw_rows", "products_rows_after_filter", "clean_rows_after_dedup",
                                         "duplicates_remaining", "sku_null_or_empty",
                                         "non_product_rows_after_clean"]))
        .unionByName(long("links", link_m, ["raw_rows", "clean_rows", "duplicates_remaining", "null_keys"]))
        .unionByName(long("join", join_m, ["valid_rows", "rows_final", "columns"]))
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; nulls equal each other, text compared exactly."""
    return df.distinct()


def duplicate_survivor_audit(ex: Extracts) -> DataFrame:
    """Keys with several valid candidates, their count and the surviving row's position."""
    pos = [F.col("source_file"), F.col("source_row")]

    def audit(source: str, cands: DataFrame, key: str, order: list) -> DataFrame:
        return (
            cands.groupBy(key)
            .agg(F.count("*").alias("candidates"), F.min(F.struct(*order)).alias("_best"))
            .filter(F.col("candidates") >= 2)
            .select(
                F.lit(source).alias("source"), F.col(key).cast("string").alias("key_value"), "candidates",
                F.col("_best.source_file").alias("survivor_file"), F.col("_best.source_row").alias("survivor_row"),
            )
        )

    erp = audit("erp", candidates_erp(ex.erp), "product_id", pos)
    web_order = [
        F.when(F.col("post_status") == "publish", 0).otherwise(1).alias("status_rank"),
        F.bitwise_not("total_sales").alias("fewest_sales"),
        *pos,
    ]
    web = audit("web", candidates_web(ex.shop), "sku", web_order)
    links = audit("links", candidates_links(ex.links).distinct(), "product_id", pos)
    return erp.unionByName(web).unionByName(links)


def _rows_per_file(ex: Extracts) -> DataFrame:
    return invalid_flags(ex).groupBy("source", "source_file").agg(
        F.count("*").alias("data_rows"), F.count_if("invalid").alias("invalid_rows")
    )


def validate_inputs(ex: Extracts) -> DataFrame:
    """Per landed file: data rows, header width, missing required columns, accepted."""
    files = ex.landed_files
    counts = _rows_per_file(ex).select(F.col("source_file").alias("file_name"), "source", "data_rows")
    required = F.create_map(*[x for s, cols in REQUIRED_COLUMNS.items()
                              for x in (F.lit(s), F.array(*[F.lit(c) for c in cols]))])
    return (
        files.join(counts, ["file_name", "source"], "left")
        .select(
            "file_name", "source",
            F.coalesce("data_rows", F.lit(0)).alias("data_rows"),
            F.size("header").cast("bigint").alias("header_columns"),
            F.filter(F.coalesce(required[F.col("source")], F.array().cast("array<string>")),
                     lambda c: ~F.array_contains(F.col("header"), c)).alias("missing_columns"),
        )
        .withColumn("accepted", (F.col("data_rows") > 0) & (F.size("missing_columns") == 0))
    )


def source_file_quality(ex: Extracts) -> DataFrame:
    """Per landed file: data rows, rows failing validation and their share."""
    counts = _rows_per_file(ex).withColumnRenamed("source_file", "file_name")
    return (
        ex.landed_files.select("file_name", "source", "landed_at")
        .join(counts, ["file_name", "source"], "left")
        .select(
            "file_name", "source", "landed_at",
            F.coalesce("data_rows", F.lit(0)).alias("data_rows"),
            F.coalesce("invalid_rows", F.lit(0)).alias("invalid_rows"),
        )
        .withColumn("invalid_share", F.when(F.col("data_rows") > 0,
                                            F.try_divide(F.col("invalid_rows"), F.col("data_rows"))))
    )


def number_in_source_order(df: DataFrame) -> DataFrame:
    """Add ``row_ordinal`` numbering rows from 1 in source order; copies take consecutive numbers."""
    return global_row_number(df, [F.col("source_file").asc(), F.col("source_row").asc()], "row_ordinal")
