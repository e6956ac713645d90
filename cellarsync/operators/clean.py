"""Typing, validation and deduplication of the three raw extracts.

Each source goes through three steps: *type* (read every cell by the profile's
reading rules), *validate* (drop rows missing a required field) and *dedup*
(one row per key).  ``candidates_*`` return the typed, validated rows with
their source position, before one row per key is chosen; ``clean_*`` return
the final stage.  Under ``FIRST_SEEN`` dedup runs before validation, so a bad
first row loses its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsync.functions.text import parse_double, parse_timestamp, parse_whole
from cellarsync.operators.dedup import keep_first, published_first
from cellarsync.operators.profiles import RANKED, Profile

ERP_COLUMNS = ["product_id", "onsale_web", "price", "stock_quantity", "stock_status"]
WEB_COLUMNS = [
    "sku", "post_title", "post_status", "post_type", "total_sales", "average_rating",
    "rating_count", "tax_status", "tax_class", "post_date", "post_modified", "post_name",
]
# Web cells passed through as raw text.
WEB_PASSTHROUGH = ["tax_status", "tax_class", "post_date", "post_modified", "post_name"]
LINK_COLUMNS = ["product_id", "id_web"]
POSITION = ["source_file", "source_row"]


def _all_present(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _col_or_null(df: DataFrame, name: str) -> Column | str:
    """A raw column by name, or a null text column when the extract lacks it."""
    return name if name in df.columns else F.lit(None).cast("string")


# ---------------------------------------------------------------- typing ---

def type_erp(raw: DataFrame, profile: Profile = RANKED, keep: tuple[str, ...] = ()) -> DataFrame:
    r = profile.erp_text
    count = (lambda c: parse_double(c, r)) if profile.fractional_counts_erp else (lambda c: parse_whole(c, r))
    return raw.select(
        parse_whole(_col_or_null(raw, "product_id"), r).alias("product_id"),
        count(_col_or_null(raw, "onsale_web")).alias("onsale_web"),
        parse_double(_col_or_null(raw, "price"), r).alias("price"),
        count(_col_or_null(raw, "stock_quantity")).alias("stock_quantity"),
        r.apply(_col_or_null(raw, "stock_status")).alias("stock_status"),
        *POSITION,
        *keep,
    )


def type_web(raw: DataFrame, profile: Profile = RANKED, keep: tuple[str, ...] = ()) -> DataFrame:
    o = profile.web_other_text
    sales = parse_double if profile.fractional_sales else parse_whole
    return raw.select(
        profile.web_key_text.apply(_col_or_null(raw, "sku")).alias("sku"),
        profile.web_key_text.apply(_col_or_null(raw, "post_title")).alias("post_title"),
        profile.web_status_text.apply(_col_or_null(raw, "post_status")).alias("post_status"),
        profile.web_type_text.apply(_col_or_null(raw, "post_type")).alias("post_type"),
        sales(_col_or_null(raw, "total_sales"), o).alias("total_sales"),
        parse_double(_col_or_null(raw, "average_rating"), o).alias("average_rating"),
        parse_whole(_col_or_null(raw, "rating_count"), o).alias("rating_count"),
        *[_web_passthrough(raw, c, profile) for c in WEB_PASSTHROUGH],
        *POSITION,
        *keep,
    )


def type_links(raw: DataFrame, profile: Profile = RANKED, keep: tuple[str, ...] = ()) -> DataFrame:
    r = profile.link_text
    return raw.select(
        parse_whole(_col_or_null(raw, "product_id"), r).alias("product_id"),
        r.apply(_col_or_null(raw, "id_web")).alias("id_web"),
        *POSITION,
        *keep,
    )


def _web_passthrough(raw: DataFrame, name: str, profile: Profile) -> Column:
    """Web cells kept as raw text, except dates when the profile coerces them."""
    if name not in raw.columns:
        return F.lit(None).cast("string").alias(name)
    if profile.coerce_dates and name in ("post_date", "post_modified"):
        return parse_timestamp(name, profile.web_other_text).alias(name)
    return F.col(name).alias(name)


# ------------------------------------------------------------ validation ---

def erp_valid() -> Column:
    return _all_present(ERP_COLUMNS)


def link_valid() -> Column:
    return _all_present(LINK_COLUMNS)


def web_valid() -> Column:
    return _all_present(["sku", "post_title", "total_sales"])


def is_product() -> Column:
    return F.col("post_type") == "product"


def candidates_erp(raw: DataFrame, profile: Profile = RANKED) -> DataFrame:
    """Typed ERP rows with every required field, with source position."""
    return type_erp(raw, profile).filter(erp_valid())


def candidates_web(raw: DataFrame, profile: Profile = RANKED) -> DataFrame:
    """Typed product posts with SKU, title and sales, with source position."""
    return type_web(raw, profile).filter(is_product() & web_valid())


def candidates_links(raw: DataFrame, profile: Profile = RANKED) -> DataFrame:
    """Typed link rows with both keys, with source position."""
    return type_links(raw, profile).filter(link_valid())


# ----------------------------------------------------------- clean stage ---

def web_survivor_order(profile: Profile) -> list[Column]:
    if profile.web_survivor_ranked:
        return published_first(F.col("post_status"), F.col("total_sales"))
    return [F.col("source_file").asc(), F.col("source_row").asc()]


def clean_erp(raw: DataFrame, profile: Profile = RANKED, keep_position: bool = False) -> DataFrame:
    """One typed row per ERP product."""
    typed = type_erp(raw, profile)
    if profile.dedup_before_validate:
        out = keep_first(typed, ["product_id"]).filter(erp_valid())
    else:
        out = keep_first(typed.filter(erp_valid()), ["product_id"])
    return out.select(*ERP_COLUMNS, *(POSITION if keep_position else []))


def clean_web(raw: DataFrame, profile: Profile = RANKED, keep_position: bool = False) -> DataFrame:
    """One product post per SKU."""
    typed = type_web(raw, profile).filter(is_product())
    order = web_survivor_order(profile)
    if profile.dedup_before_validate:
        out = keep_first(typed, ["sku"], order).filter(web_valid())
    else:
        out = keep_first(typed.filter(web_valid()), ["sku"], order)
    return out.select(*WEB_COLUMNS, *(POSITION if keep_position else []))


def clean_links(raw: DataFrame, profile: Profile = RANKED, keep_position: bool = False) -> DataFrame:
    """One link per ERP product; rows landed twice act as one."""
    typed = type_links(raw, profile)
    if profile.dedup_before_validate:
        out = keep_first(typed, ["product_id"]).filter(link_valid())
    else:
        out = keep_first(typed.filter(link_valid()), ["product_id"])
    return out.select(*LINK_COLUMNS, *(POSITION if keep_position else []))
