"""Raw rows that cleaning leaves out, with the reason, for the senders of the files.

A row is left out because it is no product, because a required field can't be read, or
because another row was kept for its key.  The first two show in the row itself; only
valid rows are compared with the kept ones, by their position in the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsync.operators.clean import (
    ERP_COLUMNS, LINK_COLUMNS, POSITION, clean_erp, clean_links, clean_web, is_product, type_erp, type_links, type_web,
)
from cellarsync.sources.extracts import Extracts

WEB_REQUIRED = ["sku", "post_title", "total_sales"]


def _rejected(typed: DataFrame, required: list[str], kept: DataFrame, products_only: bool = False) -> DataFrame:
    bad = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    other = ~F.coalesce(is_product(), F.lit(False)) if products_only else F.lit(False)
    reason = F.when(other, "not_product").when(F.size(bad) > 0, "invalid")
    rows = typed.select("_raw", *POSITION, reason.alias("reason"), bad.alias("_bad"))
    unfit = rows.where("reason IS NOT NULL")
    spare = rows.where("reason IS NULL").join(kept.select(*POSITION), POSITION, "left_anti")
    none = F.array().cast("array<string>")
    return unfit.unionByName(spare).select(
        "_raw.*", F.coalesce("reason", F.lit("duplicate")).alias("reason"),
        F.when(F.col("reason") == "invalid", F.col("_bad")).otherwise(none).alias("bad_columns"))


def rejected_rows(ex: Extracts) -> dict[str, DataFrame]:
    """Per source, the raw rows that aren't kept, with reason and bad_columns (the unreadable required fields).

    Link rows that were landed twice count once.
    """
    def cells(raw: DataFrame) -> DataFrame:
        return raw.withColumn("_raw", F.struct("*"))

    return {
        "erp": _rejected(type_erp(cells(ex.erp), keep=("_raw",)), ERP_COLUMNS, clean_erp(ex.erp, keep_position=True)),
        "shop": _rejected(type_web(cells(ex.shop), keep=("_raw",)), WEB_REQUIRED, clean_web(ex.shop, keep_position=True),
                          products_only=True),
        "links": _rejected(type_links(cells(ex.links.distinct()), keep=("_raw",)), LINK_COLUMNS,
                           clean_links(ex.links, keep_position=True)),
    }
