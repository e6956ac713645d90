"""The raw extracts of one catalog run, as landed Parquet tables.

Each table keeps its landing columns (``source_file``, ``source_row``,
``landed_at`` and a line id), and every business cell is untyped text.
Source order is ``(source_file, source_row)``: it decides which duplicate
survives wherever the rules say "first".
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarsync.session import materialize
from cellarsync.sources.workbook import read_workbook_headers, read_workbooks

ERP = "erp_stock"
SHOP = "shop_posts"
LINKS = "product_links"
LANDED_FILES = "landed_files"
RUN_TARGETS = "run_targets"
PREVIOUS_LINKS = "previous_links"  # the link table as it landed a month earlier

# Landing columns added when a sheet row is staged; not business data.
LANDING_COLUMNS = ("erp_line_id", "shop_line_id", "source_file", "source_row", "landed_at")
SOURCE_ORDER = ("source_file", "source_row")

# Short source names used in audit records, with the table and key of each.
SOURCES = {"erp": (ERP, "product_id"), "shop": (SHOP, "sku"), "links": (LINKS, "product_id")}

# Required business columns per source, in the order they are reported.
REQUIRED_COLUMNS = {
    "erp": ["product_id", "onsale_web", "price", "stock_quantity", "stock_status"],
    "shop": ["sku", "post_title", "post_type", "total_sales"],
    "links": ["product_id", "id_web"],
}


_LANDING = "source_file string, source_row bigint, landed_at timestamp"
_SHOP_CELLS = [
    "post_id", "post_author", "post_date", "post_date_gmt", "post_content", "post_title", "post_excerpt",
    "post_status", "comment_status", "ping_status", "post_password", "post_name", "post_modified",
    "post_modified_gmt", "post_parent", "guid", "menu_order", "post_type", "post_mime_type", "comment_count",
    "sku", "virtual", "downloadable", "rating_count", "average_rating", "total_sales", "tax_status", "tax_class",
]

# Declared layout of each landed table: every business cell is text.  Declaring it
# avoids schema inference when a job is planned, and a column missing from some
# files reads as null instead of failing.
SCHEMAS = {
    ERP: f"erp_line_id bigint, {_LANDING}, product_id string, onsale_web string, price string, "
         "stock_quantity string, stock_status string",
    SHOP: f"shop_line_id bigint, {_LANDING}, " + ", ".join(f"{c} string" for c in _SHOP_CELLS),
    LINKS: f"{_LANDING}, product_id string, id_web string",
    PREVIOUS_LINKS: f"{_LANDING}, product_id string, id_web string",
    LANDED_FILES: "file_name string, source string, landed_at timestamp, sheet_name string, byte_size bigint, "
                  "header array<string>",
    RUN_TARGETS: "metric string, expected double",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Open ``root/<name>.parquet`` with its declared layout (inferred for other tables)."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Extracts:
    """The three raw extracts plus the landing log and business targets.

    Tables are opened on first use, so a job lists and reads only the files
    it needs.  Without ``with_logs`` the landing log and targets are absent.
    """

    def __init__(self, spark: SparkSession, root: str, with_logs: bool = True):
        self.spark = spark
        self.root = root
        self.with_logs = with_logs

    @cached_property
    def erp(self) -> DataFrame:
        return read_table(self.spark, self.root, ERP)

    @cached_property
    def shop(self) -> DataFrame:
        return read_table(self.spark, self.root, SHOP)

    @cached_property
    def links(self) -> DataFrame:
        return read_table(self.spark, self.root, LINKS)

    @cached_property
    def landed_files(self) -> DataFrame | None:
        return read_table(self.spark, self.root, LANDED_FILES) if self.with_logs else None

    @cached_property
    def run_targets(self) -> DataFrame | None:
        return read_table(self.spark, self.root, RUN_TARGETS) if self.with_logs else None

    def by_source(self, source: str) -> DataFrame:
        return {"erp": self.erp, "shop": self.shop, "links": self.links}[source]


def read_extracts(spark: SparkSession, root: str, with_logs: bool = True) -> Extracts:
    """Open the raw extracts stored under ``root`` (each table read on first use)."""
    return Extracts(spark, root, with_logs)


class LandedWorkbooks(Extracts):
    """The three extracts from a folder of spreadsheet workbooks, told apart by their file names.

    Each workbook is parsed once, into a table that all later steps read.
    """

    PATTERNS = {"erp": "erp*.xlsx", "shop": "shop*.xlsx", "links": "links*.xlsx"}

    def _rows(self, source: str) -> DataFrame:
        cells = {"erp": REQUIRED_COLUMNS["erp"], "shop": _SHOP_CELLS, "links": REQUIRED_COLUMNS["links"]}[source]
        return materialize(read_workbooks(self.spark, self.root, cells, self.PATTERNS[source]), f"landed-{source}")

    @cached_property
    def erp(self) -> DataFrame:
        return self._rows("erp")

    @cached_property
    def shop(self) -> DataFrame:
        return self._rows("shop")

    @cached_property
    def links(self) -> DataFrame:
        return self._rows("links")

    @cached_property
    def landed_files(self) -> DataFrame:
        out = None
        for source, pattern in self.PATTERNS.items():
            part = read_workbook_headers(self.spark, self.root, pattern).withColumn("source", F.lit(source))
            out = part if out is None else out.unionByName(part)
        return materialize(out, "landed-files")

    run_targets = None


def business_columns(df: DataFrame) -> list[str]:
    """Columns of a raw extract other than the landing columns, in table order."""
    return [c for c in df.columns if c not in LANDING_COLUMNS]
