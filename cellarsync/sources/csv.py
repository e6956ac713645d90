"""CSV extracts and exports.

The dialect is the spreadsheet one: header row, comma separator, values with
commas, quotes or line breaks quoted, inner quotes doubled, null as an empty
unquoted field and empty text as ``""``.  Spark's writer trims values by
default; both trim options are turned off so spaces survive the round trip.
Timestamps keep microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "﻿"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

DIALECT = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, order_by: list | None = None, bom: bool = False,
              single_file: bool = False) -> None:
    """Write ``df`` as CSV under ``path``, replacing earlier output.

    ``order_by`` range-partitions and sorts, so part files read in name order
    give the rows in that order.  ``bom`` starts each part file with a UTF-8
    byte-order mark (written as the first character of the header).
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    if single_file:
        out = out.coalesce(1)
    if bom:
        first = out.columns[0]
        out = out.withColumnRenamed(first, BOM + first)
    out.write.mode("overwrite").options(**DIALECT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str, multiline: bool = True) -> DataFrame:
    """Read CSV with a declared schema; header names are not trusted, so a BOM is harmless.

    A record that doesn't fit the schema stops the read.
    """
    # An unquoted empty field reads as null; a sentinel null marker keeps a quoted "" as empty text.
    reader = spark.read.options(**DIALECT).option("multiLine", str(multiline).lower()).option("nullValue", "\u0000")
    reader = reader.option("enforceSchema", "true").option("mode", "FAILFAST")
    df = reader.schema(schema).csv(path)
    first = df.columns[0]
    if df.schema[first].dataType.simpleString() == "string":
        df = df.withColumn(first, F.regexp_replace(F.col(first), "^" + BOM, ""))
    return df
