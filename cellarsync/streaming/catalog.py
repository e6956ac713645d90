"""The consolidated catalog, kept current while spreadsheet workbooks land in a folder.

The folder is one stream of files.  Every micro-batch is a delivery to the maintained
catalog: the batch's workbooks are decoded once, told apart by their names, and merged.
The stream's checkpoint knows which files were taken, and a batch that is repeated after a
stop has the same number, for which a merge is safe to repeat.  Rows that landed in any
order give the same catalog, because cleaning chooses by source order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarsync.operators.clean import ERP_COLUMNS, LINK_COLUMNS, WEB_COLUMNS
from cellarsync.plans.deliveries import MaintainedCatalog
from cellarsync.session import materialize
from cellarsync.sources.extracts import Extracts
from cellarsync.sources.workbook import decode_workbooks, stream_workbook_files

# Sources by the beginning of a workbook's name, with the cells that cleaning reads.
PREFIXES = {"erp": ERP_COLUMNS, "shop": WEB_COLUMNS, "links": LINK_COLUMNS}


def workbook_extracts(files: DataFrame) -> Extracts:
    """The three extracts held by workbooks that are given as (path, content)."""
    columns = list(dict.fromkeys(c for cells in PREFIXES.values() for c in cells))
    rows = materialize(decode_workbooks(files, columns), "landed-rows")
    extracts = Extracts(files.sparkSession, "", with_logs=False)
    for source, cells in PREFIXES.items():
        extracts.__dict__[source] = rows.where(F.col("source_file").startswith(source)).select("source_file", "source_row", *cells)
    return extracts


def follow_workbooks(spark: SparkSession, folder: str, state_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Merge all workbooks under ``folder`` that haven't been merged yet; return the catalog.

    State and catalog lie under ``state_root``; a later call goes on where this one ended.
    """
    catalog = MaintainedCatalog(spark, f"{state_root.rstrip('/')}/catalog")
    query = (
        stream_workbook_files(spark, folder, files_per_batch).writeStream
        .foreachBatch(lambda files, number: catalog.merge(workbook_extracts(files), number))
        .option("checkpointLocation", f"{state_root.rstrip('/')}/_checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return catalog.catalog()
