"""Global row numbers without an unpartitioned window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row to one
task.  Instead the rows are range-partitioned on the full sort key, sorted
inside each partition and numbered locally; a bounded table of per-partition
counts (one row per partition) turns local numbers into global ones.  The
numbered rows are checkpointed to the session's checkpoint directory so the
local numbers and the counts come from the same materialisation even if a
task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def global_row_number(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which must be a total order."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
        .checkpoint(eager=True)
    )
    offsets = (
        numbered.groupBy("_part").agg(F.count("*").alias("_cnt"))
        .withColumn(
            "_offset",
            F.coalesce(F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .select("_part", "_offset")
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_mid", "_part", "_local", "_offset")
    )
