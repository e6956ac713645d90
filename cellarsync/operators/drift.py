"""Compare each landed file's prices with those of all earlier files.

The measure is the greatest distance between two distribution functions (the two-sample
Kolmogorov-Smirnov statistic).  It needs, for each price of a file, the number of earlier
prices up to it.  Comparing every file with all earlier ones would take the square of the
number of files.  Instead files are numbered in the order of landing and halved again and
again: the files before number k are the left halves next to the halves that k lies in, one
for each binary digit 1 of k.  Each price is counted once per level, in running totals over
rows that are sorted across partitions, so no task holds all prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarsync.functions.ranking import global_row_number
from cellarsync.functions.text import parse_double
from cellarsync.operators.profiles import RANKED
from cellarsync.session import materialize


def running_total(rows: DataFrame, group: list[str], order: str, value: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` in the row's ``group`` up to and including its ``order``.

    A group may hold any share of the rows: they are range-partitioned, and totals per
    partition carry over.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    parts = materialize(rows.repartitionByRange(n, *group, order).withColumn("_part", F.spark_partition_id()), "ranges")
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.groupBy(*group, "_part").agg(F.sum(value).alias("_sum")).select(
        *group, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carried"))
    within = Window.partitionBy("_part", *group).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (parts.join(carried, [*group, "_part"]).withColumn(name, F.col("_carried") + F.sum(value).over(within))
            .drop("_part", "_carried"))


def price_drift(raw_erp: DataFrame, max_drift: float = 0.1) -> DataFrame:
    """One row per file with a price above 0: how differently its prices are spread from those of earlier files.

    Files follow each other by ``landed_at``, then by name.  ``drift`` is null for the first;
    ``passed`` says whether it is at most ``max_drift``.  Nothing stops here.
    """
    price = F.when(parse_double("price", RANKED.erp_text) > 0, parse_double("price", RANKED.erp_text))
    rows = raw_erp.select("source_file", "landed_at", price.alias("price"))
    counts = materialize(rows.groupBy("source_file", "price").agg(F.count("*").alias("n"), F.min("landed_at").alias("landed_at")), "price-counts")
    files = counts.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"), F.sum(F.when(F.col("price").isNotNull(), F.col("n"))).alias("prices"))
    files = global_row_number(files.where("prices IS NOT NULL"), [F.asc("landed_at"), F.asc("source_file")], "number")
    files = running_total(files.withColumns({"k": F.col("number") - 1, "one": F.lit(1)}), ["one"], "k", "prices", "upto")
    files = materialize(files.select("source_file", "landed_at", "prices", "k", (F.col("upto") - F.col("prices")).alias("earlier")), "price-files")
    levels = max(int(files.count()) - 1, 0).bit_length()

    sized = counts.where("price IS NOT NULL").join(files.select("source_file", "k"), "source_file").select("k", "price", "n")
    halves = sized.select("k", "price", "n", F.explode(F.sequence(F.lit(0), F.lit(max(levels, 1) - 1))).alias("level"))
    right = F.expr("shiftright(k, level) & 1") == 1
    halves = halves.select("k", "price", "level", F.expr("shiftright(k, level + 1)").alias("half"), right.alias("asks"),
                           F.when(right, 0).otherwise(F.col("n")).alias("counted"))
    sums = running_total(halves, ["level", "half"], "price", "counted", "atmost")
    # Rows of a half with the same price are in one partition; what they count themselves isn't below it.
    same = Window.partitionBy("level", "half", "price")
    found = sums.withColumn("below", F.col("atmost") - F.sum("counted").over(same)).where("asks")
    found = found.groupBy("k", "price").agg(F.sum("atmost").alias("atmost"), F.sum("below").alias("below"))

    own = Window.partitionBy("k").orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a file's rows
    gaps = sized.withColumn("own", F.sum("n").over(own)).join(found, ["k", "price"]).join(files.select("k", "prices", "earlier"), "k")
    gap = F.greatest(F.abs(F.col("own") / F.col("prices") - F.col("atmost") / F.col("earlier")),
                     F.abs((F.col("own") - F.col("n")) / F.col("prices") - F.col("below") / F.col("earlier")))
    drift = gaps.groupBy("k").agg(F.max(gap).alias("drift"))
    return files.join(drift, "k", "left").select(
        "source_file", "landed_at", "prices", F.col("earlier").alias("earlier_prices"), "drift",
        F.coalesce(F.col("drift") <= max_drift, F.lit(True)).alias("passed"))
