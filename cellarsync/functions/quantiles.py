"""Exact interpolated quantiles without gathering every value in one task.

Spark's ``percentile`` keeps a map of every distinct value in the single task
that merges the aggregate.  Here the work is spread out instead:

1. count each distinct value (partial aggregation before the shuffle) and
   checkpoint that table, so the branches below read it instead of
   recomputing the input;
2. give each distinct value a bucket on a log-scaled, equal-width grid and
   total the rows per bucket (at most ``buckets`` rows);
3. prefix-sum the bucket totals (a window over the bounded bucket table) to
   find which buckets hold the target ranks;
4. rank distinct values only inside those few buckets, partitioned by bucket,
   and read the values at ranks ``floor(p(n-1))`` and ``ceil(p(n-1))``.

The result equals linear interpolation between closest ranks (``percentile``
and ``QUANTILE_CONT``); nothing larger than the bucket table is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarsync.functions.frames import with_row


def _log_scale(v: Column) -> Column:
    return F.signum(v) * F.log1p(F.abs(v))


def _targets(spark, probs: list[float], n: DataFrame) -> DataFrame:
    """For each probability, the two ranks around p(n-1) and the interpolation weight."""
    targets = spark.createDataFrame([(i, float(p)) for i, p in enumerate(probs)], "qi int, p double")
    targets = targets.transform(with_row, n)
    pos = F.col("p") * (F.col("n") - 1)
    return targets.select(
        "qi", (pos - F.floor(pos)).alias("frac"),
        F.explode(F.array(
            F.struct(F.lit(0).alias("side"), F.floor(pos).cast("bigint").alias("r")),
            F.struct(F.lit(1).alias("side"), F.ceil(pos).cast("bigint").alias("r")),
        )).alias("t"),
    ).select("qi", "frac", "t.side", "t.r")


def _interpolate(picked: DataFrame, names: list[str]) -> DataFrame:
    per_q = picked.groupBy("qi").agg(
        F.first("frac").alias("frac"),
        F.max(F.when(F.col("side") == 0, F.col("v"))).alias("v_lo"),
        F.max(F.when(F.col("side") == 1, F.col("v"))).alias("v_hi"),
    ).select("qi", (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("q"))
    return per_q.agg(*[F.max(F.when(F.col("qi") == i, F.col("q"))).alias(n) for i, n in enumerate(names)])


def exact_quantiles(values: DataFrame, column: str, probs: list[float], names: list[str],
                    buckets: int = 4096) -> DataFrame:
    """One row: the exact quantile of ``column`` for each probability, named ``names``.

    Nulls are ignored.  Every output is null when there is no value.
    """
    spark = values.sparkSession
    vc = (
        values.select(F.col(column).cast("double").alias("v"))
        .filter(F.col("v").isNotNull())
        .groupBy("v").agg(F.count("*").alias("c"))
        .checkpoint(eager=True)
    )
    bounds = vc.agg(
        F.min(_log_scale(F.col("v"))).alias("lo"),
        F.max(_log_scale(F.col("v"))).alias("hi"),
        F.sum("c").alias("n"),
    )
    width = F.col("hi") - F.col("lo")
    bucket = F.when(
        width > 0,
        F.least(F.floor((_log_scale(F.col("v")) - F.col("lo")) / width * buckets), F.lit(buckets - 1)),
    ).otherwise(F.lit(0)).cast("bigint")
    vb = vc.transform(with_row, bounds).withColumn("b", bucket).select("b", "v", "c")

    per_bucket = vb.groupBy("b").agg(F.sum("c").alias("bc"))
    prefix = per_bucket.withColumn(
        "start",
        F.coalesce(F.sum("bc").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )

    targets = _targets(spark, probs, bounds.select("n"))

    hit = targets.join(
        F.broadcast(prefix),
        (F.col("r") >= F.col("start")) & (F.col("r") < F.col("start") + F.col("bc")),
    ).select("qi", "frac", "side", "r", "b", "start")

    inside = (
        vb.join(F.broadcast(hit.select("b", "start").distinct()), "b")
        .withColumn(
            "vstart",
            F.col("start") + F.coalesce(
                F.sum("c").over(Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select(F.col("b").alias("vb"), "v", "c", "vstart")
    )
    picked = hit.join(
        inside,
        (F.col("vb") == F.col("b")) & (F.col("r") >= F.col("vstart")) & (F.col("r") < F.col("vstart") + F.col("c")),
    ).select("qi", "frac", "side", "v")
    return _interpolate(picked, names)
