"""Data-quality gates as data.

Each gate is a row ``(check_name, severity, observed, passed)``; the checks on
one table share one or two small aggregations.  Raising is a separate step
(:func:`enforce`) so a report can be stored, queried and only then acted on.
Only failing check rows ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsync.functions.frames import with_row
from cellarsync.operators.reconcile import join_coverage
from cellarsync.operators.segment import ORDINARY, PREMIUM

CHECK_COLUMNS = ["check_name", "severity", "observed", "passed"]
ERROR = "error"
WARNING = "warning"


class QualityGateError(RuntimeError):
    """Raised when an error-severity check fails; names every failed check."""


def _as_check_rows(observed: DataFrame, severities: dict[str, str]) -> DataFrame:
    """Turn a one-row frame of observed counts into check rows."""
    stack = ", ".join(f"'{name}', '{sev}', CAST(`{name}` AS BIGINT)" for name, sev in severities.items())
    return observed.selectExpr(f"stack({len(severities)}, {stack}) AS (check_name, severity, observed)").withColumn(
        "passed", F.col("observed") == 0
    )


def repeated_keys(df: DataFrame, key: str, alias: str) -> DataFrame:
    """One row: how many key values occur in two or more rows."""
    return df.groupBy(key).agg(F.count("*").alias("_n")).agg(F.count_if(F.col("_n") > 1).alias(alias))


def erp_checks(erp: DataFrame) -> DataFrame:
    obs = repeated_keys(erp, "product_id", "unique_product_id").transform(with_row, 
        erp.agg(
            F.count_if(F.col("price").isNull()).alias("null_price"),
            F.count_if(F.col("price") < 0).alias("negative_price"),
        )
    )
    return _as_check_rows(obs, {"unique_product_id": ERROR, "null_price": ERROR, "negative_price": WARNING})


def web_checks(web: DataFrame) -> DataFrame:
    obs = repeated_keys(web, "sku", "unique_sku").transform(with_row, 
        web.agg(
            F.count_if(F.col("post_type").isNotNull() & (F.col("post_type") != "product")).alias("non_product"),
            F.count_if(F.col("sku").isNull() | (F.col("sku") == "")).alias("null_sku"),
        )
    )
    return _as_check_rows(obs, {"unique_sku": ERROR, "non_product": ERROR, "null_sku": ERROR})


def link_checks(links: DataFrame) -> DataFrame:
    obs = repeated_keys(links, "product_id", "unique_product_id").transform(with_row, 
        links.agg(
            F.count_if(
                F.col("product_id").isNull() | F.col("id_web").isNull() | (F.col("id_web") == "")
            ).alias("null_keys")
        )
    )
    return _as_check_rows(obs, {"unique_product_id": ERROR, "null_keys": ERROR})


def join_checks(valid: DataFrame, erp: DataFrame, web: DataFrame, consolidated: DataFrame) -> DataFrame:
    no_erp = valid.join(erp.select("product_id").distinct(), "product_id", "left_anti").agg(
        F.count("*").alias("valid_without_erp"))
    no_web = valid.join(web.select(F.col("sku").alias("id_web")).distinct(), "id_web", "left_anti").agg(
        F.count("*").alias("valid_without_web"))
    diff = consolidated.agg(F.count("*").alias("_c")).transform(with_row, valid.agg(F.count("*").alias("_v"))).select(
        F.abs(F.col("_c") - F.col("_v")).alias("row_count_equal"))
    obs = no_erp.transform(with_row, no_web).transform(with_row, diff)
    return _as_check_rows(obs, {"valid_without_erp": ERROR, "valid_without_web": ERROR, "row_count_equal": ERROR})


def premium_rule(columns: list[str]):
    """The premium rule as it can be restated from a scored table's columns."""
    if "upper_fence" in columns:
        return (F.col("z_score") > 2) & (F.col("unit_price") > F.col("upper_fence"))
    if "is_iqr_outlier" in columns:
        return F.col("is_z_outlier") & F.col("is_iqr_outlier")
    return F.col("z_score") > 2


def score_checks(revenue: DataFrame, segments: DataFrame) -> DataFrame:
    rev = revenue.agg(F.count_if(F.col("revenue") < 0).alias("negative_revenue"), F.count("*").alias("_rows"))
    seg = segments.agg(
        F.count_if(F.col("segment").isin(PREMIUM, ORDINARY)).alias("_seg"),
        F.count_if(
            (F.col("segment") == PREMIUM)
            & ~F.coalesce(premium_rule(segments.columns), F.lit(False))
        ).alias("premium_rule"),
    )
    obs = rev.transform(with_row, seg).withColumn("segments_complete", F.abs(F.col("_rows") - F.col("_seg")))
    return _as_check_rows(obs, {"negative_revenue": ERROR, "segments_complete": ERROR, "premium_rule": ERROR})


def table_shape_checks(df: DataFrame, columns: list[str], min_rows: int = 1) -> DataFrame:
    """A stage holds at least ``min_rows`` rows and every expected column."""
    missing = len([c for c in columns if c not in df.columns])
    obs = df.agg(
        F.when(F.count("*") < min_rows, F.lit(min_rows) - F.count("*")).otherwise(0).alias("min_rows"),
        F.lit(missing).alias("expected_columns"),
    )
    return _as_check_rows(obs, {"min_rows": ERROR, "expected_columns": ERROR})


def dispersion_check(stats: DataFrame) -> DataFrame:
    """The price deviation used for z-scores is neither null nor zero."""
    obs = stats.select(F.when(F.coalesce(F.col("std_price"), F.lit(0.0)) == 0, 1).otherwise(0).alias("std_not_zero"))
    return _as_check_rows(obs, {"std_not_zero": ERROR})


def coverage_check(coverage: DataFrame) -> DataFrame:
    """Link keys without a counterpart, as ``join_coverage`` counts them; passes while it does."""
    return coverage.select(
        F.lit("join_coverage").alias("check_name"), F.lit(ERROR).alias("severity"),
        (F.col("bad_join_erp") + F.col("bad_join_web")).alias("observed"), "passed")


def audited_gates(run, inputs: DataFrame) -> DataFrame:
    """One row ``(check_name, observed, passed)`` per gate of an audited run.

    ``inputs`` are the checked landed files; ``run`` has the run's tables.  Counts of faults
    must be 0, row counts above 0, the share of web keys without a product 5% at most, and
    the price deviation neither null nor 0.
    """
    def keys(df: DataFrame, key: str, *required: str) -> DataFrame:
        nulls = sum((F.count_if(F.col(c).isNull()) for c in required), F.lit(0))
        return df.agg((F.count("*") - F.count_distinct(key)).alias("surplus"), nulls.alias("nulls"))

    clean = (keys(run.erp, "product_id", "product_id", "price", "stock_quantity")
             .unionByName(keys(run.web, "sku", "sku", "post_title", "total_sales"))
             .unionByName(keys(run.links, "product_id", "product_id", "id_web")))
    usable = F.count_distinct(F.when(F.col("accepted") & F.col("source").isin("erp", "shop", "links"), F.col("source")))
    one = (
        inputs.agg((F.lit(3) - usable).alias("inputs"))
        .transform(with_row, clean.agg(F.sum("surplus").alias("duplicate_keys"), F.sum("nulls").alias("missing_values")))
        .transform(with_row, join_coverage(run.links, run.erp, run.web).select(
            F.col("bad_join_erp").alias("erp_orphans"), F.col("pct_bad_web").alias("web_orphan_pct")))
        .transform(with_row, run.valid.agg(F.count("*").alias("valid_links")))
        .transform(with_row, run.consolidated.agg(F.count("*").alias("joined_rows")))
        .transform(with_row, run.revenue.agg(
            F.count("*").alias("revenue_rows"), F.count_if(F.col("revenue") < 0).alias("negative_revenue")))
        .transform(with_row, run.stats.select("std_price"))
        .transform(with_row, run.scored.agg(F.count_if(F.col("segment").isin(PREMIUM, ORDINARY)).alias("_segmented")))
        .withColumn("segments_complete", F.abs(F.col("revenue_rows") - F.col("_segmented")))
    )
    observed = F.col("observed")
    rules = {"web_orphan_pct": observed <= 5, "valid_links": observed > 0, "joined_rows": observed > 0,
             "revenue_rows": observed > 0, "std_price": F.coalesce(observed != 0, F.lit(False))}
    names = [c for c in one.columns if c != "_segmented"]
    body = ", ".join(f"'{n}', CAST(`{n}` AS DOUBLE)" for n in names)
    passed = observed == 0
    for name, rule in rules.items():
        passed = F.when(F.col("check_name") == name, rule).otherwise(passed)
    return one.selectExpr(f"stack({len(names)}, {body}) AS (check_name, observed)").withColumn("passed", passed)


def quality_report(stages: dict[str, DataFrame]) -> DataFrame:
    """Union the check rows of several stages, tagged with the stage name."""
    out = None
    for stage, checks in stages.items():
        if isinstance(checks, (list, tuple)):
            merged = checks[0]
            for extra in checks[1:]:
                merged = merged.unionByName(extra)
            checks = merged
        tagged = checks.select(F.lit(stage).alias("stage"), *CHECK_COLUMNS)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def enforce(report: DataFrame) -> None:
    """Raise :class:`QualityGateError` when an error check failed; warnings pass."""
    failed = report.filter((F.col("severity") == ERROR) & ~F.col("passed")).collect()
    if failed:
        rows = [r.asDict() for r in failed]
        names = ", ".join(
            f"{r.get('stage', '-')}.{r['check_name']} (observed {r['observed']})" for r in rows
        )
        raise QualityGateError(f"quality gate failed: {names}")
