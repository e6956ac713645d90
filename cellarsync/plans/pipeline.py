"""The reconciliation run: stages, gates, exports and restart.

:class:`Reconciliation` holds the lazy DataFrame of every stage of one run
under one profile, so Catalyst can plan any subset of them.  :func:`run`
executes the run the way a scheduled job does: check the landed files, then take
stage after stage: write its tables (or reuse those that a stopped run completed)
and run its gates before the next stage starts.  A failed error gate ends the run
there, and only a run that passed them all is exported.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cellarsync.functions.frames import with_row
from cellarsync.operators import profiling, quality
from cellarsync.operators.clean import clean_erp, clean_links, clean_web, type_web, web_valid
from cellarsync.operators.profiles import AUDITED, FIRST_SEEN, RANKED, Profile
from cellarsync.operators.reconcile import CONSOLIDATED_COLUMNS, consolidate, join_coverage, valid_links
from cellarsync.operators.revenue import money_sum, product_revenue
from cellarsync.operators.segment import ORDINARY, PREMIUM, price_quartiles, price_stats, score
from cellarsync.session import ensure_checkpoint_dir
from cellarsync.sources.audit import write_audit
from cellarsync.sources.extracts import Extracts
from cellarsync.sources.files import file_versions
from cellarsync.sources.stages import StageStore

# Output columns of the scored table under each profile.
SCORED_COLUMNS = {
    "ranked": ["product_id", "sku", "post_title", "unit_price", "quantity", "revenue", "mean_price",
               "std_price", "q1", "q3", "iqr", "z_score", "upper_fence", "segment"],
    "first_seen": ["product_id", "sku", "post_title", "unit_price", "quantity", "revenue", "z_score",
                   "is_z_outlier", "is_iqr_outlier", "segment"],
    "audited": ["product_id", "sku", "post_title", "unit_price", "quantity", "revenue", "mean_price",
                "std_price", "z_score", "segment"],
}

# Tables of a run in the order they are written, with the attribute that holds each.
STAGE_ATTR = {"erp_clean": "erp", "web_clean": "web", "links_clean": "links", "valid_links": "valid",
              "consolidated": "consolidated", "revenue": "revenue", "scores": "scored"}
STAGE_ORDER = list(STAGE_ATTR)
CLEAN_TABLES = STAGE_ORDER[:3]
# Stages with gates of their own, by the last table that each writes.
GATED_STAGES = {"erp_clean": "erp", "web_clean": "web", "links_clean": "links", "consolidated": "join",
                "scores": "scores"}


def run_concurrently(tasks: list) -> list:
    """Run independent driver-side actions as concurrent Spark jobs; results in order."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


class Reconciliation:
    """Every stage of one run as a lazy DataFrame."""

    def __init__(self, extracts: Extracts, profile: Profile = RANKED):
        self.ex = extracts
        self.profile = profile

    @cached_property
    def erp(self) -> DataFrame:
        return clean_erp(self.ex.erp, self.profile)

    @cached_property
    def web(self) -> DataFrame:
        return clean_web(self.ex.shop, self.profile)

    @cached_property
    def links(self) -> DataFrame:
        return clean_links(self.ex.links, self.profile)

    @cached_property
    def valid(self) -> DataFrame:
        return valid_links(self.links, self.erp, self.web)

    @cached_property
    def consolidated(self) -> DataFrame:
        return consolidate(self.erp, self.links, self.web)

    @cached_property
    def revenue(self) -> DataFrame:
        return product_revenue(self.consolidated, self.profile)

    @cached_property
    def scoring_input(self) -> DataFrame:
        """Revenue rows materialised once: statistics, quartiles and scores all read them."""
        if self.__dict__.get("_revenue_is_staged"):
            return self.revenue
        return self.revenue.checkpoint(eager=True)

    @cached_property
    def stats(self) -> DataFrame:
        return price_stats(self.revenue, self.profile)

    @cached_property
    def quartiles(self) -> DataFrame:
        return price_quartiles(self.revenue, self.profile)

    @cached_property
    def scored(self) -> DataFrame:
        return self.scored_from_revenue()

    def _write_table(self, store: StageStore, name: str, reuse: bool) -> None:
        """Read table ``name`` from ``store`` from now on, after writing it unless it may be reused."""
        attr = STAGE_ATTR[name]
        self.__dict__[attr] = store.reuse_or_build(name, lambda: getattr(self, attr), reuse)
        if name == "revenue":
            self.__dict__["_revenue_is_staged"] = True

    def staged(self, store: StageStore, resume: bool = True, until: str | None = None) -> "Reconciliation":
        """A copy whose tables are read from ``store``, building the missing ones in order.

        The three clean tables are independent, so they are written as
        concurrent Spark jobs; later tables come from the written ones, which
        Spark can split where a join key is frequent.  The valid links don't
        come from the consolidated table, which is checked against them.  Once
        a table is built anew, so are all after it.
        """
        out = Reconciliation(self.ex, self.profile)
        names = STAGE_ORDER[: STAGE_ORDER.index(until) + 1] if until else STAGE_ORDER
        clean = [n for n in names if n in CLEAN_TABLES]
        reuse = resume and all(store.is_complete(n) for n in clean)
        run_concurrently([lambda n=n: out._write_table(store, n, resume) for n in clean])
        for name in names[len(clean):]:
            reuse = reuse and store.is_complete(name)
            out._write_table(store, name, reuse)
        return out

    def write_stages(self, store: StageStore, resume: bool = False, until: str | None = None,
                     at_once: bool = False) -> Iterator[str]:
        """Write the run's tables in order; yield each gated stage once it is written, before the next starts.

        With ``at_once`` the three sources are cleaned as concurrent jobs, before the gates of any.
        """
        names = STAGE_ORDER[: STAGE_ORDER.index(until or STAGE_ORDER[-1]) + 1]
        reusable = {}
        for name in names:
            resume = resume and store.is_complete(name)
            reusable[name] = resume
        together = [n for n in names if n in CLEAN_TABLES] if at_once else []
        run_concurrently([lambda n=n: self._write_table(store, n, reusable[n]) for n in together])
        for name in names:
            if name not in together:
                self._write_table(store, name, reusable[name])
            if name in GATED_STAGES:
                yield GATED_STAGES[name]

    def scored_from_revenue(self) -> DataFrame:
        with_q = self.profile.premium_needs_fence
        return score(self.scoring_input, self.profile, with_quartiles=with_q).select(
            *SCORED_COLUMNS[self.profile.name])

    def stage_checks(self, stage: str) -> DataFrame:
        """The check rows of one stage.

        The audited rules add join coverage, the shape of each published table and a
        non-zero price deviation to the checks every rule set runs.
        """
        audited = self.profile is AUDITED
        if stage == "erp":
            checks = [quality.erp_checks(self.erp)]
        elif stage == "web":
            checks = [quality.web_checks(self.web)]
        elif stage == "links":
            checks = [quality.link_checks(self.links)]
        elif stage == "join":
            checks = [quality.join_checks(self.valid, self.erp, self.web, self.consolidated)]
            if audited:
                checks += [quality.coverage_check(join_coverage(self.links, self.erp, self.web)),
                           quality.table_shape_checks(self.consolidated, CONSOLIDATED_COLUMNS)]
        else:
            checks = [quality.score_checks(self.revenue, self.scored)]
            if audited:
                checks += [quality.table_shape_checks(self.scored, SCORED_COLUMNS["audited"]),
                           quality.dispersion_check(self.stats)]
        return quality.quality_report({stage: checks})

    def summary(self) -> DataFrame:
        """The seven headline figures of the run, as one row."""
        def n(df: DataFrame, alias: str) -> DataFrame:
            return df.agg(F.count("*").alias(alias))

        return (
            n(self.erp, "clean_erp_rows")
            .transform(with_row, n(self.web, "clean_web_rows"))
            .transform(with_row, n(self.valid, "valid_link_rows"))
            .transform(with_row, n(self.consolidated, "consolidated_rows"))
            .transform(with_row, self.revenue.agg(money_sum("revenue").alias("total_revenue")))
            .transform(with_row, self.scored.agg(
                F.count_if(F.col("segment") == PREMIUM).alias("premium_count"),
                F.count_if(F.col("segment") == ORDINARY).alias("ordinary_count"),
            ))
        )

    def actual_figures(self) -> DataFrame:
        """Long ``(metric, actual)`` rows compared with the business targets."""
        web_filtered = type_web(self.ex.shop, self.profile).filter(
            (F.col("post_type") == "product") & web_valid()
        )
        one = (
            self.erp.agg(F.count("*").cast("double").alias("erp_after_dedup"))
            .transform(with_row, self.links.agg(F.count("*").cast("double").alias("liaison_after_dedup")))
            .transform(with_row, web_filtered.agg(F.count("*").cast("double").alias("web_after_cleaning")))
            .transform(with_row, self.web.agg(F.count("*").cast("double").alias("web_after_dedup")))
            .transform(with_row, self.consolidated.agg(F.count("*").cast("double").alias("merged_rows")))
            .transform(with_row, self.revenue.agg(F.round(money_sum("revenue"), 2).alias("ca_total")))
            .transform(with_row, self.scored.agg(
                F.count_if(F.col("segment") == PREMIUM).cast("double").alias("premium_count"),
                F.count_if(F.col("segment") == ORDINARY).cast("double").alias("ordinary_count"),
            ))
        )
        metrics = ["erp_after_dedup", "liaison_after_dedup", "web_after_cleaning", "web_after_dedup",
                   "merged_rows", "ca_total", "premium_count", "ordinary_count"]
        body = ", ".join(f"'{m}', `{m}`" for m in metrics)
        return one.selectExpr(f"stack({len(metrics)}, {body}) AS (metric, actual)")


def expected_vs_actual(targets: DataFrame, actual: DataFrame) -> DataFrame:
    """One row per business target with the actual figure; reports, never fails."""
    diff = F.col("actual") - F.col("expected")
    return (
        targets.select("metric", F.col("expected").cast("double").alias("expected"))
        .join(F.broadcast(actual), "metric", "left")
        .select("metric", "expected", "actual", diff.alias("difference"),
                F.when(diff.isNotNull(), diff == 0).alias("matches"))
    )


def input_files(ex: Extracts) -> str:
    """A digest of what a run reads: names, sizes and times of the files, and how rows are chosen from them.

    Tables that don't come from files get another digest each time.
    """
    seen = []
    for df in (ex.erp, ex.shop, ex.links):
        files = file_versions(df)
        seen.append(re.sub(r"#\d+L?", "", df._jdf.queryExecution().optimizedPlan().toString()) if files else uuid.uuid4().hex)
        seen += files
    return hashlib.sha256("\n".join(seen).encode()).hexdigest()


def input_fingerprint(root: str, profile: Profile) -> str:
    return hashlib.sha1(f"{root}|{profile.name}".encode()).hexdigest()[:16]


def default_stage_root(spark: SparkSession, root: str, profile: Profile) -> str:
    """Stage folder of the runs over ``root`` under ``profile``: reruns replace it."""
    base = spark.conf.get("cellarsync.output.dir", None) or ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/cellarsync-stages/{input_fingerprint(root, profile)}"


@dataclass
class RunResult:
    run: Reconciliation
    report: DataFrame
    summary: DataFrame | None
    exports: DataFrame | None = None
    completed: list[str] = field(default_factory=list)


REPORT_SCHEMA = "stage string, check_name string, severity string, observed bigint, passed boolean"


class InputRejected(RuntimeError):
    """Raised when a source has no landed file with data rows and the required columns."""


def check_inputs(ex: Extracts, audit_root: str | None = None) -> DataFrame:
    """Validate landed files; raise listing every rejected file when a source has none accepted."""
    checked = profiling.validate_inputs(ex)
    if audit_root:
        write_audit(profiling.input_manifest(ex), f"{audit_root}/input_manifest")
    per_source = checked.groupBy("source").agg(F.max(F.col("accepted").cast("int")).alias("ok")).collect()
    bad_sources = [r["source"] for r in per_source if not r["ok"]]
    missing = [s for s in ("erp", "shop", "links") if s not in {r["source"] for r in per_source}]
    if bad_sources or missing:
        rejected = [r["file_name"] for r in checked.filter(~F.col("accepted")).select("file_name").collect()]
        raise InputRejected(f"no usable file for {sorted(bad_sources + missing)}; rejected files: {rejected}")
    return checked


def gate_stages(run: Reconciliation, store: StageStore, resume: bool = False, until: str | None = None,
                enforce: bool = True) -> DataFrame:
    """Write a run's stages, each followed by its gates; return all check rows, which are also written.

    With ``enforce``, a failed error check ends the run before the next stage starts.  Otherwise no
    gate can stop the run, so the three sources are cleaned at once.
    """
    spark, rows, path = store.spark, [], store.path("_audit/quality_report")

    def report(found: list[Row]) -> DataFrame:
        return spark.createDataFrame(found, REPORT_SCHEMA)

    for stage in run.write_stages(store, resume, until, at_once=not enforce):
        checks = run.stage_checks(stage).collect()  # a handful of counts
        rows += checks
        if enforce and any(r["severity"] == quality.ERROR and not r["passed"] for r in checks):
            write_audit(report(rows), path)
            quality.enforce(report(checks))
    write_audit(report(rows), path)
    return report(rows)


def run(spark: SparkSession, ex: Extracts, profile: Profile = RANKED, stage_root: str | None = None,
        export_root: str | None = None, resume: bool = True, until: str | None = None,
        enforce_gates: bool | None = None, store: StageStore | None = None) -> RunResult:
    """Execute one reconciliation run.

    Stages are written under ``stage_root``, or to ``store``, and reused when a stopped run is
    restarted with ``resume`` over unchanged input.  ``until`` stops after the
    named table.  A failed error gate ends the run right after its stage (by
    default for ``ranked`` only; the other profiles report their gates).
    """
    from cellarsync.plans.exports import export_results

    store = store or StageStore(spark, stage_root or default_stage_root(spark, "adhoc", profile))
    if ex.landed_files is not None:
        check_inputs(ex, store.path("_audit"))
    files = input_files(ex)
    resume = resume and store.is_complete("_inputs") and store.read("_inputs").first()[0] == files
    if not resume:
        store.write(spark.createDataFrame([(files,)], "files string"), "_inputs")
    staged = Reconciliation(ex, profile)
    report = gate_stages(staged, store, resume, until, profile is RANKED if enforce_gates is None else enforce_gates)
    done = [n for n in STAGE_ORDER if store.is_complete(n)]
    if until is not None and until != STAGE_ORDER[-1]:
        return RunResult(staged, report, summary=None, completed=done)
    exports = export_results(staged, export_root) if export_root else None
    return RunResult(staged, report, staged.summary(), exports, done)


__all__ = ["Reconciliation", "run", "RunResult", "expected_vs_actual", "check_inputs", "RANKED", "FIRST_SEEN",
           "AUDITED"]
