"""Named jobs over the raw extracts stored under a root folder.

Each job takes ``(spark, root)``, where ``root`` holds ``erp_stock``,
``shop_posts``, ``product_links``, ``landed_files`` and ``run_targets`` as
Parquet, and returns a DataFrame.  Jobs whose purpose includes persisting a
stage (clean tables, revenue, scores, audit records, exports) write it under
the session's stage folder for that root, replacing the previous version, and
return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarsync.functions.frames import with_row
from cellarsync.operators import profiling, quality
from cellarsync.operators.clean import candidates_erp, candidates_links
from cellarsync.operators.drift import price_drift
from cellarsync.operators.outcomes import row_outcome_totals as _row_outcome_totals
from cellarsync.operators.price_history import price_history
from cellarsync.operators.price_history import price_when_linked as _price_when_linked
from cellarsync.operators.profiles import AUDITED, FIRST_SEEN, RANKED
from cellarsync.operators.quarantine import rejected_rows
from cellarsync.operators.reconcile import (
    join_coverage as _join_coverage, key_presence_matrix as _key_presence_matrix, link_changes as _link_changes,
    orphan_link_keys as _orphan_link_keys, orphan_link_rows as _orphan_link_rows,
    shared_sku_links as _shared_sku_links, unlinked_web_products as _unlinked_web_products,
    unmatched_erp_products as _unmatched_erp_products,
)
from cellarsync.operators.revenue import (
    core_revenue_products as _core_revenue_products, money_sum, negative_revenue_products as _negative_revenue_products,
    revenue_by_product_grouped as _revenue_by_product_grouped, revenue_by_segment as _revenue_by_segment,
    revenue_ranking as _revenue_ranking, survivor_range, top_revenue_products as _top_revenue_products,
    total_revenue as _total_revenue,
)
from cellarsync.operators.segment import (
    PREMIUM, iqr_outliers as _iqr_outliers, link_edit_effects as _link_edit_effects, price_zscores as _price_zscores,
    segment_metrics as _segment_metrics, split_segments,
)
from cellarsync.plans import pipeline
from cellarsync.plans.exports import export_results as _export_results
from cellarsync.plans.exports import export_segment_csvs as _export_segment_csvs
from cellarsync.plans.exports import publish_audited, publish_workbooks
from cellarsync.plans.pipeline import Reconciliation, default_stage_root
from cellarsync.plans.progress import delivery_progress as _delivery_progress
from cellarsync.session import materialize, run_folder
from cellarsync.sources.audit import read_audit, write_audit
from cellarsync.sources.extracts import ERP, LINKS, PREVIOUS_LINKS, read_extracts, read_table
from cellarsync.sources.stages import StageStore
from cellarsync.streaming.state import state_folder


def _run(spark: SparkSession, root: str, profile=RANKED) -> Reconciliation:
    return Reconciliation(read_extracts(spark, root), profile)


def _store(spark: SparkSession, root: str, profile=RANKED) -> StageStore:
    return StageStore(spark, default_stage_root(spark, root, profile))


def _staged(spark: SparkSession, root: str, until: str = "links_clean", profile=RANKED) -> Reconciliation:
    """A run whose tables up to ``until`` are written first, so several steps can read them.

    Joins over written tables are split where a key is frequent.
    """
    return _run(spark, root, profile).staged(_store(spark, root, profile), resume=False, until=until)


# ------------------------------------------------------------ clean stages ---

def clean_erp(spark: SparkSession, root: str) -> DataFrame:
    """One typed ERP row per product, first valid row in source order; staged."""
    return _store(spark, root).write(_run(spark, root).erp, "erp_clean")


def clean_web(spark: SparkSession, root: str) -> DataFrame:
    """One product post per SKU: published first, then most sales; staged."""
    return _store(spark, root).write(_run(spark, root).web, "web_clean")


def clean_links(spark: SparkSession, root: str) -> DataFrame:
    """One link per ERP product, first valid row in source order; staged."""
    return _store(spark, root).write(_run(spark, root).links, "links_clean")


def valid_links(spark: SparkSession, root: str) -> DataFrame:
    """Clean links matching a clean ERP product and a clean web SKU."""
    return _staged(spark, root).valid


def consolidate_catalog(spark: SparkSession, root: str) -> DataFrame:
    """ERP, valid links and web joined into one catalog row per linked product; staged."""
    return _staged(spark, root, "consolidated").consolidated


# ----------------------------------------------------------------- joins ---

def orphan_link_rows(spark: SparkSession, root: str) -> DataFrame:
    r = _staged(spark, root)
    return _orphan_link_rows(r.links, r.erp, r.web)


def orphan_link_keys(spark: SparkSession, root: str) -> DataFrame:
    r = _staged(spark, root)
    return _orphan_link_keys(r.links, r.erp, r.web)


def join_coverage(spark: SparkSession, root: str) -> DataFrame:
    r = _staged(spark, root)
    return _join_coverage(r.links, r.erp, r.web)


def key_presence_matrix(spark: SparkSession, root: str) -> DataFrame:
    r = _staged(spark, root)
    return _key_presence_matrix(r.erp, r.links, r.web)


def unmatched_erp_products(spark: SparkSession, root: str) -> DataFrame:
    r = _staged(spark, root, "valid_links")
    return _unmatched_erp_products(r.erp, r.links, r.valid)


def unlinked_web_products(spark: SparkSession, root: str) -> DataFrame:
    r = _staged(spark, root)
    return _unlinked_web_products(r.web, r.links)


def shared_sku_links(spark: SparkSession, root: str) -> DataFrame:
    r = _staged(spark, root, "revenue")
    return _shared_sku_links(r.valid, r.web, r.revenue)


# --------------------------------------------------------------- revenue ---

def product_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Price times units per consolidated product, negatives left out; staged."""
    return _staged(spark, root, "revenue").revenue


def total_revenue(spark: SparkSession, root: str) -> DataFrame:
    return _total_revenue(_staged(spark, root).revenue)


def negative_revenue_products(spark: SparkSession, root: str) -> DataFrame:
    return _negative_revenue_products(_staged(spark, root).consolidated)


def revenue_ranking(spark: SparkSession, root: str) -> DataFrame:
    return _revenue_ranking(_staged(spark, root).revenue)


def top_revenue_products(spark: SparkSession, root: str) -> DataFrame:
    return _top_revenue_products(_staged(spark, root).revenue, 100)


def core_revenue_products(spark: SparkSession, root: str) -> DataFrame:
    """The fewest best sellers that bring in 80% of revenue."""
    return _core_revenue_products(_staged(spark, root).revenue)


def revenue_by_product_grouped(spark: SparkSession, root: str) -> DataFrame:
    return _revenue_by_product_grouped(_staged(spark, root).revenue)


def revenue_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return _revenue_by_segment(_staged(spark, root, "revenue").scored)


# -------------------------------------------------------------- segments ---

def price_stats(spark: SparkSession, root: str) -> DataFrame:
    return _staged(spark, root).stats


def price_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return _staged(spark, root, "revenue").quartiles


def price_zscores(spark: SparkSession, root: str) -> DataFrame:
    return _price_zscores(_staged(spark, root, "revenue").revenue)


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return _iqr_outliers(_staged(spark, root, "revenue").revenue)


def price_segments(spark: SparkSession, root: str) -> DataFrame:
    """Scored revenue rows with their segment; staged with the premium and ordinary splits."""
    store = _store(spark, root)
    scored = _staged(spark, root, "scores").scored
    premium, ordinary = split_segments(scored)
    store.write(premium, "premium")
    store.write(ordinary, "ordinary")
    return scored


def segment_metrics(spark: SparkSession, root: str) -> DataFrame:
    r = _staged(spark, root, "scores")
    return _segment_metrics(r.scored, r.stats)


def audited_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segments under the audited rules: sample deviation, negatives kept, z-score only."""
    return _staged(spark, root, "revenue", AUDITED).scored


def first_seen_segments(spark: SparkSession, root: str) -> DataFrame:
    """Scored revenue rows under the first-seen rules."""
    return _staged(spark, root, "revenue", FIRST_SEEN).scored


# --------------------------------------------------------------- quality ---

def erp_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.erp_checks(_run(spark, root).erp)


def web_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.web_checks(_run(spark, root).web)


def link_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.link_checks(_run(spark, root).links)


def join_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    r = _staged(spark, root, "consolidated")
    return quality.join_checks(r.valid, r.erp, r.web, r.consolidated)


def score_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    r = _staged(spark, root, "scores")
    return quality.score_checks(r.revenue, r.scored)


def quality_gate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every check of the run as rows; raises naming the failed error checks of the first stage that has any."""
    return pipeline.gate_stages(_run(spark, root), _store(spark, root))


def audited_gate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every gate of a run under the audited rules, join coverage included; none stops the run."""
    run = _staged(spark, root, "scores", AUDITED)
    return quality.audited_gates(run, profiling.validate_inputs(run.ex))


# ------------------------------------------------------------- profiling ---

def input_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and column names per raw source; written as a JSON audit record."""
    out = profiling.input_manifest(read_extracts(spark, root))
    path = _store(spark, root).path("_audit/input_manifest")
    write_audit(out, path)
    return read_audit(spark, path, "source string, rows bigint, columns bigint, column_names array<string>")


def raw_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Surplus rows per source on the key and over all business columns; written as JSON."""
    out = profiling.raw_duplicate_rows(read_extracts(spark, root))
    path = _store(spark, root).path("_audit/raw_duplicates")
    write_audit(out, path)
    return read_audit(spark, path, "source string, key_surplus bigint, row_surplus bigint")


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return profiling.duplicate_keys(read_extracts(spark, root))


def missing_value_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.missing_value_profile(read_extracts(spark, root))


def coercion_report(spark: SparkSession, root: str) -> DataFrame:
    return profiling.coercion_report(read_extracts(spark, root))


def bad_value_samples(spark: SparkSession, root: str) -> DataFrame:
    return profiling.bad_value_samples(read_extracts(spark, root))


def invalid_row_counts(spark: SparkSession, root: str) -> DataFrame:
    r = _staged(spark, root)
    return profiling.invalid_row_counts(r.ex, r.consolidated)


def negative_value_counts(spark: SparkSession, root: str) -> DataFrame:
    r = _run(spark, root)
    return profiling.negative_value_counts(r.erp, r.web)


METRICS_SCHEMA = "stage string, metric string, value bigint"


def cleaning_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-stage audit figures; each stage's metrics are written as a JSON audit record."""
    r = _staged(spark, root, "consolidated")
    out = profiling.cleaning_metrics(r.ex, r.erp, r.web, r.links, r.valid, r.consolidated)
    path = _store(spark, root).path("_audit/cleaning_metrics")
    out.write.mode("overwrite").partitionBy("stage").json(path)
    return read_audit(spark, path, METRICS_SCHEMA).select("stage", "metric", "value")


def audit_metrics_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning metrics written as JSON audit records and read back with a declared schema."""
    r = _staged(spark, root, "consolidated")
    out = profiling.cleaning_metrics(r.ex, r.erp, r.web, r.links, r.valid, r.consolidated)
    path = _store(spark, root).path("_audit/metrics_roundtrip")
    write_audit(out, path)
    return read_audit(spark, path, METRICS_SCHEMA)


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    return profiling.distinct_rows(read_extracts(spark, root).links)


def duplicate_survivor_audit(spark: SparkSession, root: str) -> DataFrame:
    return profiling.duplicate_survivor_audit(read_extracts(spark, root))


def source_file_quality(spark: SparkSession, root: str) -> DataFrame:
    return profiling.source_file_quality(read_extracts(spark, root))


def validate_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Landed files checked for data rows and required header columns; manifest written."""
    ex = read_extracts(spark, root)
    write_audit(profiling.input_manifest(ex), _store(spark, root).path("_audit/input_manifest"))
    return profiling.validate_inputs(ex)


def ingest_raw_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row staged as all-text with its ordinal in source order; returns the positions."""
    ex = read_extracts(spark, root)
    store = _store(spark, root)
    out = None
    for source in ("erp", "shop", "links"):
        staged = store.write(profiling.number_in_source_order(ex.by_source(source)), f"raw_{source}")
        part = staged.select(F.lit(source).alias("source"), "source_file", "source_row", "row_ordinal")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- run level ---

def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return _staged(spark, root, "scores").summary()


def expected_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """Business targets against the run's actual figures, with a nested summary record written."""
    r = _staged(spark, root, "scores")
    out = pipeline.expected_vs_actual(r.ex.run_targets, r.actual_figures())
    path = _store(spark, root).path("_audit/dashboard")
    write_audit(out, f"{path}/comparison")
    out = read_audit(spark, f"{path}/comparison", out.schema)
    write_audit(out.agg(F.collect_list(F.struct("metric", "actual")).alias("actual_figures")), f"{path}/summary")
    return out


def export_segment_csvs(spark: SparkSession, root: str) -> DataFrame:
    r = _staged(spark, root, "revenue")
    return _export_segment_csvs(r.scored, _store(spark, root).path("_exports/segments"))


def export_results(spark: SparkSession, root: str) -> DataFrame:
    """Publish the four outputs after the gates pass; nothing is written on a failed gate."""
    r = _run(spark, root)
    pipeline.gate_stages(r, _store(spark, root))
    return _export_results(r, _store(spark, root).path("_exports/results"))


def stage_tables_replace(spark: SparkSession, root: str) -> DataFrame:
    """Write the seven stage tables, each replacing its previous version; rows per stage."""
    store = _store(spark, root)
    staged = _run(spark, root).staged(store, resume=False)
    out = None
    for name, attr in (("erp_clean", "erp"), ("web_clean", "web"), ("links_clean", "links"),
                       ("valid_links", "valid"), ("consolidated", "consolidated"), ("revenue", "revenue"),
                       ("scores", "scored")):
        row = getattr(staged, attr).agg(F.count("*").alias("rows")).select(F.lit(name).alias("stage"), "rows")
        out = row if out is None else out.unionByName(row)
    return out


def reconcile_ranked(spark: SparkSession, root: str) -> DataFrame:
    """The monthly run under the ranked rules: validate, stage, gate, export; returns the scores."""
    store_root = default_stage_root(spark, root, RANKED)
    result = pipeline.run(spark, read_extracts(spark, root), RANKED, stage_root=store_root,
                          export_root=f"{store_root}/_exports/run", resume=False)
    result.summary.write.mode("overwrite").json(f"{store_root}/_audit/run_summary")
    return result.run.scored


def reconcile_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """The run under the first-seen rules, with its reports and BOM-marked segment CSVs."""
    ex = read_extracts(spark, root)
    store_root = default_stage_root(spark, root, FIRST_SEEN)
    write_audit(profiling.missing_value_profile(ex), f"{store_root}/_audit/missing_values")
    write_audit(profiling.raw_duplicate_rows(ex), f"{store_root}/_audit/duplicates")
    result = pipeline.run(spark, ex, FIRST_SEEN, stage_root=store_root, resume=False)
    scored = result.run.scored
    _revenue_by_product_grouped(result.run.revenue).write.mode("overwrite").parquet(
        f"{store_root}/_exports/revenue_grouped")
    scored.write.mode("overwrite").parquet(f"{store_root}/_exports/scores")
    _export_segment_csvs(scored, f"{store_root}/_exports/segments", bom=True)
    return scored


def _audited_run(spark: SparkSession, root: str) -> tuple[Reconciliation, DataFrame]:
    ex, store = read_extracts(spark, root), _store(spark, root, AUDITED)
    run = pipeline.run(spark, ex, AUDITED, resume=False, store=store).run
    gates = quality.audited_gates(run, profiling.validate_inputs(ex))
    return run, publish_audited(run, ex.run_targets, gates, store)


def reconcile_audited(spark: SparkSession, root: str) -> DataFrame:
    """The run under the audited rules: gates reported, all outputs published; returns the scores."""
    return _audited_run(spark, root)[0].scored


def publish_audited_run(spark: SparkSession, root: str) -> DataFrame:
    """The six published outputs of a run under the audited rules, with their rows."""
    return _audited_run(spark, root)[1].select("output", "rows")


def resume_reconcile_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """A ranked run stopped after the consolidated stage, then restarted reusing finished stages."""
    ex = read_extracts(spark, root)
    store_root = default_stage_root(spark, root, RANKED) + "-resume"
    pipeline.run(spark, ex, RANKED, stage_root=store_root, resume=False, until="consolidated")
    result = pipeline.run(spark, ex, RANKED, stage_root=store_root, export_root=f"{store_root}/_exports/run",
                          resume=True)
    return result.run.scored


def cross_profile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of the three rule sets side by side."""
    out = None
    for profile in (RANKED, FIRST_SEEN, AUDITED):
        r = _staged(spark, root, "revenue", profile)
        row = r.scored.agg(
            F.count("*").alias("revenue_rows"), money_sum("revenue").alias("total_revenue"),
            F.count_if(F.col("segment") == PREMIUM).alias("premium_count"),
        ).transform(with_row, r.stats.select("mean_price", "std_price")).select(F.lit(profile.name).alias("profile"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def profile_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Products whose segment or presence differs between the three rule sets."""
    seg = {p.name: _staged(spark, root, "revenue", p).scored.select("product_id", F.col("segment").alias(f"segment_{p.name}"))
           for p in (RANKED, FIRST_SEEN, AUDITED)}
    joined = seg["ranked"].join(seg["first_seen"], "product_id", "full").join(seg["audited"], "product_id", "full")
    a, b, c = F.col("segment_ranked"), F.col("segment_first_seen"), F.col("segment_audited")
    return joined.filter(~(a.eqNullSafe(b) & b.eqNullSafe(c))).select(
        "product_id", "segment_ranked", "segment_first_seen", "segment_audited")


def link_changes_between_runs(spark: SparkSession, root: str) -> DataFrame:
    """Links added, removed or re-pointed since the link table landed a month earlier."""
    before, after = (candidates_links(read_table(spark, root, name)) for name in (PREVIOUS_LINKS, LINKS))
    return _link_changes(before, after)


def quarantine_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that cleaning leaves out, with the reason; written with all their cells, one table per source."""
    store, out = _store(spark, root), None
    for source, rows in rejected_rows(read_extracts(spark, root)).items():
        part = store.write(rows, f"quarantine_{source}").select(
            F.lit(source).alias("source"), "source_file", "source_row", "reason", "bad_columns")
        out = part if out is None else out.unionByName(part)
    return out


# --------------------------------------------------- sketches and graphs ---


# ------------------------------------------------------------- workbooks ---

def export_workbook_shards(spark: SparkSession, root: str) -> DataFrame:
    """The consolidated catalog as workbooks written in parallel, ordered by product_id; the manifest."""
    from cellarsync.operators.reconcile import CONSOLIDATED_COLUMNS
    from cellarsync.session import run_folder
    from cellarsync.sources.workbook import write_workbooks

    catalog = _staged(spark, root).consolidated
    return write_workbooks(catalog, run_folder(spark, "catalog-workbooks"), CONSOLIDATED_COLUMNS,
                           sheet="catalog", prefix="catalog", order_by=["product_id"])


# ------------------------------------------------------------- streaming ---

def _state(spark: SparkSession, root: str, job: str, *tables: str) -> str:
    """Where a job keeps its state about tables under ``root``; it starts afresh once one of them was replaced."""
    inputs = [spark.read.parquet(f"{root.rstrip('/')}/{table}*.parquet") for table in tables]
    return state_folder(spark, f"{default_stage_root(spark, root, RANKED)}/_state/{job}", inputs)


def stream_clean_erp(spark: SparkSession, root: str) -> DataFrame:
    """The clean ERP table kept current from the landing stream of ERP files."""
    from cellarsync.streaming.jobs import maintain_clean_table

    return maintain_clean_table(spark, root, "erp", _state(spark, root, "erp", "erp_stock"))


def stream_clean_web(spark: SparkSession, root: str) -> DataFrame:
    """The clean web table kept current from the landing stream of shop export files."""
    from cellarsync.streaming.jobs import maintain_clean_table

    return maintain_clean_table(spark, root, "web", _state(spark, root, "web", "shop_posts"))


def stream_orphan_links(spark: SparkSession, root: str) -> DataFrame:
    """Link rows missing a side, flagged as link files land."""
    from cellarsync.streaming.jobs import stream_orphan_links as run

    ex = read_extracts(spark, root, with_logs=False)
    return run(spark, root, _state(spark, root, "links", "product_links"), ex.erp, ex.shop)


def stream_landing_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rows and invalid rows per source and landing hour, updated as files arrive."""
    from cellarsync.streaming.jobs import stream_landing_metrics as run

    return run(spark, root, _state(spark, root, "landings", "erp_stock", "shop_posts", "product_links"))


def stream_total_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Total revenue kept current while the three extracts stream in."""
    from cellarsync.streaming.jobs import stream_total_revenue as run

    return run(spark, root, _state(spark, root, "revenue", "erp_stock", "shop_posts", "product_links"))


# ------------------------------------------------------- merchandising ---


def link_key_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Links that miss their web SKU only through key formatting, with the SKU they meant."""
    from cellarsync.operators.reconcile import link_key_repairs as run

    r = _staged(spark, root)
    return run(r.links, r.web)


def revenue_survivor_range(spark: SparkSession, root: str) -> DataFrame:
    """How far each product's revenue depends on which of its conflicting ERP or link rows is kept."""
    r = _staged(spark, root)
    return survivor_range(candidates_erp(r.ex.erp), candidates_links(r.ex.links), r.web, r.revenue)


# ----------------------------------------------------- prices over time ---

def erp_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Each product's unit price over time, as the ERP files landed."""
    return price_history(read_table(spark, root, ERP))


def price_when_linked(spark: SparkSession, root: str) -> DataFrame:
    """The price in force when each link landed, beside the current one."""
    return _price_when_linked(read_table(spark, root, LINKS), read_table(spark, root, ERP))


def price_drift_gate(spark: SparkSession, root: str) -> DataFrame:
    """ERP files whose prices are spread unlike those of earlier files."""
    return price_drift(read_table(spark, root, ERP), max_drift=0.1)


def row_outcome_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows that cleaning keeps and rejects, by reason, per file, per source and in all."""
    return _row_outcome_totals(read_extracts(spark, root, with_logs=False))


def delivery_progress(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct keys and price quartiles of the month's delivery, file by file, from saved summaries."""
    ex = read_extracts(spark, root)
    return _delivery_progress(spark, ex, _state(spark, root, "progress", "erp_stock", "shop_posts", "product_links"))


def overdue_orphan_links(spark: SparkSession, root: str) -> DataFrame:
    """Links whose ERP product or SKU was still missing 24 hours after they landed; each is reported once."""
    from cellarsync.streaming.overdue import follow_overdue_links

    return follow_overdue_links(spark, root, _state(spark, root, "overdue", "erp_stock", "shop_posts", "product_links"))


def link_edit_effects(spark: SparkSession, root: str) -> DataFrame:
    """Products whose SKU, revenue or segment changed through this month's edits to the link table.

    Two runs use one store; the second replaces the first one's stages and outputs, which are then deleted.
    """
    store, scored = StageStore(spark, run_folder(spark, "link-edits")), []
    for links in (PREVIOUS_LINKS, LINKS):
        ex = read_extracts(spark, root, with_logs=False)
        ex.__dict__["links"] = read_table(spark, root, links)
        done = pipeline.run(spark, ex, store=store, resume=False).run
        publish_workbooks(done, store)
        scored.append(materialize(done.scored.select("product_id", "sku", "revenue", "segment"), "scores"))
    store.drop_superseded()
    return _link_edit_effects(*scored)
