"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

The folder holds ``network_txns``, ``ledger_postings``, ``feed_files``,
``bank_bins`` and ``program_aliases`` as Parquet. Every job returns a lazy
DataFrame. Lineage cuts on the way to it are computed at once, and the last step when the
caller writes or collects it. Jobs that publish tables write them first and return a
summary read back from them.

The drawdown and control totals cover one bank, taken from the Spark setting
``spark.tieout.bank`` (default :data:`DRAWDOWN_BANK`). Jobs that publish tables write
under ``spark.tieout.publish.root``, or a fresh folder in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.plans import analytics as an
from tieout.plans import audit, investigation, publish, rules, versions
from tieout.plans.reconcile import Reconciliation
from tieout.session import materialize, scratch_path
from tieout.sources import controls
from tieout.sources.sinks import publish_dates, read_published
from tieout.sources.tables import FeedTables, current_ledger_feed, current_network_feed
from tieout.streaming import landed
from tieout.streaming.landed import landed_stream

# The bank whose drawdown the daily report covers unless spark.tieout.bank says otherwise.
DRAWDOWN_BANK = "Elmsbury Trust"
BANK_CONF = "spark.tieout.bank"
PUBLISH_CONF = "spark.tieout.publish.root"


def configured_bank(spark: SparkSession) -> str:
    return spark.conf.get(BANK_CONF, None) or DRAWDOWN_BANK


def reconciliation(spark: SparkSession, tables_dir: str) -> Reconciliation:
    return Reconciliation(FeedTables.from_folder(spark, tables_dir), bank=configured_bank(spark))


# ---- loading -----------------------------------------------------------------------

def current_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_network_feed(FeedTables.from_folder(spark, tables_dir).network)


def current_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_ledger_feed(FeedTables.from_folder(spark, tables_dir).ledger)


# ---- normalisation -----------------------------------------------------------------

def normalized_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation(spark, tables_dir).network_rows


def normalized_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation(spark, tables_dir).ledger_rows


def rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation(spark, tables_dir).rejects


def filtered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation(spark, tables_dir).filtered_summary


# ---- matching cascade --------------------------------------------------------------

def exact_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation(spark, tables_dir).match_exact_rows()


def duplicate_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation(spark, tables_dir).duplicate_flag_rows()


def relaxed_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation(spark, tables_dir).match_relaxed_rows()


def reversal_elimination(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation(spark, tables_dir).reversal_survivors()


def classified_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation(spark, tables_dir).pair_rows()


def merchant_rematch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation(spark, tables_dir).rematch_rows()


# ---- reports -----------------------------------------------------------------------

def fee_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation(spark, tables_dir).fee_differences()


def network_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation(spark, tables_dir).network_duplicates()


def ledger_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation(spark, tables_dir).ledger_duplicates()


def failed_to_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation(spark, tables_dir).failed_to_post()


def overposts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation(spark, tables_dir).overposts()


def drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation(spark, tables_dir).drawdown()


def drawdown_all_banks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation(spark, tables_dir).drawdown_all_banks()


def control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation(spark, tables_dir).control_totals()


# ---- file controls -----------------------------------------------------------------

def file_controls(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FeedTables.from_folder(spark, tables_dir)
    return controls.feed_file_controls(t.feed_files, t.network, t.ledger)


def file_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FeedTables.from_folder(spark, tables_dir)
    return controls.daily_file_readiness(t.feed_files, t.network, t.ledger)


def resent_file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FeedTables.from_folder(spark, tables_dir)
    return controls.resent_file_changes(t.network, t.ledger)


# ---- publishing ----------------------------------------------------------------------

def publish_root(spark: SparkSession) -> str:
    """Where jobs publish: ``spark.tieout.publish.root``, else a fresh folder for this run."""
    return spark.conf.get(PUBLISH_CONF, None) or scratch_path(spark, "published")


def full_run(spark: SparkSession, tables_dir: str) -> Reconciliation:
    """A reconciliation that shares its current feeds between all the reports it makes."""
    return Reconciliation(FeedTables.from_folder(spark, tables_dir), bank=configured_bank(spark),
                          reuse_inputs=True)


def reconcile_all_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every report for every business date and return the per-date summary.

    Dates whose files declare more rows than landed are reconciled too, with a warning.
    """
    return publish.reconcile_business_dates(full_run(spark, tables_dir), publish_root(spark))


def rerun_all_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish.rerun_business_dates(full_run(spark, tables_dir), publish_root(spark))


def weekly_reconciliation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.weekly_summary(reconcile_all_dates(spark, tables_dir))


# ---- drawdown views ------------------------------------------------------------------

def drawdown_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.drawdown_rollup(reconciliation(spark, tables_dir))


def cumulative_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.cumulative_drawdown(reconciliation(spark, tables_dir))


def drawdown_day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.drawdown_day_change(reconciliation(spark, tables_dir))


def control_check_by_program(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.control_check_by_program(reconciliation(spark, tables_dir))


# ---- profiles and rankings -----------------------------------------------------------

def exception_rates_by_program(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.exception_rates_by_program(reconciliation(spark, tables_dir))


def merchant_break_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.merchant_break_ranking(reconciliation(spark, tables_dir))


def fee_difference_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.fee_difference_profile(reconciliation(spark, tables_dir))


def cross_day_timing_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.cross_day_timing_breaks(reconciliation(spark, tables_dir))


def largest_exceptions_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.largest_exceptions_per_day(reconciliation(spark, tables_dir))


def key_imbalance_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.key_imbalance_preview(reconciliation(spark, tables_dir))


def hourly_exception_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.hourly_exception_profile(reconciliation(spark, tables_dir))


def repeat_exception_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.repeat_exception_cards(reconciliation(spark, tables_dir))


def reversal_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = Reconciliation(FeedTables.from_folder(spark, tables_dir), bank=configured_bank(spark),
                       ledger_extra=("reversal",))
    return an.reversal_groups(r)


def split_posting_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.split_posting_groups(reconciliation(spark, tables_dir))


def clock_skew_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.clock_skew_profile(reconciliation(spark, tables_dir))


# ---- feed audits -----------------------------------------------------------------------

def settlement_date_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.settlement_date_parsing(reconciliation(spark, tables_dir))


def amount_text_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.amount_text_audit(reconciliation(spark, tables_dir))


def program_alias_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.program_alias_effects(reconciliation(spark, tables_dir))


def drawdown_scope_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.drawdown_scope_check(reconciliation(spark, tables_dir))


def unknown_bin_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.unknown_bin_rows(reconciliation(spark, tables_dir))


def ledger_posting_id_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.ledger_posting_id_repeats(reconciliation(spark, tables_dir))


def settlement_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.settlement_lag_profile(reconciliation(spark, tables_dir))


def late_transaction_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.late_transaction_profile(reconciliation(spark, tables_dir))


def interchange_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.interchange_totals(reconciliation(spark, tables_dir))


def fee_revenue_by_program(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.fee_revenue_by_program(reconciliation(spark, tables_dir))


def batch_reposting_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.batch_reposting_summary(reconciliation(spark, tables_dir))


def foreign_currency_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.foreign_currency_volume(reconciliation(spark, tables_dir))


def bank_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.bank_daily_volume(reconciliation(spark, tables_dir))


def linked_transaction_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.linked_transaction_clusters(reconciliation(spark, tables_dir))


def fee_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investigation.fee_anomaly_scores(reconciliation(spark, tables_dir))


def open_breaks_rollforward(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investigation.open_breaks_rollforward(reconciliation(spark, tables_dir))


def suggest_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investigation.suggest_matches(reconciliation(spark, tables_dir))


def exception_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investigation.exception_risk_model(reconciliation(spark, tables_dir))


# ---- audit -----------------------------------------------------------------------------

def row_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the outcome of every current row, by business date, and return the table."""
    rows = materialize(audit.row_outcomes(full_run(spark, tables_dir)))
    root = publish_root(spark)
    publish_dates(rows, root, "row_outcomes", [r[0] for r in rows.select("business_date").distinct().collect()])
    return read_published(spark, root, "row_outcomes", rows.schema)


def exception_source_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.exception_source_records(reconciliation(spark, tables_dir))


def drawdown_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.drawdown_restatements(FeedTables.from_folder(spark, tables_dir))


def reversed_after_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.reversed_after_settlement(Reconciliation(
        FeedTables.from_folder(spark, tables_dir), bank=configured_bank(spark), ledger_extra=("reversal", "reversalid")))


def settled_by_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed-to-post transactions and the sets of postings and corrections that make them up."""
    return audit.settled_by_parts(reconciliation(spark, tables_dir), spark.read.parquet(f"{tables_dir.rstrip('/')}/ledger_corrections.parquet"))


def report_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the reports as they stood after each day's loads, and return rows and amount of each."""
    root = f"{publish_root(spark)}/versions"
    versions.publish_versions(FeedTables.from_folder(spark, tables_dir), configured_bank(spark), root)
    return versions.version_summary(spark, root)


def rule_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changes in the reports if matching applies every alias rule, those of the drawdown too."""
    tables = FeedTables.from_folder(spark, tables_dir)
    return rules.rule_change_impact(tables, tables.program_aliases.withColumn("applies_to", F.lit("matching")))


def derive_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.derive_rules(FeedTables.from_folder(spark, tables_dir))


# ---- approximate statistics ---------------------------------------------------------

def approx_distinct_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.approx_distinct_cards(reconciliation(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.approx_amount_quantiles(reconciliation(spark, tables_dir))


def merchant_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.merchant_heavy_hitters(reconciliation(spark, tables_dir))


# ---- streaming -------------------------------------------------------------------------

def _streaming(spark: SparkSession, tables_dir: str, reports=None):
    tables = FeedTables.from_folder(spark, tables_dir)
    bank = configured_bank(spark)

    def make(state: str, published: str) -> landed.StreamingReconciliation:
        return landed.StreamingReconciliation(spark, tables, bank, state, published, reports)

    return landed.run_landed(spark, tables_dir, make, scratch_path(spark, "stream"))


def stream_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the feeds as a stream of landed loads; return the published summary."""
    return _streaming(spark, tables_dir).summary()


def stream_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the drawdown published as loads land; return it."""
    return _streaming(spark, tables_dir, ["drawdown"]).published("drawdown")


def stream_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per date, side and reason, kept current as loads land."""
    rej = _streaming(spark, tables_dir, ["rejects"]).published("rejects")
    return rej.groupBy("business_date", "side", "reason").agg(F.count(F.lit(1)).alias("rows"))


def stream_file_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads per date and feed from the stream of announced files, with late loads and re-sends."""
    scratch = scratch_path(spark, "arrivals")
    monitor = landed.ArrivalMonitor(spark, f"{scratch}/state", f"{scratch}/published")
    stream = landed_stream(spark, f"{tables_dir.rstrip('/')}/feed_files.parquet", landed.LOAD_SCHEMA)
    monitor.run(stream, f"{scratch}/checkpoint")
    return monitor.published()
