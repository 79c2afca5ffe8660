"""Run the daily reconciliation for chosen business dates and publish every report.

One run computes the matching cascade once for all requested dates (the classified
pairs are checkpointed), writes each report partitioned by business date, replacing
only the requested dates, and returns counts and sums per date and report read back
from what was published. Re-running a set of dates after a stop, or after a file was
re-sent, leaves those dates exactly as a fresh run would.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.functions.dates import ledger_file_date, network_file_date
from tieout.functions.money import WIDE_CENTS
from tieout.plans.reconcile import Reconciliation
from tieout.session import collect_bounded, materialize
from tieout.sources.controls import feed_file_controls, readiness_of, require_ready
from tieout.sources.sinks import export_csv_per_date, publish_dates, read_published, table_path
from tieout.sources.tables import current_ledger_feed, current_network_feed, file_names

# Report tables and the measure summed into the returned amount.
REPORTS = {
    "failed_to_post": "network_total",
    "overposts": "ledger_total",
    "fee_differences": "network_total + ledger_total",
    "network_duplicates": "network_total",
    "rejects": "signed_total",
    "drawdown": "net",
}
CONTROL_TABLE = "control_totals"

# Columns of the published tables. Readers need them where a table has no rows yet.
SCHEMAS = {
    "failed_to_post": "business_date date, file_name string, line_no bigint, bin bigint, program string, "
                      "last_four string, stan string, local_time string, merchant string, amount decimal(18,3), "
                      "fee decimal(18,3), network_total decimal(18,2)",
    "overposts": "business_date date, file_name string, line_no bigint, bank string, program string, "
                 "posting_id string, last_four string, stan string, local_time string, merchant string, "
                 "amount decimal(18,3), ledger_total decimal(18,2), settlement_date string",
    "fee_differences": "business_date date, network_file_name string, network_line_no bigint, "
                       "ledger_file_name string, ledger_line_no bigint, program string, ledger_program string, "
                       "last_four string, stan string, ledger_stan string, local_time string, "
                       "amount decimal(18,3), merchant string, ledger_merchant string, "
                       "network_total decimal(18,2), ledger_total decimal(18,2), settlement_date string",
    "network_duplicates": "business_date date, file_name string, line_no bigint, bin bigint, program string, "
                          "last_four string, stan string, local_time string, merchant string, "
                          "amount decimal(18,3), network_total decimal(18,2)",
    "rejects": "side string, file_name string, line_no bigint, business_date date, reason string, "
               "program string, last_four string, stan string, local_time string, signed_total decimal(18,2)",
    "drawdown": "business_date date, program string, network_total decimal(38,2), ledger_total decimal(38,2), "
                "net decimal(38,2)",
    CONTROL_TABLE: "business_date date, failed decimal(38,2), over decimal(38,2), fee_network decimal(38,2), "
                   "fee_ledger decimal(38,2), total_difference decimal(38,2), drawdown_net decimal(38,2), "
                   "difference_check decimal(38,2), run_at timestamp, run_stamp string",
}

log = logging.getLogger(__name__)


def _stamped_control_totals(r: Reconciliation) -> DataFrame:
    now = F.current_timestamp()
    return r.control_totals(r.drawdown()).withColumns({
        "run_at": now, "run_stamp": F.date_format(now, "MM_dd_yyyy_HH_mm_ss")})


# How each table is made. Nothing of a reconciliation runs for tables that are not asked for.
FRAMES = {
    "failed_to_post": Reconciliation.failed_to_post,
    "overposts": Reconciliation.overposts,
    "fee_differences": Reconciliation.fee_differences,
    "network_duplicates": Reconciliation.network_duplicates,
    "rejects": lambda r: r.rejects,
    "drawdown": Reconciliation.drawdown,
    CONTROL_TABLE: _stamped_control_totals,
}


def published_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A published report table; one not yet written is empty."""
    return read_published(spark, root, name, StructType.fromDDL(SCHEMAS[name]))


def run_dates(r: Reconciliation) -> list[date]:
    """Requested dates, or every business date of the current feeds."""
    if r.dates is not None:
        return sorted(set(r.dates))
    return sorted(row.business_date for row in r.business_dates().collect()
                  if row.business_date is not None)


def publish_inputs(r: Reconciliation, root: str, dates: Sequence[date], controls: DataFrame) -> Reconciliation:
    """Publish the current feeds (every column) and the file controls for ``dates``.

    Returns the reconciliation that reads the published feeds, so that no report has to find
    the current rows again.
    """
    t = r.tables

    def published(feed: DataFrame, name: str, table: DataFrame, date_of) -> DataFrame:
        # A file with rows has current rows, so the names of the files tell which dates have any.
        publish_dates(feed, root, name, dates, file_names(table).select(date_of("file_name").alias("business_date")),
                      together=True)
        return read_published(table.sparkSession, root, name, feed.schema)

    network = published(current_network_feed(t.network, dates=r.dates, together=True), "current_network", t.network, network_file_date)
    ledger = published(current_ledger_feed(t.ledger, dates=r.dates, together=True), "current_ledger", t.ledger, ledger_file_date)
    publish_dates(controls, root, "feed_file_controls", dates)
    return Reconciliation(t, bank=r.bank, dates=dates, network_current=network, ledger_current=ledger,
                          ledger_extra=r.ledger_extra, reuse_inputs=True)


def check_readiness(r: Reconciliation, controls: DataFrame) -> None:
    """Refuse requested dates whose files are missing or incomplete; only report them where every date runs."""
    readiness = readiness_of(r.tables.feed_files, controls)
    if r.dates is not None:
        require_ready(readiness, r.dates)
        return
    for row in collect_bounded(readiness.filter(~F.col("ready")).select("business_date", "feed").orderBy("business_date", "feed")):
        log.warning("%s: %s files are missing or incomplete", row.business_date, row.feed)


def publish_reconciliation(r: Reconciliation, root: str, check_ready: bool = True,
                           drawdown_csv: str | None = None, with_inputs: bool = False) -> list[date]:
    """Compute and publish all reports of ``r`` under ``root``; return the dates published.

    ``with_inputs`` also publishes the current feeds and file controls of those dates.
    """
    dates = run_dates(r)
    if check_ready or with_inputs:
        controls = materialize(feed_file_controls(r.tables.feed_files, r.tables.network, r.tables.ledger))
    if check_ready:
        check_readiness(r, controls)
    if with_inputs:
        r = publish_inputs(r, root, dates, controls)
    # Each report is materialised or reads small materialised inputs (pairs, merchant breaks), so
    # reading it twice (dates present, then rows) repeats no pass over the feeds.
    for name, frame in FRAMES.items():
        rows = frame(r)
        publish_dates(rows, root, name, dates)
        if name == "drawdown" and drawdown_csv:
            export_csv_per_date(rows.filter(F.col("business_date").isin(dates)), drawdown_csv)
    return dates


def published_summary(spark: SparkSession, root: str, dates: Sequence[date]) -> DataFrame:
    """Rows and amount per requested date and report, read from the published tables."""
    grid = spark.createDataFrame([(d, name) for d in dates for name in REPORTS],
                                 "business_date date, report string")
    parts = None
    for name, measure in REPORTS.items():
        t = (published_table(spark, root, name)
             .filter(F.col("business_date").isin(list(dates)))
             .groupBy("business_date")
             .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.expr(measure)).cast(WIDE_CENTS).alias("amount"))
             .withColumn("report", F.lit(name)))
        parts = t if parts is None else parts.unionByName(t)
    out = grid.join(parts, ["business_date", "report"], "left")
    return out.select("business_date", "report",
                      F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                      F.coalesce("amount", F.lit(0).cast(WIDE_CENTS)).cast(WIDE_CENTS).alias("amount"))


def reconcile_business_dates(r: Reconciliation, root: str, check_ready: bool = True) -> DataFrame:
    """Publish every report for the run's dates and return the per-date summary.

    Dates asked for by name must have complete files. A run over every date includes those
    that do not, and logs a warning for each.
    """
    dates = publish_reconciliation(r.share_inputs(), root, check_ready=check_ready,
                                   drawdown_csv=table_path(root, "drawdown_csv"), with_inputs=True)
    return published_summary(r.tables.network.sparkSession, root, dates)


def rerun_business_dates(r: Reconciliation, root: str, check_ready: bool = True) -> DataFrame:
    """Re-run the run's dates into existing published tables; return rows per report table and date.

    Everything that a first run publishes is renewed: reports, current feeds, file controls
    and the drawdown's CSV files.
    """
    dates = publish_reconciliation(r.share_inputs(), root, check_ready=check_ready,
                                   drawdown_csv=table_path(root, "drawdown_csv"), with_inputs=True)
    spark = r.tables.network.sparkSession
    grid = spark.createDataFrame([(name, d) for name in SCHEMAS for d in dates],
                                 "table_name string, business_date date")
    parts = None
    for name in SCHEMAS:
        t = (published_table(spark, root, name)
             .filter(F.col("business_date").isin(dates))
             .groupBy("business_date").agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("table_name", F.lit(name)))
        parts = t if parts is None else parts.unionByName(t)
    out = grid.join(parts, ["table_name", "business_date"], "left")
    return out.select("table_name", "business_date", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
