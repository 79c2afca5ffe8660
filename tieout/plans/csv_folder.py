"""From a folder of landed daily CSV files to the published reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.plans.publish import publish_reconciliation, published_summary
from tieout.plans.reconcile import LEDGER_USED, NETWORK_USED, Reconciliation
from tieout.session import materialize
from tieout.sources.landed_csv import FEED_FILES, find_feed_files, read_landed_csv
from tieout.sources.tables import LOAD_COLUMNS, LOAD_SCHEMA, FeedTables, ledger_schema, network_schema


def reconcile_csv_folder(spark: SparkSession, folder: str, bank_bins: DataFrame, program_aliases: DataFrame,
                         bank: str, root: str, dates: Sequence[date] | None = None) -> DataFrame:
    """Reconcile the feed files under ``folder``, publish every report under ``root`` and return the summary.

    Files are found by the date in their names, in nested folders; ``dates`` defaults to
    every date found. A requested date without a file of each feed, and a file name that
    two folders hold, stop the run before anything is read. Each file's text is parsed
    once; all reports read the table made from it.
    """
    paths = find_feed_files(spark, folder, dates)

    def current(feed: str, schema: str, used: Sequence[str]) -> DataFrame:
        """A file lands once in a folder, so its rows are current as they are."""
        rows = read_landed_csv(spark, paths[feed], feed) if paths[feed] else spark.createDataFrame([], schema)
        day = FEED_FILES[feed][1]("file_name").alias("business_date")
        return materialize(rows.select(day, *LOAD_COLUMNS, *used))

    network = current("network", network_schema(), NETWORK_USED)
    ledger = current("ledger", ledger_schema(), LEDGER_USED)
    declared = spark.createDataFrame([], LOAD_SCHEMA)  # nothing declares how many rows these files should have
    run = Reconciliation(FeedTables(network, ledger, declared, bank_bins, program_aliases), bank=bank, dates=dates,
                         network_current=network, ledger_current=ledger)
    return published_summary(spark, root, publish_reconciliation(run, root, check_ready=False))
