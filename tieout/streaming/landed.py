"""Continuous reconciliation as feed files land.

Both feeds are read as file streams (one or more Parquet files per landed load, in
arrival order). Each micro-batch:

1. adds its rows to a *store* per feed, in a folder of its own, split by business date.
   Nothing that earlier batches wrote is changed;
2. re-runs the reconciliation for exactly the dates the batch touches, reading the latest
   load of each file from the stores, and republishes the reports asked for.

A late or re-sent file therefore reopens its business date, and a superseded load no
longer counts. A micro-batch stopped at any point is replayed under the same number: its
folder is written anew and its dates are published again from everything landed so far.
Structured Streaming's checkpoint records which files were taken, so nothing is lost or
counted twice across restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.functions.dates import ledger_file_date, network_file_date
from tieout.plans.publish import FRAMES, published_summary, published_table
from tieout.plans.reconcile import LEDGER_USED, NETWORK_USED, Reconciliation
from tieout.session import materialize
from tieout.sources.sinks import publish_dates, read_published, table_path
from tieout.sources.tables import LOAD_COLUMNS, LOAD_SCHEMA, FeedTables, current_loads, ledger_schema, network_schema

FEED_DATE = {"network": network_file_date, "ledger": ledger_file_date}


def _schema(spark: SparkSession, ddl: str) -> StructType:
    return spark.createDataFrame([], ddl).schema


@dataclass
class BatchStore:
    """Landed rows, kept as a table with a folder per micro-batch and business date."""

    spark: SparkSession
    path: str
    schema: StructType  # of the rows, without business_date

    def add(self, rows: DataFrame, batch_id: int) -> list[date]:
        """Write the rows (with business_date) of one batch, replacing what a stopped try left of it; return their dates.

        The dates are read from the folders just written: a batch is read anew, with all its
        columns, each time that it is used.
        """
        name = f"batch={batch_id}"
        rows.write.mode("overwrite").partitionBy("business_date").parquet(f"{self.path}/{name}")
        written = read_published(self.spark, self.path, name, StructType().add("business_date", "date"))
        return sorted(r[0] for r in written.distinct().collect())

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Rows of all batches for some dates, or all; other dates' folders are not read."""
        keys = StructType().add("batch", "long").add("business_date", "date")
        parent, _, name = self.path.rpartition("/")
        rows = read_published(self.spark, parent, name, StructType([*self.schema.fields, *keys.fields])).drop("batch")
        return rows if dates is None else rows.filter(F.col("business_date").isin(list(dates)))


def as_pattern(path: str) -> str:
    """``path`` written as a one-alternative glob, so a file source accepts a single file.

    The file stream source needs a folder or a pattern; ``/a/{b.parquet}`` matches just
    ``/a/b.parquet``, whether that is one landed file or a folder of landed files.
    """
    head, _, last = path.rstrip("/").rpartition("/")
    return f"{head}/{{{last}}}"


def landed_stream(spark: SparkSession, path: str, ddl: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of landed loads (Parquet) under ``path``, oldest files first."""
    reader = spark.readStream.schema(ddl).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(as_pattern(path))


def tagged_feeds(network: DataFrame, ledger: DataFrame) -> DataFrame:
    """Union of both feed streams: (feed, network row struct or null, ledger row struct or null)."""
    n_struct = F.struct(*[F.col(f"`{c}`") for c in network.columns])
    l_struct = F.struct(*[F.col(f"`{c}`") for c in ledger.columns])
    n_type = network.select(n_struct.alias("s")).schema["s"].dataType
    l_type = ledger.select(l_struct.alias("s")).schema["s"].dataType
    return (network.select(F.lit("network").alias("feed"), n_struct.alias("n"), F.lit(None).cast(l_type).alias("l"))
            .unionByName(ledger.select(F.lit("ledger").alias("feed"), F.lit(None).cast(n_type).alias("n"),
                                       l_struct.alias("l"))))


@dataclass
class StreamingReconciliation:
    """Keep the published reports current as loads of either feed land."""

    spark: SparkSession
    reference: FeedTables          # bank_bins, program_aliases and feed_files (static)
    bank: str
    state_root: str                # stores of landed rows
    publish_root: str              # published reports
    reports: Sequence[str] | None = None  # report names to publish (default: all)

    def stores(self) -> dict[str, BatchStore]:
        return {feed: BatchStore(self.spark, table_path(self.state_root, feed), _schema(self.spark, ddl))
                for feed, ddl in (("network", network_schema()), ("ledger", ledger_schema()))}

    def reconciliation(self, dates: Sequence[date]) -> Reconciliation:
        """The reconciliation of some dates over everything landed so far."""
        def current(feed: str, used: Sequence[str]) -> DataFrame:
            cols = [*LOAD_COLUMNS, "business_date", *used]
            return materialize(current_loads(self.stores()[feed].read(dates), cols).select(*cols))

        return Reconciliation(self.reference, bank=self.bank, dates=dates, network_current=current("network", NETWORK_USED),
                              ledger_current=current("ledger", LEDGER_USED))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        dates: set[date] = set()
        for feed, store in self.stores().items():
            rows = (batch.filter(F.col("feed") == feed).select(f"{'n' if feed == 'network' else 'l'}.*")
                    .withColumn("business_date", FEED_DATE[feed]("file_name")).filter("business_date is not null"))
            dates.update(store.add(rows, batch_id))
        if dates:
            r = self.reconciliation(sorted(dates))
            for name in self.reports or FRAMES:
                publish_dates(materialize(FRAMES[name](r)), self.publish_root, name, dates)

    def run(self, network: DataFrame, ledger: DataFrame, checkpoint: str,
            trigger: dict | None = None) -> None:
        """Process everything landed so far (default) or keep running with ``trigger``."""
        query = (tagged_feeds(network, ledger).writeStream
                 .option("checkpointLocation", checkpoint)
                 .foreachBatch(self.process_batch)
                 .trigger(**(trigger or {"availableNow": True}))
                 .start())
        if not trigger:
            query.awaitTermination()

    def all_dates(self) -> list[date]:
        network, ledger = (store.read().select("business_date") for store in self.stores().values())
        return sorted(r[0] for r in network.unionByName(ledger).distinct().collect())

    def summary(self) -> DataFrame:
        return published_summary(self.spark, self.publish_root, self.all_dates())

    def published(self, name: str) -> DataFrame:
        return published_table(self.spark, self.publish_root, name)


# ---- file arrival monitor ------------------------------------------------------------------

MONITOR_SCHEMA = ("feed string, loads bigint, files bigint, late_loads bigint, resent_files bigint, "
                  "first_loaded_at timestamp, last_loaded_at timestamp, business_date date")
LATE_AFTER_HOURS = 48


def arrival_summary(loads: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per business date and feed: loads, files, late loads, re-sent files, first and last arrival."""
    late = ((F.unix_timestamp("loaded_at") - F.unix_timestamp(F.col("business_date").cast("timestamp")))
            >= late_after_hours * 3600)
    per_file = loads.groupBy("business_date", "feed", "file_name").agg(
        F.count(F.lit(1)).alias("_loads"), F.count(F.when(late, 1)).alias("_late"),
        F.min("loaded_at").alias("_first"), F.max("loaded_at").alias("_last"))
    return per_file.groupBy("business_date", "feed").agg(
        F.sum("_loads").alias("loads"), F.count(F.lit(1)).alias("files"), F.sum("_late").alias("late_loads"),
        F.count(F.when(F.col("_loads") > 1, 1)).alias("resent_files"),
        F.min("_first").alias("first_loaded_at"), F.max("_last").alias("last_loaded_at"))


@dataclass
class ArrivalMonitor:
    """Track announced loads per business date and feed, flagging late loads and re-sends."""

    spark: SparkSession
    state_root: str
    publish_root: str

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        fields = [f for f in _schema(self.spark, LOAD_SCHEMA).fields if f.name != "business_date"]
        store = BatchStore(self.spark, table_path(self.state_root, "loads"), StructType(fields))
        touched = store.add(batch.filter("business_date is not null"), batch_id)
        if touched:
            summary = materialize(arrival_summary(store.read(touched).distinct()))
            publish_dates(summary, self.publish_root, "arrivals", touched)

    def run(self, feed_files: DataFrame, checkpoint: str) -> None:
        (feed_files.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(self.process_batch).trigger(availableNow=True).start().awaitTermination())

    def published(self) -> DataFrame:
        out = read_published(self.spark, self.publish_root, "arrivals", _schema(self.spark, MONITOR_SCHEMA))
        return out.select("business_date", "feed", "loads", "files", "late_loads", "resent_files",
                          "first_loaded_at", "last_loaded_at")


def run_landed(spark: SparkSession, tables_dir: str, make: Callable[[str, str], StreamingReconciliation],
               scratch: str, max_files_per_trigger: int | None = None) -> StreamingReconciliation:
    """Stream a folder's network and ledger tables through a :class:`StreamingReconciliation`."""
    job = make(table_path(scratch, "state"), table_path(scratch, "published"))
    network = landed_stream(spark, f"{tables_dir.rstrip('/')}/network_txns.parquet", network_schema(),
                            max_files_per_trigger)
    ledger = landed_stream(spark, f"{tables_dir.rstrip('/')}/ledger_postings.parquet", ledger_schema(),
                           max_files_per_trigger)
    job.run(network, ledger, table_path(scratch, "checkpoint"))
    return job
