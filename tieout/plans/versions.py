"""Reports as they stood after each day's file loads.

A business date gets a version for every calendar date on which one of its files landed,
from the first on which both feeds have a file. A version reads the latest load that each
file had by the end of that calendar date.

All versions run as one reconciliation. Matching never looks across business dates, so the
feeds given to it carry the version where it expects the business date.

Under ``root``, each report is a table partitioned by version. A small log says which versions
are complete; it gets its entry last, and readers see only what it lists. A run that stops
before that leaves nothing to see, and the next run empties what it wrote. Loads that arrive
for a version already published give it a new edition beside the old one, which stays in view
until the new one is complete. One run at a time may publish to a folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.functions.dates import ledger_file_date, network_file_date
from tieout.functions.money import WIDE_CENTS
from tieout.plans.publish import FRAMES, REPORTS, SCHEMAS
from tieout.plans.reconcile import LEDGER_MATCHING, NETWORK_MATCHING, Reconciliation
from tieout.session import bounded_broadcast, collect_bounded, materialize
from tieout.sources.sinks import read_published, table_path
from tieout.sources.tables import LOAD_COLUMNS, MAX_FILES_BROADCAST, FeedTables, loads_for_dates

VERSION = ["business_date", "version_date"]
# An edition is a version made from one set of loads, which its number stands for.
EDITION = [*VERSION, "edition"]
EDITION_SCHEMA = "business_date date, version_date date, edition bigint"
LOG = "version_log"
LOG_SCHEMA = f"{EDITION_SCHEMA}, complete boolean, logged_at timestamp"


def version_loads(tables: FeedTables) -> DataFrame:
    """The loads that each version reads: :data:`EDITION`, ``side``, ``file_name`` and ``loaded_at``."""
    loads = None
    for side, feed, date_of in (("network", tables.network, network_file_date), ("ledger", tables.ledger, ledger_file_date)):
        part = feed.select("file_name", "loaded_at").distinct().select(
            F.lit(side).alias("side"), date_of("file_name").alias("business_date"), "file_name", "loaded_at")
        loads = part if loads is None else loads.unionByName(part)
    loads = materialize(loads.filter("business_date is not null").withColumn("landed", F.to_date("loaded_at")))
    first = loads.groupBy("business_date").agg(
        *[F.min(F.when(F.col("side") == s, F.col("landed"))).alias(s) for s in ("network", "ledger")])
    versions = (loads.select("business_date", F.col("landed").alias("version_date")).distinct().join(first, "business_date")
                .filter("version_date >= network and version_date >= ledger").select(*VERSION))
    used = (versions.join(loads, "business_date").filter("landed <= version_date")
            .groupBy(*VERSION, "side", "file_name").agg(F.max("loaded_at").alias("loaded_at")))
    editions = used.groupBy(*VERSION).agg(F.bit_xor(F.xxhash64("side", "file_name", F.col("loaded_at").cast("string"))).alias("edition"))
    return used.join(editions, VERSION)


def _feed_of_versions(feed: DataFrame, columns: Sequence[str], used: DataFrame, date_of) -> DataFrame:
    """Rows of the loads in ``used``, once for each version that reads them, with the version as ``business_date``."""
    dates = [r[0] for r in collect_bounded(used.select("business_date").distinct())]
    wanted = used.groupBy("file_name", "loaded_at").agg(F.sort_array(F.collect_list(F.struct(*EDITION))).alias("versions"))
    wanted, load = bounded_broadcast(materialize(wanted), MAX_FILES_BROADCAST), ["file_name", "loaded_at"]
    # The versions come last, so that the shuffle which removes loader repeats does not carry them.
    rows = loads_for_dates(feed, dates, date_of).select(*LOAD_COLUMNS, *columns).join(wanted, load, "left_semi").distinct()
    return rows.join(wanted, load).withColumn("business_date", F.explode("versions")).drop("versions")


def _read_log(spark: SparkSession, root: str) -> DataFrame:
    return read_published(spark, root, LOG, StructType.fromDDL(LOG_SCHEMA))


def _log(root: str, editions: DataFrame, complete: bool) -> None:
    """Add entries to the log, in one file, so that they appear together."""
    (editions.select(*EDITION, F.lit(complete).alias("complete"), F.current_timestamp().alias("logged_at"))
     .coalesce(1).write.mode("append").parquet(table_path(root, LOG)))


def _editions_of(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A report table with the rows of every edition, complete or not."""
    schema = SCHEMAS[name].replace("business_date date, ", "", 1)
    return read_published(spark, root, name, StructType.fromDDL(f"{schema}, {EDITION_SCHEMA}"))


def _empty_unfinished(spark: SparkSession, root: str, unfinished: Sequence[Row]) -> None:
    """Empty the partitions that stopped runs have written."""
    if not unfinished:
        return
    keys = {tuple(r) for r in unfinished}
    for name in REPORTS:
        table = _editions_of(spark, root, name)
        found = table.filter(F.col("edition").isin([k[-1] for k in keys])).select(*EDITION).distinct().collect()
        for edition in {tuple(r) for r in found} & keys:
            folder = "/".join(f"{c}={v}" for c, v in zip(EDITION, edition, strict=True))
            table.drop(*EDITION).limit(0).write.mode("overwrite").parquet(f"{table_path(root, name)}/{folder}")


def publish_versions(tables: FeedTables, bank: str, root: str) -> None:
    """Publish every version that ``root`` lacks; the drawdown covers ``bank``."""
    spark = tables.network.sparkSession
    log = _read_log(spark, root)
    complete = log.filter("complete").select(*EDITION)
    _empty_unfinished(spark, root, collect_bounded(log.select(*EDITION).distinct().join(complete, EDITION, "left_anti")))
    used = materialize(version_loads(tables).join(complete, EDITION, "left_anti"))
    if used.isEmpty():
        return
    editions = used.select(*EDITION).distinct()
    _log(root, editions, complete=False)
    r = Reconciliation(
        tables, bank=bank, reuse_inputs=True,
        network_current=materialize(_feed_of_versions(tables.network, NETWORK_MATCHING, used.filter("side = 'network'"), network_file_date)),
        ledger_current=materialize(_feed_of_versions(tables.ledger, LEDGER_MATCHING, used.filter("side = 'ledger'"), ledger_file_date)))
    for name in REPORTS:
        rows = FRAMES[name](r)
        rows = rows.select(*[c for c in rows.columns if c != "business_date"], "business_date.*")
        (rows.hint("rebalance", *[F.col(c) for c in EDITION]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*EDITION).parquet(table_path(root, name)))
    _log(root, editions, complete=True)


def complete_versions(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete edition of each version, and ``is_current``: whether it is its business date's latest version."""
    newest = (_read_log(spark, root).filter("complete")
              .groupBy(*VERSION).agg(F.max_by("edition", "logged_at").alias("edition")))
    last = newest.groupBy("business_date").agg(F.max("version_date").alias("_last"))
    return newest.join(last, "business_date").select(*EDITION, (F.col("version_date") == F.col("_last")).alias("is_current"))


def report_as_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of one report in every complete version, with ``version_date`` and ``is_current``."""
    return _editions_of(spark, root, name).join(complete_versions(spark, root), EDITION).drop("edition")


def version_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows and amount of each report in each complete version, also where a report is empty."""
    grid = complete_versions(spark, root).withColumn("report", F.explode(F.array(*[F.lit(name) for name in REPORTS])))
    sums = None
    for name, measure in REPORTS.items():
        part = _editions_of(spark, root, name).groupBy(*EDITION).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(F.expr(measure)).cast(WIDE_CENTS).alias("amount")).withColumn("report", F.lit(name))
        sums = part if sums is None else sums.unionByName(part)
    return grid.join(sums, [*EDITION, "report"], "left").select(
        *VERSION, "report", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("amount", F.lit(0)).cast(WIDE_CENTS).alias("amount"), "is_current")
