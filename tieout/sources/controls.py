"""File-level controls: each landed load against its sender's declared row count.

All results here have one row per file load (or per date and feed), so they are
small; the only full-volume work is counting distinct line numbers per load, a
partially aggregated group-by.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.dates import ledger_file_date, network_file_date
from tieout.session import bounded_broadcast

FEEDS = ("network", "ledger")


class FeedNotReady(RuntimeError):
    """A requested business date whose feed files are missing or incomplete."""


def _actual_loads(network: DataFrame, ledger: DataFrame) -> DataFrame:
    def loads(df: DataFrame, feed: str, date_of) -> DataFrame:
        return (df.groupBy("file_name", "loaded_at")
                .agg(F.countDistinct("line_no").alias("actual_rows"))
                .withColumns({"feed": F.lit(feed), "_file_date": date_of("file_name")}))

    return loads(network, "network", network_file_date).unionByName(loads(ledger, "ledger", ledger_file_date))


def feed_file_controls(feed_files: DataFrame, network: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every load (listed in ``feed_files`` or found only in a feed) with its row check."""
    actual = _actual_loads(network, ledger)
    listed = feed_files.select("file_name", "loaded_at", "feed", "business_date", "declared_rows").distinct()
    a = actual.select("file_name", "loaded_at", "feed", "actual_rows")
    with_actual = (listed.join(a, ["file_name", "loaded_at", "feed"], "left")
                   .withColumn("actual_rows", F.coalesce("actual_rows", F.lit(0)).cast("bigint")))
    unlisted = (actual.join(listed.select("file_name", "loaded_at"), ["file_name", "loaded_at"], "left_anti")
                .select("file_name", "loaded_at", "feed", F.col("_file_date").alias("business_date"),
                        F.lit(None).cast("bigint").alias("declared_rows"), "actual_rows"))
    rows = with_actual.unionByName(unlisted)
    diff = (F.col("actual_rows") - F.col("declared_rows")).cast("bigint")
    status = (F.when(F.col("declared_rows").isNull(), F.lit("unlisted"))
              .when(diff == 0, F.lit("ok")).otherwise(F.lit("mismatch")))
    latest = F.max("loaded_at").over(Window.partitionBy("file_name"))
    return rows.select(
        "file_name", "loaded_at", "feed", "business_date", "declared_rows", "actual_rows",
        diff.alias("difference"), status.alias("status"), (F.col("loaded_at") == latest).alias("is_current"))


def daily_file_readiness(feed_files: DataFrame, network: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per business date (every date from first to last) and feed: is the day's input complete?"""
    return readiness_of(feed_files, feed_file_controls(feed_files, network, ledger))


def readiness_of(feed_files: DataFrame, controls: DataFrame) -> DataFrame:
    """:func:`daily_file_readiness` from file controls that were already made."""
    span = feed_files.agg(F.min("business_date").alias("lo"), F.max("business_date").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi")).alias("business_date")).select(
        "business_date", F.explode(F.array(*[F.lit(f) for f in FEEDS])).alias("feed"))
    per_file = (feed_files.groupBy("business_date", "feed", "file_name")
                .agg(F.count(F.lit(1)).alias("_loads"), F.max("loaded_at").alias("_last")))
    latest_ok = (controls.filter("is_current")
                 .select("file_name", (F.col("status") == "ok").alias("_ok")))
    per_file = per_file.join(latest_ok, "file_name", "left")
    per_day = per_file.groupBy("business_date", "feed").agg(
        F.count(F.lit(1)).alias("files"), F.sum("_loads").alias("loads"),
        F.count(F.when(F.col("_loads") > 1, 1)).alias("resent_files"),
        F.max("_last").alias("last_loaded_at"),
        F.min(F.coalesce(F.col("_ok"), F.lit(False))).alias("_all_ok"))
    out = grid.join(per_day, ["business_date", "feed"], "left")
    return out.select(
        "business_date", "feed",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("loads", F.lit(0)).cast("bigint").alias("loads"),
        F.coalesce("resent_files", F.lit(0)).cast("bigint").alias("resent_files"),
        "last_loaded_at",
        ((F.coalesce("files", F.lit(0)) > 0) & F.coalesce("_all_ok", F.lit(False))).alias("ready"),
    )


def require_ready(readiness: DataFrame, dates: Iterable[date]) -> None:
    """Raise :class:`FeedNotReady` naming every requested date and feed that is not ready."""
    wanted = sorted(set(dates))
    if not wanted:
        return
    status = {(r.business_date, r.feed): r.ready
              for r in readiness.filter(F.col("business_date").isin(wanted)).collect()}
    problems = [f"{d.isoformat()} {feed}" for d in wanted for feed in FEEDS if not status.get((d, feed), False)]
    if problems:
        raise FeedNotReady("feed files missing or incomplete for: " + ", ".join(problems))


def _resent_changes(df: DataFrame, feed: str) -> DataFrame:
    loads = df.select("file_name", "loaded_at").distinct()
    order = Window.partitionBy("file_name").orderBy(F.col("loaded_at").desc())
    ranked = (loads.withColumn("_rank", F.row_number().over(order))
              .withColumn("_loads", F.count(F.lit(1)).over(Window.partitionBy("file_name")))
              .filter((F.col("_rank") <= 2) & (F.col("_loads") >= 2)))
    pick = bounded_broadcast(ranked.select("file_name", "loaded_at", (F.col("_rank") == 1).alias("_latest")),
                             MAX_LOADS_BROADCAST)
    value_cols = [c for c in df.columns if c != "loaded_at"]
    rows = (df.join(pick, ["file_name", "loaded_at"]).distinct()
            .select("file_name", "line_no", "_latest", F.struct(*[F.col(f"`{c}`") for c in value_cols]).alias("_v")))
    per_line = rows.groupBy("file_name", "line_no").agg(
        F.max(F.when(F.col("_latest"), F.col("_v"))).alias("_new"),
        F.max(F.when(~F.col("_latest"), F.col("_v"))).alias("_old"),
        F.max(F.col("_latest").cast("int")).alias("_in_new"),
        F.max((~F.col("_latest")).cast("int")).alias("_in_old"))
    both = (F.col("_in_new") == 1) & (F.col("_in_old") == 1)
    counts = per_line.groupBy("file_name").agg(
        F.count(F.when(both & F.col("_new").eqNullSafe(F.col("_old")), 1)).alias("unchanged"),
        F.count(F.when(both & ~F.col("_new").eqNullSafe(F.col("_old")), 1)).alias("changed"),
        F.count(F.when((F.col("_in_new") == 1) & (F.col("_in_old") == 0), 1)).alias("added"),
        F.count(F.when((F.col("_in_new") == 0) & (F.col("_in_old") == 1), 1)).alias("removed"))
    stamps = ranked.groupBy("file_name").agg(
        F.max(F.when(F.col("_rank") == 2, F.col("loaded_at"))).alias("previous_loaded_at"),
        F.max(F.when(F.col("_rank") == 1, F.col("loaded_at"))).alias("latest_loaded_at"))
    return (stamps.join(counts, "file_name", "left")
            .select("file_name", F.lit(feed).alias("feed"), "previous_loaded_at", "latest_loaded_at",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("unchanged", "changed", "added", "removed")]))


# One row per load of a file; broadcast below this many loads.
MAX_LOADS_BROADCAST = 2_000_000


def resent_file_changes(network: DataFrame, ledger: DataFrame) -> DataFrame:
    """For every re-sent file: lines the latest load added, removed or changed against the one before.

    Loader repeats count once; a line is unchanged when every column but loaded_at agrees.
    """
    return _resent_changes(network, "network").unionByName(_resent_changes(ledger, "ledger"))
