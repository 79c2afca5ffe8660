"""The feed tables: their declared schemas, loading, and the current view of each feed.

Both feeds land as daily files and are loaded, with every row kept as the text it
was sent as, plus ``file_name``, ``line_no`` and ``loaded_at``. A file may be loaded
more than once (a truncated load re-sent later), and the loader sometimes writes a
row twice. The *current* feed keeps the latest load of each file and one copy of
each line.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.dates import ledger_file_date, network_file_date
from tieout.session import bounded_broadcast, collect_bounded, materialize

# Network settlement columns, in the feed's order; all text except the BIN.
NETWORK_COLUMNS = [
    "bin", "lastFour", "program", "amount", "fee", "impact", "stan", "locDateTime", "caName",
    "swDateTime", "posEntryMode", "acquirerCurrencyCode", "transactionType", "mid", "terminalId",
    "exceptionCode", "rejectCode", "feeImpact", "cardBank", "networkTerminalNumber",
    "sequenceNumber", "validation", "acquirerCurrencyAmount", "conversionRate", "issuerNetworkId",
    "acquirerNetworkId", "caStreet", "caCity", "caState", "caCountry",
]

# Ledger posting columns, in the feed's order; all text.
LEDGER_COLUMNS = [
    "bank", "settlementdate", "batchnumber", "program", "tranlog_id", "last_four", "merchant",
    "stan", "localtransactiondate", "purchases", "refunds", "total", "pin_network",
    "bin_description", "tranlogdate", "reversal", "reversalid", "networkreferenceid",
    "retrievalreferencenumber", "pin_debi_assoc_fees", "interchange",
]

LOAD_COLUMNS = ["file_name", "line_no", "loaded_at"]

# One row per load of a feed file, as its sender declared it.
LOAD_SCHEMA = "file_name string, feed string, business_date date, loaded_at timestamp, declared_rows bigint"

# Loads per file are metadata: one row per file, growing with file segments, never
# with row volume. Broadcast the latest-load table only below this many files.
MAX_FILES_BROADCAST = 2_000_000


def network_schema() -> str:
    cols = ["bin bigint"] + [f"`{c}` string" for c in NETWORK_COLUMNS[1:]]
    return ", ".join(cols + ["file_name string", "line_no bigint", "loaded_at timestamp"])


def ledger_schema() -> str:
    cols = [f"`{c}` string" for c in LEDGER_COLUMNS]
    return ", ".join(cols + ["file_name string", "line_no bigint", "loaded_at timestamp"])


@dataclass(frozen=True)
class FeedTables:
    """The five input tables of a reconciliation."""

    network: DataFrame
    ledger: DataFrame
    feed_files: DataFrame
    bank_bins: DataFrame
    program_aliases: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> FeedTables:
        """Load ``<folder>/<table>.parquet`` for each of the five tables."""
        def read(name: str) -> DataFrame:
            return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

        return cls(
            network=read("network_txns"),
            ledger=read("ledger_postings"),
            feed_files=read("feed_files"),
            bank_bins=read("bank_bins"),
            program_aliases=read("program_aliases"),
        )


# Feeds that are written date by date are shuffled in runs of so many lines of a date's files.
LINES_TOGETHER = 100_000


def current_loads(df: DataFrame, columns: Sequence[str] | None = None, date_of=None, pick=F.max,
                  together: bool = False) -> DataFrame:
    """Rows of the latest load of each file (with ``pick=F.min``, the first), loader repeats counted once.

    The latest ``loaded_at`` per file is a small aggregate (one row per file), so it is
    broadcast after a size check and the big table is filtered map-side without a
    shuffle; ``date_of`` (file name to business date) is evaluated on that small table
    too and arrives with the join as ``business_date``. Loader repeats are identical
    rows, so they are removed by a hash ``distinct`` over the kept columns, whose
    partial (map-side) step collapses any large group of copies before the shuffle.
    ``columns`` (default: all) limits the columns read and compared; the load columns
    are always kept. ``together`` (needs ``date_of``) brings the rows of a date into a few
    tasks, ready to be written, by the same shuffle that removes the repeats.
    """
    latest = df.groupBy("file_name").agg(pick("loaded_at").alias("loaded_at"))
    if date_of is not None:
        latest = latest.withColumn("business_date", date_of("file_name"))
    # Stored first: a filter on the date would otherwise read the date out of every row's file name.
    latest = bounded_broadcast(materialize(latest), MAX_FILES_BROADCAST)
    keep = list(dict.fromkeys([*LOAD_COLUMNS, *(df.columns if columns is None else columns)]))
    current = df.select(*[F.col(f"`{c}`") for c in keep])
    if date_of is None:
        return current.join(latest, ["file_name", "loaded_at"], "left_semi").distinct()
    current = current.join(latest, ["file_name", "loaded_at"], "inner")
    if not together:
        return current.distinct()
    # Copies have the same date and line, so the distinct needs no shuffle of its own. The other
    # columns are compared as one value, which costs less than comparing them one by one.
    line = [*LOAD_COLUMNS, "business_date"]
    rest = F.struct(*[F.col(f"`{c}`") for c in keep if c not in line])
    return (current.select(*line, F.floor(F.col("line_no") / LINES_TOGETHER).alias("_run"), rest.alias("_rest"))
            .repartition("business_date", "_run").distinct().select(*line, "_rest.*"))


def file_names(df: DataFrame) -> DataFrame:
    """The names of a feed's files, one row each.

    They are stored: Spark would otherwise move what is derived from them, such as their
    dates, below the ``distinct`` and work it out for every row of the feed.
    """
    return materialize(df.select("file_name").distinct())


def loads_for_dates(df: DataFrame, dates: Sequence[date] | None, date_of) -> DataFrame:
    """Rows of the files whose names carry one of ``dates``, filtered where the table is scanned.

    Only the file names are read to find them. They become a plain filter on ``file_name``,
    which a Parquet scan uses to skip the rest of the history.
    """
    if dates is None:
        return df
    names = file_names(df).filter(date_of("file_name").isin(list(dates)))
    return df.filter(F.col("file_name").isin([r.file_name for r in collect_bounded(names, MAX_FILES_BROADCAST)]))


def _current_feed(df: DataFrame, all_columns: list[str], columns, date_of, dates, pick, together) -> DataFrame:
    cols = all_columns if columns is None else [c for c in all_columns if c in set(columns)]
    cur = current_loads(loads_for_dates(df, dates, date_of), cols, date_of, pick, together)
    return cur.select("business_date", "file_name", "line_no", "loaded_at", *[F.col(f"`{c}`") for c in cols])


def current_network_feed(network: DataFrame, columns: Sequence[str] | None = None,
                         dates: Sequence[date] | None = None, pick=F.max,
                         together: bool = False) -> DataFrame:
    """The current network feed (all of it, or some dates) with its business date taken from the file name.

    ``pick=F.min`` gives the feed as its files first landed. ``together`` brings each date's rows
    into a few tasks, for writing them date by date.
    """
    return _current_feed(network, NETWORK_COLUMNS, columns, network_file_date, dates, pick, together)


def current_ledger_feed(ledger: DataFrame, columns: Sequence[str] | None = None,
                        dates: Sequence[date] | None = None, pick=F.max,
                        together: bool = False) -> DataFrame:
    """The current ledger feed (all of it, or some dates) with its business date taken from the file name.

    ``pick=F.min`` gives the feed as its files first landed. ``together`` brings each date's rows
    into a few tasks, for writing them date by date.
    """
    return _current_feed(ledger, LEDGER_COLUMNS, columns, ledger_file_date, dates, pick, together)


def alias_rules(program_aliases: DataFrame, applies_to: str) -> list[tuple[str, str, str]]:
    """The ``(match_kind, from_value, to_value)`` rules for one use, in rule order."""
    rows = collect_bounded(
        program_aliases.filter(F.col("applies_to") == applies_to)
        .select("rule_id", "match_kind", "from_value", "to_value")
        .orderBy("rule_id")
    )
    return [(r.match_kind, r.from_value, r.to_value) for r in rows]
