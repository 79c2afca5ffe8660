"""The daily reconciliation of the network feed against the ledger, as one lazy plan.

:class:`Reconciliation` builds every intermediate table once, lazily, and hands out
the reports. Building a report runs the cascade up to its last lineage cut; the report
itself runs when it is written or collected. Intermediate results are shared: the lineage is cut (by a
reliable checkpoint) after the exact pass, before pairing, after pairing and after
the merchant re-match. Only the exact pass touches the full volume; every later cut
holds the residue, the few percent of rows that did not agree.

Flow (each step's key includes ``business_date``, so one job covers many days and
gives the same per-day results as one job per day)::

    current feeds -> normalise (+ rejects)
      -> exact pass -> duplicate flags + relaxed pass -> ledger reversals
      -> pair on card/amount/time -> classify
      -> fee differences, network/ledger duplicates, merchant re-match
      -> failed to post, overposts
    current feeds -> drawdown (one bank) ; all reports -> control totals
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.dates import ledger_file_date, network_file_date
from tieout.functions.money import WIDE_CENTS
from tieout.operators import matching as m
from tieout.operators import normalize as nz
from tieout.operators import reports as rp
from tieout.operators.drawdown import drawdown_by_bank
from tieout.session import materialize, materialize_sides
from tieout.sources.tables import (FeedTables, alias_rules, current_ledger_feed,
                                   current_network_feed, file_names)

# Source columns the reconciliation and the views built on it read; the current feeds
# are built over these only, which keeps the loader-repeat removal narrow.
NETWORK_USED = ["bin", "lastFour", "program", "amount", "fee", "impact", "stan", "locDateTime", "caName",
                "acquirerCurrencyCode", "acquirerCurrencyAmount"]
LEDGER_USED = ["bank", "settlementdate", "batchnumber", "program", "tranlog_id", "last_four", "merchant",
               "stan", "localtransactiondate", "purchases", "refunds", "total", "reversal", "interchange"]
# What matching and the drawdown read, for runs that build a feed per consumer.
NETWORK_MATCHING = ["bin", "lastFour", "program", "amount", "fee", "impact", "stan", "locDateTime", "caName"]
LEDGER_MATCHING = ["bank", "settlementdate", "batchnumber", "program", "tranlog_id", "last_four", "merchant",
                   "stan", "localtransactiondate", "purchases", "refunds", "total"]
NETWORK_DRAWDOWN = ["bin", "program", "amount", "fee", "impact"]
LEDGER_DRAWDOWN = ["bank", "batchnumber", "program", "total"]

MATCH_SIDE_COLUMNS = ["side", "file_name", "line_no", "business_date", "program", "last_four", "stan",
                      "local_time", "signed_total"]


class Reconciliation:
    """All reconciliation outputs for the given tables, bank and (optionally) dates."""

    def __init__(self, tables: FeedTables, bank: str | None = None,
                 dates: Sequence[date] | None = None,
                 network_current: DataFrame | None = None, ledger_current: DataFrame | None = None,
                 ledger_extra: Sequence[str] = (), reuse_inputs: bool = False):
        self.tables = tables
        self.bank = bank
        self.dates = list(dates) if dates is not None else None
        self._network_current = network_current
        self._ledger_current = ledger_current
        self.ledger_extra = tuple(ledger_extra)
        self.reuse_inputs = reuse_inputs

    # ---- configuration -------------------------------------------------------------
    @cached_property
    def matching_aliases(self) -> list[tuple[str, str, str]]:
        return alias_rules(self.tables.program_aliases, "matching")

    @cached_property
    def drawdown_aliases(self) -> list[tuple[str, str, str]]:
        return alias_rules(self.tables.program_aliases, "drawdown")

    def _for_dates(self, df: DataFrame) -> DataFrame:
        if self.dates is None:
            return df
        return df.filter(F.col("business_date").isin(self.dates))

    def share_inputs(self) -> Reconciliation:
        """Switch to one materialised feed per side shared by all reports (for multi-report runs)."""
        if not self.reuse_inputs:
            self.reuse_inputs = True
            for name in ("network_current", "ledger_current", "network_matching_current",
                         "ledger_matching_current", "network_typed", "ledger_typed", "network_rows", "ledger_rows", "rejects",
                         "filtered_summary", "exact", "flagged", "relaxed", "_pairing_inputs",
                         "ledger_after_reversals", "pairs", "breaks"):
                self.__dict__.pop(name, None)
        return self

    # ---- inputs --------------------------------------------------------------------
    @cached_property
    def network_current(self) -> DataFrame:
        """Current network rows (the columns in ``NETWORK_USED``).

        With ``reuse_inputs`` (runs that produce several reports) the table is
        materialised once, so matching, rejects and the drawdown do not each repeat the
        latest-load filter and the loader-repeat shuffle.
        """
        if self._network_current is not None:
            return self._for_dates(self._network_current)
        cur = current_network_feed(self.tables.network, NETWORK_USED, self.dates)
        return materialize(cur) if self.reuse_inputs else cur

    @cached_property
    def ledger_current(self) -> DataFrame:
        """Current ledger rows (the columns in ``LEDGER_USED``); see :attr:`network_current`."""
        if self._ledger_current is not None:
            return self._for_dates(self._ledger_current)
        cur = current_ledger_feed(self.tables.ledger, LEDGER_USED, self.dates)
        return materialize(cur) if self.reuse_inputs else cur

    @property
    def _shares_feeds(self) -> bool:
        """Whether all reports read one wide feed per side, as runs with several reports do."""
        return self.reuse_inputs or self._network_current is not None or self._ledger_current is not None

    def _current(self, side: str, columns: Sequence[str]) -> DataFrame:
        """The current feed for one consumer: the shared feed, or one over ``columns`` only.

        A run that shares its inputs (or was given them) reads one wide feed; a single
        report builds a feed over just the columns it reads, so the loader-repeat
        shuffle carries nothing else.
        """
        if self._shares_feeds:
            return self.network_current if side == "network" else self.ledger_current
        if side == "network":
            return current_network_feed(self.tables.network, columns, self.dates)
        return current_ledger_feed(self.tables.ledger, columns, self.dates)

    @cached_property
    def network_matching_current(self) -> DataFrame:
        return self._current("network", NETWORK_MATCHING)

    @cached_property
    def ledger_matching_current(self) -> DataFrame:
        return self._current("ledger", [*LEDGER_MATCHING, *self.ledger_extra])

    @cached_property
    def network_typed(self) -> DataFrame:
        """Network rows with their texts read; runs with several reports read the texts once."""
        rows = nz.network_typed(self.network_matching_current, self.matching_aliases)
        return materialize(rows.select(*nz.NETWORK_TYPED)) if self.reuse_inputs else rows

    @cached_property
    def ledger_typed(self) -> DataFrame:
        """Ledger rows with their texts read; see :attr:`network_typed`."""
        rows = nz.ledger_typed(self.ledger_matching_current)
        if not self.reuse_inputs:
            return rows
        extra = [c for c in self.ledger_extra if c not in nz.LEDGER_TYPED]
        return materialize(rows.select(*nz.LEDGER_TYPED, *[F.col(f"`{c}`") for c in extra]))

    @cached_property
    def network_rows(self) -> DataFrame:
        return nz.kept_network(self.network_typed)

    @cached_property
    def ledger_rows(self) -> DataFrame:
        return nz.kept_ledger(self.ledger_typed, extra=self.ledger_extra)

    @cached_property
    def rejects(self) -> DataFrame:
        rows = nz.rejected_typed(self.network_typed, self.ledger_typed)
        return materialize(rows) if self._shares_feeds else rows

    @cached_property
    def filtered_summary(self) -> DataFrame:
        return nz.filtered_rows_summary(self.network_matching_current, self.ledger_matching_current,
                                        self.matching_aliases)

    # ---- matching cascade ----------------------------------------------------------
    @cached_property
    def exact(self) -> tuple[DataFrame, DataFrame]:
        """Survivors of the exact pass: (network, ledger).

        This is the only pass over the full volume; everything after it works on its
        survivors (the few percent of rows that do not agree exactly). The survivors
        of both sides are checkpointed together here, which keeps later plans small
        and lets a lost executor resume from the residue instead of the raw feeds.
        """
        n, led = self.network_rows, self.ledger_rows
        if not self.reuse_inputs:
            # The pass reads each side twice (key sums, then rows); build them once.
            n, led = materialize_sides(n, led)
        return materialize_sides(*m.net_match(n, led, m.EXACT_KEY))

    @cached_property
    def flagged(self) -> tuple[DataFrame, DataFrame]:
        """Exact survivors with ``is_duplicate`` and their relaxed-key net."""
        return m.flag_and_net(*self.exact)

    @cached_property
    def relaxed(self) -> tuple[DataFrame, DataFrame]:
        """Survivors of the relaxed pass (relaxed-key net not zero)."""
        n, led = self.flagged
        keep = F.col("relaxed_net") != 0
        return n.filter(keep).drop("relaxed_net"), led.filter(keep).drop("relaxed_net")

    @cached_property
    def ledger_after_reversals(self) -> DataFrame:
        return self._pairing_inputs[1]

    @cached_property
    def _pairing_inputs(self) -> tuple[DataFrame, DataFrame]:
        """Network survivors of the relaxed pass and ledger rows left after reversals.

        Checkpointed together: the pair-level joins read each side three times, and
        this keeps their plans (and any recomputation after a failure) short.
        """
        n, led = self.relaxed
        return materialize_sides(n, m.eliminate_reversals(led))

    @cached_property
    def pairs(self) -> DataFrame:
        """Classified pairs, network columns ``n_*`` and ledger columns ``l_*``."""
        n, led = self._pairing_inputs
        m.check_fan_out(n, led, m.PAIRING_KEY)
        return materialize(m.classify_pairs(m.outer_pairs(n, led, m.PAIRING_KEY)))

    @cached_property
    def breaks(self) -> DataFrame:
        """Merchant re-match breaks of the equal-total pairs (checkpointed, like the pairs)."""
        return materialize(m.merchant_breaks(self.pairs.filter(F.col("status") == "totals_equal")))

    # ---- reports -------------------------------------------------------------------
    def match_exact_rows(self) -> DataFrame:
        n, led = self.exact
        return (n.withColumn("side", F.lit("network")).select(*MATCH_SIDE_COLUMNS)
                .unionByName(led.withColumn("side", F.lit("ledger")).select(*MATCH_SIDE_COLUMNS)))

    def duplicate_flag_rows(self) -> DataFrame:
        n, led = self.flagged
        cols = ["side", "file_name", "line_no", "business_date", "program", "last_four", "stan",
                "is_duplicate"]
        return (n.withColumn("side", F.lit("network")).select(*cols)
                .unionByName(led.withColumn("side", F.lit("ledger")).select(*cols)))

    def match_relaxed_rows(self) -> DataFrame:
        n, led = self.relaxed
        cols = MATCH_SIDE_COLUMNS + ["is_duplicate"]
        return (n.withColumn("side", F.lit("network")).select(*cols)
                .unionByName(led.withColumn("side", F.lit("ledger")).select(*cols)))

    def reversal_survivors(self) -> DataFrame:
        return self.ledger_after_reversals.select(
            "file_name", "line_no", "business_date", "program", "last_four", "stan", "local_time",
            "signed_total", "amount", "posting_id", "merchant", "is_duplicate")

    def pair_rows(self) -> DataFrame:
        return rp.pair_view(self.pairs)

    def fee_differences(self) -> DataFrame:
        return rp.fee_differences(self.pairs)

    def network_duplicates(self) -> DataFrame:
        return rp.network_duplicates(self.pairs)

    def ledger_duplicates(self) -> DataFrame:
        return rp.ledger_duplicates(self.pairs)

    def rematch_rows(self) -> DataFrame:
        return rp.rematch_view(self.breaks)

    def failed_to_post(self) -> DataFrame:
        return rp.failed_to_post(self.pairs, self.breaks)

    def overposts(self) -> DataFrame:
        return rp.overposts(self.pairs, self.breaks)

    def drawdown(self, bank: str | None = None) -> DataFrame:
        """The drawdown of one bank; a run whose reports share their feeds makes that of its own bank once."""
        if self._shares_feeds and self.bank is not None and bank in (None, self.bank):
            return self._own_drawdown
        return self._drawdown_of(bank or self.bank)

    @cached_property
    def _own_drawdown(self) -> DataFrame:
        return materialize(self._drawdown_of(self.bank))

    def _drawdown_of(self, bank: str | None) -> DataFrame:
        if bank is None:
            raise ValueError("the drawdown needs a bank")
        return drawdown_by_bank(self._current("network", NETWORK_DRAWDOWN),
                                self._current("ledger", LEDGER_DRAWDOWN), self.tables.bank_bins,
                                self.drawdown_aliases, [bank]).drop("bank")

    def drawdown_all_banks(self) -> DataFrame:
        return drawdown_by_bank(self._current("network", NETWORK_DRAWDOWN),
                                self._current("ledger", LEDGER_DRAWDOWN), self.tables.bank_bins,
                                self.drawdown_aliases)

    def business_dates(self) -> DataFrame:
        """Business dates present in either current feed. Where no feed was given, the names of its files tell them."""
        def days(given: DataFrame | None, table: DataFrame, date_of) -> DataFrame:
            found = given if given is not None else file_names(table).select(date_of("file_name").alias("business_date"))
            return self._for_dates(found).select("business_date")

        return (days(self._network_current, self.tables.network, network_file_date)
                .unionByName(days(self._ledger_current, self.tables.ledger, ledger_file_date)).distinct())

    def control_totals(self, drawdown: DataFrame | None = None) -> DataFrame:
        """Per business date: the exception totals, the drawdown net and the check figure."""
        if drawdown is None:
            # Read the matching feeds (a superset of the drawdown's columns), so the plan
            # shares one current-feed exchange per side with the exception reports.
            if self.bank is None:
                raise ValueError("the drawdown needs a bank")
            drawdown = drawdown_by_bank(self.network_matching_current, self.ledger_matching_current,
                                        self.tables.bank_bins, self.drawdown_aliases, [self.bank]).drop("bank")
        dd = drawdown
        measures = ["failed", "over", "fee_network", "fee_ledger", "drawdown_net"]

        def part(df: DataFrame, **vals) -> DataFrame:
            return df.select("business_date", *[
                (F.col(vals[k]) if k in vals else F.lit(None)).cast(WIDE_CENTS).alias(k) for k in measures])

        fees = self.fee_differences()
        parts = (part(self.failed_to_post(), failed="network_total")
                 .unionByName(part(self.overposts(), over="ledger_total"))
                 .unionByName(part(fees, fee_network="network_total", fee_ledger="ledger_total"))
                 .unionByName(part(dd, drawdown_net="net"))
                 .unionByName(part(self.business_dates())))
        zero = F.lit(0).cast(WIDE_CENTS)
        sums = parts.groupBy("business_date").agg(
            *[F.coalesce(F.sum(k).cast(WIDE_CENTS), zero).alias(k) for k in measures])
        total = (F.col("failed") + F.col("over") + F.col("fee_network") + F.col("fee_ledger")).cast(WIDE_CENTS)
        return sums.select(
            "business_date", "failed", "over", "fee_network", "fee_ledger",
            total.alias("total_difference"), "drawdown_net",
            (F.col("drawdown_net") - total).cast(WIDE_CENTS).alias("difference_check"),
        )


