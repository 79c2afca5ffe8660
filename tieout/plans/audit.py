"""Audit views: where every row went, what reports rest on, and what changed after the fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.dates import ledger_file_date, network_file_date
from tieout.functions.money import CENTS, WIDE_CENTS, parse_money, round_cents
from tieout.operators import matching as m
from tieout.operators import normalize as nz
from tieout.operators.drawdown import drawdown_by_bank
from tieout.operators.part_sums import explain_by_parts
from tieout.plans.reconcile import LEDGER_DRAWDOWN, NETWORK_DRAWDOWN, Reconciliation
from tieout.session import collect_bounded, materialize
from tieout.sources.tables import (LEDGER_COLUMNS, NETWORK_COLUMNS, FeedTables, alias_rules, current_ledger_feed,
                                   current_network_feed)

ROW = ["file_name", "line_no"]
CARD_DAY = ["business_date", "program", "last_four"]


def row_outcomes(r: Reconciliation) -> DataFrame:
    """How the reconciliation disposed of every current row, and how many report rows stem from it.

    The passes only ever hand on the rows that they do not clear. So each stage adds a
    narrow mark for the rows that reached it, and one aggregate over all marks gives every
    row the last stage it saw.
    """
    def marks(rows: DataFrame, side: str, **values: Column | int) -> DataFrame:
        columns = {"business_date": "date", "outcome": "string", "stage": "int", "failed": "int", "over": "int", "fee": "int"}
        return rows.select(F.lit(side).alias("side"), *ROW, *[
            (values[c] if isinstance(values.get(c), Column) else F.lit(values.get(c))).cast(t).alias(c) for c, t in columns.items()])

    first = {"business_date": F.col("business_date"), "outcome": F.col("outcome")}
    fees = r.fee_differences()
    parts = [marks(nz.network_outcomes(r.network_matching_current, r.matching_aliases), "network", **first),
             marks(nz.ledger_outcomes(r.ledger_matching_current), "ledger", **first),
             marks(r.failed_to_post(), "network", failed=1), marks(r.overposts(), "ledger", over=1)]
    for side, after_exact, after_relaxed, last in zip(("network", "ledger"), r.exact, r.relaxed, r._pairing_inputs, strict=True):
        parts += [marks(after_exact, side, stage=1), marks(after_relaxed, side, stage=2), marks(last, side, stage=3),
                  marks(fees.select(*[F.col(f"{side}_{c}").alias(c) for c in ROW]), side, fee=1)]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    rows = every.groupBy("side", *ROW).agg(
        *[F.max(c).alias(c) for c in ("business_date", "outcome", "stage")],
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("failed", "over", "fee")])
    outcome = (F.when(F.col("outcome") != "kept", F.col("outcome")).when(F.col("stage").isNull(), "cleared_exact")
               .when(F.col("stage") == 1, "cleared_relaxed").when(F.col("stage") == 2, "reversed")
               .when(F.col("failed") > 0, "failed_to_post").when(F.col("over") > 0, "overpost")
               .when(F.col("fee") > 0, "fee_difference").otherwise("paired"))
    return rows.select("side", *ROW, "business_date", outcome.alias("outcome"), (F.col("failed") + F.col("over") + F.col("fee")).alias("report_rows"))


def exception_source_records(r: Reconciliation) -> DataFrame:
    """Every reported exception with all columns of its source records, as they were sent.

    Matching reads a few columns only. The others are fetched at the end, by file and line,
    for the rows that are reported.
    """
    names = {"failed_to_post": (r.failed_to_post(), True, False), "overposts": (r.overposts(), False, True),
             "fee_differences": (r.fee_differences(), True, True)}
    found = None
    for report, (rows, network, ledger) in names.items():
        both = network and ledger
        columns = [F.lit(report).alias("report"), F.col("business_date")]
        for side, here in (("network", network), ("ledger", ledger)):
            columns += [(F.col(f"{side}_{c}" if both else c) if here else F.lit(None)).cast(t).alias(f"{side}_{c}")
                        for c, t in (("file_name", "string"), ("line_no", "bigint"))]
        columns += [(F.col(f"{side}_total") if here else F.lit(None)).cast(CENTS).alias(f"{side}_total")
                    for side, here in (("network", network), ("ledger", ledger))]
        part = rows.select(*columns)
        found = part if found is None else found.unionByName(part)
    found = materialize(found)
    for side, table, columns, current in (("network", r.tables.network, NETWORK_COLUMNS, current_network_feed),
                                          ("ledger", r.tables.ledger, LEDGER_COLUMNS, current_ledger_feed)):
        keys = found.select(F.col(f"{side}_file_name").alias("file_name"), F.col(f"{side}_line_no").alias("line_no")).distinct()
        wanted = current(materialize(table.join(keys, ROW, "left_semi")))
        names = {c: f"{side}_{c}" for c in (*ROW, "program", "stan")}
        found = found.join(wanted.select(*[F.col(f"`{c}`").alias(names.get(c, c)) for c in (*ROW, *columns)]),
                           [f"{side}_{c}" for c in ROW], "left")
    ends = [f"{side}_{c}" for side in ("network", "ledger") for c in ROW]
    return found.select("report", "business_date", *ends, "network_total", "ledger_total",
                        *[c for c in found.columns if c not in ("report", "business_date", "network_total", "ledger_total", *ends)])


def drawdown_restatements(tables: FeedTables) -> DataFrame:
    """Drawdowns that re-sent files changed: each total as its files first landed, and as it is now.

    Only the business dates of files that landed more than once are computed.
    """
    dates = set()
    for feed, date_of in ((tables.network, network_file_date), (tables.ledger, ledger_file_date)):
        resent = feed.groupBy("file_name").agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")).filter("first < last")
        dates.update(d.day for d in collect_bounded(resent.select(date_of("file_name").alias("day")).distinct()) if d.day)
    rules, keys, totals = alias_rules(tables.program_aliases, "drawdown"), ["business_date", "bank", "program"], ["network_total", "ledger_total", "net"]

    def state(pick, prefix: str) -> DataFrame:
        rows = drawdown_by_bank(current_network_feed(tables.network, NETWORK_DRAWDOWN, sorted(dates), pick),
                                current_ledger_feed(tables.ledger, LEDGER_DRAWDOWN, sorted(dates), pick), tables.bank_bins, rules)
        return rows.withColumnsRenamed({c: prefix + c for c in totals})

    both = state(F.min, "first_").join(state(F.max, ""), keys, "full")
    both = both.select(*keys, *[F.coalesce(c, F.lit(0)).cast(WIDE_CENTS).alias(c) for p in ("first_", "") for c in [p + t for t in totals]])
    return (both.filter("first_network_total != network_total or first_ledger_total != ledger_total")
            .withColumn("adjustment", (F.col("net") - F.col("first_net")).cast(WIDE_CENTS)))


def reversed_after_settlement(r: Reconciliation) -> DataFrame:
    """Ledger reversals left over by the matching whose original posting the network did settle.

    ``r`` must carry the ledger columns ``reversal`` and ``reversalid``. Originals may lie
    on any business date. One is settled if the exact pass cleared it, or if the relaxed
    pass did together with a network row.
    """
    reversals = r.ledger_after_reversals.filter((F.col("reversal") == "Y") & F.col("reversalid").isNotNull()).select(
        "business_date", F.col("file_name").alias("reversal_file_name"), F.col("line_no").alias("reversal_line_no"),
        F.col("reversalid").alias("posting_id"), "bank", "program", "last_four", (-F.col("signed_total")).cast(CENTS).alias("reversal_total"))
    originals = r.ledger_rows.select(
        "posting_id", F.col("business_date").alias("original_date"), F.col("file_name").alias("original_file_name"),
        F.col("line_no").alias("original_line_no"), (-F.col("signed_total")).cast(CENTS).alias("original_total"))
    pairs = originals.join(reversals, "posting_id").filter(
        (F.col("original_file_name") != F.col("reversal_file_name")) | (F.col("original_line_no") != F.col("reversal_line_no")))
    network, ledger = r.flagged
    settled = m.keep_keys(ledger.filter("relaxed_net = 0"), network.select(*m.RELAXED_KEY).distinct(), m.RELAXED_KEY)
    unsettled = ledger.select(*ROW).join(settled.select(*ROW), ROW, "left_anti").select(*[F.col(c).alias(f"original_{c}") for c in ROW])
    pairs = pairs.join(unsettled, [f"original_{c}" for c in ROW], "left_anti")
    return pairs.select("business_date", "reversal_file_name", "reversal_line_no", "original_date", "original_file_name", "original_line_no",
                        "posting_id", "bank", "program", "last_four", "original_total", "reversal_total",
                        (F.col("original_total") + F.col("reversal_total")).cast(CENTS).alias("remaining_total"))


def settled_by_parts(r: Reconciliation, corrections: DataFrame) -> DataFrame:
    """Each network transaction that failed to post, with the ledger postings that together make it up.

    Postings are the overposts of the same card, program and day, and the corrections that
    were booked by hand for it afterwards; these may include parts taken back.
    """
    missing = r.failed_to_post().select(*CARD_DAY, *ROW, "network_total").distinct()
    booked = corrections.select(*CARD_DAY, F.lit("correction").alias("source"), *ROW, round_cents(parse_money("total")).alias("ledger_total"))
    parts = r.overposts().select(*CARD_DAY, F.lit("overpost").alias("source"), *ROW, "ledger_total").distinct().unionByName(
        booked.filter("ledger_total is not null").distinct())
    return explain_by_parts(missing, parts, CARD_DAY, -100 * F.col("network_total"), 100 * F.col("ledger_total"))
