"""Checks of the hand-kept rules: what a change of program aliases would do, and what the feeds say the rules should be."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.money import CENTS
from tieout.functions.text import apply_aliases
from tieout.operators import normalize as nz
from tieout.plans.publish import FRAMES, REPORTS
from tieout.plans.reconcile import LEDGER_MATCHING, NETWORK_MATCHING, Reconciliation
from tieout.session import bounded_broadcast, collect_bounded, materialize
from tieout.sources.tables import FeedTables, alias_rules, current_ledger_feed, current_network_feed

SOURCE = ["network_file_name", "network_line_no", "ledger_file_name", "ledger_line_no"]
# The sides whose rows each report lists.
REPORT_SIDES = {"failed_to_post": ["network"], "overposts": ["ledger"], "fee_differences": ["network", "ledger"],
                "network_duplicates": ["network"]}


def _report_sources(r: Reconciliation) -> DataFrame:
    """Each row of the reports in :data:`REPORT_SIDES`: its source rows and its amount."""
    found = None
    for report, sides in REPORT_SIDES.items():
        columns = []
        for side in ("network", "ledger"):
            for c, kind in (("file_name", "string"), ("line_no", "bigint")):
                name = f"{side}_{c}" if len(sides) > 1 else c
                columns.append((F.col(name) if side in sides else F.lit(None)).cast(kind).alias(f"{side}_{c}"))
        part = FRAMES[report](r).select(F.lit(report).alias("report"), "business_date", *columns,
                                        F.expr(REPORTS[report]).cast(CENTS).alias("amount"))
        found = part if found is None else found.unionByName(part)
    return found


def rule_change_impact(tables: FeedTables, proposed: DataFrame) -> DataFrame:
    """Reported exceptions that come, go or change in number if the matching aliases become ``proposed``.

    ``proposed`` has the columns of the alias table; its rules for ``matching`` count. Only
    business dates with a program that the two sets of rules name differently are reconciled,
    since matching never looks across dates.
    """
    after = replace(tables, program_aliases=proposed)
    now, then = (apply_aliases(F.col("program"), alias_rules(t.program_aliases, "matching")) for t in (tables, after))
    programs = current_network_feed(tables.network, ["program"]).select("business_date", "program").distinct()
    dates = [r[0] for r in collect_bounded(programs.filter(now != then).select("business_date").distinct()) if r[0]]
    network = materialize(current_network_feed(tables.network, NETWORK_MATCHING, dates))
    ledger = materialize(current_ledger_feed(tables.ledger, LEDGER_MATCHING, dates))
    runs = [_report_sources(Reconciliation(t, network_current=network, ledger_current=ledger, reuse_inputs=True))
            .withColumns({"before": F.lit(1 - i), "after": F.lit(i)}) for i, t in enumerate((tables, after))]
    return (runs[0].unionByName(runs[1]).groupBy("report", "business_date", *SOURCE)
            .agg(F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"), F.max("amount").alias("amount"))
            .filter("rows_before != rows_after"))


def derive_rules(tables: FeedTables) -> DataFrame:
    """Which ledger program each network program means, and which bank owns each BIN, by transactions that agree.

    A network and a ledger row are twins if they are the only rows with their date, card, trace
    number, time and total. One aggregate over both feeds finds them: what a key holds of each
    side is a count and one value, so a key that very many rows share stays small.
    """
    keys = ["business_date", "last_four", "stan", "local_time", "signed_total"]
    network = nz.normalize_network(current_network_feed(tables.network, NETWORK_MATCHING), [])
    ledger = nz.normalize_ledger(current_ledger_feed(tables.ledger, LEDGER_MATCHING))
    kinds = {"network": F.struct("program", F.col("bin").cast("string").alias("owner")), "ledger": F.struct("program", F.col("bank").alias("owner"))}
    rows = [df.filter("last_four is not null").select(*keys, *[
        (kinds[side] if s == side else F.lit(None).cast("struct<program:string,owner:string>")).alias(s) for s in kinds])
        for side, df in (("network", network), ("ledger", ledger))]
    twins = (rows[0].unionByName(rows[1]).groupBy(*keys)
             .agg(*[F.count(s).alias(f"{s}_rows") for s in kinds], *[F.max(s).alias(s) for s in kinds])
             .filter("network_rows = 1 and ledger_rows = 1"))
    links = twins.select(F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(f"network.{c}").alias("network_value"), F.col(f"ledger.{c}").alias("ledger_value"))
        for kind, c in (("program", "program"), ("bin", "owner"))])).alias("link")).select("link.*")
    counted = links.groupBy("kind", "network_value", "ledger_value").agg(F.count(F.lit(1)).alias("twins"))
    value = Window.partitionBy("kind", "network_value")  # a row for each pair of names, however many transactions there are
    listed = tables.bank_bins.select(F.lit("bin").alias("kind"), F.col("bin").cast("string").alias("network_value"),
                                     F.col("bank").alias("ledger_value"), F.lit(True).alias("listed")).distinct()
    renamed = apply_aliases(F.col("network_value"), alias_rules(tables.program_aliases, "matching"))
    known = F.when(F.col("kind") == "program", renamed == F.col("ledger_value")).otherwise(F.col("listed").isNotNull())
    return (counted.withColumns({
        "share": F.col("twins") / F.sum("twins").over(value),
        "best": F.row_number().over(value.orderBy(F.desc("twins"), "ledger_value")) == 1})
        .join(bounded_broadcast(listed), ["kind", "network_value", "ledger_value"], "left")
        .select("kind", "network_value", "ledger_value", "twins", "share", "best", known.alias("known")))
