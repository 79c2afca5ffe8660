"""Drawdown: what each side totals per business date, bank and program, and the gap.

The drawdown starts again from the current feeds (not from normalisation) and has
its own rules: program names are renamed by the ``drawdown`` alias rules only, a
``None`` impact counts as zero, and each side is scoped to a bank: the network by the
bank's BINs, the ledger by the bank's exact name.

Both sides are tagged, unioned and summed in a single aggregate, so the whole
drawdown is one shuffle of (date, bank, program, value) rows with map-side partial
sums. The BIN list and bank names come from ``bank_bins``, a fixed-size table,
broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.money import WIDE_CENTS, money_unreadable, parse_money, readable_zero, round_cents
from tieout.functions.text import apply_aliases
from tieout.session import bounded_broadcast

# Up to this many BINs of the requested banks are written into the filter on the network feed.
MOST_LISTED_BINS = 1000


def bank_scope(bank_bins: DataFrame, banks: Sequence[str] | None = None) -> DataFrame:
    """Distinct (bin, bank) pairs, optionally restricted to some banks."""
    scope = bank_bins.select("bin", "bank")
    if banks is not None:
        scope = scope.filter(F.col("bank").isin(list(banks)))
    return scope.distinct()


def network_drawdown_rows(network_current: DataFrame,
                          drawdown_aliases: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Network rows that count in a drawdown: (business_date, bin, program, total)."""
    amount = parse_money("amount")
    fee = parse_money("fee")
    impact = F.col("impact")
    value = amount + F.coalesce(fee, F.lit(0))
    total = (F.when(impact == "Debit", value)
             .when(impact == "Credit", -value)
             .when(impact == "None", F.lit(0)))
    program = apply_aliases(F.col("program"), drawdown_aliases)
    return (network_current
            .filter(amount.isNotNull() & ~money_unreadable("fee") & program.isNotNull())
            .select("business_date", "bin", program.alias("program"), total.alias("total"))
            .filter(F.col("total").isNotNull() & (F.col("total") != 0)))


def ledger_drawdown_rows(ledger_current: DataFrame) -> DataFrame:
    """Ledger rows that count in a drawdown: (business_date, bank, program, total), ledger sign."""
    total = parse_money("total")
    ok_batch = F.col("batchnumber").isNull() | readable_zero("batchnumber")
    return (ledger_current
            .filter(total.isNotNull() & (total != 0) & ok_batch & F.col("program").isNotNull())
            .select("business_date", "bank", "program", total.alias("total")))


def drawdown_by_bank(network_current: DataFrame, ledger_current: DataFrame, bank_bins: DataFrame,
                     drawdown_aliases: Sequence[tuple[str, str, str]],
                     banks: Sequence[str] | None = None) -> DataFrame:
    """One row per business date, bank and program present on either side of that bank.

    ``network_total`` and ``ledger_total`` are exact sums rounded half-even to cents
    (0.00 for a missing side); ``net`` is their sum, the ledger being in its own sign.
    """
    scope = bounded_broadcast(bank_scope(bank_bins, banks))
    if banks is not None:  # other banks' rows leave first, before any money text is read
        ledger_current = ledger_current.filter(F.col("bank").isin(list(banks)))
        bins = [r.bin for r in scope.select("bin").distinct().limit(MOST_LISTED_BINS + 1).collect()]
        if len(bins) <= MOST_LISTED_BINS:
            network_current = network_current.filter(F.col("bin").isin(bins))
    net = (network_drawdown_rows(network_current, drawdown_aliases)
           .join(scope, "bin")
           .select("business_date", "bank", "program", F.col("total").alias("_n"),
                   F.lit(None).cast("decimal(18,3)").alias("_l")))
    led = ledger_drawdown_rows(ledger_current)
    if banks is None:  # a requested bank counts even without a listed BIN
        led = led.join(bounded_broadcast(scope.select("bank").distinct()), "bank")
    led = (led.select("business_date", "bank", "program", F.lit(None).cast("decimal(18,3)").alias("_n"),
                   F.col("total").alias("_l")))
    sums = net.unionByName(led).groupBy("business_date", "bank", "program").agg(
        F.sum("_n").alias("_n"), F.sum("_l").alias("_l"))
    zero = F.lit(0).cast(WIDE_CENTS)
    n_total = F.coalesce(round_cents("_n", WIDE_CENTS), zero)
    l_total = F.coalesce(round_cents("_l", WIDE_CENTS), zero)
    return sums.select(
        "business_date", "bank", "program",
        n_total.alias("network_total"), l_total.alias("ledger_total"),
        (n_total + l_total).cast(WIDE_CENTS).alias("net"),
    )

