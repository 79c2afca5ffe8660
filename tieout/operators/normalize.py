"""Normalisation of the current feeds for matching.

Each current row gets exactly one outcome, decided in a fixed order:

* network: ``no_impact`` (impact ``None``), then a reject reason, then
  ``zero_total``, else ``kept``;
* ledger: ``null_or_zero_total``, then ``batched``, then a reject reason, else
  ``kept``.

Reject reasons are ``bad_amount``, ``unknown_impact`` (network only) and ``null_key``.
Rejected rows are kept in their own table instead of silently leaving the matching,
so every current row stays accounted for. All of this is one narrow projection per
feed: no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.money import CENTS, MONEY, parse_money, readable_zero, round_cents
from tieout.functions.text import apply_aliases, suffix

# What matching and the rejects read of typed rows.
NETWORK_TYPED = ["file_name", "line_no", "business_date", "bin", "lastFour", "stan", "locDateTime", "caName", "impact",
                 "_amount", "_fee", "_program", "_signed", "_outcome"]
LEDGER_TYPED = ["file_name", "line_no", "business_date", "bank", "program", "last_four", "stan", "localtransactiondate",
                "merchant", "tranlog_id", "settlementdate", "_amount", "_total", "_signed", "_outcome"]


def network_typed(current: DataFrame, matching_aliases: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Current network rows with parsed money, aliased program, signed total and outcome.

    Money texts are parsed in their own projection; everything else is derived from the
    parsed columns. The signed total of an unreadable amount or fee is null.
    """
    parsed = current.withColumns({
        "_amount": parse_money("amount"),
        "_fee": parse_money("fee"),
        "_program": apply_aliases(F.col("program"), matching_aliases),
    })
    amount, fee = F.col("_amount"), F.col("_fee")
    value = amount + F.when(F.col("fee").isNull(), F.lit(0)).otherwise(fee)  # null with an unreadable fee
    impact = F.col("impact")
    signed = (F.when(impact == "Debit", value).when(impact == "Credit", -value))
    reject = (
        F.when(amount.isNull() | (F.col("fee").isNotNull() & fee.isNull()), F.lit("bad_amount"))
        .when(~impact.isin("Debit", "Credit"), F.lit("unknown_impact"))
        .when(F.col("program").isNull() | F.col("stan").isNull() | F.col("locDateTime").isNull(),
              F.lit("null_key"))
    )
    outcome = (
        F.when(impact == "None", F.lit("no_impact"))
        .when(reject.isNotNull(), reject)
        .when(value == 0, F.lit("zero_total"))
        .otherwise(F.lit("kept"))
    )
    return parsed.withColumns({"_signed": round_cents(signed), "_outcome": outcome})


def network_outcomes(current: DataFrame, matching_aliases: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Every current network row with its normalisation outcome."""
    return network_typed(current, matching_aliases).select(
        "business_date", "file_name", "line_no", F.col("_outcome").alias("outcome"))


def normalize_network(current: DataFrame, matching_aliases: Sequence[tuple[str, str, str]],
                      extra: Sequence[str] = ()) -> DataFrame:
    """Network rows ready for matching: aliased program, signed total in cents, cut time.

    ``signed_total`` is (amount + fee, a null fee counting 0), positive for a debit and
    negative for a credit, rounded half-even to cents. ``extra`` names source columns
    to carry along unchanged.
    """
    return kept_network(network_typed(current, matching_aliases), extra)


def kept_network(typed: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """:func:`normalize_network` from rows that were already typed."""
    return typed.filter(F.col("_outcome") == "kept").select(
        "file_name", "line_no", "business_date", "bin",
        F.col("_program").alias("program"),
        F.col("lastFour").alias("last_four"),
        "stan",
        suffix("locDateTime", 8).alias("local_time"),
        F.col("caName").alias("merchant"),
        "impact",
        F.col("_amount").alias("amount"),
        F.col("_fee").alias("fee"),
        F.col("_signed").alias("signed_total"),
        *[F.col(f"`{c}`") for c in extra],
    )


def ledger_typed(current: DataFrame) -> DataFrame:
    """Current ledger rows with parsed money, signed total and outcome (money parsed once)."""
    parsed = current.withColumns({
        "_total": parse_money("total"),
        "_purchases": parse_money("purchases"),
        "_refunds": parse_money("refunds"),
        "_batch_zero": readable_zero("batchnumber"),
    })
    total = F.col("_total")

    def unreadable(raw: str, value: str) -> F.Column:
        return F.col(raw).isNotNull() & F.col(value).isNull()

    reject = (
        F.when(unreadable("total", "_total") | unreadable("purchases", "_purchases")
               | unreadable("refunds", "_refunds"), F.lit("bad_amount"))
        .when(F.col("program").isNull() | F.col("stan").isNull()
              | F.col("localtransactiondate").isNull(), F.lit("null_key"))
    )
    outcome = (
        F.when(F.col("total").isNull() | (total == 0), F.lit("null_or_zero_total"))
        .when(F.col("batchnumber").isNotNull() & ~F.col("_batch_zero"), F.lit("batched"))
        .when(reject.isNotNull(), reject)
        .otherwise(F.lit("kept"))
    )
    return parsed.withColumns({
        "_amount": F.abs(F.col("_purchases") + F.col("_refunds")).cast(MONEY),
        "_signed": round_cents(-total),
        "_outcome": outcome,
    })


def ledger_outcomes(current: DataFrame) -> DataFrame:
    """Every current ledger row with its normalisation outcome."""
    return ledger_typed(current).select(
        "business_date", "file_name", "line_no", F.col("_outcome").alias("outcome"))


def normalize_ledger(current: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Ledger rows ready for matching, with ``signed_total`` flipped to the network's sign.

    ``ledger_total`` keeps the parsed total in the ledger's own sign (a debit negative);
    ``amount`` is abs(purchases + refunds); the trace number keeps its last six
    characters and the time its last eight. No bank filter and no alias apply.
    """
    return kept_ledger(ledger_typed(current), extra)


def kept_ledger(typed: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """:func:`normalize_ledger` from rows that were already typed."""
    return typed.filter(F.col("_outcome") == "kept").select(
        "file_name", "line_no", "business_date", "bank", "program", "last_four",
        suffix("stan", 6).alias("stan"),
        suffix("localtransactiondate", 8).alias("local_time"),
        "merchant",
        F.col("tranlog_id").alias("posting_id"),
        F.col("_amount").alias("amount"),
        F.col("_total").alias("ledger_total"),
        F.col("_signed").alias("signed_total"),
        "settlementdate",
        *[F.col(f"`{c}`") for c in extra],
    )


def _reject_cols(side: str, program: Column, stan: Column, time_text: str, last_four: str) -> list:
    return [
        F.lit(side).alias("side"), "file_name", "line_no", "business_date",
        F.col("_outcome").alias("reason"), program.alias("program"),
        F.col(last_four).alias("last_four"), stan.alias("stan"),
        suffix(time_text, 8).alias("local_time"),
        F.col("_signed").cast(CENTS).alias("signed_total"),
    ]


REJECT_REASONS = ("bad_amount", "unknown_impact", "null_key")


def rejected_rows(network_current: DataFrame, ledger_current: DataFrame,
                  matching_aliases: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Current rows that normalisation cannot use, with the first reason that applies."""
    return rejected_typed(network_typed(network_current, matching_aliases), ledger_typed(ledger_current))


def rejected_typed(network: DataFrame, ledger: DataFrame) -> DataFrame:
    """:func:`rejected_rows` from rows that were already typed."""
    net = (network
           .filter(F.col("_outcome").isin(*REJECT_REASONS))
           .select(*_reject_cols("network", F.col("_program"), F.col("stan"), "locDateTime", "lastFour")))
    led = (ledger
           .filter(F.col("_outcome").isin(*REJECT_REASONS))
           .select(*_reject_cols("ledger", F.col("program"), suffix("stan", 6),
                                 "localtransactiondate", "last_four")))
    return net.unionByName(led)


def filtered_rows_summary(network_current: DataFrame, ledger_current: DataFrame,
                          matching_aliases: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rows per business date, side and outcome; they add up to each current feed."""
    outcomes = (network_outcomes(network_current, matching_aliases).withColumn("side", F.lit("network"))
                .unionByName(ledger_outcomes(ledger_current).withColumn("side", F.lit("ledger"))))
    return (outcomes.groupBy("business_date", "side", "outcome")
            .agg(F.count(F.lit(1)).alias("rows")))
