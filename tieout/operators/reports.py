"""Exception reports projected from classified pairs and merchant re-match breaks.

Inputs carry the network columns prefixed ``n_`` and the ledger columns prefixed
``l_`` (see :mod:`tieout.operators.matching`). Totals inside the cascade are in the
network's sign (a debit positive); reports give the ledger's totals back in the
ledger's own sign (a debit negative) by negating, which keeps the decimal scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.dates import parse_settlement_date, report_date_text
from tieout.functions.money import CENTS


def _ledger_own_sign() -> F.Column:
    return (-F.col("l_signed_total")).cast(CENTS)


def _settlement_text() -> F.Column:
    return report_date_text(parse_settlement_date("l_settlementdate"))


def pair_view(pairs: DataFrame) -> DataFrame:
    """Classified pairs with their source ids and both totals in the network's sign."""
    return pairs.select(
        "status",
        F.col("n_file_name").alias("network_file_name"),
        F.col("n_line_no").alias("network_line_no"),
        F.col("l_file_name").alias("ledger_file_name"),
        F.col("l_line_no").alias("ledger_line_no"),
        "business_date", "last_four", "amount", "local_time",
        F.col("n_signed_total").alias("network_total"),
        F.col("l_signed_total").alias("ledger_total"),
    )


def fee_differences(pairs: DataFrame) -> DataFrame:
    """Pairs present on both sides whose totals differ, each total in its own sign."""
    return pairs.filter(F.col("status") == "totals_differ").select(
        "business_date",
        F.col("n_file_name").alias("network_file_name"),
        F.col("n_line_no").alias("network_line_no"),
        F.col("l_file_name").alias("ledger_file_name"),
        F.col("l_line_no").alias("ledger_line_no"),
        F.col("n_program").alias("program"),
        F.col("l_program").alias("ledger_program"),
        "last_four",
        F.col("n_stan").alias("stan"),
        F.col("l_stan").alias("ledger_stan"),
        "local_time", "amount",
        F.col("n_merchant").alias("merchant"),
        F.col("l_merchant").alias("ledger_merchant"),
        F.col("n_signed_total").alias("network_total"),
        _ledger_own_sign().alias("ledger_total"),
        _settlement_text().alias("settlement_date"),
    )


def _network_row(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("n_business_date").alias("business_date"),
        F.col("n_file_name").alias("file_name"),
        F.col("n_line_no").alias("line_no"),
        F.col("n_bin").alias("bin"),
        F.col("n_program").alias("program"),
        F.col("n_last_four").alias("last_four"),
        F.col("n_stan").alias("stan"),
        F.col("n_local_time").alias("local_time"),
        F.col("n_merchant").alias("merchant"),
        F.col("n_amount").alias("amount"),
        F.col("n_fee").alias("fee"),
        F.col("n_signed_total").alias("network_total"),
    )


def network_duplicates(pairs: DataFrame) -> DataFrame:
    """Network rows of equal-total pairs that repeat an earlier row of their relaxed key."""
    dup = pairs.filter((F.col("status") == "totals_equal") & F.col("n_is_duplicate"))
    return _network_row(dup).drop("fee")


def ledger_duplicates(pairs: DataFrame) -> DataFrame:
    """Ledger rows of equal-total pairs that repeat an earlier row of their relaxed key."""
    dup = pairs.filter((F.col("status") == "totals_equal") & F.col("l_is_duplicate"))
    return dup.select(
        F.col("l_business_date").alias("business_date"),
        F.col("l_file_name").alias("file_name"),
        F.col("l_line_no").alias("line_no"),
        F.col("l_posting_id").alias("posting_id"),
        F.col("l_program").alias("program"),
        F.col("l_last_four").alias("last_four"),
        F.col("l_stan").alias("stan"),
        F.col("l_local_time").alias("local_time"),
        F.col("l_merchant").alias("merchant"),
        F.col("l_amount").alias("amount"),
        _ledger_own_sign().alias("ledger_total"),
    )


def rematch_view(breaks: DataFrame) -> DataFrame:
    """Merchant re-match breaks with source ids and both totals in the network's sign."""
    return breaks.select(
        "business_date",
        F.col("n_file_name").alias("network_file_name"),
        F.col("n_line_no").alias("network_line_no"),
        F.col("l_file_name").alias("ledger_file_name"),
        F.col("l_line_no").alias("ledger_line_no"),
        "last_four", "amount", "local_time",
        F.col("n_merchant").alias("merchant"),
        F.col("l_merchant").alias("ledger_merchant"),
        F.col("n_signed_total").alias("network_total"),
        F.col("l_signed_total").alias("ledger_total"),
    )


def failed_to_post(pairs: DataFrame, breaks: DataFrame) -> DataFrame:
    """Network-only pairs plus the network side of merchant re-match breaks (bag union)."""
    from_breaks = _network_row(breaks.filter(F.col("n_here")))
    alone = _network_row(pairs.filter(F.col("status") == "network_only"))
    return from_breaks.unionByName(alone)


def _ledger_row(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("l_business_date").alias("business_date"),
        F.col("l_file_name").alias("file_name"),
        F.col("l_line_no").alias("line_no"),
        F.col("l_bank").alias("bank"),
        F.col("l_program").alias("program"),
        F.col("l_posting_id").alias("posting_id"),
        F.col("l_last_four").alias("last_four"),
        F.col("l_stan").alias("stan"),
        F.col("l_local_time").alias("local_time"),
        F.col("l_merchant").alias("merchant"),
        F.col("l_amount").alias("amount"),
        _ledger_own_sign().alias("ledger_total"),
        _settlement_text().alias("settlement_date"),
    )


def overposts(pairs: DataFrame, breaks: DataFrame) -> DataFrame:
    """Ledger side of re-match breaks, ledger-only pairs and ledger duplicates (bag union)."""
    from_breaks = _ledger_row(breaks.filter(F.col("l_here")))
    alone = _ledger_row(pairs.filter(F.col("status") == "ledger_only"))
    dups = _ledger_row(pairs.filter((F.col("status") == "totals_equal") & F.col("l_is_duplicate")))
    return from_breaks.unionByName(alone).unionByName(dups)
