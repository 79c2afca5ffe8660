"""Views on top of a reconciliation: drawdown trends, profiles, audits and rankings.

Every function takes a :class:`~tieout.plans.reconcile.Reconciliation` (or its
tables) and returns a lazy DataFrame. Grouped results are built with aggregates
that have a map-side partial step; windows are used only on results that are
already aggregated to one row per date and program, or in the salted two-stage
top-k of :mod:`tieout.operators.ranking`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.dates import (hour_of_time, local_date_before, parse_settlement_date,
                                    report_date_text, time_of_day_seconds, week_start)
from tieout.functions.money import (CENTS, MONEY, WIDE_CENTS, WIDE_MONEY, is_plain_money,
                                    money_unreadable, parse_money, readable_zero, round_cents,
                                    strip_ws, sum_cents, sum_exact)
from tieout.functions.text import apply_aliases
from tieout.operators import matching as m
from tieout.operators.clusters import cluster_sizes, connected_labels
from tieout.operators.drawdown import bank_scope
from tieout.operators.normalize import network_typed, normalize_ledger, normalize_network
from tieout.operators.ranking import top_k, top_k_per_group
from tieout.plans.reconcile import Reconciliation
from tieout.session import bounded_broadcast, collect_bounded



def _zero() -> F.Column:
    return F.lit(0).cast(WIDE_CENTS)


# ---- drawdown views ------------------------------------------------------------------

def drawdown_rollup(r: Reconciliation) -> DataFrame:
    """All-bank drawdown with bank and day subtotal rows, told apart by ``level``."""
    dd = r.drawdown_all_banks()
    rolled = (dd.rollup("business_date", "bank", "program")
              .agg(F.sum("network_total").alias("network_total"), F.sum("ledger_total").alias("ledger_total"),
                   F.sum("net").alias("net"), F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, F.lit("program")).when(F.col("_g") == 1, F.lit("bank"))
             .when(F.col("_g") == 3, F.lit("day")))
    return (rolled.withColumn("level", level).filter(F.col("level").isNotNull())
            .select("business_date", "level", "bank", "program",
                    *[F.col(c).cast(WIDE_CENTS).alias(c) for c in ("network_total", "ledger_total", "net")]))


def cumulative_drawdown(r: Reconciliation) -> DataFrame:
    """Running drawdown net per program over business dates (one row per drawdown row)."""
    w = (Window.partitionBy("program").orderBy("business_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return r.drawdown().select("business_date", "program", "net",
                               F.sum("net").over(w).cast(WIDE_CENTS).alias("cumulative_net"))


def drawdown_day_change(r: Reconciliation) -> DataFrame:
    """Each program's drawdown net against its previous business date with a row."""
    w = Window.partitionBy("program").orderBy("business_date")
    prev_date = F.lag("business_date").over(w)
    prev_net = F.lag("net").over(w)
    return r.drawdown().select("business_date", "program", "net", prev_date.alias("previous_date"),
                               prev_net.alias("previous_net"),
                               (F.col("net") - prev_net).cast(WIDE_CENTS).alias("change"))


def control_check_by_program(r: Reconciliation) -> DataFrame:
    """The control check broken down by program text (exact text, so aliases show)."""
    def part(df: DataFrame, prog: str, dd: str | None = None, exc: str | None = None) -> DataFrame:
        return df.select("business_date", F.col(prog).alias("program"),
                         (F.col(dd) if dd else F.lit(None)).cast(WIDE_CENTS).alias("dd"),
                         (F.col(exc) if exc else F.lit(None)).cast(WIDE_CENTS).alias("exc"))

    fees = r.fee_differences()
    parts = (part(r.drawdown(), "program", dd="net")
             .unionByName(part(r.failed_to_post(), "program", exc="network_total"))
             .unionByName(part(r.overposts(), "program", exc="ledger_total"))
             .unionByName(part(fees, "program", exc="network_total"))
             .unionByName(part(fees, "ledger_program", exc="ledger_total")))
    sums = parts.groupBy("business_date", "program").agg(
        F.coalesce(F.sum("dd"), _zero()).cast(WIDE_CENTS).alias("drawdown_net"),
        F.coalesce(F.sum("exc"), _zero()).cast(WIDE_CENTS).alias("exceptions"))
    return sums.withColumn("check", (F.col("drawdown_net") - F.col("exceptions")).cast(WIDE_CENTS))


# ---- exception profiles --------------------------------------------------------------

def exception_rates_by_program(r: Reconciliation) -> DataFrame:
    """Per date and program: normalised network rows and the share ending as exceptions."""
    def part(df: DataFrame, name: str) -> DataFrame:
        return df.select("business_date", "program", F.lit(name).alias("kind"))

    parts = (part(r.network_rows, "n").unionByName(part(r.failed_to_post(), "f"))
             .unionByName(part(r.fee_differences(), "x")))
    counts = parts.groupBy("business_date", "program").agg(
        F.count(F.when(F.col("kind") == "n", 1)).alias("network_rows"),
        F.count(F.when(F.col("kind") == "f", 1)).alias("failed_rows"),
        F.count(F.when(F.col("kind") == "x", 1)).alias("fee_rows"))
    return (counts.filter(F.col("network_rows") > 0)
            .withColumn("exception_rate",
                        ((F.col("failed_rows") + F.col("fee_rows")) / F.col("network_rows")).cast("double")))


def _exception_merchants(r: Reconciliation) -> DataFrame:
    return (r.failed_to_post().select(strip_ws("merchant").alias("merchant"),
                                      F.abs("network_total").alias("size"))
            .unionByName(r.overposts().select(strip_ws("merchant").alias("merchant"),
                                              F.abs("ledger_total").alias("size")))
            .filter(F.col("merchant").isNotNull()))


def merchant_break_ranking(r: Reconciliation, k: int = 20) -> DataFrame:
    """The ``k`` merchants with the most exception money over the whole period."""
    sums = _exception_merchants(r).groupBy("merchant").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("size").cast(WIDE_CENTS).alias("exception_amount"))
    ranked = top_k(sums, [F.col("exception_amount").desc(), F.col("merchant").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "merchant", "rows", "exception_amount")


def fee_difference_profile(r: Reconciliation) -> DataFrame:
    """Per date and program: fee-difference pairs, total gap, smallest and largest gap."""
    gap = (F.col("network_total") + F.col("ledger_total"))
    return r.fee_differences().groupBy("business_date", "program").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum(gap).cast(WIDE_CENTS).alias("total_gap"),
        F.min(gap).cast(CENTS).alias("min_gap"), F.max(gap).cast(CENTS).alias("max_gap"))


def cross_day_timing_breaks(r: Reconciliation) -> DataFrame:
    """Failed-to-post rows settled by an opposite overpost of the same card on the next day."""
    ftp = r.failed_to_post().dropDuplicates(["file_name", "line_no"]).select(
        F.col("file_name").alias("network_file_name"), F.col("line_no").alias("network_line_no"),
        F.col("business_date").alias("network_date"), F.date_add("business_date", 1).alias("_next"),
        F.col("last_four").alias("n_last_four"), F.col("amount").alias("n_amount"),
        F.col("local_time").alias("n_time"), "network_total")
    ovp = r.overposts().dropDuplicates(["file_name", "line_no"]).select(
        F.col("file_name").alias("ledger_file_name"), F.col("line_no").alias("ledger_line_no"),
        F.col("business_date").alias("ledger_date"), F.col("last_four").alias("l_last_four"),
        F.col("amount").alias("l_amount"), F.col("local_time").alias("l_time"),
        (-F.col("ledger_total")).alias("_opposite"))
    cond = ((ftp["_next"] == ovp["ledger_date"]) & ftp["n_last_four"].eqNullSafe(ovp["l_last_four"])
            & (ftp["n_amount"] == ovp["l_amount"]) & (ftp["n_time"] == ovp["l_time"])
            & (ftp["network_total"] == ovp["_opposite"]))
    return ftp.join(ovp, cond, "inner").select(
        "network_file_name", "network_line_no", "ledger_file_name", "ledger_line_no", "network_date",
        "ledger_date", F.col("n_last_four").alias("last_four"), F.col("n_amount").alias("amount"),
        "network_total")


def largest_exceptions_per_day(r: Reconciliation, k: int = 5) -> DataFrame:
    """The ``k`` largest exceptions per business date and report."""
    none_s = F.lit(None).cast("string")
    none_l = F.lit(None).cast("bigint")
    ftp = r.failed_to_post().dropDuplicates(["file_name", "line_no"]).select(
        "business_date", F.lit("failed_to_post").alias("report"), "file_name", "line_no",
        none_s.alias("ledger_file_name"), none_l.alias("ledger_line_no"),
        F.abs("network_total").cast(CENTS).alias("size"))
    ovp = r.overposts().dropDuplicates(["file_name", "line_no"]).select(
        "business_date", F.lit("overposts").alias("report"), "file_name", "line_no",
        none_s.alias("ledger_file_name"), none_l.alias("ledger_line_no"),
        F.abs("ledger_total").cast(CENTS).alias("size"))
    fees = (r.fee_differences()
            .dropDuplicates(["network_file_name", "network_line_no", "ledger_file_name", "ledger_line_no"])
            .select("business_date", F.lit("fee_differences").alias("report"),
                    F.col("network_file_name").alias("file_name"), F.col("network_line_no").alias("line_no"),
                    "ledger_file_name", "ledger_line_no",
                    F.abs(F.col("network_total") + F.col("ledger_total")).cast(CENTS).alias("size")))
    rows = ftp.unionByName(ovp).unionByName(fees)
    order = [F.col("size").desc(), F.col("file_name").asc(), F.col("line_no").asc(),
             F.col("ledger_file_name").asc_nulls_first(), F.col("ledger_line_no").asc_nulls_first()]
    ranked = top_k_per_group(rows, ["business_date", "report"], order, k)
    return ranked.select("business_date", "report", F.col("rank").cast("int"), "file_name", "line_no",
                         "ledger_file_name", "ledger_line_no", "size")


def key_imbalance_preview(r: Reconciliation, k: int = 5) -> DataFrame:
    """Per day, the ``k`` relaxed keys with the largest imbalance after the exact pass."""
    n, led = r.exact
    both = (n.select(*m.RELAXED_KEY, F.col("signed_total").alias("_n"), F.lit(None).cast(CENTS).alias("_l"))
            .unionByName(led.select(*m.RELAXED_KEY, F.lit(None).cast(CENTS).alias("_n"),
                                    F.col("signed_total").alias("_l"))))
    sums = both.groupBy(*m.RELAXED_KEY).agg(
        F.coalesce(F.sum("_n"), _zero()).cast(WIDE_CENTS).alias("network_total"),
        F.coalesce(F.sum("_l"), _zero()).cast(WIDE_CENTS).alias("ledger_total"))
    sums = sums.withColumn("net", (F.col("network_total") - F.col("ledger_total")).cast(WIDE_CENTS))
    sums = sums.filter(F.col("net") != 0)
    order = [F.abs("net").desc(), F.col("program").asc(), F.col("last_four").asc_nulls_first(),
             F.col("stan").asc()]
    ranked = top_k_per_group(sums, ["business_date"], order, k)
    return ranked.select("business_date", F.col("rank").cast("int"), "program", "last_four", "stan",
                         "network_total", "ledger_total", "net")


def hourly_exception_profile(r: Reconciliation) -> DataFrame:
    """Exceptions per business date and local hour of day."""
    def part(df: DataFrame, kind: str) -> DataFrame:
        return df.select("business_date", hour_of_time("local_time").alias("hour"), F.lit(kind).alias("k"))

    rows = (part(r.failed_to_post(), "f").unionByName(part(r.overposts(), "o"))
            .unionByName(part(r.fee_differences(), "x")))
    return rows.groupBy("business_date", "hour").agg(
        F.count(F.when(F.col("k") == "f", 1)).alias("failed_rows"),
        F.count(F.when(F.col("k") == "o", 1)).alias("overpost_rows"),
        F.count(F.when(F.col("k") == "x", 1)).alias("fee_rows"))


def repeat_exception_cards(r: Reconciliation, min_dates: int = 3) -> DataFrame:
    """Cards (bin, last four) failing to post on at least ``min_dates`` business dates."""
    ftp = r.failed_to_post().filter(F.col("last_four").isNotNull())
    cards = ftp.groupBy("bin", "last_four").agg(
        F.countDistinct("business_date").alias("dates"), F.count(F.lit(1)).alias("rows"),
        F.sum("network_total").cast(WIDE_CENTS).alias("total"),
        F.min("business_date").alias("first_date"), F.max("business_date").alias("last_date"))
    return cards.filter(F.col("dates") >= min_dates)


# ---- matching diagnostics -------------------------------------------------------------

def reversal_groups(r: Reconciliation) -> DataFrame:
    """Ledger groups that reversed themselves to zero and were removed before pairing."""
    led = r.relaxed[1]
    flag = F.when(F.col("reversal") == "Y", 1)
    groups = led.groupBy(*m.REVERSAL_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("signed_total") > 0, F.col("signed_total"))), _zero())
        .cast(WIDE_CENTS).alias("posted"),
        F.coalesce(F.sum(F.when(F.col("signed_total") < 0, F.col("signed_total"))), _zero())
        .cast(WIDE_CENTS).alias("reversed"),
        F.count(flag).alias("reversal_flags"),
        F.sum("signed_total").alias("_sum"))
    return groups.filter(F.col("_sum") == 0).drop("_sum")


def _relaxed_groups(r: Reconciliation) -> DataFrame:
    n, led = r.exact
    both = (n.select(*m.RELAXED_KEY, "signed_total", "local_time", F.lit(True).alias("_is_n"))
            .unionByName(led.select(*m.RELAXED_KEY, "signed_total", "local_time", F.lit(False).alias("_is_n"))))
    return both.groupBy(*m.RELAXED_KEY).agg(
        F.count(F.when(F.col("_is_n"), 1)).alias("network_rows"),
        F.count(F.when(~F.col("_is_n"), 1)).alias("ledger_rows"),
        F.coalesce(F.sum(F.when(F.col("_is_n"), F.col("signed_total"))), _zero()).cast(WIDE_CENTS).alias("total"),
        F.sum(F.when(F.col("_is_n"), F.col("signed_total")).otherwise(-F.col("signed_total"))).alias("_net"),
        F.min(F.when(F.col("_is_n"), F.col("local_time"))).alias("_n_time"),
        F.min(F.when(~F.col("_is_n"), F.col("local_time"))).alias("_l_time"))


def split_posting_groups(r: Reconciliation) -> DataFrame:
    """Relaxed keys the second pass cleared where the ledger posted in several parts."""
    g = _relaxed_groups(r)
    return (g.filter((F.col("_net") == 0) & (F.col("network_rows") >= 1) & (F.col("ledger_rows") >= 2))
            .select(*m.RELAXED_KEY, "network_rows", "ledger_rows", "total"))


def clock_skew_profile(r: Reconciliation) -> DataFrame:
    """How far the clocks disagree on one-to-one transactions only the relaxed pass cleared."""
    g = _relaxed_groups(r).filter(
        (F.col("_net") == 0) & (F.col("network_rows") == 1) & (F.col("ledger_rows") == 1)
        & (F.col("_n_time") != F.col("_l_time")))
    skew = F.abs(time_of_day_seconds("_n_time") - time_of_day_seconds("_l_time")).cast("bigint")
    g = g.withColumn("skew", skew).filter(F.col("skew").isNotNull())
    return g.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("pairs"), F.max("skew").alias("max_skew_seconds"),
        F.count(F.when(F.col("skew") > 60, 1)).alias("pairs_over_60s"))


# ---- feed audits ------------------------------------------------------------------------

def settlement_date_parsing(r: Reconciliation) -> DataFrame:
    """Each distinct settlement date text, its parsed date and its report rendering."""
    texts = (r.ledger_current.filter(F.col("settlementdate").isNotNull())
             .groupBy("settlementdate").agg(F.count(F.lit(1)).alias("rows")))
    parsed = parse_settlement_date("settlementdate")
    return texts.select("settlementdate", parsed.alias("settlement_date"),
                        report_date_text(parsed).alias("formatted"), "rows")


def amount_text_audit(r: Reconciliation) -> DataFrame:
    """Money texts that are not plain two-decimal numbers, with their reading."""
    net = r.network_current.select(
        F.lit("network").alias("feed"),
        F.explode(F.array(F.struct(F.lit("amount").alias("c"), F.col("amount").alias("t")),
                          F.struct(F.lit("fee").alias("c"), F.col("fee").alias("t")))).alias("v"))
    led = r.ledger_current.select(
        F.lit("ledger").alias("feed"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("t"))
                            for c in ("purchases", "refunds", "total")])).alias("v"))
    texts = (net.unionByName(led).select("feed", F.col("v.c").alias("column_name"), F.col("v.t").alias("raw_text"))
             .filter(F.col("raw_text").isNotNull() & ~is_plain_money("raw_text")))
    counted = texts.groupBy("feed", "column_name", "raw_text").agg(F.count(F.lit(1)).alias("rows"))
    parsed = parse_money("raw_text")
    return counted.select("feed", "column_name", "raw_text", parsed.alias("parsed"),
                          parsed.isNotNull().alias("readable"), "rows")


def program_alias_effects(r: Reconciliation) -> DataFrame:
    """Which network program names each alias rule rewrites, and how many rows each has."""
    programs = (r.network_current.filter(F.col("program").isNotNull())
                .groupBy("program").agg(F.count(F.lit(1)).alias("rows")))
    rules = collect_bounded(r.tables.program_aliases.select(
        "rule_id", "applies_to", "match_kind", "from_value", "to_value").orderBy("rule_id"))
    out = None
    for rule in rules:
        renamed = apply_aliases(F.col("program"), [(rule.match_kind, rule.from_value, rule.to_value)])
        part = programs.select(F.lit(rule.rule_id).cast("bigint").alias("rule_id"),
                               F.lit(rule.applies_to).alias("applies_to"), "program",
                               renamed.alias("renamed_to"), "rows").filter(F.col("renamed_to") != F.col("program"))
        out = part if out is None else out.unionByName(part)
    if out is None:
        schema = "rule_id bigint, applies_to string, program string, renamed_to string, rows bigint"
        return r.tables.program_aliases.sparkSession.createDataFrame([], schema)
    return out


def _bank_names(r: Reconciliation) -> list[str]:
    rows = collect_bounded(r.tables.bank_bins.select("bank").distinct().orderBy("bank"))
    return [row.bank for row in rows]


def _dates_by_bank(dates: DataFrame, banks: list[str]) -> DataFrame:
    """Every (date, bank) combination, made by exploding the fixed bank list on each date."""
    return dates.select("business_date", F.explode(F.array(*[F.lit(b) for b in banks])).alias("bank"))


def drawdown_scope_check(r: Reconciliation) -> DataFrame:
    """Per date and bank: network rows of its BINs, ledger rows naming it, and misspellings."""
    banks = _bank_names(r)
    scope = bounded_broadcast(bank_scope(r.tables.bank_bins))
    net = (r.network_current.join(scope, "bin")
           .select("business_date", "bank", F.lit("n").alias("k")))
    names = bounded_broadcast(r.tables.bank_bins.select(
        F.col("bank").alias("_bank"), F.lower(strip_ws("bank")).alias("_fold")).distinct())
    led_all = r.ledger_current.select("business_date", F.col("bank").alias("_raw"),
                                      F.lower(strip_ws("bank")).alias("_fold"))
    led = (led_all.join(names, "_fold")
           .select("business_date", F.col("_bank").alias("bank"),
                   F.when(F.col("_raw") == F.col("_bank"), F.lit("l")).otherwise(F.lit("v")).alias("k")))
    grid = _dates_by_bank(r.business_dates(), banks).select("business_date", "bank", F.lit(None).alias("k"))
    rows = net.unionByName(led).unionByName(grid)
    return rows.groupBy("business_date", "bank").agg(
        F.count(F.when(F.col("k") == "n", 1)).alias("network_rows"),
        F.count(F.when(F.col("k") == "l", 1)).alias("ledger_rows"),
        F.count(F.when(F.col("k") == "v", 1)).alias("ledger_case_variants"))


def unknown_bin_rows(r: Reconciliation) -> DataFrame:
    """Network rows whose BIN is in no bank's list, per date and BIN."""
    bins = bounded_broadcast(r.tables.bank_bins.select("bin").distinct())
    typed = network_typed(r.network_current, r.matching_aliases).join(bins, "bin", "left_anti")
    kept = F.when(F.col("_outcome") == "kept", F.col("_signed"))
    return typed.groupBy("business_date", "bin").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("program").alias("programs"),
        F.coalesce(F.sum(kept), _zero()).cast(WIDE_CENTS).alias("settled_total"))


def ledger_posting_id_repeats(r: Reconciliation) -> DataFrame:
    """Posting ids that occur on more than one current ledger row."""
    led = r.ledger_current.filter(F.col("tranlog_id").isNotNull())
    g = led.groupBy("tranlog_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("business_date").alias("business_dates"),
        F.countDistinct("total").alias("distinct_totals"),
        F.min(F.struct("file_name", "line_no")).alias("_first"))
    return g.filter(F.col("rows") >= 2).select(
        "tranlog_id", "rows", "business_dates", "distinct_totals",
        F.col("_first.file_name").alias("first_file_name"), F.col("_first.line_no").alias("first_line_no"))


def settlement_lag_profile(r: Reconciliation) -> DataFrame:
    """Days between each ledger row's business date and its settlement date."""
    lag = F.datediff("business_date", parse_settlement_date("settlementdate")).cast("int")
    return (r.ledger_current.select("business_date", lag.alias("lag_days"))
            .groupBy("business_date", "lag_days").agg(F.count(F.lit(1)).alias("rows")))


def late_transaction_profile(r: Reconciliation) -> DataFrame:
    """Network records per business date by how many days after their local day they settled."""
    days = F.datediff("business_date", local_date_before("business_date", "locDateTime")).cast("int")
    return (r.network_current.select("business_date", days.alias("days_before"))
            .groupBy("business_date", "days_before").agg(F.count(F.lit(1)).alias("rows")))


INTERCHANGE = r"^-?[0-9]+(\.[0-9]{1,4})?$"


def interchange_totals(r: Reconciliation) -> DataFrame:
    """Ledger interchange per date, bank and program, exact and rounded to cents."""
    rows = normalize_ledger(r.ledger_current, extra=["interchange"])
    text = strip_ws("interchange")
    value = F.when(text.rlike(INTERCHANGE), text.try_cast("decimal(18,4)"))
    return rows.groupBy("business_date", "bank", "program").agg(
        F.count(F.lit(1)).alias("postings"),
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,4)").alias("interchange"),
        F.coalesce(round_cents(F.sum(value), WIDE_CENTS), _zero()).alias("interchange_cents"))


def fee_revenue_by_program(r: Reconciliation) -> DataFrame:
    """Network fees per date and program, exact and rounded to cents."""
    fee = F.coalesce(F.col("fee"), F.lit(0).cast(MONEY))
    return r.network_rows.groupBy("business_date", "program").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("fee").isNotNull() & (F.col("fee") != 0), 1)).alias("fee_rows"),
        F.sum(fee).cast(WIDE_MONEY).alias("fee_total"),
        round_cents(F.sum(fee), WIDE_CENTS).alias("fee_total_cents"))


def batch_reposting_summary(r: Reconciliation) -> DataFrame:
    """Batched ledger postings (left out of the reconciliation) per date and batch number."""
    led = r.ledger_current.filter(F.col("batchnumber").isNotNull() & ~readable_zero("batchnumber"))
    return (led.select("business_date", strip_ws("batchnumber").alias("batch_number"),
                       parse_money("total").alias("_t"))
            .groupBy("business_date", "batch_number")
            .agg(F.count(F.lit(1)).alias("rows"), sum_cents("_t").alias("total")))


def foreign_currency_volume(r: Reconciliation) -> DataFrame:
    """Settled network volume per date and acquirer currency, in both currencies."""
    rows = normalize_network(r.network_current, r.matching_aliases,
                             extra=["acquirerCurrencyCode", "acquirerCurrencyAmount"])
    acq = parse_money("acquirerCurrencyAmount")
    return rows.groupBy("business_date", "acquirerCurrencyCode").agg(
        F.count(F.lit(1)).alias("rows"),
        sum_exact("signed_total").alias("settled"),
        sum_exact(acq, WIDE_MONEY).alias("acquirer_amount"),
        F.count(F.when(money_unreadable("acquirerCurrencyAmount"), 1)).alias("unreadable"))


def bank_daily_volume(r: Reconciliation) -> DataFrame:
    """Per date and bank: matched-ready rows and totals on each side."""
    banks = _bank_names(r)
    scope = bounded_broadcast(bank_scope(r.tables.bank_bins))
    names = bounded_broadcast(r.tables.bank_bins.select("bank").distinct())
    net = r.network_rows.join(scope, "bin").select(
        "business_date", "bank", F.col("signed_total").alias("_n"), F.lit(None).cast(CENTS).alias("_l"))
    led = r.ledger_rows.join(names, "bank").select(
        "business_date", "bank", F.lit(None).cast(CENTS).alias("_n"), F.col("signed_total").alias("_l"))
    dates = (r.network_rows.select("business_date").unionByName(r.ledger_rows.select("business_date"))
             .distinct())
    grid = _dates_by_bank(dates, banks).select(
        "business_date", "bank", F.lit(None).cast(CENTS).alias("_n"), F.lit(None).cast(CENTS).alias("_l"))
    rows = net.unionByName(led).unionByName(grid)
    return rows.groupBy("business_date", "bank").agg(
        F.count("_n").alias("network_rows"), sum_exact("_n").alias("network_total"),
        F.count("_l").alias("ledger_rows"), sum_exact("_l").alias("ledger_total"))


def weekly_summary(summary: DataFrame) -> DataFrame:
    """Roll a per-date report summary (business_date, report, rows, amount) up to ISO weeks."""
    return (summary.withColumn("week_start", week_start("business_date"))
            .groupBy("week_start", "report")
            .agg(F.countDistinct("business_date").alias("days"), F.sum("rows").alias("rows"),
                 F.sum("amount").cast(WIDE_CENTS).alias("amount")))


# ---- approximate statistics ---------------------------------------------------------

def approx_distinct_cards(r: Reconciliation, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cards (bin, last four) per date and program (HyperLogLog++)."""
    rows = r.network_rows.filter(F.col("last_four").isNotNull())
    card = F.concat_ws("|", F.col("bin").cast("string"), F.col("last_four"))
    return rows.groupBy("business_date", "program").agg(
        F.count(F.lit(1)).alias("rows"),
        F.greatest(F.approx_count_distinct(card, rsd), F.lit(1)).cast("double").alias("cards"))


def approx_amount_quantiles(r: Reconciliation, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 95th percentile of network amounts per program."""
    q = F.percentile_approx("amount", [0.5, 0.95], accuracy)
    return (r.network_rows.groupBy("program")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("program", "rows", F.col("_q")[0].cast(MONEY).alias("median"),
                    F.col("_q")[1].cast(MONEY).alias("p95")))


def merchant_heavy_hitters(r: Reconciliation, share: float = 0.01) -> DataFrame:
    """Merchants with at least ``share`` of all exception rows, with their row counts.

    Counts are exact (a partially aggregated group-by), which is within any error bound
    an estimate would be allowed; the total row count is one scalar.
    """
    rows = _exception_merchants(r)
    counts = rows.groupBy("merchant").agg(F.count(F.lit(1)).alias("_n"))
    total = rows.count()
    return (counts.filter(F.col("_n") >= F.lit(share * total))
            .select("merchant", F.col("_n").cast("double").alias("estimated_rows")))


# ---- linked clusters --------------------------------------------------------------------

def linked_transaction_clusters(r: Reconciliation) -> DataFrame:
    """Group normalised rows of both feeds into clusters linked by pairing or relaxed keys.

    Two rows are linked when they share (business date, card, amount, time) or
    (business date, program, card, trace number), with a known card. ``cluster_id`` is
    the smallest member by (side, file_name, line_no), written ``side|file_name|line_no``.
    """
    def nodes(df: DataFrame, side: str) -> DataFrame:
        known = F.col("last_four").isNotNull()
        return df.select(
            F.struct(F.lit(side).alias("side"), "file_name", "line_no").alias("id"),
            F.when(known, F.struct("business_date", "last_four", "amount", "local_time")).alias("k_pair"),
            F.when(known, F.struct("business_date", "program", "last_four", "stan")).alias("k_relaxed"))

    all_nodes = nodes(r.network_rows, "network").unionByName(nodes(r.ledger_rows, "ledger"))
    labelled = cluster_sizes(connected_labels(all_nodes, "id", ["k_pair", "k_relaxed"]))
    cluster_id = F.concat_ws("|", F.col("label.side"), F.col("label.file_name"),
                             F.col("label.line_no").cast("string"))
    return labelled.select(F.col("id.side").alias("side"), F.col("id.file_name").alias("file_name"),
                           F.col("id.line_no").alias("line_no"), cluster_id.alias("cluster_id"),
                           "cluster_size")
