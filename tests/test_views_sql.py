"""Views built on the reconciliation agree with their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tieout import jobs
from tieout.plans import reference_sql as ref

CASES = [
    (jobs.drawdown_all_banks, ref.DRAWDOWN_ALL_BANKS),
    (jobs.drawdown_rollup, ref.DRAWDOWN_ROLLUP),
    (jobs.cumulative_drawdown, ref.CUMULATIVE_DRAWDOWN),
    (jobs.drawdown_day_change, ref.DRAWDOWN_DAY_CHANGE),
    (jobs.control_check_by_program, ref.CONTROL_CHECK_BY_PROGRAM),
    (jobs.exception_rates_by_program, ref.EXCEPTION_RATES_BY_PROGRAM),
    (jobs.merchant_break_ranking, ref.MERCHANT_BREAK_RANKING),
    (jobs.fee_difference_profile, ref.FEE_DIFFERENCE_PROFILE),
    (jobs.cross_day_timing_breaks, ref.CROSS_DAY_TIMING_BREAKS),
    (jobs.largest_exceptions_per_day, ref.LARGEST_EXCEPTIONS_PER_DAY),
    (jobs.key_imbalance_preview, ref.KEY_IMBALANCE_PREVIEW),
    (jobs.hourly_exception_profile, ref.HOURLY_EXCEPTION_PROFILE),
    (jobs.repeat_exception_cards, ref.REPEAT_EXCEPTION_CARDS),
    (jobs.reversal_groups, ref.REVERSAL_GROUPS),
    (jobs.split_posting_groups, ref.SPLIT_POSTING_GROUPS),
    (jobs.clock_skew_profile, ref.CLOCK_SKEW_PROFILE),
    (jobs.settlement_date_parsing, ref.SETTLEMENT_DATE_PARSING),
    (jobs.amount_text_audit, ref.AMOUNT_TEXT_AUDIT),
    (jobs.unknown_bin_rows, ref.UNKNOWN_BIN_ROWS),
    (jobs.ledger_posting_id_repeats, ref.LEDGER_POSTING_ID_REPEATS),
    (jobs.settlement_lag_profile, ref.SETTLEMENT_LAG_PROFILE),
    (jobs.interchange_totals, ref.INTERCHANGE_TOTALS),
    (jobs.fee_revenue_by_program, ref.FEE_REVENUE_BY_PROGRAM),
    (jobs.batch_reposting_summary, ref.BATCH_REPOSTING_SUMMARY),
    (jobs.bank_daily_volume, ref.BANK_DAILY_VOLUME),
    (jobs.resent_file_changes, ref.RESENT_FILE_CHANGES),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


MORE = [
    (jobs.late_transaction_profile, ref.LATE_TRANSACTION_PROFILE),
    (jobs.foreign_currency_volume, ref.FOREIGN_CURRENCY_VOLUME),
    (jobs.drawdown_scope_check, ref.DRAWDOWN_SCOPE_CHECK),
    (jobs.file_controls, ref.FEED_FILE_CONTROLS),
    (jobs.file_readiness, ref.DAILY_FILE_READINESS),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_more_match_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


RUNS = [
    (jobs.reconcile_all_dates, ref.RECONCILE_SUMMARY),
    (jobs.weekly_reconciliation_summary, ref.WEEKLY_RECONCILIATION_SUMMARY),
    (jobs.stream_rejects, ref.STREAM_REJECTS_MONITOR),
    (jobs.stream_file_arrivals, ref.STREAM_FILE_ARRIVAL_MONITOR),
    (jobs.program_alias_effects, ref.PROGRAM_ALIAS_EFFECTS),
]


@pytest.mark.parametrize("job,sql", RUNS, ids=[c[0].__name__ for c in RUNS])
def test_runs_match_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


AUDITS = [
    (jobs.row_outcomes, ref.ROW_OUTCOMES),
    (jobs.exception_source_records, ref.EXCEPTION_SOURCE_RECORDS),
    (jobs.drawdown_restatements, ref.DRAWDOWN_RESTATEMENTS),
    (jobs.reversed_after_settlement, ref.REVERSED_AFTER_SETTLEMENT),
]


@pytest.mark.parametrize("job,sql", AUDITS, ids=[c[0].__name__ for c in AUDITS])
def test_audits_match_reference_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0


RULES = [
    (jobs.derive_rules, ref.DERIVED_RULES),
    (jobs.rule_change_impact, ref.RULE_CHANGE_IMPACT),
    (jobs.report_versions, ref.REPORT_VERSIONS),
]


@pytest.mark.parametrize("job,sql", RULES, ids=[c[0].__name__ for c in RULES])
def test_rules_and_versions_match_reference_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0
