"""Core reconciliation outputs agree with their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tieout import jobs
from tieout.plans import reference_sql as ref

CASES = [
    (jobs.current_network, ref.CURRENT_NETWORK_FEED),
    (jobs.current_ledger, ref.CURRENT_LEDGER_FEED),
    (jobs.normalized_network, ref.NORMALIZED_NETWORK),
    (jobs.normalized_ledger, ref.NORMALIZED_LEDGER),
    (jobs.rejects, ref.REJECTED_ROWS),
    (jobs.filtered_rows, ref.FILTERED_ROWS_SUMMARY),
    (jobs.exact_pass, ref.EXACT_PASS_SURVIVORS),
    (jobs.duplicate_flags, ref.DUPLICATE_FLAGS),
    (jobs.relaxed_pass, ref.RELAXED_PASS_SURVIVORS),
    (jobs.reversal_elimination, ref.LEDGER_AFTER_REVERSALS),
    (jobs.classified_pairs, ref.CLASSIFIED_PAIRS),
    (jobs.merchant_rematch, ref.MERCHANT_REMATCH_BREAKS),
    (jobs.fee_differences, ref.FEE_DIFFERENCES),
    (jobs.network_duplicates, ref.NETWORK_DUPLICATES),
    (jobs.ledger_duplicates, ref.LEDGER_DUPLICATES),
    (jobs.failed_to_post, ref.FAILED_TO_POST),
    (jobs.overposts, ref.OVERPOSTS),
    (jobs.drawdown, ref.DRAWDOWN),
    (jobs.control_totals, ref.CONTROL_TOTALS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)
