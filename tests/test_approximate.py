"""Approximate statistics stay within their stated error of exact answers."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tieout.plans import analytics as an
from tieout.plans.reconcile import Reconciliation
from tieout.sources.tables import FeedTables


@pytest.fixture(scope="module")
def recon(spark, sf001):
    return Reconciliation(FeedTables.from_folder(spark, sf001), bank="Elmsbury Trust")


def test_distinct_cards_within_five_percent(recon):
    exact = defaultdict(set)
    rows = Counter()
    for r in recon.network_rows.select("business_date", "program", "bin", "last_four").collect():
        if r.last_four is not None:
            exact[(r.business_date, r.program)].add((r.bin, r.last_four))
            rows[(r.business_date, r.program)] += 1
    got = {(r.business_date, r.program): (r.rows, r.cards) for r in an.approx_distinct_cards(recon).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[k][1] - len(v)) <= 0.05 * len(v) for k, v in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(got[k][0] == rows[k] and got[k][1] >= 1 for k in exact)


def test_amount_quantiles_rank_within_one_percent(recon):
    amounts = defaultdict(list)
    for r in recon.network_rows.select("program", "amount").collect():
        amounts[r.program].append(r.amount)
    for r in an.approx_amount_quantiles(recon).collect():
        values = sorted(amounts[r.program])
        n = len(values)
        assert r.rows == n
        for q, v in ((0.5, r.median), (0.95, r.p95)):
            assert v in values
            exact_rank = q * n
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - exact_rank) for k in ranks) <= max(0.01 * n, 1)


def test_heavy_hitters(recon):
    merchants = Counter()
    for df, col in ((recon.failed_to_post(), "merchant"), (recon.overposts(), "merchant")):
        for r in df.select(col).collect():
            if r[0] is not None:
                merchants[r[0].strip(" \t\n\r\f\v")] += 1
    n = sum(merchants.values())
    got = {r.merchant: r.estimated_rows for r in an.merchant_heavy_hitters(recon).collect()}
    assert {m for m, c in merchants.items() if c >= 0.01 * n} <= set(got)
    assert all(merchants[m] >= 0.009 * n and abs(merchants[m] - est) <= 0.001 * n for m, est in got.items())
