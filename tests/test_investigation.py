"""Investigation aids checked against plain-Python recomputations on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import defaultdict

import pytest

from tieout import jobs
from tieout.plans import investigation
from tieout.plans.reconcile import Reconciliation
from tieout.sources.tables import FeedTables


@pytest.fixture(scope="module")
def recon(spark, sf001):
    return Reconciliation(FeedTables.from_folder(spark, sf001), bank="Elmsbury Trust")


def test_open_breaks_rollforward_brute_force(recon):
    items = {}
    for r in recon.failed_to_post().collect():
        items[("failed_to_post", r.file_name, r.line_no)] = (r.business_date, r.last_four, r.amount, r.local_time,
                                                             r.network_total, r.network_total)
    for r in recon.overposts().collect():
        items[("overposts", r.file_name, r.line_no)] = (r.business_date, r.last_four, r.amount, r.local_time,
                                                        r.ledger_total, -r.ledger_total)
    dates = sorted(r.business_date for r in recon.business_dates().collect())
    sides = defaultdict(lambda: ([], []))
    for k, v in items.items():
        sides[v[1], v[2], v[3], v[5]][k[0] == "overposts"].append((v[0], *k))
    closed = dict.fromkeys(items)
    for one, other in sides.values():
        for a, b in zip(sorted(one), sorted(other)):  # one late posting closes one break
            if a[0] != b[0]:
                closed[a[1:]] = closed[b[1:]] = max(a[0], b[0])
    assert any(closed.values())
    want = {}
    for as_of in dates:
        for report in ("failed_to_post", "overposts"):
            open_ = [(k, v) for k, v in items.items() if k[0] == report and v[0] <= as_of
                     and (closed[k] is None or closed[k] > as_of)]
            if open_:
                oldest = min(v[0] for _, v in open_)
                want[(as_of, report)] = (len(open_), sum(v[4] for _, v in open_), oldest, (as_of - oldest).days)
    got = {(r.as_of_date, r.report): (r.open_items, r.open_amount, r.oldest_open_date, r.max_age_days)
           for r in investigation.open_breaks_rollforward(recon).collect()}
    assert got == want


def test_fee_anomaly_scores_brute_force(recon):
    rows = recon.fee_differences().collect()
    by_pm, by_p = defaultdict(list), defaultdict(list)
    for r in rows:
        gap = float(r.network_total + r.ledger_total)
        by_pm[(r.program, (r.merchant or "").strip() if r.merchant is not None else None)].append(gap)
        by_p[r.program].append(gap)
    got = {(r.network_file_name, r.network_line_no, r.ledger_file_name, r.ledger_line_no): r.score
           for r in investigation.fee_anomaly_scores(recon).collect()}
    for r in rows:
        key = (r.program, r.merchant.strip() if r.merchant is not None else None)
        peers = list(by_pm[key] if len(by_pm[key]) > 3 else by_p[r.program])
        gap = float(r.network_total + r.ledger_total)
        peers.remove(gap)
        want = abs(gap - statistics.fmean(peers)) / max(statistics.pstdev(peers), 0.01) if peers else 0.0
        assert math.isclose(got[(r.network_file_name, r.network_line_no, r.ledger_file_name, r.ledger_line_no)],
                            want, rel_tol=1e-6, abs_tol=1e-6)


def test_suggested_matches_brute_force(recon):
    def rows(frame, total, sign):
        found = {(r.file_name, r.line_no): (r.business_date, r.last_four, r[total], (
            sign * r[total], r.amount, r.stan, r.local_time, r.merchant and r.merchant[:25].strip())) for r in frame.collect()}
        return {k: v for k, v in found.items() if v[1] is not None}

    network, ledger = rows(recon.failed_to_post(), "network_total", 1), rows(recon.overposts(), "ledger_total", -1)
    pairs = []
    for n, a in network.items():
        for k, b in ledger.items():
            evidence = sum(x is not None and x == y for x, y in zip(a[3], b[3]))
            days = abs((a[0] - b[0]).days)
            if a[1] == b[1] and days <= 3 and evidence >= 3:
                pairs.append((-evidence, days, n, k))
    used, want = set(), set()
    for weakness, days, n, k in sorted(pairs):
        if ("n", n) not in used and ("l", k) not in used:
            used |= {("n", n), ("l", k)}
            want.add((*n, *k, network[n][0], ledger[k][0], network[n][1], network[n][2], ledger[k][2], -weakness, days))
    assert {tuple(r) for r in investigation.suggest_matches(recon).collect()} == want
    assert 0 < len(want) < len(pairs)


def test_risk_model_scores_later_dates(spark, sf0001):
    scored = jobs.exception_risk_model(spark, sf0001).collect()
    held = [r for r in scored if r.held_out]
    assert held and len(held) < len(scored)
    assert all(0.0 <= r.score <= 1.0 for r in scored)
    assert min(r.business_date for r in held) > max(r.business_date for r in scored if not r.held_out) - dt.timedelta(0)
