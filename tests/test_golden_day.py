"""A hand-traced day of 21 cases, each exercising one rule of the reconciliation."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.fixtures import golden_tables
from tieout.plans.reconcile import Reconciliation


@pytest.fixture(scope="module")
def recon(spark):
    return Reconciliation(golden_tables(spark), bank="BankA")


def _cards(df):
    return sorted(r.last_four for r in df.select("last_four").collect())


def test_failed_to_post(recon):
    ftp = recon.failed_to_post()
    rows = ftp.collect()
    assert len(rows) == 6
    assert sum(r.network_total for r in rows) == Decimal("702.00")
    # network only (5), reversed with a fee (8), STAN and merchant differ (13),
    # duplicate ledger posting with another merchant (14, twice), other bank (16)
    assert _cards(ftp) == ["0005", "0008", "0013", "0014", "0014", "0016"]


def test_overposts(recon):
    ovp = recon.overposts()
    rows = ovp.collect()
    assert len(rows) == 7
    assert sum(r.ledger_total for r in rows) == Decimal("-620.00")
    assert _cards(ovp) == ["0006", "0009", "0010", "0013", "0014", "0014", "0014"]
    dup = [r for r in rows if r.last_four == "0010"]
    assert [r.posting_id for r in dup] == ["13"]


def test_fee_differences(recon):
    rows = recon.fee_differences().collect()
    assert len(rows) == 4
    assert sum(r.network_total for r in rows) == Decimal("673.50")
    assert sum(r.ledger_total for r in rows) == Decimal("-312.00")
    assert all(r.network_total + r.ledger_total != 0 for r in rows)
    assert sorted(r.last_four for r in rows) == ["0007", "0018", "0021", "0021"]


def test_network_duplicates_and_rejects(recon):
    dups = recon.network_duplicates().collect()
    assert [(r.last_four, r.network_total) for r in dups] == [("0011", Decimal("110.00"))]
    rej = recon.rejects.collect()
    assert [(r.side, r.reason, r.last_four, r.signed_total) for r in rej] == [
        ("network", "null_key", "0017", Decimal("170.00"))]


def test_drawdown(recon):
    got = {r.program: (r.network_total, r.ledger_total, r.net) for r in recon.drawdown().collect()}
    assert got == {
        "Alpha": (Decimal("1624.50"), Decimal("-1272.00"), Decimal("352.50")),
        "Beta V2": (Decimal("190.00"), Decimal("0.00"), Decimal("190.00")),
        "Beta2": (Decimal("0.00"), Decimal("-190.00"), Decimal("-190.00")),
        "Gamma": (Decimal("200.00"), Decimal("-200.00"), Decimal("0.00")),
    }


def test_control_totals(recon):
    (row,) = recon.control_totals().collect()
    assert row.total_difference == Decimal("443.50")
    assert row.drawdown_net == Decimal("352.50")
    assert row.difference_check == Decimal("-91.00")
