"""Versions of the reports: what was known when, and nothing of a run that stopped."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.fixtures import GOLDEN_LEDGER, GOLDEN_NETWORK, ledger_frame, network_frame, tables
from tieout.plans import versions
from tieout.plans.publish import reconcile_business_dates
from tieout.plans.reconcile import Reconciliation

DAY = dt.date(2019, 3, 5)
FIRST, SECOND = dt.date(2019, 3, 6), dt.date(2019, 3, 8)
RESENT = dt.datetime(2019, 3, 8, 9, 0, 0)


def _feeds(spark, *resent):
    """The feeds of one day; each of ``resent`` is a later load without one more of the unposted rows."""
    net, left = network_frame(spark, GOLDEN_NETWORK), GOLDEN_NETWORK
    for at, card in zip(resent, ("0005", "0017"), strict=False):
        left = [r for r in left if r["lastFour"] != card]
        net = net.unionByName(network_frame(spark, left, loaded_at=at))
    return tables(spark, net.unionByName(net), ledger_frame(spark, GOLDEN_LEDGER))  # the loader wrote every row twice


def _summary(spark, root):
    return {(r.version_date, r.report): (r.rows, r.amount, r.is_current) for r in versions.version_summary(spark, root).collect()}


def test_later_loads_add_a_version_and_leave_the_earlier_one(spark, tmp_path):
    root = f"{tmp_path}/versions"
    versions.publish_versions(_feeds(spark), "BankA", root)
    before = _summary(spark, root)
    assert {v for v, _ in before} == {FIRST} and before[FIRST, "failed_to_post"][0] == 6 and len(before) == 6
    versions.publish_versions(_feeds(spark, RESENT), "BankA", root)
    after = _summary(spark, root)
    assert {k: v[:2] for k, v in after.items() if k[0] == FIRST} == {k: v[:2] for k, v in before.items()}
    assert after[SECOND, "failed_to_post"][0] == 5
    assert {(v, current) for (v, _), (_, _, current) in after.items()} == {(FIRST, False), (SECOND, True)}
    run = reconcile_business_dates(Reconciliation(_feeds(spark, RESENT), bank="BankA"), f"{tmp_path}/run", check_ready=False)
    assert {r.report: (r.rows, r.amount) for r in run.collect()} == {r: v[:2] for (day, r), v in after.items() if day == SECOND}


def test_a_stopped_run_shows_and_keeps_nothing(spark, tmp_path, monkeypatch):
    root = f"{tmp_path}/versions"
    versions.publish_versions(_feeds(spark), "BankA", root)
    shown = _summary(spark, root)

    def stop(_):
        raise InterruptedError("stopped before the last reports")

    with monkeypatch.context() as patch:
        patch.setitem(versions.FRAMES, "rejects", stop)
        with pytest.raises(InterruptedError):
            versions.publish_versions(_feeds(spark, RESENT), "BankA", root)
    assert _summary(spark, root) == shown
    half = versions._editions_of(spark, root, "failed_to_post").filter(f"version_date = '{SECOND}'")
    assert half.count() == 5  # written, but not in view

    # Before the next run the same day's file is sent once more, so the half version will not be written again.
    later = _feeds(spark, RESENT, RESENT + dt.timedelta(hours=3))
    versions.publish_versions(later, "BankA", root)
    whole = versions._editions_of(spark, root, "failed_to_post").filter(f"version_date = '{SECOND}'")
    assert whole.select("edition").distinct().count() == 1
    versions.publish_versions(later, "BankA", f"{tmp_path}/fresh")
    assert _summary(spark, root) == _summary(spark, f"{tmp_path}/fresh")
    assert versions.report_as_published(spark, root, "rejects").filter("is_current").count() == 0


def test_a_second_load_on_one_day_replaces_its_version(spark, tmp_path):
    root = f"{tmp_path}/versions"
    versions.publish_versions(_feeds(spark, RESENT), "BankA", root)
    assert _summary(spark, root)[SECOND, "rejects"][0] == 1
    versions.publish_versions(_feeds(spark, RESENT, RESENT + dt.timedelta(hours=3)), "BankA", root)
    after = _summary(spark, root)
    assert len(after) == 12 and after[SECOND, "rejects"][0] == 0 and after[FIRST, "rejects"][0] == 1


def test_a_date_with_one_feed_has_no_version(spark, tmp_path):
    t = tables(spark, network_frame(spark, GOLDEN_NETWORK), ledger_frame(spark, []))
    versions.publish_versions(t, "BankA", f"{tmp_path}/versions")
    assert _summary(spark, f"{tmp_path}/versions") == {}
