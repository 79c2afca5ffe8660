"""Publishing replaces exactly the requested dates, also when their new result is empty."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.fixtures import GOLDEN_LEDGER, GOLDEN_NETWORK, golden_tables, ledger_frame, network_frame, tables
from tieout.operators.drawdown import drawdown_by_bank
from tieout.plans import reconcile
from tieout.plans.publish import FRAMES, SCHEMAS, published_table, reconcile_business_dates, rerun_business_dates
from tieout.plans.reconcile import Reconciliation
from tieout.sources.controls import FeedNotReady

D1, D2 = dt.date(2019, 3, 5), dt.date(2019, 3, 6)
N2, L2 = "NSF_SETTLE_20190306_S000.CSV", "ledger_detail_2019_03_06_s000.csv"


def _two_days(spark, day2_network, day2_ledger):
    net = network_frame(spark, GOLDEN_NETWORK).unionByName(network_frame(spark, day2_network, file_name=N2))
    led = ledger_frame(spark, GOLDEN_LEDGER).unionByName(ledger_frame(spark, day2_ledger, file_name=L2))
    return tables(spark, net, led)


def _counts(df):
    return {(r.business_date, r.report): r.rows for r in df.collect()}


def test_rerun_replaces_only_requested_dates(spark):
    root = tempfile.mkdtemp(prefix="tieout-publish-")
    first = _two_days(spark, GOLDEN_NETWORK, GOLDEN_LEDGER)
    summary = _counts(reconcile_business_dates(Reconciliation(first, bank="BankA"), root, check_ready=False))
    assert summary[(D1, "failed_to_post")] == summary[(D2, "failed_to_post")] == 6
    assert summary[(D2, "rejects")] == 1

    # Day 2 is re-sent without the network-only row (case 5) and the null-STAN row (case 17).
    fixed_net = [r for r in GOLDEN_NETWORK if r["lastFour"] not in ("0005", "0017")]
    second = _two_days(spark, fixed_net, GOLDEN_LEDGER)
    rerun = rerun_business_dates(Reconciliation(second, bank="BankA", dates=[D2]), root, check_ready=False)
    after = {(r.table_name, r.business_date): r.rows for r in rerun.collect()}
    assert after[("failed_to_post", D2)] == 5
    assert after[("rejects", D2)] == 0

    ftp = published_table(spark, root, "failed_to_post")
    per_day = {r.business_date: r["count"] for r in ftp.groupBy("business_date").count().collect()}
    assert per_day == {D1: 6, D2: 5}
    rej = published_table(spark, root, "rejects")
    assert rej.filter(F.col("business_date") == D2).count() == 0
    assert rej.filter(F.col("business_date") == D1).count() == 1

    # The feed tables that a run publishes follow the re-sent file too.
    rows = spark.read.parquet(f"{root}/current_network").groupBy("business_date").count().collect()
    assert {r.business_date: r["count"] for r in rows} == {D1: len(GOLDEN_NETWORK), D2: len(fixed_net)}

    # Repeating the re-run changes nothing.
    again = rerun_business_dates(Reconciliation(second, bank="BankA", dates=[D2]), root, check_ready=False)
    assert {(r.table_name, r.business_date): r.rows for r in again.collect()} == after


def test_unready_date_is_refused(spark, caplog):
    t = _two_days(spark, GOLDEN_NETWORK, GOLDEN_LEDGER)
    loaded = dt.datetime(2019, 3, 6, 2, 0, 0)
    # Day 1 files declare the rows they hold; day 2's network file declares one row too many.
    ff = spark.createDataFrame([
        ("NSF_SETTLE_20190305_S000.CSV", "network", D1, loaded, len(GOLDEN_NETWORK)),
        ("ledger_detail_2019_03_05_s000.csv", "ledger", D1, loaded, len(GOLDEN_LEDGER)),
        (N2, "network", D2, loaded, len(GOLDEN_NETWORK) + 1),
        (L2, "ledger", D2, loaded, len(GOLDEN_LEDGER)),
    ], "file_name string, feed string, business_date date, loaded_at timestamp, declared_rows bigint")
    t = tables(spark, t.network, t.ledger, feed_files=ff)
    root = tempfile.mkdtemp(prefix="tieout-ready-")
    with pytest.raises(FeedNotReady, match="2019-03-06 network"):
        reconcile_business_dates(Reconciliation(t, bank="BankA", dates=[D1, D2]), root)
    ok = reconcile_business_dates(Reconciliation(t, bank="BankA", dates=[D1]), root)
    assert {r.business_date for r in ok.collect()} == {D1}
    # A run over every date includes the unready one and says so.
    with caplog.at_level("WARNING"):
        every = reconcile_business_dates(Reconciliation(t, bank="BankA"), root)
    assert {r.business_date for r in every.collect()} == {D1, D2}
    assert [r.getMessage() for r in caplog.records if "incomplete" in r.getMessage()] == [
        "2019-03-06: network files are missing or incomplete"]


def test_published_columns_are_those_of_the_reports(spark):
    r = Reconciliation(golden_tables(spark), bank="BankA")
    for name, frame in FRAMES.items():
        assert [(f.name, f.dataType) for f in frame(r).schema] == [(f.name, f.dataType) for f in StructType.fromDDL(SCHEMAS[name])]


def test_one_day_reads_only_its_files(spark, tmp_path):
    t = _two_days(spark, GOLDEN_NETWORK, GOLDEN_LEDGER)
    t.network.write.parquet(f"{tmp_path}/network")
    t.ledger.write.parquet(f"{tmp_path}/ledger")
    stored = tables(spark, spark.read.parquet(f"{tmp_path}/network"), spark.read.parquet(f"{tmp_path}/ledger"))
    rows = Reconciliation(stored, bank="BankA", dates=[D2]).network_matching_current
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert f"EqualTo(file_name,{N2})" in plan or f"In(file_name, [{N2}])" in plan
    every = Reconciliation(stored, bank="BankA").network_matching_current
    assert sorted(rows.collect()) == sorted(every.filter(F.col("business_date") == D2).collect())


def test_a_run_makes_its_drawdown_once(spark, monkeypatch):
    """The drawdown table, its CSV files and the control totals all read the same rows."""
    made = []
    monkeypatch.setattr(reconcile, "drawdown_by_bank", lambda *a: made.append(a) or drawdown_by_bank(*a))
    r = Reconciliation(golden_tables(spark), bank="BankA")
    reconcile_business_dates(r, tempfile.mkdtemp(prefix="tieout-publish-"), check_ready=False)
    assert len(made) == 1
