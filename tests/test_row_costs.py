"""Work that every row of a feed costs: compiled code, no needless shuffle, no second search for current rows."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import golden_tables
from tieout.operators import matching as m
from tieout.operators import normalize as nz
from tieout.operators.drawdown import network_drawdown_rows
from tieout.operators.normalize import normalize_ledger, normalize_network, rejected_rows
from tieout.plans import reconcile
from tieout.plans.publish import reconcile_business_dates
from tieout.plans.reconcile import LEDGER_USED, NETWORK_USED, Reconciliation
from tieout.sources.tables import current_network_feed

# Java does not compile longer methods, in bytes.
LONGEST_COMPILED = 8000


def test_feed_steps_are_short_enough_to_be_compiled(spark, tmp_path, capsys):
    t = golden_tables(spark)
    for name, table, used in (("n", t.network, NETWORK_USED), ("l", t.ledger, LEDGER_USED)):
        table.select("file_name", "line_no", F.to_date("loaded_at").alias("business_date"), *used).write.parquet(f"{tmp_path}/{name}")
    n, led = spark.read.parquet(f"{tmp_path}/n"), spark.read.parquet(f"{tmp_path}/l")
    for step in (normalize_network(n, []), normalize_ledger(led), rejected_rows(n, led, []), network_drawdown_rows(n, [])):
        capsys.readouterr()
        step.explain("codegen")
        sizes = [int(x) for x in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) <= LONGEST_COMPILED


def test_rows_of_closed_keys_are_not_shuffled(spark, tmp_path):
    spark.range(20_000).selectExpr("id", "cast(1 as decimal(18,2)) as signed_total").write.parquet(f"{tmp_path}/n")
    network = spark.read.parquet(f"{tmp_path}/n")
    kept, _ = m.net_match(network, network.filter("id >= 20"), ["id"])
    assert sorted(r.id for r in kept.collect()) == list(range(20))
    likely = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "_listed" in likely or "getbit" in likely


def test_a_run_finds_its_current_rows_once(spark, tmp_path, monkeypatch):
    """The reports read the feeds that the run has published."""
    for name in ("current_network_feed", "current_ledger_feed"):
        monkeypatch.setattr(reconcile, name, lambda *_: pytest.fail("the current rows were looked for again"))
    run = reconcile_business_dates(Reconciliation(golden_tables(spark), bank="BankA"), f"{tmp_path}/out", check_ready=False)
    assert {r.report: r.rows for r in run.collect()}["failed_to_post"] == 6


def test_a_run_reads_the_texts_of_each_feed_once(spark, tmp_path, monkeypatch):
    read = []
    for name in ("network_typed", "ledger_typed"):
        typed = getattr(nz, name)
        monkeypatch.setattr(nz, name, lambda *a, name=name, typed=typed: read.append(name) or typed(*a))
    reconcile_business_dates(Reconciliation(golden_tables(spark), bank="BankA"), f"{tmp_path}/out", check_ready=False)
    assert sorted(read) == ["ledger_typed", "network_typed"]


def test_a_feed_to_be_written_by_date_is_shuffled_once(spark, tmp_path):
    network = golden_tables(spark).network
    network.unionByName(network).write.parquet(f"{tmp_path}/n")  # every line was loaded twice
    stored = spark.read.parquet(f"{tmp_path}/n")
    feed, plain = current_network_feed(stored, together=True), current_network_feed(stored)
    assert feed.columns == plain.columns
    assert sorted(map(repr, feed.collect())) == sorted(map(repr, plain.collect()))
    plan = feed._jdf.queryExecution().sparkPlan().toString() + feed._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan and "ENSURE_REQUIREMENTS" not in plan


def test_keys_with_nulls_in_other_places_stay_apart(spark):
    columns = "last_four string, stan string, signed_total decimal(18,2)"
    network = spark.createDataFrame([(None, "1", Decimal(5))], columns)
    ledger = spark.createDataFrame([("1", None, Decimal(5))], columns)
    left, right = m.net_match(network, ledger, ["last_four", "stan", "signed_total"])
    assert [r.stan for r in left.collect()] == ["1"]
    assert right.count() == 0  # only last_four may be null in a key
