"""Streaming reconciliation over landed loads equals the batch run, across a restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.fixtures import golden_tables
from tieout.plans.publish import reconcile_business_dates
from tieout.plans.reconcile import Reconciliation
from tieout.sources.sinks import publish_dates
from tieout.sources.tables import FeedTables, ledger_schema, network_schema
from tieout.streaming import landed
from tieout.streaming.landed import StreamingReconciliation, landed_stream


def _land(table, folder: str, loads) -> None:
    """Write each (file_name, loaded_at) load of ``table`` as its own Parquet file."""
    os.makedirs(folder, exist_ok=True)
    for i, (name, at) in enumerate(loads):
        part = table.filter(pc.and_(pc.equal(table["file_name"], name), pc.equal(table["loaded_at"], at)))
        pq.write_table(part, os.path.join(folder, f"load-{at.value}-{i:05d}.parquet"))


def _loads(table):
    pairs = {(n, t) for n, t in zip(table["file_name"].to_pylist(), table["loaded_at"], strict=True)}
    return sorted(pairs, key=lambda p: (p[1].value, p[0]))


def test_stream_matches_batch_across_restart(spark, sf0001, monkeypatch):
    work = tempfile.mkdtemp(prefix="tieout-stream-")
    net = pq.read_table(os.path.join(sf0001, "network_txns.parquet"))
    led = pq.read_table(os.path.join(sf0001, "ledger_postings.parquet"))
    net_loads, led_loads = _loads(net), _loads(led)
    net_dir, led_dir = os.path.join(work, "land", "network"), os.path.join(work, "land", "ledger")

    tables = FeedTables.from_folder(spark, sf0001)
    job = StreamingReconciliation(spark, tables, "Elmsbury Trust", os.path.join(work, "state"),
                                  os.path.join(work, "published"))
    checkpoint = os.path.join(work, "checkpoint")

    def run():
        job.run(landed_stream(spark, net_dir, network_schema()), landed_stream(spark, led_dir, ledger_schema()),
                checkpoint)

    half_n, half_l = len(net_loads) // 2, len(led_loads) // 2
    _land(net, net_dir, net_loads[:half_n])
    _land(led, led_dir, led_loads[:half_l])
    run()
    # Later loads land after a stop, including re-sent files that supersede earlier loads.
    _land(net, net_dir, net_loads[half_n:])
    _land(led, led_dir, led_loads[half_l:])

    def stop(df, root, name, dates):
        if name == "overposts":
            raise RuntimeError("stopped halfway")
        publish_dates(df, root, name, dates)

    # This run stops after it has stored its rows and published some of its reports.
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException, match="stopped halfway"):
        patch.setattr(landed, "publish_dates", stop)
        run()
    run()

    streamed = sorted(job.summary().collect())
    batch = sorted(reconcile_business_dates(Reconciliation(tables, bank="Elmsbury Trust"),
                                            os.path.join(work, "batch"), check_ready=False).collect())
    assert streamed == batch


def test_a_stream_of_drawdowns_matches_nothing(spark, tmp_path, monkeypatch):
    """Only the reports asked for are computed."""
    t = golden_tables(spark)
    for name, rows in (("network", t.network), ("ledger", t.ledger)):
        rows.write.parquet(f"{tmp_path}/{name}")
    monkeypatch.setattr(Reconciliation, "exact", property(lambda self: pytest.fail("the feeds were matched")))
    job = StreamingReconciliation(spark, t, "BankA", f"{tmp_path}/state", f"{tmp_path}/out", ["drawdown"])
    job.run(landed_stream(spark, f"{tmp_path}/network", network_schema()),
            landed_stream(spark, f"{tmp_path}/ledger", ledger_schema()), f"{tmp_path}/checkpoint")
    assert sorted(job.published("drawdown").collect()) == sorted(Reconciliation(t, bank="BankA").drawdown().collect())


def test_a_batch_is_read_once_for_each_feed(spark, tmp_path):
    t = golden_tables(spark)
    landed_rows = landed.tagged_feeds(t.network.select(*spark.createDataFrame([], network_schema()).columns),
                                      t.ledger.select(*spark.createDataFrame([], ledger_schema()).columns))
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    batch = spark.createDataFrame(landed_rows.rdd.map(counted), landed_rows.schema)
    job = StreamingReconciliation(spark, t, "BankA", f"{tmp_path}/state", f"{tmp_path}/out", ["drawdown"])
    job.process_batch(batch, 0)
    assert read.value == 2 * landed_rows.count()
    assert sorted(job.published("drawdown").collect()) == sorted(Reconciliation(t, bank="BankA").drawdown().collect())
