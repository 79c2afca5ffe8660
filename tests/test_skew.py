"""A hot key and a hot merchant do not change results, with skew splitting forced on."""

from __future__ import annotations

import tempfile

import pytest

from tests.compare import assert_same
from tests.fixtures import GOLDEN_LEDGER, GOLDEN_NETWORK, ledger_frame, network_frame, tables
from tieout import jobs
from tieout.plans import reference_sql as ref

# Made-up rows: one card, trace number and time repeated many times on both sides, and
# one merchant shared by most rows.
HOT_NETWORK = [{"bin": 111111, "lastFour": "7777", "program": "Alpha", "amount": f"{5 + i % 3}.00", "fee": None,
                "impact": "Debit", "stan": "777777", "locDateTime": "03/05 12:00:00", "caName": "HOT MARKET"}
               for i in range(60)]
HOT_LEDGER = [{"bank": "BankA", "settlementdate": "2019-03-05", "program": "Alpha", "tranlog_id": f"9{i}",
               "last_four": "7777", "merchant": "HOT MARKET", "stan": "777777",
               "localtransactiondate": "2019-03-05 12:00:00", "purchases": f"-{5 + i % 2}.00", "refunds": "0",
               "total": f"-{5 + i % 2}.00"} for i in range(40)]


@pytest.fixture(scope="module")
def skewed_dir(spark):
    folder = tempfile.mkdtemp(prefix="tieout-skew-")
    net = network_frame(spark, GOLDEN_NETWORK + HOT_NETWORK)
    led = ledger_frame(spark, GOLDEN_LEDGER + HOT_LEDGER)
    t = tables(spark, net, led)
    for name, df in (("network_txns", t.network), ("ledger_postings", t.ledger), ("feed_files", t.feed_files),
                     ("bank_bins", t.bank_bins), ("program_aliases", t.program_aliases)):
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture()
def forced_skew_splitting(spark):
    keys = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.tieout.bank": "BankA"}
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


CASES = [
    (jobs.classified_pairs, ref.CLASSIFIED_PAIRS),
    (jobs.failed_to_post, ref.FAILED_TO_POST),
    (jobs.overposts, ref.OVERPOSTS),
    (jobs.fee_differences, ref.FEE_DIFFERENCES),
    (jobs.network_duplicates, ref.NETWORK_DUPLICATES),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_hot_key_results_unchanged(spark, skewed_dir, forced_skew_splitting, job, sql):
    n = assert_same(job(spark, skewed_dir), sql, skewed_dir)
    assert n > 0
