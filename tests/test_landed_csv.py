"""Landed CSV files read back exactly, whatever the column order of the file."""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile

import pytest

from tests.compare import normalized
from tests.fixtures import GOLDEN_LEDGER, GOLDEN_NETWORK, LOADED, golden_tables, ledger_frame, network_frame
from tieout.plans.csv_folder import reconcile_csv_folder
from tieout.plans.publish import reconcile_business_dates
from tieout.plans.reconcile import Reconciliation
from tieout.sources.landed_csv import FeedFileError, read_landed_csv
from tieout.sources.tables import LEDGER_COLUMNS, NETWORK_COLUMNS


def _write(df, folder, file_name, columns):
    pdf = df.toPandas()[columns]
    pdf.to_csv(os.path.join(folder, file_name), index=False)


def test_network_round_trip_with_reordered_header(spark):
    folder = tempfile.mkdtemp(prefix="tieout-landed-")
    src = network_frame(spark, GOLDEN_NETWORK)
    # the sender reverses its column order; values must still bind by name
    _write(src, folder, "NSF_SETTLE_20190305_S000.CSV", list(reversed(NETWORK_COLUMNS)))
    got = read_landed_csv(spark, folder, "network", loaded_at=LOADED)
    assert normalized(got.collect()) == normalized(src.collect())


def test_ledger_round_trip_several_files(spark):
    folder = tempfile.mkdtemp(prefix="tieout-landed-")
    day1 = ledger_frame(spark, GOLDEN_LEDGER)
    day2 = ledger_frame(spark, GOLDEN_LEDGER[:5], file_name="ledger_detail_2019_03_06_s000.csv")
    _write(day1, folder, "ledger_detail_2019_03_05_s000.csv", LEDGER_COLUMNS)
    _write(day2, folder, "ledger_detail_2019_03_06_s000.csv", LEDGER_COLUMNS[::2] + LEDGER_COLUMNS[1::2])
    got = read_landed_csv(spark, folder, "ledger", loaded_at=dt.datetime(2019, 3, 6, 2, 0, 0))
    assert normalized(got.collect()) == normalized(day1.unionByName(day2).collect())


def test_columns_beyond_many_others_are_read(spark):
    folder = tempfile.mkdtemp(prefix="tieout-landed-")
    wide = network_frame(spark, GOLDEN_NETWORK).toPandas()[NETWORK_COLUMNS]
    for i in range(300):
        wide.insert(0, f"unused_{i}", "x")
    wide.to_csv(os.path.join(folder, "NSF_SETTLE_20190305_S000.CSV"), index=False)
    got = read_landed_csv(spark, folder, "network", loaded_at=LOADED)
    assert normalized(got.collect()) == normalized(network_frame(spark, GOLDEN_NETWORK).collect())


def _odd_rows():
    """Values made up to hold everything that a CSV file has to quote."""
    odd = ['JOE "BIG" DINER', "two\nlines", 'a "quoted\n\nbreak", twice"', " 007 ", "1,250.00", "x\r\ny", '"', ",", "\\", "\\\"", "Łódź\t"]
    return [{**GOLDEN_NETWORK[i % 20], "caName": v, "amount": odd[-i % len(odd)]} for i, v in enumerate(odd * 30)]


def _csv(folder, name, rows, columns, end="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator=end)
        out.writerows([columns, *[[r.get(c) for c in columns] for r in rows]])


@pytest.mark.parametrize("block", ["128m", "997b"])
def test_quoted_text_comes_back_as_written(spark, tmp_path, block):
    """Also where a file is read in many blocks, some of which begin inside a value."""
    rows = _odd_rows()
    _csv(tmp_path, "NSF_SETTLE_20190305_S000.CSV", rows, NETWORK_COLUMNS)
    _csv(tmp_path, "NSF_SETTLE_20190305_S001.CSV", rows[:7], NETWORK_COLUMNS[::-1], end="\r\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        found = read_landed_csv(spark, str(tmp_path), "network", loaded_at=LOADED)
        got = [tuple(r) for r in found.orderBy("file_name", "line_no").select(*NETWORK_COLUMNS).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [tuple(r.get(c) for c in NETWORK_COLUMNS) for r in [*rows, *rows[:7]]]


def test_a_file_that_ends_inside_a_value_is_refused(spark, tmp_path):
    (tmp_path / "NSF_SETTLE_20190305_S000.CSV").write_text('bin,caName\n1,"open\n2,x\n')
    with pytest.raises(FeedFileError, match="NSF_SETTLE_20190305_S000.CSV"):
        read_landed_csv(spark, str(tmp_path), "network")


def test_folder_of_files_reconciles_like_the_feed_tables(spark, tmp_path):
    day, next_day = dt.date(2019, 3, 5), dt.date(2019, 3, 6)
    parts = {"a/b/NSF_SETTLE_20190305_S000.CSV": GOLDEN_NETWORK[:9], "NSF_SETTLE_20190305_S001.CSV": GOLDEN_NETWORK[9:],
             "c/NSF_SETTLE_20190306_S000.CSV": GOLDEN_NETWORK[:3]}
    for path, rows in parts.items():
        _csv(tmp_path / "in" / os.path.dirname(path), os.path.basename(path), rows, NETWORK_COLUMNS)
    _csv(tmp_path / "in/z", "ledger_detail_2019_03_05_s000.csv", GOLDEN_LEDGER, LEDGER_COLUMNS)
    _csv(tmp_path / "in/z", "ledger_correction_2019_03_05_s000.csv", GOLDEN_LEDGER, LEDGER_COLUMNS)
    t = golden_tables(spark)

    def run(dates=None):
        found = reconcile_csv_folder(spark, str(tmp_path / "in"), t.bank_bins, t.program_aliases, "BankA", str(tmp_path / "out"), dates)
        return {tuple(r) for r in found.collect()}

    want = {tuple(r) for r in reconcile_business_dates(Reconciliation(t, bank="BankA"), str(tmp_path / "batch"), check_ready=False).collect()}
    assert run([day]) == want
    assert {r for r in run() if r[0] == day} == want and len(run()) == 2 * len(want)
    with pytest.raises(FeedFileError, match="2019-03-06 ledger"):
        run([day, next_day])
    _csv(tmp_path / "in/c", "NSF_SETTLE_20190305_S001.CSV", GOLDEN_NETWORK[9:], NETWORK_COLUMNS)
    with pytest.raises(FeedFileError, match="in/NSF_SETTLE_20190305_S001.CSV.*in/c/NSF_SETTLE|in/c/NSF_SETTLE.*in/NSF_SETTLE"):
        run([day])
