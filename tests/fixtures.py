"""Small hand-made feeds for tests. All rows are invented for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tieout.sources.tables import (LEDGER_COLUMNS, NETWORK_COLUMNS, FeedTables, ledger_schema,
                                   network_schema)

LOADED = dt.datetime(2019, 3, 6, 2, 0, 0)


def network_frame(spark: SparkSession, rows: list[dict], file_name: str = "NSF_SETTLE_20190305_S000.CSV",
                  loaded_at: dt.datetime = LOADED, first_line: int = 2) -> DataFrame:
    data = []
    for i, r in enumerate(rows):
        vals = [r.get(c) for c in NETWORK_COLUMNS]
        data.append((*vals, r.get("file_name", file_name), r.get("line_no", first_line + i),
                     r.get("loaded_at", loaded_at)))
    return spark.createDataFrame(data, network_schema())


def ledger_frame(spark: SparkSession, rows: list[dict], file_name: str = "ledger_detail_2019_03_05_s000.csv",
                 loaded_at: dt.datetime = LOADED, first_line: int = 2) -> DataFrame:
    data = []
    for i, r in enumerate(rows):
        vals = [r.get(c) for c in LEDGER_COLUMNS]
        data.append((*vals, r.get("file_name", file_name), r.get("line_no", first_line + i),
                     r.get("loaded_at", loaded_at)))
    return spark.createDataFrame(data, ledger_schema())


def tables(spark: SparkSession, network: DataFrame, ledger: DataFrame, bins=((111111, "BankA"),),
           aliases=((1, "matching", "substring", "Beta V2", "Beta2"),
                    (2, "drawdown", "whole", "Gam ma", "Gamma")),
           feed_files: DataFrame | None = None) -> FeedTables:
    bb = spark.createDataFrame([(b, bank, "debit", dt.date(2019, 1, 1)) for b, bank in bins],
                               "bin bigint, bank string, card_type string, listed_on date")
    pa = spark.createDataFrame(list(aliases), "rule_id bigint, applies_to string, match_kind string, "
                                              "from_value string, to_value string")
    ff = feed_files if feed_files is not None else spark.createDataFrame(
        [], "file_name string, feed string, business_date date, loaded_at timestamp, declared_rows bigint")
    return FeedTables(network=network, ledger=ledger, feed_files=ff, bank_bins=bb, program_aliases=pa)


def _net(last_four, program, amount, fee, impact, stan, time_text, bin_=111111, merchant="SHOP"):
    return {"bin": bin_, "lastFour": last_four, "program": program, "amount": amount, "fee": fee,
            "impact": impact, "stan": stan, "locDateTime": f"03/05 {time_text}", "caName": merchant}


def _led(posting, last_four, stan, time_text, purchases, refunds, total, batch=None, program="Alpha",
         merchant="SHOP", bank="BankA"):
    return {"bank": bank, "settlementdate": "2019-03-05", "batchnumber": batch, "program": program,
            "tranlog_id": str(posting), "last_four": last_four, "merchant": merchant, "stan": stan,
            "localtransactiondate": f"2019-03-05 {time_text}", "purchases": purchases,
            "refunds": refunds, "total": total}


# One business day, one case per card: the last four digits are the case number.
GOLDEN_NETWORK = [
    _net("0001", "Alpha", "10.00", None, "Debit", "000001", "10:00:01"),
    _net("0002", "Alpha", "20.00", None, "Credit", "000002", "10:00:02"),
    _net("0003", "Alpha", "30.00", None, "Debit", "000003", "10:00:03"),
    _net("0004", "Alpha", "40.00", None, "Debit", "000004", "10:00:04"),
    _net("0005", "Alpha", "50.00", None, "Debit", "000005", "10:00:05"),
    _net("0007", "Alpha", "70.00", "1.50", "Debit", "000007", "10:00:07"),
    _net("0008", "Alpha", "80.00", "2.00", "Debit", "000008", "10:00:08"),
    _net("0009", "Alpha", "90.00", None, "Debit", "000009", "10:00:09"),
    _net("0010", "Alpha", "100.00", None, "Debit", "000010", "10:00:10"),
    _net("0011", "Alpha", "110.00", None, "Debit", "000011", "10:00:11"),
    _net("0011", "Alpha", "110.00", None, "Debit", "000011", "10:00:11"),
    _net("0012", "Alpha", "120.00", None, "Debit", "000012", "10:00:12"),
    _net("0013", "Alpha", "130.00", None, "Debit", "000013", "10:00:13"),
    _net("0014", "Alpha", "140.00", None, "Debit", "000014", "10:00:14"),
    _net("0015", "Alpha", "150.00", None, "None", "000015", "10:00:15"),
    _net("0016", "Alpha", "160.00", None, "Debit", "000016", "10:00:16", bin_=222222),
    _net("0017", "Alpha", "170.00", None, "Debit", None, "10:00:17"),
    _net("0018", "Alpha", "180.00", None, "Debit", "000018", "10:00:18"),
    _net("0019", "Beta V2", "190.00", None, "Debit", "000019", "10:00:19"),
    _net("0020", "Gam ma", "200.00", None, "Debit", "000020", "10:00:20"),
    _net("0021", "Alpha", "210.00", "1.00", "Debit", "000021", "10:00:21"),
]

GOLDEN_LEDGER = [
    _led(1, "0001", "9900000001", "10:00:01", "-10.00", "0", "-10.00"),
    _led(2, "0002", "000002", "10:00:02", "0", "20.00", "20.00", batch="0"),
    _led(3, "0003", "000003", "10:00:04", "-30.00", "0", "-30.00"),
    _led(4, "0004", "000004", "10:00:04", "-25.00", "0", "-25.00"),
    _led(5, "0004", "000004", "10:00:04", "-15.00", "0", "-15.00"),
    _led(6, "0006", "000006", "10:00:06", "-60.00", "0", "-60.00"),
    _led(7, "0007", "000007", "10:00:07", "-70.00", "0", "-70.00"),
    _led(8, "0008", "000008", "10:00:08", "-80.00", "0", "-80.00"),
    _led(9, "0008", "000008", "10:00:08", "0", "80.00", "80.00"),
    _led(10, "0009", "000009", "10:00:09", "-90.00", "0", "-90.00"),
    _led(11, "0009", "000009", "10:00:09", "0", "90.00", "90.00"),
    _led(12, "0010", "000010", "10:00:10", "-100.00", "0", "-100.00"),
    _led(13, "0010", "000010", "10:00:10", "-100.00", "0", "-100.00"),
    _led(14, "0011", "000011", "10:00:11", "-110.00", "0", "-110.00"),
    _led(15, "0012", "500012", "10:00:12", "-120.00", "0", "-120.00"),
    _led(16, "0013", "500013", "10:00:13", "-130.00", "0", "-130.00", merchant="OTHER"),
    _led(17, "0014", "000014", "10:00:14", "-140.00", "0", "-140.00", merchant="OTHER"),
    _led(18, "0014", "000014", "10:00:14", "-140.00", "0", "-140.00", merchant="OTHER"),
    _led(19, "0015", "000015", "10:00:15", "-150.00", "0", "-150.00", batch="7"),
    _led(20, "0015", "000015", "10:00:15", "0", "0", None),
    _led(21, "0018", "000018", "10:00:18", "0", "180.00", "180.00"),
    _led(22, "0019", "000019", "10:00:19", "-190.00", "0", "-190.00", program="Beta2"),
    _led(23, "0020", "000020", "10:00:20", "-200.00", "0", "-200.00", program="Gamma"),
    _led(24, "0021", "000021", "10:00:21", "-210.00", "0", "-210.00"),
    _led(25, "0021", "500021", "10:00:21", "-210.00", "0", "-212.00"),
]


def golden_tables(spark: SparkSession) -> FeedTables:
    return tables(spark, network_frame(spark, GOLDEN_NETWORK), ledger_frame(spark, GOLDEN_LEDGER))
