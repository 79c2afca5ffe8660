"""Column expressions for money texts, dates and times, including malformed input."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tieout.functions.dates import (hour_of_time, local_date_before, parse_settlement_date,
                                    report_date_text, time_of_day_seconds)
from tieout.functions.money import is_plain_money, parse_money, readable_zero
from tieout.functions.text import apply_aliases, suffix


def _one_col(spark, values, expr, ddl="t string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_parse_money_rule(spark):
    texts = ["35.10", "35.1", "35", " 35.10 ", "\t7.5\n", "1,250.00", "1,2,3", "-4.25", "0.439",
             "0.4391", "N/A", "", "12..50", ",5", "5.", ".5", "+5", "1e3", None]
    got = _one_col(spark, texts, parse_money)
    want = [Decimal("35.1"), Decimal("35.1"), Decimal("35"), Decimal("35.1"), Decimal("7.5"),
            Decimal("1250"), Decimal("123"), Decimal("-4.25"), Decimal("0.439"),
            None, None, None, None, None, None, None, None, None, None]
    assert got == want


def test_plain_and_zero(spark):
    assert _one_col(spark, ["35.10", "35.1", " 35.10", "-0.00"], is_plain_money) == [True, False, False, True]
    assert _one_col(spark, ["0", "0.0", " 0.00 ", "7", None, "x"], readable_zero) == [
        True, True, True, False, False, False]


def test_settlement_dates(spark):
    texts = ["2025-02-03", "2/3/2025", "2025/02/03", "02/03/25", "2025-2-30", "2025-02-03 10:00", "bad"]
    got = _one_col(spark, texts, parse_settlement_date)
    d = dt.date(2025, 2, 3)
    assert got == [d, d, d, d, None, None, None]
    assert _one_col(spark, [d], report_date_text, "d date") == ["2/3/25"]


def test_times_and_suffix(spark):
    assert _one_col(spark, ["00:00:01", "23:59:59", "24:00:00", "1:02:03"], time_of_day_seconds) == [
        1, 86399, None, None]
    assert _one_col(spark, ["09:10:11", "x9:00", None], hour_of_time) == [9, None, None]
    assert _one_col(spark, ["9900000001", "123", None], lambda c: suffix(c, 6)) == ["000001", "123", None]


def test_local_date_before_year_boundary(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 2), "12/31 23:00:00"), (dt.date(2025, 2, 3), "02/03 10:00:00"),
                                (dt.date(2025, 2, 3), "13/40 10:00:00")], "bd date, t string")
    got = [r[0] for r in df.select(local_date_before("bd", "t")).collect()]
    assert got == [dt.date(2024, 12, 31), dt.date(2025, 2, 3), None]


def test_aliases_apply_in_order(spark):
    rules = [("substring", "V2", "2"), ("whole", "Fern Pay Demo", "FernPay Demo")]
    got = _one_col(spark, ["Nimbly V2", "Fern Pay Demo", "fern pay demo", "V2 V2", None],
                   lambda c: apply_aliases(c, rules))
    assert got == ["Nimbly 2", "FernPay Demo", "fern pay demo", "2 2", None]
