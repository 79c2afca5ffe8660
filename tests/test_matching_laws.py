"""Laws of the matching passes, checked on small generated feeds."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tieout.operators import matching as m

KEYS = m.EXACT_KEY
D = dt.date(2025, 3, 3)
SCHEMA = ("file_name string, line_no bigint, business_date date, program string, last_four string, "
          "stan string, local_time string, signed_total decimal(18,2)")

row = st.tuples(st.sampled_from(["A", "B"]), st.sampled_from(["0001", "0002", None]),
                st.sampled_from(["000001", "000002"]), st.sampled_from(["10:00:00", "10:00:01"]),
                st.sampled_from([Decimal("1.00"), Decimal("-1.00"), Decimal("2.50")]))


def _frame(spark, rows, file_name):
    return spark.createDataFrame(
        [(file_name, i, D, p, lf, s, t, v) for i, (p, lf, s, t, v) in enumerate(rows)], SCHEMA)


def _net(df):
    return sum((r.signed_total for r in df.select("signed_total").collect()), Decimal(0))


@settings(max_examples=8, deadline=None)
@given(st.lists(row, max_size=12), st.lists(row, max_size=12))
def test_exact_pass_laws(spark, left, right):
    n, led = _frame(spark, left, "n"), _frame(spark, right, "l")
    rn, rl = m.net_match(n, led, KEYS)
    # the survivors keep the inputs' network sum minus ledger sum
    assert _net(rn) - _net(rl) == _net(n) - _net(led)
    # swapping the sides swaps the outputs
    sn, sl = m.net_match(led, n, KEYS)
    assert sorted(sn.collect()) == sorted(rl.collect()) and sorted(sl.collect()) == sorted(rn.collect())


def test_identical_feeds_clear(spark):
    rng = random.Random(7)
    rows = [(rng.choice("AB"), rng.choice(["0001", None]), f"{rng.randrange(50):06d}", "10:00:00",
             Decimal(rng.randrange(1, 500)) / 100) for _ in range(200)]
    rn, rl = m.net_match(_frame(spark, rows, "n"), _frame(spark, rows, "l"), KEYS)
    assert rn.count() == 0 and rl.count() == 0


def test_null_last_four_matches_null(spark):
    n = _frame(spark, [("A", None, "000001", "10:00:00", Decimal("5.00"))], "n")
    led = _frame(spark, [("A", None, "000001", "10:00:00", Decimal("5.00"))], "l")
    rn, rl = m.net_match(n, led, KEYS)
    assert rn.count() == 0 and rl.count() == 0


def test_partition_count_does_not_change_results(spark):
    rng = random.Random(11)
    rows = [(rng.choice("AB"), rng.choice(["0001", "0002", None]), f"{rng.randrange(20):06d}", "10:00:00",
             Decimal(rng.randrange(-300, 300)) / 100) for _ in range(300)]
    n, led = _frame(spark, rows[:170], "n"), _frame(spark, rows[130:], "l")
    base = sorted(m.net_match(n, led, KEYS)[0].collect())
    spread = sorted(m.net_match(n.repartition(7), led.repartition(3), KEYS)[0].collect())
    assert base == spread


def test_a_key_with_too_many_pairs_is_named_before_any_join(spark):
    n = _frame(spark, [("A", None, "000001", "10:00:00", Decimal("5.00"))] * 4, "n")
    led = _frame(spark, [("A", None, "000001", "10:00:00", Decimal("5.00"))] * 3, "l")
    m.check_fan_out(n, led, m.REVERSAL_KEY, most=12)
    with pytest.raises(m.FanOutError, match="stan 000001, local_time 10:00:00: 12 pairs"):
        m.check_fan_out(n, led, m.REVERSAL_KEY, most=11)
