"""Effects of changed alias rules, and rules derived from the feeds. All rows are invented for the tests."""

from __future__ import annotations

from tests.fixtures import _led, _net, golden_tables, ledger_frame, network_frame, tables
from tieout.plans.rules import derive_rules, rule_change_impact


def test_todays_rules_change_nothing(spark):
    t = golden_tables(spark)
    assert rule_change_impact(t, t.program_aliases).count() == 0


def test_dropping_a_rule_brings_its_exceptions_back(spark):
    # Split postings clear by program, card and trace number, so only the alias lets them clear.
    net = network_frame(spark, [_net("0001", "Beta V2", "40.00", None, "Debit", "000001", "10:00:00")])
    led = ledger_frame(spark, [_led(1, "0001", "000001", "10:00:09", "-25.00", "0", "-25.00", program="Beta2"),
                               _led(2, "0001", "000001", "10:00:09", "-15.00", "0", "-15.00", program="Beta2")])
    t = tables(spark, net, led)
    rows = rule_change_impact(t, t.program_aliases.limit(0)).collect()
    assert sorted((r.report, r.rows_before, r.rows_after, float(r.amount)) for r in rows) == [
        ("failed_to_post", 0, 1, 40.0), ("overposts", 0, 1, -25.0), ("overposts", 0, 1, -15.0)]


def test_rules_from_twins(spark):
    cards = [("0001", "Beta V2", 111111), ("0002", "Beta V2", 111111), ("0003", "Beta V2", 333333), ("0004", "Alpha", 111111), (None, "Alpha", 111111)]
    net = [_net(c, p, "10.00", None, "Debit", f"00000{i}", "10:00:00", bin_=b) for i, (c, p, b) in enumerate(cards)]
    programs = ["Beta2", "alpha", "Beta2", "Alpha", "Alpha"]
    led = [_led(i, c, f"00000{i}", "10:00:00", "-10.00", "0", "-10.00", program=p) for i, ((c, _, _), p) in enumerate(zip(cards, programs, strict=True))]
    led.append(led[3] | {"tranlog_id": "9"})  # card 0004 has two postings, so no twin
    rows = derive_rules(tables(spark, network_frame(spark, net), ledger_frame(spark, led))).collect()
    assert {(r.kind, r.network_value, r.ledger_value): (r.twins, round(r.share, 3), r.best, r.known) for r in rows} == {
        ("program", "Beta V2", "Beta2"): (2, 0.667, True, True), ("program", "Beta V2", "alpha"): (1, 0.333, False, False),
        ("bin", "111111", "BankA"): (2, 1.0, True, True), ("bin", "333333", "BankA"): (1, 1.0, True, False)}
