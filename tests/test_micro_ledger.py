"""Edge cases on a hand-made ledger of a few transactions.

Every address, hash and amount here is made up for the test.  The ledger has:
a coinbase (removed), a funding transaction whose input spends an output
outside the data, an address paid twice in one transaction that then spends
both outputs together and pays part back to itself, a transaction without
inputs whose outputs include two address-less rows, an address seen only at
one midnight, two transactions of one block (time tie), a day without a euro
rate and an address whose life spans a month start.
"""

from __future__ import annotations

import math
from datetime import date

import pytest

from chainlens.operators.ledger import read_ledger_rows
from chainlens.plans import features, preparation
from tests.ledger_builder import DAY, T0, Ledger

T1 = T0 + 100                 # 2020-03-10 00:01:40
T2 = T0 + DAY + 3600          # 2020-03-11 01:00:00 (no euro rate that day)
T3 = T0 + 2 * DAY + 7200      # 2020-03-12 02:00:00
T4 = T0 + 23 * DAY + 600      # 2020-04-02 00:10:00


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    led = Ledger()
    led.coinbase("cb", "b0", T1, outs=[(5000, "A"), (0, None)])
    led.tx("f1", "b0", T1, ins=[("old", 0)], outs=[(1000, "A"), (2000, "A"), (300, "C")])
    led.tx("s1", "b1", T2, ins=[("f1", 0), ("f1", 1)], outs=[(2500, "A"), (495, "B")])
    led.tx("n1", "b1", T2, outs=[(100, "D"), (7, None), (8, None)])
    led.tx("m1", "bm", T0, ins=[("old", 1)], outs=[(100, "M")])
    led.tx("x2", "b3", T3, outs=[(300, "E")])
    led.tx("x1", "b3", T3, outs=[(100, "E")])
    led.tx("g1", "b4", T4, ins=[("f1", 2)], outs=[(250, "C")])
    led.label("A", 2)
    led.label("A", 1)
    led.label("B", 1)
    led.rows["crawl_lists"].append(("[' C ', \"Z9\"]", None))
    led.rows["crawl_lists"].append(("[]", "[]"))
    led.rows["sanctions"].append(("0x" + "ab" * 20,))
    led.rate(date(2020, 3, 10), "10.000,00")
    led.rate(date(2020, 3, 12), "1.000,50")
    led.market(date(2020, 3, 1), 30)
    led.market(date(2020, 4, 1), 20)
    return led.write(str(tmp_path_factory.mktemp("micro")))


def _by_address(df):
    return {r["address"]: r.asDict() for r in df.collect()}


def test_coinbase_removed(spark, folder):
    assert {r["txid"] for r in preparation.coinbase_txids(spark, folder).collect()} == {"cb"}
    outs = preparation.enriched_tx_out(spark, folder).collect()
    assert "cb" not in {r["txid"] for r in outs}
    assert len(outs) == 12


def test_unresolved_input_has_null_value(spark, folder):
    ins = {(r["txid"], r["indexPrevOut"]): r for r in preparation.enriched_tx_in(spark, folder).collect()}
    assert ins[("f1", 0)]["value"] is None and ins[("f1", 0)]["address"] is None
    assert ins[("s1", 1)]["value"] == pytest.approx(2000e-8) and ins[("s1", 1)]["address"] == "A"


def test_counts_and_self_transfer(spark, folder):
    c = _by_address(features.tx_counts(spark, folder))
    assert (c["A"]["count_transactions"], c["A"]["count_transactions_sender"],
            c["A"]["count_transactions_receiver"]) == (2, 1, 2)
    assert c["B"]["count_transactions_sender"] is None
    s = _by_address(features.self_transfers(spark, folder))
    # A pays itself in s1 and C in g1; B and the others never send.
    assert {a: r["count_transactions_s_equal_r"] for a, r in s.items()} == {"A": 1, "C": 1}


def test_fees(spark, folder):
    fee = {r["txid"]: r["fee"] for r in features.fee_per_tx(spark, folder).collect()}
    assert "n1" not in fee
    assert fee["f1"] == pytest.approx(-3300e-8) and fee["s1"] == pytest.approx(5e-8)
    a = _by_address(features.fee_per_address(spark, folder))["A"]
    assert a["transaction_fee"] == pytest.approx(-6585e-8)
    assert a["transaction_fee_sender"] == pytest.approx(10e-8)
    assert a["transaction_fee_receiver"] == pytest.approx(-6595e-8)


def test_rows_per_tx_without_inputs(spark, folder):
    n1 = {r["txid"]: r for r in features.rows_per_tx(spark, folder).collect()}["n1"]
    assert (n1["in_n"], n1["out_n"], n1["tot_n"]) == (None, 3, None)


def test_counterparties_count_null_once(spark, folder):
    c = _by_address(features.unique_counterparties(spark, folder))
    assert (c["A"]["count_addresses"], c["A"]["count_addresses_sender"], c["A"]["count_addresses_receiver"]) == (4, 1, 3)
    assert c["D"]["count_addresses"] == 2 and c["D"]["count_addresses_sender"] is None
    conc = _by_address(features.address_concentration(spark, folder))
    assert conc["B"]["concentration_addresses"] == 1.0
    assert conc["A"]["concentration_addresses"] == pytest.approx(1 - (4 / 2 - 1 / 2) / (1 - 1 / 2))


def test_time_gaps_and_single_rows(spark, folder):
    g = _by_address(features.time_gap_stats(spark, folder))
    gap = (T2 - T1) / 60.0
    assert g["A"]["mean_time_diff_transaction"] == pytest.approx(gap / 4)
    assert g["A"]["mean_time_diff_transaction_sender"] == 0.0
    assert g["A"]["std_time_diff_transaction_sender"] is None
    assert g["B"]["mean_time_diff_transaction"] is None
    v = _by_address(features.value_stats(spark, folder))
    assert v["B"]["std_transaction_value"] is None


def test_two_level_gaps_match_single_bucket(spark, folder):
    """Splitting the ordering into hour buckets gives exactly the gaps of one window."""
    from chainlens.operators.address_features import time_gap_stats
    from chainlens.operators.ledger import read_ledger_rows

    rows = read_ledger_rows(spark, folder)
    small = _by_address(time_gap_stats(rows, bucket_seconds=60))
    whole = _by_address(time_gap_stats(rows, bucket_seconds=10 ** 12))
    assert small.keys() == whole.keys()
    for a in whole:
        for k, v in whole[a].items():
            assert (small[a][k] is None and v is None) or small[a][k] == pytest.approx(v)


def test_balance_tie_breaks_by_txid(spark, folder):
    b = _by_address(features.balance_stats(spark, folder))
    assert b["E"]["mean_balance"] == pytest.approx(250e-8)
    assert b["A"]["mean_balance"] == pytest.approx(2750e-8)
    assert b["A"]["std_balance"] == pytest.approx(math.sqrt(2 * 250 ** 2) * 1e-8)
    assert b["B"]["std_balance"] is None


def test_lifetime_and_markets(spark, folder):
    life = _by_address(features.address_lifetime(spark, folder))
    assert life["M"]["lifetime"] == 0.0
    assert life["A"]["lifetime"] == 2 * DAY / 60
    m = _by_address(features.market_activity(spark, folder))
    assert m["M"]["darknet_markets"] is None
    assert m["C"]["darknet_markets"] == 20.0


def test_euro_without_rate_is_zero(spark, folder):
    e = _by_address(features.volume_euro(spark, folder))
    assert e["A"]["transaction_volume_sender_euro"] == 0.0
    assert e["A"]["transaction_volume_receiver_euro"] == pytest.approx(3000e-8 * 10000)
    assert e["E"]["transaction_volume_euro"] == pytest.approx(400e-8 * 1000.5)


def test_illicit_sources(spark, folder):
    ids = {r["address"] for r in preparation.illicit_address_list(spark, folder).collect()}
    assert ids == {"A", "C", "Z9", "0x" + "ab" * 20}
    target = _by_address(features.illicit_target(spark, folder))
    assert target["A"]["illicit"] == 1 and target["C"]["illicit"] == 1 and target["B"]["illicit"] == 0


def test_feature_table_of_selection(spark, folder):
    table = _by_address(features.feature_table(spark, folder))
    assert {"A", "C"} <= set(table)
    assert all(r["illicit"] == 1 for a, r in table.items() if a in ("A", "C"))
    assert len(next(iter(table.values()))) == 62


def test_outputs_are_read_once(spark, sf0001):
    """Outputs of the first period and those that its inputs spend are the same rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows what is reused
    plan = read_ledger_rows(session, sf0001, 1)._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "indexOut" in line for line in plan.splitlines()) == 1
