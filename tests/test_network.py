"""Pairs of addresses that share transactions."""

from __future__ import annotations

from chainlens.operators.ledger import read_ledger_rows
from chainlens.operators.network import counterparty_counts, repeated_pairs, repeats_of_seldom
from chainlens.plans.features import feature_table, stored_rows


def test_each_repeated_pair_is_counted_once(spark):
    # Made-up memberships: 1 and 2 meet twice, 1 and 3 once; the last row has no number.
    rows = spark.createDataFrame(
        [("t1", 1, 1, 0), ("t1", 2, 1, 1), ("t1", 3, 0, 1), ("t2", 1, 1, 0), ("t2", 2, 0, 1), ("t2", None, 0, 1)],
        "txid string, member long, has_in int, has_out int")
    assert [tuple(r) for r in repeated_pairs(rows, rows, True).collect()] == [(1, 2, 2, 1, 0)]
    own = rows.where("member = 2")
    assert [tuple(r) for r in repeated_pairs(own, rows, False).collect()] == [(2, 1, 2, 1, 0)]


def test_feature_passes_read_stored_ledger_rows(spark, sf0001):
    files = feature_table(spark, sf0001, 1, "all").inputFiles()
    assert files and not any("tx_in.parquet" in f or "tx_out.parquet" in f for f in files)


def test_payout_to_many_pairs_only_those_who_meet_again(spark):
    # Made-up memberships: a payout to 300 addresses, of which 1, 2 and 3 meet twice more; the others go on alone.
    rows = [(0, m, 0, 1) for m in range(300)] + [(m, m, 1, 0) for m in range(4, 300)]
    rows += [(t, m, int(m < 3), 1) for t in (1000, 1001) for m in (1, 2, 3)]
    found = repeats_of_seldom(spark.createDataFrame(rows, "txid long, member long, has_in int, has_out int"))
    assert sorted(map(tuple, found.collect())) == [(1, 2, 0, 2), (1, 2, 1, 2), (2, 2, 0, 2), (2, 2, 1, 2), (3, 2, 0, 2),
                                                   (3, 2, 0, 2)]


def test_counterparties_do_not_depend_on_who_counts_as_frequent(spark):
    # Made-up transactions: a hot address in all, pairs that meet again, and an address-less row.
    rows = [(f"t{t}", a, (t + len(a)) % 2, 1) for t in range(12) for a in ("hot", f"a{t % 3}", f"bb{t % 4}", f"c{t}")]
    grain = spark.createDataFrame([*rows, ("t1", None, 0, 1)], "txid string, address string, has_in int, has_out int")
    met = {a: {b for t, b, _, _ in rows if t in {x for x, y, _, _ in rows if y == a}} for _, a, _, _ in rows}
    want = {a: len(b) + (a in ("hot", "a1", "bb1", "c1")) for a, b in met.items()}
    some = spark.createDataFrame([("hot",), ("a1",), ("bb2",)], "address string")
    for often in (1, 3, 16):
        got = {r["address"]: r["count_addresses"] for r in counterparty_counts(grain, often=often).collect()}
        assert got == want
        got = {r["address"]: r["count_addresses"] for r in counterparty_counts(grain, some, often=often).collect()}
        assert got == {a: want[a] for a in ("hot", "a1", "bb2")}


def test_ledger_rows_are_resolved_once(spark, sf0001):
    first = stored_rows(spark, sf0001, 1)
    assert sorted(first.inputFiles()) == sorted(stored_rows(spark, sf0001, 1).inputFiles())
    assert first.count() == read_ledger_rows(spark, sf0001, 1).count()
