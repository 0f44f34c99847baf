"""Invariants across queries at sf0.01."""

from __future__ import annotations

import math

import pytest

from chainlens.operators.feature_table import FEATURES
from chainlens.plans import features, preparation

GROUPS = ("tx_counts", "self_transfers", "address_lifetime", "volume_btc", "volume_euro", "value_stats",
          "fee_per_address", "addresses_per_tx_stats", "time_gap_stats", "unique_counterparties",
          "balance_stats", "market_activity", "derived_ratios", "address_concentration")


def _rows(df):
    return {r["address"]: r.asDict() for r in df.collect()}


def test_scoped_table_equals_full_ledger_queries(spark, sf001):
    """Cutting the ledger to the transactions of the selected addresses changes none of their features."""
    table = _rows(features.feature_table(spark, sf001))
    chosen = {r["address"] for r in preparation.selected(spark, sf001).collect()}
    assert set(table) == chosen
    full: dict[str, dict] = {}
    for name in GROUPS:
        for a, row in _rows(getattr(features, name)(spark, sf001)).items():
            if a in chosen:
                full.setdefault(a, {}).update(row)
    for a in chosen:
        for f in FEATURES:
            want, got = full[a].get(f), table[a][f]
            if want is None:
                assert got is None, (a, f, got)
            else:
                assert got == pytest.approx(float(want), rel=1e-9, abs=1e-12), (a, f, got, want)


def test_all_address_table_equals_feature_queries(spark, sf0001):
    """The table over every address carries exactly what the per-feature queries return."""
    table = _rows(features.address_feature_table_all(spark, sf0001))
    full: dict[str, dict] = {}
    for name in GROUPS:
        for a, row in _rows(getattr(features, name)(spark, sf0001)).items():
            full.setdefault(a, {}).update(row)
    assert set(table) == set(full)
    for a, row in table.items():
        for f in FEATURES:
            want, got = full[a].get(f), row[f]
            if want is None:
                assert got is None, (a, f, got)
            else:
                assert got == pytest.approx(float(want), rel=1e-9, abs=1e-12), (a, f, got, want)


def test_volume_and_count_laws(spark, sf001):
    vol = _rows(features.volume_btc(spark, sf001))
    for r in vol.values():
        parts = (r["transaction_volume_sender_btc"] or 0.0) + (r["transaction_volume_receiver_btc"] or 0.0)
        assert math.isclose(r["transaction_volume_btc"], parts, rel_tol=1e-9, abs_tol=1e-12)
    counts = _rows(features.tx_counts(spark, sf001))
    selfs = _rows(features.self_transfers(spark, sf001))
    for a, r in counts.items():
        s, v = r["count_transactions_sender"] or 0, r["count_transactions_receiver"] or 0
        assert max(s, v) <= r["count_transactions"] <= s + v
        if a in selfs:
            assert selfs[a]["count_transactions_s_equal_r"] <= s


def test_independent_of_shuffle_partitions(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _rows(features.balance_stats(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = _rows(features.balance_stats(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a.keys() == b.keys()
    for k in a:
        for c in ("mean_balance", "std_balance"):
            assert (a[k][c] is None and b[k][c] is None) or a[k][c] == pytest.approx(b[k][c])


def test_neighbour_table_law(spark, sf001):
    """Sum of n over an address's neighbours = sum over its transactions of m(a,t) * (N(t) - m(a,t))."""
    from pyspark.sql import functions as F

    from chainlens.operators.address_features import tx_address_grain
    from chainlens.operators.ledger import read_ledger_rows

    grain = tx_address_grain(read_ledger_rows(spark, sf001)).where(F.col("address").isNotNull())
    n_t = grain.groupBy("txid").agg(F.sum("m").alias("N"))
    law = (grain.join(n_t, "txid").groupBy("address")
           .agg(F.sum(F.col("m") * (F.col("N") - F.col("m"))).alias("want")))
    got = features.neighbour_table(spark, sf001).groupBy("address").agg(F.sum("n").alias("got"))
    pairs = {r["address"]: r["got"] for r in got.collect()}
    wants = {r["address"]: r["want"] for r in law.where(F.col("address").isin(list(pairs))).collect()}
    assert pairs == {a: w for a, w in wants.items() if w > 0}


def test_counterparties_without_self(spark, sf001):
    base = _rows(features.unique_counterparties(spark, sf001))
    without = _rows(features.unique_counterparties(spark, sf001, exclude_self=True))
    assert set(base) == set(without)
    for a, row in base.items():
        for c in ("count_addresses", "count_addresses_sender", "count_addresses_receiver"):
            assert without[a][c] == (None if row[c] is None else row[c] - 1), (a, c)


def test_fee_once_per_transaction_brute_force(spark, sf001):
    """Each transaction's fee counted once per address and side, from plain pandas over the ledger rows."""
    from chainlens.operators.ledger import read_ledger_rows

    rows = read_ledger_rows(spark, sf001, 1).toPandas()
    per_tx = {}
    for txid, g in rows.groupby("txid"):
        ins, outs = g[g.side == "in"], g[g.side == "out"]
        if len(ins) and len(outs):
            per_tx[txid] = int(ins.sat.fillna(0).sum()) - int(outs.sat.fillna(0).sum())
        else:
            per_tx[txid] = None
    owned = rows[rows.address.notna()]
    want = {}
    for suffix, side in (("", None), ("_sender", "in"), ("_receiver", "out")):
        part = owned if side is None else owned[owned.side == side]
        for a, g in part.groupby("address"):
            fees = [per_tx[t] for t in set(g.txid) if per_tx[t] is not None]
            want.setdefault(a, {})[f"transaction_fee{suffix}"] = sum(fees) / 1e8
    got = _rows(features.fee_per_address(spark, sf001, fee_per_row=False))
    assert set(got) == set(want)
    for a, row in got.items():
        for c in ("transaction_fee", "transaction_fee_sender", "transaction_fee_receiver"):
            if c not in want[a]:
                assert row[c] is None, (a, c)
            else:
                assert row[c] == pytest.approx(want[a][c], abs=1e-9), (a, c, row[c], want[a][c])


def test_feature_report_profiles_every_feature(spark, sf0001):
    from chainlens.plans import evaluation

    report = {r["feature"]: r for r in evaluation.feature_display_names(spark, sf0001).collect()}
    table = features.feature_table(spark, sf0001).toPandas()
    assert sorted(report) == sorted(FEATURES)
    assert [report[f]["position"] for f in FEATURES] == list(range(1, len(FEATURES) + 1))
    assert report["transaction_volume_sender_btc"]["display_name"] == "Transaction volume sender (coins)"
    for f in FEATURES:
        column = table[f].astype(float)
        assert report[f]["n_values"] == column.notna().sum()
        assert report[f]["n_null"] == column.isna().sum()
        if column.notna().any():
            assert report[f]["mean"] == pytest.approx(column.mean(), rel=1e-9, abs=1e-12)
            assert report[f]["max"] == pytest.approx(column.max(), rel=1e-12, abs=1e-15)


def test_preparation_reports_empty_tables(spark, sf0001):
    """A tiny ledger leaves the licit sample empty; the run still reports it, with 0 rows."""
    rows = {(r["table_name"], r["period"]): r["n_rows"] for r in preparation.ledger_preparation(spark, sf0001).collect()}
    assert preparation.licit_sample(spark, sf0001).count() == rows[("licit_sample", 1)]
    assert rows[("enriched_tx_out", 1)] == preparation.enriched_tx_out(spark, sf0001, 1).count()
    assert {p for (name, p) in rows if name == "licit_sample"} == {1, 2}


def test_counterparty_counts_brute_force(spark):
    """Set sizes minus repeats equal the distinct union, on a made-up grain.

    The made-up transactions include a batch paying 30 addresses (most of them
    once only), addresses repeated across transactions on both sides, and
    address-less rows.
    """
    import random

    from chainlens.operators.network import counterparty_counts

    rnd = random.Random(9)
    pool = [f"c{i:02d}" for i in range(40)]
    grain = []
    for t in range(50):
        members = rnd.sample(pool, 30 if t == 0 else rnd.randint(1, 6))
        if t % 5 == 0:
            members.append(None)
        for a in members:
            has_in = rnd.random() < 0.5
            grain.append((f"t{t:02d}", a, int(has_in), int(not has_in or rnd.random() < 0.2)))
    df = spark.createDataFrame(grain, "txid string, address string, has_in int, has_out int")
    got = {r["address"]: r for r in counterparty_counts(df).collect()}

    def members_of(t, flag):
        return {("<none>" if a is None else a) for (tx, a, i, o) in grain
                if tx == t and (flag is None or (i if flag == "in" else o))}

    for a in {g[1] for g in grain if g[1] is not None}:
        for col, flag in (("count_addresses", None), ("count_addresses_sender", "in"),
                          ("count_addresses_receiver", "out")):
            txs = {tx for (tx, b, i, o) in grain if b == a and (flag is None or (i if flag == "in" else o))}
            want = len(set().union(*(members_of(t, flag) for t in txs))) if txs else None
            assert got[a][col] == want, (a, col)
