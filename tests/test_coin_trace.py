"""Traced coins against a plain search from payment to payment."""

from __future__ import annotations

from collections import defaultdict

import pytest

from chainlens.operators import coin_trace
from chainlens.plans import preparation
from chainlens.session import written
from chainlens.sources.reference_lists import read_illicit_addresses
from chainlens.sources.tables import read_table


def test_trace_equals_a_plain_search(spark, sf0001):
    outputs = {(r.txid, r.indexOut): r for r in read_table(spark, sf0001, "tx_out").collect()}
    illicit = {r.address for r in read_illicit_addresses(spark, sf0001).collect()}
    spends = defaultdict(set)
    for r in read_table(spark, sf0001, "tx_in").collect():
        if (r.hashPrevOut, r.indexPrevOut) in outputs:
            spends[r.txid].add((r.hashPrevOut, r.indexPrevOut))
    distance = {k: 0 for k, r in outputs.items() if r.address in illicit}
    of_transaction = defaultdict(list)
    for k in outputs:
        of_transaction[k[0]].append(k)
    changed = True
    while changed:
        changed = False
        for txid, spent in spends.items():
            near = min((distance[k] for k in spent if k in distance), default=None)
            for k in of_transaction[txid] if near is not None else ():
                if distance.get(k, near + 2) > near + 1:
                    distance[k], changed = near + 1, True
    expected = {}
    for k, d in distance.items():
        if outputs[k].address is not None:
            least, count, value = expected.get(outputs[k].address, (d, 0, 0))
            expected[outputs[k].address] = min(least, d), count + 1, value + abs(outputs[k].value)
    found = {r.address: r for r in preparation.illicit_coin_trace(spark, sf0001).collect()}
    assert found.keys() == expected.keys()
    for address, (least, count, value) in expected.items():
        row = found[address]
        assert (row.distance, row.n_outputs) == (least, count)
        assert row.value_btc == pytest.approx(value / 1e8)
    assert max(r.distance for r in found.values()) > 1


def test_payments_are_followed_by_number(spark, sf0001, monkeypatch):
    """Every step reads all payments, so they hold no hashes."""
    types = {}

    def watched(df, name, *rest):
        types[name] = {t for _, t in df.dtypes}
        return written(df, name, *rest)

    monkeypatch.setattr(coin_trace, "written", watched, raising=False)
    preparation.illicit_coin_trace(spark, sf0001)
    assert types["payments"] == {"bigint", "boolean"}
