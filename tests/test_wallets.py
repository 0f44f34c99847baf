"""Wallets against a plain search over the transactions."""

from __future__ import annotations

from collections import Counter, defaultdict

from chainlens.operators import wallets
from chainlens.operators.components import connected_components
from chainlens.plans import preparation
from chainlens.sources.reference_lists import read_illicit_addresses
from chainlens.sources.tables import read_table


def test_wallets_equal_a_plain_search(spark, sf0001):
    owner = {(r.txid, r.indexOut): r.address for r in read_table(spark, sf0001, "tx_out").collect()}
    spent = defaultdict(set)
    for r in read_table(spark, sf0001, "tx_in").collect():
        if owner.get((r.hashPrevOut, r.indexPrevOut)):
            spent[r.txid].add(owner[r.hashPrevOut, r.indexPrevOut])
    wallet = {a: a for group in spent.values() for a in group}
    changed = True
    while changed:
        changed = False
        for group in spent.values():
            least = min(wallet[a] for a in group)
            for a in group:
                changed |= wallet[a] != least
                wallet[a] = least
    illicit = {r.address for r in read_illicit_addresses(spark, sf0001).collect()}
    sizes = Counter(wallet.values())
    listed = Counter(w for a, w in wallet.items() if a in illicit)
    found = {tuple(r) for r in preparation.wallet_clusters(spark, sf0001).collect()}
    assert found == {(a, w, sizes[w], listed[w]) for a, w in wallet.items()}
    assert len(sizes) < len(wallet)


def test_links_are_followed_by_number(spark, sf0001, monkeypatch):
    """Every round moves all links, so they hold no addresses."""
    types = []

    def watched(links):
        types.extend(t for _, t in links.dtypes)
        return connected_components(links)

    monkeypatch.setattr(wallets, "connected_components", watched)
    preparation.wallet_clusters(spark, sf0001)
    assert types == ["bigint", "bigint"]
