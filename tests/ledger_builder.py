"""Builds tiny ledgers as Parquet folders for edge-case tests.

All hashes, addresses and amounts here are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

ZERO = "0" * 64
DAY = 86_400
# 2020-03-10 00:00:00 UTC, a midnight inside period 1.
T0 = 1_583_798_400

SCHEMAS = {
    "blocks": [("block_hash", pa.string()), ("height", pa.int64()), ("version", pa.int64()),
               ("blocksize", pa.int64()), ("hashPrev", pa.string()), ("hashMerkleRoot", pa.string()),
               ("nTime", pa.int64()), ("nBits", pa.int64()), ("nNonce", pa.int64())],
    "txs": [("txid", pa.string()), ("hashBlock", pa.string()), ("version", pa.int64()), ("lockTime", pa.int64())],
    "tx_in": [("txid", pa.string()), ("hashPrevOut", pa.string()), ("indexPrevOut", pa.int64()),
              ("scriptSig", pa.string()), ("sequence", pa.int64())],
    "tx_out": [("txid", pa.string()), ("indexOut", pa.int64()), ("value", pa.int64()),
               ("scriptPubKey", pa.string()), ("address", pa.string())],
    "labelled_accounts": [("account", pa.string()), ("label", pa.int32())],
    "crawl_lists": [("address_inc", pa.string()), ("address_out", pa.string())],
    "sanctions": [("id", pa.string())],
    "euro_rates": [("datum", pa.string()), ("schlusskurs", pa.string()), ("eroeffnung", pa.string()),
                   ("hoch", pa.string()), ("tief", pa.string()), ("vol", pa.string()), ("aenderung", pa.string())],
    "markets": [("datum", pa.date32()), ("anzahl", pa.int32())],
}


class Ledger:
    """Collects blocks, transactions, inputs and outputs, then writes one Parquet file per table."""

    def __init__(self):
        self.rows = {name: [] for name in SCHEMAS}
        self.blocks: dict[str, int] = {}

    def block(self, name: str, t: int) -> str:
        if name not in self.blocks:
            self.blocks[name] = t
            self.rows["blocks"].append((name, len(self.blocks), 1, 1000, "prev", "merkle", t, 1, 1))
        return name

    def tx(self, txid: str, block: str, t: int, ins=(), outs=()) -> str:
        """ins: (prev_txid, prev_index) pairs; outs: (value, address) pairs."""
        self.block(block, t)
        self.rows["txs"].append((txid, block, 1, 0))
        for prev, idx in ins:
            self.rows["tx_in"].append((txid, prev, idx, "", 1))
        for i, (value, address) in enumerate(outs):
            self.rows["tx_out"].append((txid, i, value, "script", address))
        return txid

    def coinbase(self, txid: str, block: str, t: int, outs=()) -> str:
        return self.tx(txid, block, t, ins=[(ZERO, 4294967295)], outs=outs)

    def label(self, account: str, label: int) -> None:
        self.rows["labelled_accounts"].append((account, label))

    def rate(self, day: date, close: str) -> None:
        self.rows["euro_rates"].append((day.strftime("%d.%m.%Y"), close, close, close, close, "1,00K", "0,00%"))

    def market(self, day: date, count: int) -> None:
        self.rows["markets"].append((day, count))

    def write(self, folder: str) -> str:
        os.makedirs(folder, exist_ok=True)
        for name, fields in SCHEMAS.items():
            schema = pa.schema(fields)
            cols = list(zip(*self.rows[name])) if self.rows[name] else [[] for _ in fields]
            table = pa.table({f: pa.array(list(c), type=t) for (f, t), c in zip(fields, cols)}, schema=schema)
            pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
        return folder
