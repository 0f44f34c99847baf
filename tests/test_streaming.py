"""Raw semicolon dumps: batch load and incremental stream give the same typed tables."""

from __future__ import annotations

import os

import pyarrow.csv as pacsv
import pyarrow.parquet as pq

from chainlens.plans import preparation
from chainlens.streaming.ledger_stream import ledger_stream


def _dump_csv(parquet_folder: str, dump_folder: str, parts: int = 2) -> None:
    """Writes each ledger table as headerless ';' files, split in ``parts`` files."""
    os.makedirs(dump_folder, exist_ok=True)
    for name in ("blocks", "txs", "tx_in", "tx_out"):
        table = pq.read_table(os.path.join(parquet_folder, f"{name}.parquet"))
        step = (table.num_rows + parts - 1) // parts
        for i in range(parts):
            chunk = table.slice(i * step, step)
            pacsv.write_csv(chunk, os.path.join(dump_folder, f"{name}-{i}.csv"),
                            pacsv.WriteOptions(include_header=False, delimiter=";"))


def _counts(df):
    return {(r["table_name"], r["period"]): r["n_rows"] for r in df.collect()}


def test_stream_equals_batch_load(spark, sf0001, tmp_path):
    dumps = str(tmp_path / "dumps")
    _dump_csv(sf0001, dumps)
    batch = _counts(preparation.raw_ledger_load(spark, dumps, fmt="csv", output=str(tmp_path / "batch")))
    target = str(tmp_path / "stream")
    assert _counts(preparation.streaming_ledger_load(spark, sf0001, str(tmp_path / "parquet"))) == batch
    assert _counts(ledger_stream(spark, dumps, target, files_per_batch=1)) == batch
    # A run without new files changes nothing, also in another session.
    assert _counts(ledger_stream(spark.newSession(), dumps, target)) == batch


def test_rows_wait_for_their_blocks(spark, sf0001, tmp_path):
    dumps, target = str(tmp_path / "dumps"), str(tmp_path / "stream")
    later = tmp_path / "later"
    _dump_csv(sf0001, dumps)
    later.mkdir()
    late = ["blocks-0.csv", "txs-1.csv"]
    for name in late:
        os.rename(os.path.join(dumps, name), later / name)
    first = _counts(ledger_stream(spark, dumps, target))
    for name in late:
        os.rename(later / name, os.path.join(dumps, name))
    batch = _counts(preparation.raw_ledger_load(spark, dumps, fmt="csv", output=str(tmp_path / "batch")))
    assert first["tx_out", None] > batch.get(("tx_out", None), 0)
    assert _counts(ledger_stream(spark, dumps, target)) == batch
