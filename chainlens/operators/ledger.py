"""Period ledger: transaction periods, coinbase removal and prevout resolution.

A block's period is the UTC calendar year of its time (period 1 = 2020); a
transaction takes its block's period, inputs and outputs their transaction's.
The canonical ledger of a period is one row per input and per output:

    side ('in' | 'out'), txid, address (nullable), sat (BIGINT, nullable), t (epoch s)

Inputs carry the value and address of the output they spend when that output
lies in the same or the previous period; otherwise both are null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.columns import COINBASE_PREVOUT, coins, period_of, to_timestamp
from chainlens.operators.joins import bounded_broadcast
from chainlens.sources.tables import read_table


@dataclass(frozen=True)
class LedgerTables:
    """The four ledger tables, projected to their used columns."""

    blocks: DataFrame
    txs: DataFrame
    tx_in: DataFrame
    tx_out: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "LedgerTables":
        return cls(*(read_table(spark, folder, name) for name in ("blocks", "txs", "tx_in", "tx_out")))


def block_periods(blocks: DataFrame) -> DataFrame:
    """(block_hash, t, period) once per block; repeated dump rows are copies."""
    # Repeated rows are exact copies, so a key-only distinct (a hash aggregate,
    # no sort) removes them.
    return (blocks.select("block_hash", F.col("nTime").alias("t")).distinct()
            .withColumn("period", period_of("t")))


def transaction_periods(txs: DataFrame, blocks: DataFrame) -> DataFrame:
    """(txid, t, period) once per transaction; a block outside the data gives nulls.

    The block side is bounded by the calendar (one row per block), so it is
    broadcast after a size check; the join moves no transaction rows. Only then
    are they dealt by txid, for whoever joins them: without their block's hash,
    and only those of the periods asked for.
    """
    dim = bounded_broadcast(block_periods(blocks))
    tx = txs.select("txid", "hashBlock")
    return (tx.join(dim, tx["hashBlock"] == dim["block_hash"], "left")
            .select("txid", "t", "period").repartition("txid").distinct())


def coinbase_txids(tx_in: DataFrame) -> DataFrame:
    """Transactions with an input whose previous-output hash is all zeros (new coins)."""
    return tx_in.where(F.col("hashPrevOut") == COINBASE_PREVOUT).select("txid").distinct()


def _without_coinbase(df: DataFrame, coinbase: DataFrame) -> DataFrame:
    # One coinbase transaction per block at most: bounded by the calendar.
    return df.join(bounded_broadcast(coinbase), "txid", "left_anti")


def _periods_in(period: int, depth: int) -> list[int]:
    return list(range(max(period - depth, 1), period + 1))


def period_outputs(tables: LedgerTables, periods: list[int], tx_periods: DataFrame | None = None) -> DataFrame:
    """Distinct outputs of the given periods: (txid, indexOut, sat, address, t, period)."""
    tp = tx_periods if tx_periods is not None else transaction_periods(tables.txs, tables.blocks)
    tp = tp.where(F.col("period").isin(periods))
    # Rows equal in (txid, indexOut) are exact copies: a key-only distinct after
    # the join removes them, and the join's txid partitioning already satisfies it.
    return (tables.tx_out.join(tp, "txid", "inner")
            .select("txid", "indexOut", F.abs("value").alias("sat"), "address", "t", "period")
            .distinct())


def enriched_outputs(tables: LedgerTables, period: int, tx_periods: DataFrame | None = None,
                     coinbase: DataFrame | None = None) -> DataFrame:
    """Outputs of ``period`` without coinbase transactions: (txid, indexOut, sat, address, t)."""
    cb = coinbase if coinbase is not None else coinbase_txids(tables.tx_in)
    out = period_outputs(tables, [period], tx_periods)
    return _without_coinbase(out, cb).select("txid", "indexOut", "sat", "address", "t")


def enriched_inputs(tables: LedgerTables, period: int, depth: int = 1,
                    tx_periods: DataFrame | None = None, coinbase: DataFrame | None = None) -> DataFrame:
    """Inputs of ``period`` resolved to the outputs they spend.

    Returns (txid, hashPrevOut, indexPrevOut, sat, address, t).  The spent
    output is looked up among outputs of this period and ``depth`` periods
    before it; older or missing outputs leave sat and address null.  The lookup
    is a shuffle join on the previous-output key, which is a uniformly
    distributed hash, so it cannot be skewed.
    """
    tp = tx_periods if tx_periods is not None else transaction_periods(tables.txs, tables.blocks)
    cb = coinbase if coinbase is not None else coinbase_txids(tables.tx_in)
    spenders = (tables.tx_in.join(tp.where(F.col("period") == period), "txid", "inner")
                .select("txid", "hashPrevOut", "indexPrevOut", "t").distinct())
    spenders = _without_coinbase(spenders, cb)
    spent = (period_outputs(tables, _periods_in(period, depth), tp)
             .select(F.col("txid").alias("prev_txid"), F.col("indexOut").alias("prev_index"),
                     F.col("sat").alias("prev_sat"), F.col("address").alias("prev_address")))
    # An output without an index matches nothing. Said this way, the join needs no filter of its own
    # on the outputs, and Spark moves them once for all who read them.
    cond = ((spenders["hashPrevOut"] == spent["prev_txid"])
            & (spenders["indexPrevOut"] == F.coalesce(spent["prev_index"], F.lit(-1))))
    return (spenders.join(spent, cond, "left")
            .select("txid", "hashPrevOut", "indexPrevOut", F.col("prev_sat").alias("sat"),
                    F.col("prev_address").alias("address"), "t"))


def ledger_rows(tables: LedgerTables, period: int, depth: int = 1) -> DataFrame:
    """Canonical ledger of a period: (side, txid, address, sat, t), inputs and outputs."""
    tp = transaction_periods(tables.txs, tables.blocks)
    cb = coinbase_txids(tables.tx_in)
    ins = enriched_inputs(tables, period, depth, tp, cb)
    outs = enriched_outputs(tables, period, tp, cb)
    return (ins.select(F.lit("in").alias("side"), "txid", "address", "sat", "t")
            .unionByName(outs.select(F.lit("out").alias("side"), "txid", "address", "sat", "t")))


def read_ledger_rows(spark: SparkSession, folder: str, period: int = 1, depth: int = 1) -> DataFrame:
    return ledger_rows(LedgerTables.read(spark, folder), period, depth)


def present_outputs(enriched: DataFrame) -> DataFrame:
    """Enriched outputs in the published shape: value in coins, time as timestamp."""
    return enriched.select("txid", "indexOut", coins("sat").alias("value"), "address",
                           to_timestamp("t").alias("nTime"))


def present_inputs(enriched: DataFrame) -> DataFrame:
    """Enriched inputs in the published shape: value in coins, time as timestamp."""
    return enriched.select("txid", "hashPrevOut", "indexPrevOut", coins("sat").alias("value"),
                           "address", to_timestamp("t").alias("nTime"))
