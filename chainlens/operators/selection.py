"""Address selection: illicit addresses in use, the licit sample and the transactions in scope."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.columns import hash_unit
from chainlens.operators.joins import bounded_broadcast
from chainlens.operators.ledger import LedgerTables, period_outputs, transaction_periods
from chainlens.session import checkpoint_root

DEFAULT_SAMPLE_FRACTION = 0.0015
DEFAULT_SEED = 190


def illicit_used(tables: LedgerTables, illicit: DataFrame, period: int,
                 tx_periods: DataFrame | None = None) -> DataFrame:
    """Illicit addresses that receive at least one output in ``period``."""
    outs = period_outputs(tables, [period], tx_periods).select("address")
    return (outs.join(bounded_broadcast(illicit.select("address")), "address", "left_semi")
            .distinct())


def licit_sample(tables: LedgerTables, illicit: DataFrame, period: int,
                 fraction: float = DEFAULT_SAMPLE_FRACTION, seed: int = DEFAULT_SEED,
                 tx_periods: DataFrame | None = None) -> DataFrame:
    """Each non-illicit output address of ``period`` kept independently with probability ``fraction``.

    The draw is a hash of the address text and the seed, so it is applied to
    every output row before the distinct: only sampled addresses are shuffled,
    and the same seed selects the same set on any cluster layout.
    """
    outs = period_outputs(tables, [period], tx_periods).select("address")
    drawn = outs.where(F.col("address").isNotNull() & (hash_unit("address", seed) < F.lit(fraction)))
    return (drawn.join(bounded_broadcast(illicit.select("address")), "address", "left_anti")
            .distinct())


def selected_addresses(used: DataFrame, sample: DataFrame) -> DataFrame:
    """Addresses of interest: illicit ones in use and the licit sample."""
    return used.select("address").unionByName(sample.select("address")).distinct()


def txids_in_scope(tables: LedgerTables, selected: DataFrame, period: int, depth: int = 1,
                   tx_periods: DataFrame | None = None) -> DataFrame:
    """Transactions of ``period`` paying a selected address or spending an output paid to one."""
    tp = tx_periods if tx_periods is not None else transaction_periods(tables.txs, tables.blocks)
    periods = list(range(period - depth, period + 1))
    # Outputs paid to selected addresses feed a size check and two joins.
    checkpoint_root(selected.sparkSession)
    paid = (period_outputs(tables, periods, tp)
            .join(bounded_broadcast(selected.select("address")), "address", "left_semi")
            .select("txid", "indexOut", "period").checkpoint())
    paying = paid.where(F.col("period") == period).select("txid")
    spent = bounded_broadcast(paid.select(F.col("txid").alias("prev_txid"),
                                          F.col("indexOut").alias("prev_index")))
    spenders = tables.tx_in.join(tp.where(F.col("period") == period).select("txid"), "txid", "left_semi")
    spending = (spenders.join(spent, (spenders["hashPrevOut"] == spent["prev_txid"])
                              & (spenders["indexPrevOut"] == spent["prev_index"]), "left_semi")
                .select("txid"))
    return paying.unionByName(spending).distinct()
