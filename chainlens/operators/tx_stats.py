"""Per-transaction statistics of a period ledger: fee, rows per side, address sets.

A transaction's rows are bounded by the block size, so partitioning by txid
can never put an unbounded group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.columns import coins


def _is_in():
    return F.col("side") == "in"


def _is_out():
    return F.col("side") == "out"


def _nonzero(c):
    return F.when(c > 0, c)


def fee_per_tx(rows: DataFrame) -> DataFrame:
    """(txid, fee): coins in minus coins out, for transactions with inputs.

    Unresolved inputs add nothing; a transaction without outputs has no fee.
    """
    agg = rows.groupBy("txid").agg(
        F.count(F.when(_is_in(), 1)).alias("n_in"),
        F.count(F.when(_is_out(), 1)).alias("n_out"),
        F.sum(F.when(_is_in(), F.col("sat"))).alias("sat_in"),
        F.sum(F.when(_is_out(), F.col("sat"))).alias("sat_out"))
    fee_sat = F.when(F.col("n_out") > 0, F.coalesce("sat_in", F.lit(0)) - F.coalesce("sat_out", F.lit(0)))
    return agg.where(F.col("n_in") > 0).select("txid", coins(fee_sat).alias("fee"))


def rows_per_tx(rows: DataFrame) -> DataFrame:
    """(txid, in_n, out_n, tot_n): rows per side, null for a side without rows."""
    agg = rows.groupBy("txid").agg(F.count(F.when(_is_in(), 1)).alias("n_in"),
                                   F.count(F.when(_is_out(), 1)).alias("n_out"))
    in_n, out_n = _nonzero(F.col("n_in")), _nonzero(F.col("n_out"))
    return agg.select("txid", in_n.alias("in_n"), out_n.alias("out_n"), (in_n + out_n).alias("tot_n"))


def tx_address_lists(rows: DataFrame) -> DataFrame:
    """(txid, side, n_rows, n_distinct, n_null) per transaction side."""
    return rows.groupBy("txid", "side").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("address").alias("n_distinct"),
        F.count(F.when(F.col("address").isNull(), 1)).alias("n_null"))


def with_tx_stats(rows: DataFrame) -> DataFrame:
    """Ledger rows with their transaction's in_n, out_n, tot_n and fee_sat attached.

    One window over txid instead of an aggregate joined back: a single
    exchange, and every later (address, txid) grouping reuses its partitioning.
    """
    w = Window.partitionBy("txid")
    n_in = F.count(F.when(_is_in(), 1)).over(w)
    n_out = F.count(F.when(_is_out(), 1)).over(w)
    sat_in = F.sum(F.when(_is_in(), F.col("sat"))).over(w)
    sat_out = F.sum(F.when(_is_out(), F.col("sat"))).over(w)
    df = rows.select("*", n_in.alias("_n_in"), n_out.alias("_n_out"),
                     sat_in.alias("_sat_in"), sat_out.alias("_sat_out"))
    in_n, out_n = _nonzero(F.col("_n_in")), _nonzero(F.col("_n_out"))
    fee = F.when((F.col("_n_in") > 0) & (F.col("_n_out") > 0),
                 F.coalesce("_sat_in", F.lit(0)) - F.coalesce("_sat_out", F.lit(0)))
    return df.select(*rows.columns, in_n.alias("in_n"), out_n.alias("out_n"),
                     (in_n + out_n).alias("tot_n"), fee.alias("fee_sat"))
