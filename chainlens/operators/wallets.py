"""Wallets: addresses that spend together belong to one owner."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.operators.components import connected_components
from chainlens.session import written


def wallet_clusters(tx_in: DataFrame, tx_out: DataFrame, illicit: DataFrame) -> DataFrame:
    """(address, wallet, n_addresses, n_illicit) of every address that spends.

    Addresses share a wallet if inputs of one transaction carry both, or a chain of such pairs
    links them; ``wallet`` is the smallest of them. Inputs whose output or address is unknown are
    left out, and repeated rows change nothing. A transaction links each of its addresses to its
    smallest one only, so large transactions give no more links than they have inputs.
    """
    paid = tx_out.where("address is not null").select(
        F.col("txid").alias("hashPrevOut"), F.col("indexOut").alias("indexPrevOut"), "address")
    beside = F.min("address").over(Window.partitionBy("txid"))
    spent = written(tx_in.select("txid", "hashPrevOut", "indexPrevOut")
                    .join(paid, ["hashPrevOut", "indexPrevOut"])
                    .select("address", beside.alias("other")).distinct(), "spending_addresses", "zstd")
    # Links are followed by number: that moves far less than addresses do.
    numbers = written(spent.select("address").distinct().withColumn("node", F.monotonically_increasing_id()),
                      "wallet_numbers", "zstd")
    links = (spent.where(F.col("address") != F.col("other")).join(numbers, "address")
             .join(numbers.select(F.col("address").alias("other"), F.col("node").alias("first")), "other")
             .select("node", F.col("first").alias("other")))
    members = written(
        numbers.join(connected_components(links), "node", "left")
        .join(illicit.select("address").distinct().withColumn("listed", F.lit(1)), "address", "left")
        .select("address", F.coalesce("component", "node").alias("number"), "listed"), "wallets", "zstd")
    totals = members.groupBy("number").agg(F.min("address").alias("wallet"), F.count(F.lit(1)).alias("n_addresses"),
                                           F.count("listed").alias("n_illicit"))
    return members.join(totals, "number").select("address", "wallet", "n_addresses", "n_illicit")
