"""Load raw ledger dumps with declared schemas and store them typed, split by period."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators.joins import bounded_broadcast
from chainlens.operators.ledger import block_periods, transaction_periods
from chainlens.sources.tables import read_raw

LEDGER_TABLES = ("blocks", "txs", "tx_in", "tx_out")


def with_periods(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Attach a period column to every raw row; rows whose transaction or block is missing get null.

    Repeated raw rows are kept; transaction periods are distinct per txid, so
    repeated transaction rows never multiply input or output rows.
    """
    blocks, txs = tables["blocks"], tables["txs"]
    bp = bounded_broadcast(block_periods(blocks).select("block_hash", "period"))
    tp = transaction_periods(txs, blocks).select("txid", "period")
    return {
        "blocks": blocks.join(bp, "block_hash", "left"),
        "txs": txs.join(bp.withColumnRenamed("block_hash", "hashBlock"), "hashBlock", "left"),
        "tx_in": tables["tx_in"].join(tp, "txid", "left"),
        "tx_out": tables["tx_out"].join(tp, "txid", "left"),
    }


def write_typed_tables(spark: SparkSession, source: str, target: str, fmt: str = "parquet",
                       periods: list[int] | None = None) -> None:
    """Write ``target/<table>`` partitioned by period.

    With dynamic partition overwrite, a rerun (optionally limited to
    ``periods``) replaces only the periods it writes.
    """
    raw = {name: read_raw(spark, source if fmt == "parquet" else f"{source}/{name}*", name, fmt)
           for name in LEDGER_TABLES}
    for name, df in with_periods(raw).items():
        if periods is not None:
            df = df.where(F.col("period").isin(periods))
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("period").parquet(f"{target}/{name}"))


def written_counts(spark: SparkSession, target: str) -> DataFrame:
    """(table_name, period, n_rows) of the typed tables under ``target``."""
    parts = [spark.read.parquet(f"{target}/{name}").groupBy("period")
             .agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), F.col("period").cast("int"), "n_rows")
             for name in LEDGER_TABLES]
    return reduce(DataFrame.unionByName, parts)
