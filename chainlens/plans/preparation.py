"""Ledger preparation jobs: loading, profiling, illicit lists, selection and enrichment.

Every function takes the session and the folder that holds the input tables
(one ``<name>.parquet`` per table) and returns a DataFrame.  Functions whose
job is to write tables write them under a fresh folder of the session's
checkpoint location and return what they wrote, read back from storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators import coin_trace, wallets
from chainlens.operators.ledger import (
    LedgerTables,
    coinbase_txids as _coinbase_txids,
    enriched_inputs,
    enriched_outputs,
    present_inputs,
    present_outputs,
    transaction_periods,
)
from chainlens.operators.selection import (
    DEFAULT_SAMPLE_FRACTION,
    DEFAULT_SEED,
    illicit_used as _illicit_used,
    licit_sample as _licit_sample,
    selected_addresses,
    txids_in_scope as _txids_in_scope,
)
from chainlens.session import checkpoint_root, work_folder
from chainlens.sources import profile, raw_ledger, reference_lists
from chainlens.sources.sinks import write_and_read
from chainlens.sources.tables import read_table
from chainlens.streaming.ledger_stream import ledger_stream


def raw_ledger_load(spark: SparkSession, folder: str, fmt: str = "parquet",
                    output: str | None = None) -> DataFrame:
    """Typed ledger tables split by period, written once; returns rows per (table, period)."""
    target = output or work_folder(spark, "raw_ledger")
    raw_ledger.write_typed_tables(spark, folder, target, fmt=fmt)
    return raw_ledger.written_counts(spark, target)


def data_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and null count of every column of every input table."""
    return profile.profile_tables(spark, folder)


def euro_rate_parse(spark: SparkSession, folder: str) -> DataFrame:
    return reference_lists.read_euro_rates(spark, folder)


def crawl_list_parse(spark: SparkSession, folder: str) -> DataFrame:
    return reference_lists.crawl_list_addresses(spark, folder)


def illicit_address_list(spark: SparkSession, folder: str) -> DataFrame:
    return reference_lists.read_illicit_addresses(spark, folder)


def illicit_used(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    tables = LedgerTables.read(spark, folder)
    return _illicit_used(tables, reference_lists.read_illicit_addresses(spark, folder), period)


def licit_sample(spark: SparkSession, folder: str, period: int = 1,
                 fraction: float = DEFAULT_SAMPLE_FRACTION, seed: int = DEFAULT_SEED) -> DataFrame:
    tables = LedgerTables.read(spark, folder)
    return _licit_sample(tables, reference_lists.read_illicit_addresses(spark, folder), period, fraction, seed)


def selected(spark: SparkSession, folder: str, period: int = 1,
             fraction: float = DEFAULT_SAMPLE_FRACTION, seed: int = DEFAULT_SEED) -> DataFrame:
    """Addresses of interest of a period: illicit addresses in use and the licit sample."""
    tables = LedgerTables.read(spark, folder)
    illicit = reference_lists.read_illicit_addresses(spark, folder)
    tp = transaction_periods(tables.txs, tables.blocks)
    return selected_addresses(_illicit_used(tables, illicit, period, tp),
                              _licit_sample(tables, illicit, period, fraction, seed, tp))


def txids_in_scope(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    tables = LedgerTables.read(spark, folder)
    # The selection is read by two size checks and the joins: materialise it once.
    checkpoint_root(spark)
    return _txids_in_scope(tables, selected(spark, folder, period).checkpoint(), period)


def coinbase_txids(spark: SparkSession, folder: str) -> DataFrame:
    return _coinbase_txids(LedgerTables.read(spark, folder).tx_in)


def enriched_tx_out(spark: SparkSession, folder: str, period: int = 1, output: str | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """Writes the enriched outputs of a period (Parquet, CSV or JSON) and returns the written table."""
    tables = LedgerTables.read(spark, folder)
    path = output or work_folder(spark, f"enriched_tx_out_p{period}")
    return write_and_read(spark, present_outputs(enriched_outputs(tables, period)), path, fmt)


def enriched_tx_in(spark: SparkSession, folder: str, period: int = 1, output: str | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """Writes the enriched inputs of a period (Parquet, CSV or JSON) and returns the written table."""
    tables = LedgerTables.read(spark, folder)
    path = output or work_folder(spark, f"enriched_tx_in_p{period}")
    return write_and_read(spark, present_inputs(enriched_inputs(tables, period)), path, fmt)


def ledger_preparation(spark: SparkSession, folder: str, periods: tuple[int, ...] = (1, 2),
                       output: str | None = None, fraction: float = DEFAULT_SAMPLE_FRACTION,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Whole preparation run for each period.

    Writes, under ``output``: the illicit list, and per period the illicit
    addresses in use, the licit sample, the transactions in scope and the
    enriched inputs and outputs (``period=<n>`` partitions, a rerun replaces
    only its period).  Returns (table_name, period, n_rows) of what was written.
    """
    root = output or work_folder(spark, "ledger_preparation")
    tables = LedgerTables.read(spark, folder)
    tp = transaction_periods(tables.txs, tables.blocks)
    cb = _coinbase_txids(tables.tx_in)
    illicit = reference_lists.read_illicit_addresses(spark, folder)
    illicit.write.mode("overwrite").parquet(f"{root}/illicit_addresses")
    illicit = spark.read.parquet(f"{root}/illicit_addresses")
    # Tables are read back with the schema they were written with: a table that is
    # empty in every period (e.g. a sample of a tiny ledger) has no data files.
    schemas = {}
    for p in periods:
        used = _illicit_used(tables, illicit, p, tp)
        sample = _licit_sample(tables, illicit, p, fraction, seed, tp)
        chosen = selected_addresses(used, sample)
        outputs = {
            "illicit_used": used,
            "licit_sample": sample,
            "txids_in_scope": _txids_in_scope(tables, chosen, p, tx_periods=tp),
            "enriched_tx_in": present_inputs(enriched_inputs(tables, p, tx_periods=tp, coinbase=cb)),
            "enriched_tx_out": present_outputs(enriched_outputs(tables, p, tp, cb)),
        }
        for name, df in outputs.items():
            typed = df.withColumn("period", F.lit(p).cast("int"))
            schemas[name] = typed.schema
            # Dynamic, whatever the session says: writing one period must not delete another.
            (typed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("period").parquet(f"{root}/{name}"))
    counts = [spark.read.parquet(f"{root}/illicit_addresses")
              .agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit("illicit_addresses").alias("table_name"), F.lit(None).cast("int").alias("period"), "n_rows")]
    all_periods = spark.createDataFrame([(p,) for p in periods], "period int")
    for name in ("illicit_used", "licit_sample", "txids_in_scope", "enriched_tx_in", "enriched_tx_out"):
        written = (spark.read.schema(schemas[name]).parquet(f"{root}/{name}")
                   .groupBy("period").agg(F.count(F.lit(1)).alias("n_rows")))
        # Every period gets a row, with 0 for a period whose table is empty.
        counts.append(all_periods.join(written, "period", "left").select(
            F.lit(name).alias("table_name"), F.col("period").cast("int"),
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")))
    return reduce(DataFrame.unionByName, counts)


def wallet_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Wallets of the whole ledger with the number of known illicit addresses in each, to find the
    other addresses of a known owner."""
    return wallets.wallet_clusters(read_table(spark, folder, "tx_in"), read_table(spark, folder, "tx_out"),
                                   reference_lists.read_illicit_addresses(spark, folder))


def illicit_coin_trace(spark: SparkSession, folder: str) -> DataFrame:
    """How near each address of the whole ledger is to coins of illicit addresses, and how many of
    its coins come from there."""
    return coin_trace.illicit_coin_trace(read_table(spark, folder, "tx_in"), read_table(spark, folder, "tx_out"),
                                         reference_lists.read_illicit_addresses(spark, folder))


def streaming_ledger_load(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The typed tables of ``raw_ledger_load``, filled by a stream of the ledger tables; returns rows
    per (table, period). With the same ``output``, a later call loads new files only."""
    return ledger_stream(spark, folder, output or work_folder(spark, "ledger_stream"), "parquet")
