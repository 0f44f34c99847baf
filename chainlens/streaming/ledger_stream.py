"""Keep the typed period tables up to date as new dump files arrive.

One stream reads the files of all four tables, in any order. A row whose block or transaction is
not there yet waits without a period, and every later batch tries again.

Each batch writes only folders that bear its number, ``<table>/batch=N/period=P``, and all rows that
still wait are among its rows. So a batch that is repeated after a failure replaces what it wrote,
and waiting rows of earlier batches don't count (``stored`` leaves them out). The position of the
stream lies beside the tables, so a restart, in whatever session, goes on where the last run stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlens.functions.columns import period_of
from chainlens.sources.tables import RAW_SCHEMAS, USED_COLUMNS

ORDER = ("blocks", "txs", "tx_in", "tx_out")


def stored(spark: SparkSession, target: str, name: str, batch: int | None = None) -> DataFrame:
    """Table ``name`` as of ``batch`` (default: the last one), with its periods."""
    if batch is None:
        batch = spark.read.parquet(f"{target}/loaded").agg(F.max("id")).first()[0]
    waits = F.col("period").isNull() & (F.col("batch") < batch)
    return _written(spark, target, name).where((F.col("batch") <= batch) & ~waits).drop("batch")


def _written(spark: SparkSession, target: str, name: str) -> DataFrame:
    fields = [RAW_SCHEMAS[name][column] for column in USED_COLUMNS[name]]
    schema = T.StructType([*fields, T.StructField("batch", T.LongType()),
                           T.StructField("period", T.IntegerType())])
    return spark.read.schema(schema).parquet(f"{target}/{name}")


def _with_period(rows: DataFrame, name: str, target: str, batch: int) -> DataFrame:
    """Give ``rows`` the period of their block or transaction, if it is there."""
    if name == "blocks":
        return rows.withColumn("period", period_of("nTime"))
    parent, key, own = (("blocks", "block_hash", "hashBlock") if name == "txs"
                        else ("txs", "txid", "txid"))
    # Only the parents of these rows are made distinct, so that work follows the batch.
    known = (stored(rows.sparkSession, target, parent, batch).where("period is not null")
             .select(F.col(key).alias(own), "period")
             .join(rows.select(own), own, "left_semi").distinct())
    return rows.join(known, own, "left")


def _load(target: str) -> Callable[[DataFrame, int], None]:
    def load(arrived: DataFrame, batch: int) -> None:
        spark = arrived.sparkSession
        for name in ORDER:
            rows = arrived.where(F.col("table_name") == name).select(f"{name}.*")
            if batch:
                rows = rows.unionByName(
                    _written(spark, target, name).where((F.col("batch") == batch - 1) & F.col("period").isNull())
                    .drop("batch", "period"))
            (_with_period(rows, name, target, batch).write.mode("overwrite").partitionBy("period")
             .option("partitionOverwriteMode", "static").parquet(f"{target}/{name}/batch={batch}"))
        spark.range(batch, batch + 1).write.mode("overwrite").parquet(f"{target}/loaded/batch={batch}")
    return load


def _files(spark: SparkSession, source: str, name: str, fmt: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "csv":
        rows = reader.option("sep", ";").option("header", "false").csv(f"{source}/{name}*")
    else:
        rows = reader.parquet(f"{source}/{name}*")
    return rows.select(F.lit(name).alias("table_name"), F.struct(*USED_COLUMNS[name]).alias(name))


def ledger_stream(spark: SparkSession, source: str, target: str, fmt: str = "csv",
                  files_per_batch: int | None = None) -> DataFrame:
    """Load every dump file of ``source`` that is not yet in ``target``; returns rows per (table_name,
    period).

    Files are named after their table. ``files_per_batch`` limits how many files of a table one
    batch takes. Repeated rows are all kept; rows whose block or transaction never arrives keep a
    null period.
    """
    streams = [_files(spark, source, name, fmt, files_per_batch) for name in ORDER]
    (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)
     .writeStream.foreachBatch(_load(target)).option("checkpointLocation", f"{target}/position")
     .trigger(availableNow=True).start().awaitTermination())
    return reduce(DataFrame.unionByName, [
        stored(spark, target, name).groupBy("period").agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("table_name"), "period", "n_rows") for name in ORDER])
