"""Declared schemas of the input tables and their readers.

Nothing is inferred from the data: every table is read with its declared
schema and projected to the columns the jobs use, so Parquet scans prune
columns and the raw semicolon dumps parse into fixed types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()

# Full column lists of the four ledger dumps, in file order.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "blocks": T.StructType([
        T.StructField("block_hash", S), T.StructField("height", L),
        T.StructField("version", L), T.StructField("blocksize", L),
        T.StructField("hashPrev", S), T.StructField("hashMerkleRoot", S),
        T.StructField("nTime", L), T.StructField("nBits", L), T.StructField("nNonce", L)]),
    "txs": T.StructType([
        T.StructField("txid", S), T.StructField("hashBlock", S),
        T.StructField("version", L), T.StructField("lockTime", L)]),
    "tx_in": T.StructType([
        T.StructField("txid", S), T.StructField("hashPrevOut", S),
        T.StructField("indexPrevOut", L), T.StructField("scriptSig", S),
        T.StructField("sequence", L)]),
    "tx_out": T.StructType([
        T.StructField("txid", S), T.StructField("indexOut", L),
        T.StructField("value", L), T.StructField("scriptPubKey", S),
        T.StructField("address", S)]),
}

# Columns of each ledger table the jobs use.
USED_COLUMNS: dict[str, tuple[str, ...]] = {
    "blocks": ("block_hash", "height", "hashPrev", "nTime"),
    "txs": ("txid", "hashBlock"),
    "tx_in": ("txid", "hashPrevOut", "indexPrevOut"),
    "tx_out": ("txid", "indexOut", "value", "address"),
}

REFERENCE_SCHEMAS: dict[str, T.StructType] = {
    "labelled_accounts": T.StructType([T.StructField("account", S), T.StructField("label", I)]),
    "crawl_lists": T.StructType([T.StructField("address_inc", S), T.StructField("address_out", S)]),
    "sanctions": T.StructType([T.StructField("id", S)]),
    "euro_rates": T.StructType([
        T.StructField("datum", S), T.StructField("schlusskurs", S),
        T.StructField("eroeffnung", S), T.StructField("hoch", S), T.StructField("tief", S),
        T.StructField("vol", S), T.StructField("aenderung", S)]),
    "markets": T.StructType([T.StructField("datum", T.DateType()), T.StructField("anzahl", I)]),
}

ALL_SCHEMAS: dict[str, T.StructType] = {**RAW_SCHEMAS, **REFERENCE_SCHEMAS}
INPUT_TABLES: tuple[str, ...] = tuple(ALL_SCHEMAS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema.

    ``columns`` defaults to the used columns of a ledger table and to all
    columns of a reference table.
    """
    schema = ALL_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(folder, name))
    if columns is None:
        columns = USED_COLUMNS.get(name, tuple(schema.fieldNames()))
    return df.select(*columns)


def input_version(spark: SparkSession, folder: str) -> tuple:
    """Size, number of files and time of each table in ``folder``: another value after a change."""
    sc, found = spark.sparkContext, []
    for name in INPUT_TABLES:
        path = sc._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        files = path.getFileSystem(sc._jsc.hadoopConfiguration())
        if files.exists(path):
            content = files.getContentSummary(path)
            found.append((name, content.getLength(), content.getFileCount(),
                          files.getFileStatus(path).getModificationTime()))
    return tuple(found)


def read_raw_csv(spark: SparkSession, paths: str | list[str], name: str,
                 columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Read headerless ``;``-separated ledger dumps with the declared schema."""
    df = (spark.read.schema(RAW_SCHEMAS[name])
          .option("sep", ";").option("header", "false").option("mode", "PERMISSIVE")
          .csv(paths))
    return df.select(*(columns or USED_COLUMNS[name]))


def read_raw(spark: SparkSession, source: str, name: str, fmt: str = "parquet",
             columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Read one raw ledger table from a folder (Parquet) or a path/glob of CSV dumps."""
    if fmt == "csv":
        return read_raw_csv(spark, source, name, columns)
    return read_table(spark, source, name, columns)
