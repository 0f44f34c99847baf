"""Result tables on storage: Parquet, semicolon CSV with a header, or JSON records.

Parquet is the default and keeps types.  CSV and JSON are for handing result
tables to other tools; they are read back with the schema the table was
written with, so a round trip returns the same rows.  Every format is written
as many part files in parallel; nothing is funnelled into a single task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chainlens.session import temporary_tables

FORMATS = ("parquet", "csv", "json")
# Text is kept as it is: no trimming of leading or trailing blanks, and a null
# is written as \N so that it stays apart from an empty string.
# Timestamps keep their microseconds in the text formats.
_TIME_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_CSV_OPTIONS = {"sep": ";", "header": "true", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "nullValue": "\\N", **_TIME_OPTIONS}


def _check(fmt: str) -> None:
    if fmt not in FORMATS:
        raise ValueError(f"unknown table format {fmt!r}; expected one of {FORMATS}")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write ``df`` to ``path`` as Parquet, ``;``-separated CSV with header, or JSON records. What
    lies there already is replaced only if ``mode`` says so."""
    _check(fmt)
    writer = df.write.mode(mode)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.options(**_CSV_OPTIONS).csv(path)
    else:
        writer.options(**_TIME_OPTIONS).json(path)


def read_written(spark: SparkSession, path: str, fmt: str = "parquet",
                 schema: T.StructType | None = None) -> DataFrame:
    """Read a table written by ``write_table``; CSV and JSON take the schema it was written with."""
    _check(fmt)
    if fmt == "parquet":
        return spark.read.parquet(path)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if fmt == "csv":
        return reader.options(**_CSV_OPTIONS).csv(path)
    return reader.options(**_TIME_OPTIONS).json(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` once and return the stored table (lineage ends at the files)."""
    write_table(df, path, fmt)
    return read_written(spark, path, fmt, df.schema)


def store_result(spark: SparkSession, query: Callable[[SparkSession, str], DataFrame], folder: str,
                 output: str, fmt: str = "parquet") -> DataFrame:
    """Run ``query`` on the tables of ``folder`` and keep nothing but its result, at ``output``.

    The tables that the query writes on its way are deleted, also if it fails. ``output`` must not
    exist yet.
    """
    with temporary_tables(spark) as own:
        result = query(own, folder)
        schema = result.schema
        write_table(result, output, fmt)
    return read_written(spark, output, fmt, schema)
