"""Data-quality profile: rows and nulls of every column of the input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.sources.tables import INPUT_TABLES, table_path


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, n_rows, n_null) of one table, from a single scan."""
    counts = df.agg(F.count(F.lit(1)).alias("n_rows"),
                    *[F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"null_{i}")
                      for i, c in enumerate(df.columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"null_{i}").alias("n_null"))
                      for i, c in enumerate(df.columns)])
    return counts.select(F.lit(table_name).alias("table_name"), "n_rows",
                         F.explode(pairs).alias("p")).select(
        "table_name", "p.column_name", F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("p.n_null").cast("bigint").alias("n_null"))


def profile_tables(spark: SparkSession, folder: str, tables: tuple[str, ...] = INPUT_TABLES) -> DataFrame:
    """Profiles of the stored tables, columns as stored."""
    parts = [profile_table(spark.read.parquet(table_path(folder, name)), name) for name in tables]
    return reduce(DataFrame.unionByName, parts)
