"""Reference lists: illicit sources, the euro price export and marketplace counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.sources.tables import read_table

ILLICIT_LABEL = 2


def parse_printed_lists(crawl: DataFrame, columns: tuple[str, ...] = ("address_inc", "address_out")) -> DataFrame:
    """Distinct items of printed lists such as ``['1Ab', "3Cd"]``.

    Quotes and brackets are deleted, the text is split on commas, every piece is
    stripped of spaces and empty pieces are dropped; null and ``[]`` give nothing.
    """
    texts = crawl.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("text"))
    pieces = texts.select(F.explode(F.split(
        F.regexp_replace("text", r"""["'\[\]]""", ""), ",")).alias("piece"))
    return (pieces.select(F.trim("piece").alias("address"))
            .where(F.col("address") != "")
            .distinct())


def crawl_list_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return parse_printed_lists(read_table(spark, folder, "crawl_lists"))


def illicit_addresses(labelled: DataFrame, crawl: DataFrame, sanctions: DataFrame) -> DataFrame:
    """Union of accounts labelled illicit, crawled addresses and sanctioned ids (exact strings)."""
    labelled_ids = labelled.where(F.col("label") == ILLICIT_LABEL).select(F.col("account").alias("address"))
    sanctioned = sanctions.select(F.col("id").alias("address"))
    return (labelled_ids.unionByName(parse_printed_lists(crawl)).unionByName(sanctioned)
            .where(F.col("address").isNotNull())
            .distinct())


def read_illicit_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return illicit_addresses(read_table(spark, folder, "labelled_accounts"),
                             read_table(spark, folder, "crawl_lists"),
                             read_table(spark, folder, "sanctions"))


def localised_number(text: str | Column) -> Column:
    """German-formatted number ('12.345,67') as double; unparsable text gives null."""
    col = F.col(text) if isinstance(text, str) else text
    plain = F.regexp_replace(F.regexp_replace(col, r"\.", ""), ",", ".")
    return plain.try_cast("double")


def parse_euro_rates(rates: DataFrame) -> DataFrame:
    """One closing rate per day from the localised export (day-first dates)."""
    parsed = rates.select(
        F.try_to_date(F.col("datum"), "dd.MM.yyyy").alias("day"),
        localised_number("schlusskurs").alias("close"))
    return (parsed.where(F.col("day").isNotNull())
            .groupBy("day").agg(F.max("close").alias("close")))


def read_euro_rates(spark: SparkSession, folder: str) -> DataFrame:
    return parse_euro_rates(read_table(spark, folder, "euro_rates", ("datum", "schlusskurs")))


def read_markets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "markets")
