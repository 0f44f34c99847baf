"""Metric queries over stand-in scores of the period's addresses.

The score of an address is derived from its text alone (no model), so these
queries check the metric machinery on every address of the period ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.columns import stand_in_score
from chainlens.ml import metrics
from chainlens.plans.features import illicit_target


def stand_in_scores(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    """(address, illicit, probability) for every address of the period."""
    return illicit_target(spark, folder, period).withColumn("probability", stand_in_score("address"))


def confusion_metrics(spark: SparkSession, folder: str, period: int = 1, cut: float = 0.5) -> DataFrame:
    scored = stand_in_scores(spark, folder, period)
    return metrics.confusion_counts(scored.withColumn("prediction", (F.col("probability") > cut).cast("int")))


def threshold_sweep(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    return metrics.threshold_sweep(stand_in_scores(spark, folder, period))


def pr_curve(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    return metrics.pr_curve(stand_in_scores(spark, folder, period))


def operating_point(spark: SparkSession, folder: str, period: int = 1, min_recall: float = 0.97) -> DataFrame:
    return metrics.operating_point(pr_curve(spark, folder, period), min_recall)


def rank_auc(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    return metrics.rank_auc(stand_in_scores(spark, folder, period))
