"""How the values of each feature spread in each class."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.session import written

QUANTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def feature_profile(table: DataFrame, features: tuple[str, ...], label: str) -> DataFrame:
    """(feature, label, n_rows, n_null, mean, std, min, q25, median, q75, max), one row per feature
    and class of ``table``.

    Quantiles are exact, with linear interpolation between neighbours; ``std`` is the sample's.
    Statistics without values are null.

    Equal values are counted first and range-partitioned in order. The totals of the parts say in
    which part a quantile lies, so no task orders all values of a feature.
    """
    pairs = [x for f in features for x in (F.lit(f), F.col(f).cast("double"))]
    keys = ["feature", label]
    counts = written(
        table.select(label, F.stack(F.lit(len(features)), *pairs).alias("feature", "value"))
        .groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
        .repartitionByRange(*keys, "value").withColumn("part", F.spark_partition_id()), "feature_values")
    known = F.when(F.col("value").isNotNull(), F.col("n"))
    # A row per part, and one more for each feature and class: small, whatever the number of values.
    parts = counts.groupBy(*keys, "part").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(known), F.lit(0)).alias("known"),
        F.sum(F.col("value") * F.col("n")).alias("total"))
    each = Window.partitionBy(*keys)
    before = each.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *keys, "part", F.coalesce(F.sum("known").over(before), F.lit(0)).alias("before"),
        F.sum("rows").over(each).alias("n_rows"), F.sum("known").over(each).alias("n_known"),
        F.try_divide(F.sum("total").over(each), F.sum("known").over(each)).alias("mean"))
    inside = Window.partitionBy(*keys, "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = (counts.withColumn("upto", F.coalesce(F.sum(known).over(inside), F.lit(0)))
              .join(F.broadcast(parts), [*keys, "part"])
              .withColumn("upto", F.col("upto") + F.col("before")))

    def value_at(position):
        return F.min(F.when(F.col("upto") > position, F.col("value")))

    places = {name: q * (F.col("n_known") - 1) for name, q in QUANTILES.items()}
    found = placed.groupBy(*keys, "n_rows", "n_known", "mean").agg(
        F.sum(F.col("n") * (F.col("value") - F.col("mean")) ** 2).alias("squares"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        *[value_at(F.floor(at)).alias(f"{name}_low") for name, at in places.items()],
        *[value_at(F.ceil(at)).alias(f"{name}_high") for name, at in places.items()])
    low, high = (lambda name: F.col(f"{name}_low")), (lambda name: F.col(f"{name}_high"))
    quantiles = {name: low(name) + (high(name) - low(name)) * (at - F.floor(at))
                 for name, at in places.items()}
    return found.select(
        *keys, "n_rows", (F.col("n_rows") - F.col("n_known")).alias("n_null"), "mean",
        F.when(F.col("n_known") > 1, F.sqrt(F.col("squares") / (F.col("n_known") - 1))).alias("std"),
        "min", quantiles["q25"].alias("q25"), quantiles["median"].alias("median"),
        quantiles["q75"].alias("q75"), "max")
