"""Preparing the feature table for learning: cleaning, splits, folds, oversampling, scaling.

Randomness is a hash of the address text and a seed, so every assignment is
the same on any cluster layout.  Exact per-class ranks are computed without a
window over a whole class: rows are binned by their hash, the bin counts give
each bin's offset, and only rows inside one bin are ordered.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.functions.columns import hash_unit
from chainlens.operators.feature_table import FEATURES, TARGET
from chainlens.operators.joins import bounded_broadcast

DEFAULT_SEED = 190
TEST_FRACTION = 0.3
N_FOLDS = 5
TARGET_SHARE = 0.2
FACTOR_STEP = 0.001
HASH_BINS = 1 << 16


def clean_features(df: DataFrame) -> DataFrame:
    """Nulls and infinities become 0, a lifetime of 0 becomes 1, and the three
    transactions-per-minute rates are recomputed with that lifetime."""
    finite = [F.nanvl(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES]
    df = df.select("address", *finite, F.col(TARGET).cast("int").alias(TARGET))
    df = df.replace([float("inf"), float("-inf")], 0.0, subset=list(FEATURES)).fillna(0.0, subset=list(FEATURES))
    df = df.withColumn("lifetime", F.when(F.col("lifetime") == 0, F.lit(1.0)).otherwise(F.col("lifetime")))
    for s in ("", "_sender", "_receiver"):
        df = df.withColumn(f"mean_transactions{s}", F.col(f"count_transactions{s}") / F.col("lifetime"))
    return df


def class_ranks(df: DataFrame, seed: int = DEFAULT_SEED, label: str = TARGET) -> DataFrame:
    """Adds ``_rank`` (1..n_c inside each class, in hash order) and ``_n_class``."""
    h = hash_unit("address", seed)
    keyed = df.withColumn("_h", h).withColumn("_bin", F.floor(F.col("_h") * HASH_BINS).cast("int"))
    bins = keyed.groupBy(label, "_bin").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(label).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bins.select(label, "_bin", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_offset"),
                          F.sum("_cnt").over(Window.partitionBy(label)).alias("_n_class"))
    inside = Window.partitionBy(label, "_bin").orderBy("_h", "address")
    ranked = keyed.join(bounded_broadcast(offsets), [label, "_bin"], "inner")
    return ranked.withColumn("_rank", F.col("_offset") + F.row_number().over(inside)).drop(
        "_h", "_bin", "_offset")


def stratified_split(df: DataFrame, seed: int = DEFAULT_SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Adds split = 'test' for round(test_fraction * n_c) hash-chosen rows of each class, else 'train'."""
    ranked = class_ranks(df, seed)
    n_test = F.round(F.col("_n_class") * F.lit(test_fraction))
    return ranked.withColumn("split", F.when(F.col("_rank") <= n_test, "test").otherwise("train")).drop(
        "_rank", "_n_class")


def stratified_folds(df: DataFrame, seed: int = DEFAULT_SEED, n_folds: int = N_FOLDS) -> DataFrame:
    """Adds fold in 0..n_folds-1; fold sizes inside a class differ by at most one."""
    ranked = class_ranks(df, seed + 1)
    return ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(n_folds)).cast("int")).drop(
        "_rank", "_n_class")


def class_sizes(df: DataFrame) -> tuple[int, int]:
    """(licit rows, illicit rows): one aggregate row to the driver."""
    row = df.agg(F.count(F.when(F.col(TARGET) == 0, 1)).alias("n0"),
                 F.count(F.when(F.col(TARGET) == 1, 1)).alias("n1")).first()
    return int(row["n0"]), int(row["n1"])


def _share(x: float, n_licit: int, n_illicit: int) -> float:
    drawn = round(x * n_illicit)
    kept = n_illicit * (1.0 - 1.0 / n_illicit) ** drawn if n_illicit > 0 else 0.0
    return (drawn + kept) / (n_licit + drawn + kept)


def upsample_factor_of(n_licit: int, n_illicit: int, target: float = TARGET_SHARE,
                       step: float = FACTOR_STEP) -> tuple[float | None, float | None]:
    """Smallest factor 1 + k * step (k >= 1) whose expected illicit share reaches ``target``.

    The share never falls as the factor grows, so two counts and a bisection over k are enough.
    """
    if n_illicit <= 0:
        return None, None

    def factor(k: int) -> float:
        return round(1.0 + k * step, 10)

    low, high = 0, 1
    while _share(factor(high), n_licit, n_illicit) < target:
        low, high = high, 2 * high
    while high - low > 1:
        middle = (low + high) // 2
        if _share(factor(middle), n_licit, n_illicit) < target:
            low = middle
        else:
            high = middle
    return factor(high), _share(factor(high), n_licit, n_illicit)


def upsample_factor(train: DataFrame, target: float = TARGET_SHARE, spark: SparkSession | None = None) -> DataFrame:
    """One row: n_licit, n_illicit, factor, share."""
    n0, n1 = class_sizes(train)
    factor, share = upsample_factor_of(n0, n1, target)
    session = spark or train.sparkSession
    return session.createDataFrame([(n0, n1, factor, share)],
                                   "n_licit bigint, n_illicit bigint, factor double, share double")


def upsample_copies(train: DataFrame, factor: float, seed: int = DEFAULT_SEED) -> DataFrame:
    """(address, illicit, copies): licit once, illicit drawn round(factor * Q) times with replacement.

    Every draw j picks the illicit row of rank hash(j, seed) mod Q + 1, so the
    draws are a distributed range job; rows never drawn are kept once.
    """
    rows = train.select("address", TARGET)
    n0, n1 = class_sizes(rows)
    licit = rows.where(F.col(TARGET) == 0).withColumn("copies", F.lit(1).cast("bigint"))
    if n1 == 0:
        return licit
    n_draws = int(round(factor * n1))
    spark = train.sparkSession
    draws = (spark.range(n_draws)
             .select((F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(n1)) + 1).alias("_rank"))
             .groupBy("_rank").agg(F.count(F.lit(1)).alias("_drawn")))
    illicit = class_ranks(rows.where(F.col(TARGET) == 1), seed + 2).drop("_n_class")
    illicit = (illicit.join(draws, "_rank", "left")
               .select("address", TARGET, F.coalesce(F.col("_drawn"), F.lit(1)).cast("bigint").alias("copies")))
    return licit.unionByName(illicit)


def expand_copies(df: DataFrame, copies: DataFrame) -> DataFrame:
    """Repeat each row of ``df`` by its number of copies."""
    joined = df.join(copies.select("address", "copies"), "address", "inner")
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop(
        "_copy", "copies")


def scaler_stats(train: DataFrame, features: list[str] | tuple[str, ...]) -> dict[str, tuple[float, float]]:
    """Mean and population std of each feature over the training rows (one small row to the driver)."""
    row = train.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)],
                    *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(features)]).first()
    stats = {}
    for i, c in enumerate(features):
        mean = row[f"m{i}"] or 0.0
        std = row[f"s{i}"] or 0.0
        stats[c] = (float(mean), float(std) if std and not math.isnan(std) and std > 0 else 1.0)
    return stats


def apply_scaling(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - mean) / std per feature; a constant feature keeps unit scale."""
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()})
