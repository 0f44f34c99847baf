"""Classification metrics as DataFrame aggregates.

Scores are reduced to counts per distinct score (or per threshold bucket)
before any ordering, and cumulative counts over scores in [0, 1] use a
two-level prefix sum (score bins, then rows inside one bin), so no step puts
all scores into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Cut-offs of the threshold sweep: 0.05, 0.10, ..., 0.95 and 0.99.
SWEEP_THRESHOLDS: tuple[float, ...] = tuple(round(0.05 * i, 2) for i in range(1, 20)) + (0.99,)
SCORE_BINS = 1 << 12
_TAIL_BINS = 1 << 12  # at most, at each end of the scale


def _metric_columns(tn, fp, fn, tp) -> list:
    precision = F.coalesce(F.try_divide(tp.cast("double"), (tp + fp).cast("double")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(tp.cast("double"), (tp + fn).cast("double")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2.0 * precision * recall, precision + recall), F.lit(0.0))
    tpr = F.try_divide(tp.cast("double"), (tp + fn).cast("double"))
    tnr = F.try_divide(tn.cast("double"), (tn + fp).cast("double"))
    return [tn.cast("bigint").alias("tn"), fp.cast("bigint").alias("fp"), fn.cast("bigint").alias("fn"),
            tp.cast("bigint").alias("tp"), precision.alias("precision"), recall.alias("recall"),
            f1.alias("f1"), ((tpr + tnr) / 2.0).alias("roc_auc")]


def confusion_counts(scored: DataFrame, label: str = "illicit", prediction: str = "prediction",
                     keys: list[str] | None = None) -> DataFrame:
    """tn, fp, fn, tp, precision, recall, f1 and hard-label ROC-AUC ((TPR + TNR) / 2)."""
    y, p = F.col(label), F.col(prediction)
    aggs = [F.count(F.when((y == 0) & (p == 0), 1)).alias("_tn"),
            F.count(F.when((y == 0) & (p == 1), 1)).alias("_fp"),
            F.count(F.when((y == 1) & (p == 0), 1)).alias("_fn"),
            F.count(F.when((y == 1) & (p == 1), 1)).alias("_tp")]
    keys = keys or []
    agg = scored.groupBy(*keys).agg(*aggs) if keys else scored.agg(*aggs)
    return agg.select(*keys, *_metric_columns(F.col("_tn"), F.col("_fp"), F.col("_fn"), F.col("_tp")))


def threshold_sweep(scored: DataFrame, thresholds: tuple[float, ...] = SWEEP_THRESHOLDS,
                    label: str = "illicit", score: str = "probability") -> DataFrame:
    """Metrics of prediction = score > t for every threshold t.

    One pass with four conditional counts per threshold, then unpivoted: the
    rows are never joined or ordered.
    """
    y, p = F.col(label), F.col(score)
    aggs = []
    for i, t in enumerate(thresholds):
        aggs += [F.count(F.when((y == 0) & ~(p > t), 1)).alias(f"tn{i}"),
                 F.count(F.when((y == 0) & (p > t), 1)).alias(f"fp{i}"),
                 F.count(F.when((y == 1) & ~(p > t), 1)).alias(f"fn{i}"),
                 F.count(F.when((y == 1) & (p > t), 1)).alias(f"tp{i}")]
    wide = scored.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tn{i}").alias("tn"),
                              F.col(f"fp{i}").alias("fp"), F.col(f"fn{i}").alias("fn"), F.col(f"tp{i}").alias("tp"))
                     for i, t in enumerate(thresholds)])
    long = wide.select(F.explode(rows).alias("r")).select("r.*")
    return long.select("threshold", *_metric_columns(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")))


def score_counts(scored: DataFrame, label: str = "illicit", score: str = "probability",
                 keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """(keys..., s, pos, neg): rows of each class per distinct score (per key)."""
    return scored.groupBy(*keys, F.col(score).cast("double").alias("s")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"), F.count(F.when(F.col(label) == 0, 1)).alias("neg"))


def _score_bin(score: Column, bins: int) -> Column:
    """Number of a score's bin, rising with the score: ``bins`` equal widths, a power of two. Classifier
    scores crowd near 0 and 1, so the outermost widths are split further, by powers of two."""
    def depth(distance: Column) -> Column:
        return F.when(distance > 0, F.least(F.lit(_TAIL_BINS), F.floor(-64 * F.log2(distance)))
                      ).otherwise(_TAIL_BINS)

    low, high = score * bins, (1 - score) * bins
    return (F.when(low < 1, -depth(low)).when(high < 1, bins + depth(high))
            .otherwise(F.floor(low)).cast("int"))


def cumulative_from_top(counts: DataFrame, value_cols: tuple[str, ...] = ("pos", "neg"),
                        bins: int = SCORE_BINS, keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Adds ``cum_<c>`` = sum of c over all rows with score >= s (scores in [0, 1]) and
    ``total_<c>`` = sum of c over all rows.

    Bin totals (a few thousand rows) give each bin the sum of the bins above
    it and the grand total; inside a bin only its own distinct scores are ordered.
    With ``keys`` every key is a separate score table (e.g. one per grid point).
    """
    b = _score_bin(F.col("s"), bins)
    keys = list(keys)
    keyed = counts.withColumn("_b", b)
    totals = keyed.groupBy(*keys, "_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    above = Window.partitionBy(*keys).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*keys)
    offsets = totals.select(*keys, "_b",
                            *[F.coalesce(F.sum(f"_t_{c}").over(above), F.lit(0)).alias(f"_o_{c}")
                              for c in value_cols],
                            *[F.sum(f"_t_{c}").over(everything).alias(f"total_{c}") for c in value_cols])
    inside = (Window.partitionBy(*keys, "_b").orderBy(F.col("s").desc())
              .rowsBetween(Window.unboundedPreceding, 0))
    # One row per score bin and key, whatever the data size.
    joined = keyed.join(F.broadcast(offsets), [*keys, "_b"], "inner")
    return joined.select(*counts.columns, *[(F.col(f"_o_{c}") + F.sum(c).over(inside)).alias(f"cum_{c}")
                                            for c in value_cols],
                         *[F.col(f"total_{c}") for c in value_cols])


def pr_curve(scored: DataFrame, label: str = "illicit", score: str = "probability") -> DataFrame:
    """(threshold, precision, recall) for prediction = score >= s at every distinct score s,
    plus the end point (null, 1, 0)."""
    curve = cumulative_from_top(score_counts(scored, label, score)).withColumn("_P", F.col("total_pos")).select(
        F.col("s").alias("threshold"),
        F.try_divide(F.col("cum_pos").cast("double"), (F.col("cum_pos") + F.col("cum_neg")).cast("double"))
        .alias("precision"),
        F.coalesce(F.try_divide(F.col("cum_pos").cast("double"), F.col("_P").cast("double")), F.lit(0.0))
        .alias("recall"))
    end = scored.sparkSession.createDataFrame([(None, 1.0, 0.0)], "threshold double, precision double, recall double")
    return curve.unionByName(end)


def operating_point(curve: DataFrame, min_recall: float = 0.97) -> DataFrame:
    """Highest precision among thresholds with recall >= min_recall; ties to the lowest threshold."""
    return (curve.where(F.col("threshold").isNotNull() & (F.col("recall") >= min_recall))
            .orderBy(F.col("precision").desc(), F.col("threshold").asc()).limit(1))


def rank_auc(scored: DataFrame, label: str = "illicit", score: str = "probability",
             keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """ROC-AUC as the probability that a positive outranks a negative, ties counted half
    (one row, or one row per key)."""
    return auc_of_counts(score_counts(scored, label, score, keys), keys)


def auc_of_counts(counts: DataFrame, keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """``rank_auc`` from the rows of each class (pos, neg) per distinct score s."""
    keys = list(keys)
    cum = cumulative_from_top(counts, keys=keys)
    # Negatives strictly below s = all negatives - negatives at or above s.
    grouped = cum.groupBy(*keys) if keys else cum
    agg = grouped.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                  F.sum(F.col("pos") * (F.col("neg") * 0.5)).alias("_ties"),
                  F.sum(F.col("pos").cast("double") * F.col("cum_neg")).alias("_above_or_eq"))
    # pairs won = sum pos_s * (N - cum_neg_s) + 0.5 * sum pos_s * neg_s
    won = F.col("P").cast("double") * F.col("N") - F.col("_above_or_eq") + F.col("_ties")
    return agg.select(*keys, F.try_divide(won, (F.col("P") * F.col("N")).cast("double")).alias("auc"),
                      F.col("P").cast("bigint").alias("n_pos"), F.col("N").cast("bigint").alias("n_neg"))


def metrics_of_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """roc_auc (rank), f1, precision and recall at 0.5 per key, from counts (keys..., s, pos, neg) that
    may name a score several times."""
    counts = counts.groupBy(*keys, "s").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    above = F.col("s") > 0.5
    hard = counts.groupBy(*keys).agg(*(F.coalesce(F.sum(F.when(side, F.col(c))), F.lit(0)).alias(name)
                                       for name, side, c in (("tn", ~above, "neg"), ("fp", above, "neg"),
                                                             ("fn", ~above, "pos"), ("tp", above, "pos"))))
    hard = hard.select(*keys, *_metric_columns(*map(F.col, ("tn", "fp", "fn", "tp"))))
    return (hard.drop("roc_auc").join(auc_of_counts(counts, keys).withColumnRenamed("auc", "roc_auc"), keys)
            .select(*keys, "roc_auc", "f1", "precision", "recall"))
