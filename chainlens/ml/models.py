"""The eight classifier presets of illicit addresses.

Every model is fitted on (oversampled) training rows whose features are
standardised by the mean and population std of those rows, and scores other
rows with the same scaling.  ``predict`` adds ``probability`` (class 1).

* decision tree, random forest and gradient boosting are Spark MLlib tree ensembles;
* regularised boosting takes Newton steps with L1 and L2 weights on leaf values (``tree_grid``);
* logistic regression is MLlib with the inverse strength C mapped to regParam;
* Gaussian naive Bayes is one grouped aggregate of class moments and a
  log-likelihood column expression (MLlib's variant has no variance smoothing);
* AdaBoost (SAMME) grows one decision stump per round from weighted class
  totals per (feature, threshold bin), summed over cached per-partition blocks;
* kNN compares blocks of training and scored rows pairwise in cogroup tasks
  and keeps the k nearest per scored row with a window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.ml.prep import apply_scaling, scaler_stats
from chainlens.ml.tree_grid import TreeModel, boosted_probability, fit_boosted
from chainlens.operators.feature_table import FEATURES, TARGET
from chainlens.session import checkpoint_root

# Feature subsets of the naive Bayes, logistic-regression and kNN presets.
NB_FEATURES = (
    "darknet_markets", "lifetime", "min_addresses_per_transaction_sender",
    "max_addresses_per_transaction_receiver", "std_addresses_per_transaction_receiver",
    "mean_addresses_per_transaction", "min_addresses_per_transaction", "std_addresses_per_transaction",
    "mean_time_diff_transaction", "concentration_addresses",
)
LR_FEATURES = (
    "count_transactions_receiver", "count_transactions_s_equal_r", "min_transaction_value",
    "max_transaction_value", "std_transaction_value", "min_transaction_value_sender",
    "max_transaction_value_sender", "std_transaction_value_sender", "min_transaction_value_receiver",
    "max_transaction_value_receiver", "std_transaction_value_receiver", "mean_balance", "std_balance",
    "min_addresses_per_transaction_receiver", "min_addresses_per_transaction", "transaction_volume_btc",
    "transaction_volume_receiver_btc", "transaction_volume_receiver_euro", "transaction_fee",
    "transaction_fee_receiver", "mean_transactions_receiver", "mean_transactions_s_equal_r",
    "mean_transactions_fee", "mean_transactions_fee_sender", "mean_transactions_fee_receiver",
    "mean_transactions_volume", "mean_transactions_volume_sender", "mean_transactions_volume_receiver",
    "concentration_addresses_receiver",
)
KNN_FEATURES = (
    "count_transactions_receiver", "count_transactions_s_equal_r",
    "max_addresses_per_transaction_receiver", "transaction_fee_sender",
)

MODEL_NAMES = ("decision_tree", "gaussian_nb", "logistic_regression", "knn", "random_forest",
               "adaboost", "gradient_boosting", "regularised_boosting")

# Preset parameters of each model.
PRESETS: dict[str, dict] = {
    "decision_tree": {"max_depth": 18, "max_features": 30},
    "gaussian_nb": {"var_smoothing": 0.000285, "features": NB_FEATURES},
    "logistic_regression": {"C": 2.0, "l1_ratio": 0.0, "features": LR_FEATURES},
    "knn": {"k": 3, "weights": "distance", "features": KNN_FEATURES},
    "random_forest": {"n_trees": 100, "max_depth": 18, "max_features": 10},
    "adaboost": {"rounds": 250, "learning_rate": 0.9},
    "gradient_boosting": {"n_trees": 200, "max_depth": 9, "learning_rate": 0.3, "max_features": 10},
    "regularised_boosting": {"n_trees": 100, "max_depth": 9, "learning_rate": 0.7, "min_gain": 0.3,
                             "l1": 0.3, "l2": 0.6},
}

# Models that searches grow together (``tree_grid``).
TREE_MODELS = ("decision_tree", "random_forest", "adaboost", "gradient_boosting", "regularised_boosting")

# Rows per kNN block: one task compares at most one training and one scored block.
KNN_BLOCK_ROWS = 20_000


def _p1(col: str = "probability"):
    return vector_to_array(F.col(col))[1]


@dataclass
class FittedModel:
    """A fitted classifier with its feature list and scaling."""

    name: str
    features: tuple[str, ...]
    stats: dict[str, tuple[float, float]]
    scorer: object
    extra: dict = field(default_factory=dict)

    def predict(self, df: DataFrame) -> DataFrame:
        """Adds ``probability`` of class 1 to ``df``."""
        scaled = apply_scaling(df.select("address", TARGET, *self.features), self.stats)
        scored = self.scorer(scaled).select("address", "probability").dropDuplicates(["address"])
        return df.join(scored, "address", "inner")


def _mllib(name: str, estimator, features: tuple[str, ...], train: DataFrame,
           stats: dict[str, tuple[float, float]]) -> FittedModel:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    model: PipelineModel = Pipeline(stages=[assembler, estimator]).fit(apply_scaling(train, stats))

    def scorer(scaled: DataFrame) -> DataFrame:
        out = model.transform(scaled)
        return out.select("address", _p1("probability").alias("probability"))

    return FittedModel(name, features, stats, scorer, {"pipeline": model})


def tree_model(name: str, params: dict | None = None) -> TreeModel:
    """Settings of a tree preset, overridden by ``params``."""
    p = {**PRESETS[name], **(params or {})}
    if name == "adaboost":
        return TreeModel("stumps", p["rounds"], 1, rate=p["learning_rate"])
    if name in ("decision_tree", "random_forest"):
        return TreeModel("forest", p.get("n_trees", 1), p["max_depth"], p["max_features"],
                         sampled=name == "random_forest")
    return TreeModel("boosted", p["n_trees"], p["max_depth"], p.get("max_features"), p["learning_rate"],
                     p.get("l1", 0.0), p.get("l2", 0.0), p.get("min_gain", 0.0))


def fit_regularised(train: DataFrame, features: tuple[str, ...], stats, model: TreeModel, seed: int) -> FittedModel:
    """Boosted trees with penalties on leaf values."""
    columns = list(features)
    cuts, trees = fit_boosted(apply_scaling(train, stats), model, features, seed)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"address": frame["address"], "probability": boosted_probability(
                frame[columns].to_numpy(float), cuts, trees)})

    def scorer(scaled_df: DataFrame) -> DataFrame:
        return scaled_df.select("address", *columns).mapInPandas(score, "address string, probability double")

    return FittedModel("regularised_boosting", features, stats, scorer, {"trees": trees})


def _estimator(name: str, params: dict, seed: int, n_rows: int):
    common = {"featuresCol": "features", "labelCol": TARGET, "seed": seed}
    if name == "decision_tree":
        return RandomForestClassifier(numTrees=1, bootstrap=False, subsamplingRate=1.0,
                                      maxDepth=params["max_depth"],
                                      featureSubsetStrategy=str(params["max_features"]), **common)
    if name == "random_forest":
        return RandomForestClassifier(numTrees=params["n_trees"], maxDepth=params["max_depth"],
                                      featureSubsetStrategy=str(params["max_features"]), **common)
    if name == "gradient_boosting":
        return GBTClassifier(maxIter=params["n_trees"], maxDepth=params["max_depth"],
                             stepSize=params["learning_rate"],
                             featureSubsetStrategy=str(params["max_features"]), lossType="logistic", **common)
    if name == "logistic_regression":
        return LogisticRegression(featuresCol="features", labelCol=TARGET, maxIter=1000,
                                  regParam=1.0 / (params["C"] * max(n_rows, 1)),
                                  elasticNetParam=params.get("l1_ratio", 0.0), standardization=False)
    raise ValueError(name)


@dataclass
class ClassMoments:
    """Per-class row counts, means and population variances of scaled features."""

    counts: dict[int, int]
    means: dict[int, dict[str, float]]
    variances: dict[int, dict[str, float]]
    overall_variance: dict[str, float]


def class_moments(scaled: DataFrame, features: tuple[str, ...] | list[str]) -> ClassMoments:
    """Two small aggregates: moments per class and the overall variance of every feature."""
    overall = scaled.agg(*[F.var_pop(c).alias(f"o_{i}") for i, c in enumerate(features)]).first()
    rows = scaled.groupBy(TARGET).agg(F.count(F.lit(1)).alias("_n"),
                                      *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(features)],
                                      *[F.var_pop(c).alias(f"v_{i}") for i, c in enumerate(features)]).collect()
    return ClassMoments(
        {int(r[TARGET]): r["_n"] for r in rows},
        {int(r[TARGET]): {c: float(r[f"m_{i}"]) for i, c in enumerate(features)} for r in rows},
        {int(r[TARGET]): {c: float(r[f"v_{i}"] or 0.0) for i, c in enumerate(features)} for r in rows},
        {c: (overall[f"o_{i}"] or 0.0) for i, c in enumerate(features)})


def nb_classes(moments: ClassMoments, features: tuple[str, ...], var_smoothing: float):
    """(classes, epsilon) of a Gaussian naive Bayes over ``features``.

    Variances are smoothed by var_smoothing x the largest overall feature variance.
    """
    epsilon = var_smoothing * max(moments.overall_variance[c] for c in features)
    total = sum(moments.counts.values())
    classes = {cls: (math.log(n / total), [moments.means[cls][c] for c in features],
                     [moments.variances[cls][c] + epsilon for c in features])
               for cls, n in moments.counts.items()}
    return classes, epsilon


def nb_log_joint(x: np.ndarray, classes: dict) -> list[np.ndarray]:
    """Log of prior times density of both classes, for rows of scaled feature values."""
    joint = [np.full(len(x), -np.inf), np.full(len(x), -np.inf)]
    for cls, (prior, means, variances) in classes.items():
        v = np.maximum(variances, 1e-300)
        joint[cls] = prior - 0.5 * (np.log(2 * np.pi * v) + (x - means) ** 2 / v).sum(1)
    return joint


def nb_probability(classes, features: tuple[str, ...]):
    """Column expression of the class-1 probability from per-class normal log densities."""
    def log_joint(cls: int):
        if cls not in classes:
            return F.lit(float("-inf"))
        prior, means, variances = classes[cls]
        expr = F.lit(prior)
        for c, m, v in zip(features, means, variances):
            v = max(v, 1e-300)
            expr = expr - F.lit(0.5 * math.log(2 * math.pi * v)) - (F.col(c) - F.lit(m)) ** 2 / F.lit(2 * v)
        return expr

    return F.lit(1.0) / (F.lit(1.0) + F.exp(log_joint(0) - log_joint(1)))


def fit_gaussian_nb(train: DataFrame, features: tuple[str, ...], stats, var_smoothing: float) -> FittedModel:
    """Per-class normal densities; variances smoothed by var_smoothing x the largest feature variance."""
    classes, epsilon = nb_classes(class_moments(apply_scaling(train, stats), features), features, var_smoothing)
    probability = nb_probability(classes, features)

    def scorer(scaled_df: DataFrame) -> DataFrame:
        return scaled_df.select("address", probability.alias("probability"))

    return FittedModel("gaussian_nb", features, stats, scorer, {"classes": classes, "epsilon": epsilon})


def knn_training_blocks(train: DataFrame, features: tuple[str, ...] | list[str], stats,
                        block_rows: int = KNN_BLOCK_ROWS) -> tuple[DataFrame, int, int]:
    """Scaled training rows hashed into blocks of about ``block_rows`` rows, checkpointed.

    Returns (rows (t_address, t_label, features..., tb), row count, block count).
    """
    checkpoint_root(train.sparkSession)
    scaled = apply_scaling(train.select("address", TARGET, *features), stats).select(
        F.col("address").alias("t_address"), F.col(TARGET).cast("double").alias("t_label"), *features)
    n = scaled.count()
    n_blocks = max(1, math.ceil(n / block_rows))
    blocks = scaled.withColumn("tb", F.pmod(F.xxhash64("t_address"), F.lit(n_blocks)).cast("int")).checkpoint()
    return blocks, n, n_blocks


def _smallest(distances: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the k smallest numbers of each row, in order; among equal ones the first
    comes first. ``distances`` is used up."""
    rows = np.arange(len(distances))
    places = np.empty((len(distances), k), dtype=np.int64)
    values = np.empty((len(distances), k))
    for i in range(k):
        places[:, i] = distances.argmin(axis=1)
        values[:, i] = distances[rows, places[:, i]]
        distances[rows, places[:, i]] = np.inf
    return places, values


def knn_probabilities(train_blocks: DataFrame, n_train_blocks: int, query: DataFrame,
                      subsets: list[tuple[str, ...]], k: int, weights: str = "distance",
                      block_rows: int = KNN_BLOCK_ROWS,
                      votes: list[tuple[int, str]] | None = None, query_rows: int | None = None,
                      within: tuple[str, ...] = ()) -> DataFrame:
    """(subset, address, probability): kNN vote of every scaled query row for each feature subset.

    With ``votes`` (a list of (k, weighting) settings) the result is
    (subset, setting, address, probability): the nearest max(k) rows are found
    once and every setting votes over its own first k of them.

    Every (training block, query block) pair is one cogroup task that keeps,
    per subset, the k nearest training rows of each query row (ties by
    training address); a window over the at most k x blocks candidates of a
    (subset, query row) keeps the overall k nearest.  No task holds more than
    two blocks, and no row passes through the driver.  Scoring several subsets
    in one pass serves feature selection.  ``query_rows``: their number, if known.
    Rows meet only training rows with equal values in the columns ``within``,
    such as the fold that an address is held out in.
    """
    settings = votes or [(k, weights)]
    if any(w not in ("distance", "uniform") for _, w in settings):
        raise ValueError(f"unknown kNN weighting in {settings!r}")
    k = max(kk for kk, _ in settings)
    columns = list(dict.fromkeys(c for subset in subsets for c in subset))
    # Features that all subsets begin with: their part of a distance is computed once.
    first = tuple(subsets[0])
    shared = first[:max(i for i in range(len(first) + 1) if all(tuple(s[:i]) == first[:i] for s in subsets))]
    query = query.select("address", *within, *columns).dropDuplicates(["address"])
    n_query_blocks = max(1, math.ceil((query.count() if query_rows is None else query_rows) / block_rows))

    def nearest(train_pdf: pd.DataFrame, query_pdf: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"subset": [], "address": [], "t_address": [], "distance": [], "t_label": []})
        if train_pdf.empty or query_pdf.empty:
            return empty
        train_pdf = train_pdf.sort_values("t_address", kind="stable")
        ys = train_pdf["t_label"].to_numpy(dtype=np.float64)
        ids = train_pdf["t_address"].to_numpy()
        addresses = query_pdf["address"].to_numpy()
        kk = min(k, len(train_pdf))
        xs = {c: train_pdf[c].to_numpy(dtype=np.float64) for c in columns}
        qs = {c: query_pdf[c].to_numpy(dtype=np.float64)[:, None] for c in columns}
        parts = []
        # Bound the (query chunk x training rows) distances.
        chunk = max(1, 500_000 // len(ids))
        for start in range(0, len(addresses), chunk):
            rows = slice(start, start + chunk)

            def add_squares(total: np.ndarray, names: tuple[str, ...]) -> np.ndarray:
                for c in names:
                    total = total + (qs[c][rows] - xs[c]) ** 2
                return total

            base = add_squares(np.zeros((len(addresses[rows]), len(ids))), shared)
            for si, subset in enumerate(subsets):
                idx, d = _smallest(np.sqrt(add_squares(base, subset[len(shared):])), kk)
                parts.append(pd.DataFrame({
                    "subset": si, "address": np.repeat(addresses[rows], kk), "t_address": ids[idx].ravel(),
                    "distance": d.ravel(), "t_label": ys[idx].ravel()}))
        return pd.concat(parts, ignore_index=True) if parts else empty

    schema = "subset int, address string, t_address string, distance double, t_label double"
    query_rep = (query.withColumn("qb", F.pmod(F.xxhash64("address"), F.lit(n_query_blocks)).cast("int"))
                 .withColumn("tb", F.explode(F.sequence(F.lit(0), F.lit(n_train_blocks - 1)))))
    train_rep = train_blocks.withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1))))
    candidates = (train_rep.groupBy("tb", "qb", *within)
                  .cogroup(query_rep.groupBy("tb", "qb", *within))
                  .applyInPandas(nearest, schema))
    rank = F.row_number().over(Window.partitionBy("subset", "address").orderBy("distance", "t_address"))
    top = candidates.withColumn("_rank", rank).where(F.col("_rank") <= k)
    # Each setting sees its own first k rows; one aggregate serves all settings.
    grid = F.explode(F.array(*[F.struct(F.lit(i).alias("setting"), F.lit(kk).alias("_k"),
                                        F.lit(w == "uniform").alias("_uniform"))
                               for i, (kk, w) in enumerate(settings)])).alias("g")
    top = top.select("*", grid).select("*", "g.*").drop("g").where(F.col("_rank") <= F.col("_k"))
    exact = F.col("distance") == 0
    cast = top.groupBy("subset", "setting", "address").agg(
        F.first("_uniform").alias("_uniform"),
        F.avg("t_label").alias("_mean"),
        F.count(F.when(exact, 1)).alias("_n_exact"),
        F.sum(F.when(exact, F.col("t_label"))).alias("_y_exact"),
        F.sum(F.when(~exact, F.col("t_label") / F.col("distance"))).alias("_y_weighted"),
        F.sum(F.when(~exact, 1.0 / F.col("distance"))).alias("_weight"))
    probability = (F.when(F.col("_uniform"), F.col("_mean"))
                   .when(F.col("_n_exact") > 0, F.col("_y_exact") / F.col("_n_exact"))
                   .otherwise(F.col("_y_weighted") / F.col("_weight")))
    keys = ["subset", "setting"] if votes else ["subset"]
    return cast.select(*keys, "address", probability.alias("probability"))


def fit_knn(train: DataFrame, features: tuple[str, ...], stats, k: int,
            block_rows: int = KNN_BLOCK_ROWS, weights: str = "distance") -> FittedModel:
    """Exact k nearest neighbours; votes weighted 1/distance (an exact match takes all
    weight), or equal with ``weights="uniform"``.  Scoring is ``knn_probabilities``:
    block pairs in cogroup tasks, then a window per scored row.
    """
    if weights not in ("distance", "uniform"):
        raise ValueError(f"unknown kNN weighting {weights!r}")
    train_blocks, n, n_train_blocks = knn_training_blocks(train, features, stats, block_rows)

    def scorer(scaled_df: DataFrame) -> DataFrame:
        return knn_probabilities(train_blocks, n_train_blocks, scaled_df, [tuple(features)], k, weights,
                                 block_rows).select("address", "probability")

    return FittedModel("knn", features, stats, scorer,
                       {"n_train": n, "train_blocks": n_train_blocks, "block_rows": block_rows, "weights": weights})


def _stump_bins(scaled: DataFrame, features: tuple[str, ...], n_bins: int) -> list[list[float]]:
    probs = [i / n_bins for i in range(1, n_bins)]
    cuts = scaled.approxQuantile(list(features), probs, 0.001)
    return [sorted(set(c)) for c in cuts]


def fit_adaboost(train: DataFrame, features: tuple[str, ...], stats, rounds: int, learning_rate: float,
                 n_bins: int = 32, checkpoint_every: int = 25, rows_per_block: int = 50_000) -> FittedModel:
    """SAMME boosting of decision stumps over quantile-binned features.

    The training rows are held as cached numpy blocks, one per partition.
    Each round is one narrow job: every block returns its weighted class totals
    per (feature, bin), a tree reduction sums them (features x bins x 2 numbers
    reach the driver), the best threshold and polarity are read off the
    cumulative totals, and the next round's blocks carry the updated weights.
    Blocks are checkpointed to the shared checkpoint folder every
    ``checkpoint_every`` rounds so lineage stays short.
    """
    checkpoint_root(train.sparkSession)

    # Per-partition helpers are closures so they travel to the executors by value.
    def block_of(rows, cuts, n_features):
        data = [(r[0], r[1:]) for r in rows]
        if not data:
            return []
        y = np.array([d[0] for d in data], dtype=np.float64)
        x = np.array([d[1] for d in data], dtype=np.float64).reshape(len(data), n_features)
        bins = np.zeros(x.shape, dtype=np.int32)
        for f in range(n_features):
            if cuts[f]:
                bins[:, f] = np.searchsorted(np.asarray(cuts[f]), x[:, f], side="left")
        return [(bins, y, np.ones(len(y)))]

    def block_histogram(block, n_bins):
        bins, y, w = block
        out = np.zeros((bins.shape[1], n_bins, 2))
        for f in range(bins.shape[1]):
            idx = bins[:, f] * 2 + y.astype(np.int64)
            out[f] = np.bincount(idx, weights=w, minlength=n_bins * 2).reshape(n_bins, 2)
        return out

    def reweighted(block, f, j, polarity, alpha, total):
        bins, y, w = block
        pred = (bins[:, f] > j).astype(np.float64)
        if polarity == 0:
            pred = 1.0 - pred
        # Relative weights: right rows shrink, and the total stays 1, so nothing overflows.
        return bins, y, w * np.exp(-alpha * (pred == y)) / total

    scaled = apply_scaling(train, stats).select(F.col(TARGET).cast("double"), *features)
    cuts = _stump_bins(scaled, features, n_bins)
    width = max(len(c) for c in cuts) + 1
    n_features = len(features)
    n_rows = scaled.count()
    n_blocks = max(1, min(scaled.rdd.getNumPartitions(), math.ceil(n_rows / rows_per_block)))
    blocks = scaled.rdd.coalesce(n_blocks).mapPartitions(lambda rows: block_of(rows, cuts, n_features)).cache()
    stumps: list[tuple[int, int, int, float]] = []
    previous = None
    for r in range(rounds if not blocks.isEmpty() else 0):
        hist = blocks.map(lambda b: block_histogram(b, width)).treeReduce(np.add)
        if previous is not None:
            previous.unpersist()
        best = _best_stump(hist, cuts)
        if best is None:
            break
        f, j, polarity, err = best
        err = min(max(err, 1e-12), 1 - 1e-12)
        if err >= 0.5:
            break
        alpha = learning_rate * math.log((1 - err) / err)
        stumps.append((f, j, polarity, alpha))
        if err <= 1e-12:
            break
        previous = blocks
        total = float(hist[0].sum())
        blocks = blocks.map(lambda b, s=(f, j, polarity, alpha, total): reweighted(b, *s)).cache()
        if (r + 1) % checkpoint_every == 0:
            blocks.checkpoint()
    blocks.unpersist()

    def scorer(scaled_df: DataFrame) -> DataFrame:
        if not stumps:
            return scaled_df.select("address", F.lit(0.5).alias("probability"))
        total_alpha = sum(a for *_, a in stumps)
        # A row's bin lies right of cut j exactly if its value does. Stumps on the same cut add up.
        weights: dict[tuple[int, int], float] = {}
        for f, j, polarity, alpha in stumps:
            weights[f, j] = weights.get((f, j), 0.0) + (alpha if polarity == 1 else -alpha)
        votes = F.array(*[F.when(F.col(features[f]) > F.lit(cuts[f][j]), w).otherwise(-w)
                          for (f, j), w in weights.items()])
        decision = F.aggregate(votes, F.lit(0.0), lambda a, b: a + b) / F.lit(total_alpha)
        return scaled_df.select("address", (F.lit(1.0) / (F.lit(1.0) + F.exp(-decision))).alias("probability"))

    return FittedModel("adaboost", features, stats, scorer, {"stumps": stumps, "cuts": cuts})


def _best_stump(hist: np.ndarray, cuts: list[list[float]]):
    """Lowest weighted error over every (feature, cut, polarity) of a (features, bins, 2) histogram."""
    totals = hist[0].sum(axis=0)
    total = float(totals.sum())
    if total <= 0:
        return None
    best = None
    for f in range(hist.shape[0]):
        left = np.cumsum(hist[f], axis=0)
        for j in range(len(cuts[f])):
            left0, left1 = left[j]
            right0, right1 = totals[0] - left0, totals[1] - left1
            for polarity, err in ((1, left1 + right0), (0, left0 + right1)):
                cand = (float(err) / total, f, j, polarity)
                if best is None or cand < best:
                    best = cand
    if best is None:
        return None
    err, f, j, polarity = best
    return f, j, polarity, err


def fit_model(name: str, train: DataFrame, seed: int = 190, params: dict | None = None,
              features: tuple[str, ...] | None = None) -> FittedModel:
    """Fit preset ``name`` (overridden by ``params``) on training rows with all feature columns."""
    p = {**PRESETS[name], **(params or {})}
    feats = tuple(features or p.get("features") or FEATURES)
    stats = scaler_stats(train, feats)
    if name == "gaussian_nb":
        return fit_gaussian_nb(train, feats, stats, p["var_smoothing"])
    if name == "knn":
        return fit_knn(train, feats, stats, p["k"], weights=p.get("weights", "distance"))
    if name == "adaboost":
        return fit_adaboost(train, feats, stats, p["rounds"], p["learning_rate"])
    if name == "regularised_boosting":
        return fit_regularised(train, feats, stats, tree_model(name, params), seed)
    n_rows = train.count() if name == "logistic_regression" else 0
    return _mllib(name, _estimator(name, p, seed, n_rows), feats, train, stats)


def feature_importances(model: FittedModel) -> list[tuple[str, float]]:
    """Normalised impurity importances of a tree-ensemble model, by feature name."""
    pipeline: PipelineModel = model.extra["pipeline"]
    values = pipeline.stages[-1].featureImportances.toArray()
    total = float(values.sum()) or 1.0
    return [(f, float(v) / total) for f, v in zip(model.features, values)]
