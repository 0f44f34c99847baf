"""Model-search queries: cleaned features, splits, oversampling, classifiers and CV.

The feature table of a period is computed and written once per session (a
cut in the lineage in the shared checkpoint folder); every learning query of
that period reads the written table.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.ml import metrics, prep
from chainlens.ml.logistic_grid import Logistic, LogisticRows
from chainlens.ml.stacking import DEFAULT_WORKERS, column_of, parallel_map
from chainlens.ml.models import (
    LR_FEATURES,
    MODEL_NAMES,
    PRESETS,
    TREE_MODELS,
    FittedModel,
    class_moments,
    fit_model,
    knn_probabilities,
    knn_training_blocks,
    nb_classes,
    nb_log_joint,
    tree_model,
)
from chainlens.ml.tree_grid import score_models
from chainlens.operators.feature_table import FEATURES, TARGET
from chainlens.plans.features import feature_table
from chainlens.session import checkpoint_root, work_folder, work_root, written
from chainlens.sources.tables import input_version

_WRITTEN: dict[tuple, str] = {}


def clean_features(spark: SparkSession, folder: str, period: int = 1, population: str = "selected") -> DataFrame:
    """Cleaned feature table of a period (written once per session, and again if its input changes)."""
    key = (work_root(spark), folder, input_version(spark, folder), period, population)
    if key not in _WRITTEN:
        path = work_folder(spark, f"clean_features_p{period}")
        prep.clean_features(feature_table(spark, folder, period, population)).write.mode("overwrite").parquet(path)
        _WRITTEN[key] = path
    return spark.read.parquet(_WRITTEN[key])


def _split(spark: SparkSession, folder: str, period: int, seed: int) -> DataFrame:
    key = (work_root(spark), folder, input_version(spark, folder), period, "split", seed)
    if key not in _WRITTEN:
        path = work_folder(spark, f"split_p{period}")
        prep.stratified_split(clean_features(spark, folder, period), seed).write.mode("overwrite").parquet(path)
        _WRITTEN[key] = path
    return spark.read.parquet(_WRITTEN[key])


def stratified_split(spark: SparkSession, folder: str, period: int = 1, seed: int = prep.DEFAULT_SEED) -> DataFrame:
    return _split(spark, folder, period, seed).select("address", TARGET, "split")


def train_rows(spark: SparkSession, folder: str, period: int = 1, seed: int = prep.DEFAULT_SEED) -> DataFrame:
    return _split(spark, folder, period, seed).where(F.col("split") == "train").drop("split")


def test_rows(spark: SparkSession, folder: str, period: int = 1, seed: int = prep.DEFAULT_SEED) -> DataFrame:
    return _split(spark, folder, period, seed).where(F.col("split") == "test").drop("split")


def upsample_factor(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    return prep.upsample_factor(train_rows(spark, folder, period))


def oversampling_copies(rows: DataFrame, seed: int = prep.DEFAULT_SEED) -> DataFrame:
    """(address, illicit, copies) of the rows with the illicit class oversampled to the target share."""
    n0, n1 = prep.class_sizes(rows)
    factor, _ = prep.upsample_factor_of(n0, n1)
    return prep.upsample_copies(rows, factor or 1.0, seed)


def minority_upsampling(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    return oversampling_copies(train_rows(spark, folder, period))


def upsampled_full_set(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    return oversampling_copies(clean_features(spark, folder, period))


def stratified_folds(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    return prep.stratified_folds(train_rows(spark, folder, period)).select("address", TARGET, "fold")


def no_skill_baseline(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    df = clean_features(spark, folder, period)
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col(TARGET) == 1, 1)).alias("positives"))
    return agg.select(F.col("n").cast("bigint"), F.col("positives").cast("bigint"),
                      F.try_divide(F.col("positives").cast("double"), F.col("n").cast("double")).alias("baseline"))


def fit_upsampled(name: str, rows: DataFrame, seed: int = prep.DEFAULT_SEED, params: dict | None = None,
                  features: tuple[str, ...] | None = None) -> FittedModel:
    """Oversample the illicit rows of ``rows`` and fit preset ``name`` on them."""
    expanded = prep.expand_copies(rows, oversampling_copies(rows, seed))
    return fit_model(name, expanded, seed, params, features)


def scored(model: FittedModel, rows: DataFrame, cut: float = 0.5) -> DataFrame:
    """(address, illicit, probability, prediction) of ``rows``."""
    out = model.predict(rows.select("address", TARGET, *model.features))
    return out.select("address", F.col(TARGET).cast("int").alias(TARGET), "probability",
                      (F.col("probability") > cut).cast("int").alias("prediction"))


def _model_query(name: str):
    def query(spark: SparkSession, folder: str, period: int = 1, seed: int = prep.DEFAULT_SEED) -> DataFrame:
        model = fit_upsampled(name, train_rows(spark, folder, period, seed), seed)
        return scored(model, test_rows(spark, folder, period, seed))

    query.__name__ = f"{name}_model"
    query.__doc__ = (f"Fit the {name.replace('_', ' ')} preset on the oversampled training rows of a period "
                     f"and score its test rows: (address, illicit, probability, prediction).")
    return query


decision_tree_model = _model_query("decision_tree")
gaussian_nb_model = _model_query("gaussian_nb")
logistic_regression_model = _model_query("logistic_regression")
knn_model = _model_query("knn")
random_forest_model = _model_query("random_forest")
adaboost_model = _model_query("adaboost")
gradient_boosting_model = _model_query("gradient_boosting")
regularised_boosting_model = _model_query("regularised_boosting")


def score_metrics(scored_rows: DataFrame) -> dict[str, float]:
    """roc_auc (rank), f1, precision and recall of one scored set, as driver scalars."""
    hard = metrics.confusion_counts(scored_rows).first()
    auc = metrics.rank_auc(scored_rows).first()["auc"]
    return {"roc_auc": auc, "f1": hard["f1"], "precision": hard["precision"], "recall": hard["recall"]}


def cross_validate(spark: SparkSession, rows_with_folds: DataFrame, name: str, seed: int = prep.DEFAULT_SEED,
                   params: dict | None = None, features: tuple[str, ...] | None = None,
                   n_folds: int = prep.N_FOLDS) -> list[dict]:
    """Per fold: fit on the other folds (oversampled), score both parts."""
    out = []
    for k in range(n_folds):
        fit_rows = rows_with_folds.where(F.col("fold") != k).drop("fold")
        held = rows_with_folds.where(F.col("fold") == k).drop("fold")
        model = fit_upsampled(name, fit_rows, seed, params, features)
        for part, part_rows in (("train", fit_rows), ("test", held)):
            m = score_metrics(scored(model, part_rows))
            out.append({"fold": k, "part": part, **m})
    return out


class FoldScores:
    """Cross-validated fits over one set of rows. Each (model, setting, features) is fitted once per
    fold, on rows oversampled once, and whoever asks again gets the stored probabilities."""

    def __init__(self, rows: DataFrame, seed: int = prep.DEFAULT_SEED, n_folds: int = prep.N_FOLDS,
                 workers: int = DEFAULT_WORKERS) -> None:
        self.seed, self.n_folds, self.workers = seed, n_folds, workers
        folds = written(prep.stratified_folds(rows, seed, n_folds), "folds")
        # How often each row counts in the training part of each fold.
        drawn = parallel_map(lambda k: written(oversampling_copies(
            folds.where(F.col("fold") != k), seed).select("address", F.col("copies").alias(f"in{k}")), "copies"),
            range(n_folds), workers)
        table = reduce(lambda left, right: left.join(right, "address", "left"), drawn, folds)
        counts = [F.coalesce(f"in{k}", F.lit(0)).cast("double") for k in range(n_folds)]
        self.table = written(table.select(*folds.columns, F.array(*counts).alias("copies")), "oversampled")
        self.rows = self.table.drop("copies")
        self._probabilities: dict[tuple, DataFrame] = {}
        self._lock = threading.Lock()

    def _training(self, fold: int) -> DataFrame:
        times = F.sequence(F.lit(1), F.col("copies")[fold].cast("int"))
        return (self.table.where(F.col("copies")[fold] > 0).withColumn("_copy", F.explode(times))
                .drop("_copy", "copies", "fold"))

    @staticmethod
    def _key(name: str, params: dict | None = None, features: tuple[str, ...] | None = None) -> tuple:
        return name, json.dumps({**PRESETS[name], **(params or {})}, sort_keys=True), features

    def grow_trees(self, names: Iterable[str]) -> None:
        """Fit the tree presets among ``names`` together."""
        with self._lock:
            names = [x for x in names if x in TREE_MODELS and self._key(x) not in self._probabilities]
            if not names:
                return
            scores = written(score_models(self.table, [tree_model(x) for x in names], FEATURES, self.n_folds,
                                          self.seed, by_row=True), "tree_scores")
            for i, x in enumerate(names):
                self._probabilities[self._key(x)] = (
                    scores.where(F.col("setting") == i).withColumnRenamed("fold", "held")
                    .join(self.rows.select("address", TARGET, "fold"), "address")
                    .select("address", TARGET, "fold", "held", "probability"))

    def probabilities(self, name: str, params: dict | None = None,
                      features: tuple[str, ...] | None = None) -> DataFrame:
        """(address, illicit, fold, held, probability): every row scored by the model of each fold;
        a model has not seen the rows whose fold is ``held``."""
        key = self._key(name, params, features)
        if not params and not features:
            self.grow_trees([name])
        if key not in self._probabilities:
            def score(fold: int) -> DataFrame:
                model = fit_model(name, self._training(fold), self.seed, params, features)
                return written(model.predict(self.rows.select("address", TARGET, "fold", *model.features))
                               .select("address", TARGET, "fold", F.lit(fold).alias("held"), "probability"),
                               "fold_scores")

            self._probabilities[key] = reduce(
                DataFrame.unionByName, parallel_map(score, range(self.n_folds), self.workers))
        return self._probabilities[key]

    def search(self, jobs: list[tuple[str, dict]], features: dict[str, tuple[str, ...]]) -> list[list[dict]]:
        """The rows that ``cross_validate`` returns, for each (model, setting). Settings of one model
        share their passes over the data; ``features`` may name those of a model."""
        places = defaultdict(list)
        for i, (name, _) in enumerate(jobs):
            places["trees" if name in TREE_MODELS and name not in features else name].append(i)

        def rows_of(counts: DataFrame, own: list[int]) -> list[tuple[int, list[dict]]]:
            out = defaultdict(list)
            for r in metrics.metrics_of_counts(counts, ["setting", "fold", "part"]).collect():
                out[own[r["setting"]]].append({k: r[k] for k in (
                    "fold", "part", "roc_auc", "f1", "precision", "recall")})
            return list(out.items())

        def run(group: str) -> list[tuple[int, list[dict]]]:
            own = places[group]
            points, feats = [jobs[i][1] for i in own], features.get(group)
            if group == "trees" or group in TREE_MODELS:
                return rows_of(score_models(self.table, [tree_model(*jobs[i]) for i in own], feats or FEATURES,
                                            self.n_folds, self.seed), own)
            if group == "gaussian_nb":
                return list(zip(own, nb_grid_cross_validate(
                    self.rows, [{**PRESETS[group], **p}["var_smoothing"] for p in points], feats, self.seed,
                    self.n_folds)))
            if group == "knn":
                return list(zip(own, knn_grid_cross_validate(
                    self.rows, [({**PRESETS[group], **p}["k"], {**PRESETS[group], **p}["weights"])
                                for p in points], feats, self.seed, self.n_folds)))
            feats = feats or LR_FEATURES
            rows = LogisticRows(self.table, feats, self.n_folds)
            models = [Logistic(feats, p["C"], p["l1_ratio"]) for p in ({**PRESETS[group], **x} for x in points)]
            folds = [k for _ in models for k in range(self.n_folds)]
            weights = rows.fit([m for m in models for _ in range(self.n_folds)], folds)
            return rows_of(rows.scores(weights, folds, [i for i in range(len(models)) for _ in range(self.n_folds)]),
                           own)

        found = dict(x for part in parallel_map(run, list(places), self.workers) for x in part)
        return [found[i] for i in range(len(jobs))]

    def metrics(self, name: str, params: dict | None = None,
                features: tuple[str, ...] | None = None) -> list[dict]:
        """The rows that ``cross_validate`` returns."""
        scores = self.probabilities(name, params, features).select(
            TARGET, "probability", F.col("held").alias("cv_fold"),
            F.when(F.col("fold") == F.col("held"), "test").otherwise("train").alias("part"),
            (F.col("probability") > 0.5).cast("int").alias("prediction"))
        keys = ["cv_fold", "part"]
        auc = {(r["cv_fold"], r["part"]): r["auc"] for r in metrics.rank_auc(scores, keys=keys).collect()}
        return [{"fold": r["cv_fold"], "part": r["part"], "roc_auc": auc[r["cv_fold"], r["part"]],
                 "f1": r["f1"], "precision": r["precision"], "recall": r["recall"]}
                for r in metrics.confusion_counts(scores, keys=keys).orderBy(*keys).collect()]

    def out_of_fold(self, names: tuple[str, ...]) -> DataFrame:
        """(address, illicit, fold, p_<name>...): each row scored by the models that haven't seen it."""
        out = self.rows.select("address", TARGET, "fold")
        self.grow_trees(names)
        for name in names:
            own = self.probabilities(name).where(F.col("fold") == F.col("held"))
            out = out.join(own.select("address", F.col("probability").alias(column_of(name))), "address")
        return written(out, "out_of_fold")


def _summarise(spark: SparkSession, model: str, folds: list[dict]) -> list[tuple]:
    rows = []
    for part in ("train", "test"):
        for metric in ("roc_auc", "f1", "precision", "recall"):
            values = [f[metric] for f in folds if f["part"] == part and f[metric] is not None]
            mean = sum(values) / len(values) if values else None
            std = ((sum((v - mean) ** 2 for v in values) / (len(values) - 1)) ** 0.5
                   if len(values) > 1 else None)
            rows.append((model, metric, part, mean, std))
    return rows


def model_shortlist_cv(spark: SparkSession, folder: str, period: int = 1,
                       models: tuple[str, ...] = MODEL_NAMES, log: str | None = None,
                       workers: int = DEFAULT_WORKERS, folds: FoldScores | None = None) -> DataFrame:
    """Five-fold CV of the preset models: mean and sample std per (model, metric, part).

    The score rows are appended to the metrics log (``log`` folder, default one log for all
    runs in the checkpoint location) with a run id.
    """
    folds = folds or FoldScores(train_rows(spark, folder, period))
    folds.grow_trees(models)
    per_model = parallel_map(lambda name: _summarise(spark, name, folds.metrics(name)), models, workers)
    rows = [r for part in per_model for r in part]
    result = spark.createDataFrame(rows, "model string, metric string, part string, mean double, std double")
    append_metrics(spark, result, "model_shortlist_cv", log)
    return result


def cv_score_summary(spark: SparkSession, folder: str, period: int = 1,
                     models: tuple[str, ...] = MODEL_NAMES) -> DataFrame:
    """One row per metric with <model>_mean and <model>_std columns (test part)."""
    scores = model_shortlist_cv(spark, folder, period, models).where(F.col("part") == "test")
    return (scores.groupBy("metric").pivot("model", list(models))
            .agg(F.first("mean").alias("mean"), F.first("std").alias("std")))


def metrics_log(spark: SparkSession) -> str:
    """The metrics log of all runs: beside the folder that the session keeps its own files in."""
    return checkpoint_root(spark).rstrip("/").rpartition("/")[0] + "/metrics_log"


def append_metrics(spark: SparkSession, rows: DataFrame, job: str, log: str | None = None) -> str:
    """Append metric rows with job name and run id to the Parquet metrics log."""
    path = log or metrics_log(spark)
    run_id = uuid.uuid4().hex[:12]
    packed = rows.select(F.lit(job).alias("job"), F.lit(run_id).alias("run_id"),
                         F.current_timestamp().alias("logged_at"),
                         F.to_json(F.struct(*rows.columns)).alias("metrics"))
    packed.write.mode("append").parquet(path)
    return path


def holdout_evaluation(spark: SparkSession, folder: str, period: int = 1,
                       models: tuple[str, ...] = MODEL_NAMES, log: str | None = None,
                       workers: int = DEFAULT_WORKERS) -> DataFrame:
    """Test-set metrics of every preset fitted on the training rows."""
    train, test = train_rows(spark, folder, period), test_rows(spark, folder, period)
    def evaluate(name: str) -> list:
        model = fit_upsampled(name, train)
        return metrics.confusion_counts(scored(model, test)).select(F.lit(name).alias("model"), "*").collect()

    rows = [r for part in parallel_map(evaluate, models, workers) for r in part]
    result = spark.createDataFrame(rows, "model string, tn bigint, fp bigint, fn bigint, tp bigint, "
                                         "precision double, recall double, f1 double, roc_auc double")
    append_metrics(spark, result, "holdout_evaluation", log)
    return result


# The complete search space of each classifier, in this library's parameter names. Settings that make
# no model are left out: C = 0 and a learning rate of 0.
FULL_GRIDS: dict[str, list[dict]] = {
    "decision_tree": [{"max_depth": d, "max_features": f}
                      for d in (3, 5, 7, 9, 12, 15, 18, 21) for f in range(15, 61, 3)],
    # var_smoothing on a log scale from 1 down to 1e-9, 100 points.
    "gaussian_nb": [{"var_smoothing": 10.0 ** (-9.0 * i / 99)} for i in range(100)],
    "logistic_regression": [{"C": c, "l1_ratio": r}
                            for c in (0.3, 0.6, 0.9, 1.0, 2.0, 5.0, 10.0) for r in (0.0, 0.3, 0.6, 0.9, 1.0)],
    "knn": [{"k": k, "weights": w} for k in range(1, 10) for w in ("uniform", "distance")],
    "random_forest": [{"n_trees": n, "max_depth": d, "max_features": f}
                      for n in (100, 200, 300) for d in range(3, 22, 3) for f in (10, 20, 30, 40, 50, 60)],
    "adaboost": [{"rounds": r, "learning_rate": lr}
                 for r in range(1, 301, 50) for lr in (0.3, 0.6, 0.9, 1.0, 2.0, 5.0, 10.0, 50.0)],
    "gradient_boosting": [{"n_trees": n, "max_depth": d, "learning_rate": lr, "max_features": f}
                          for lr in (0.3, 0.6, 1.0, 5.0) for n in (100, 200, 300) for f in (10, 30, 60)
                          for d in (3, 6, 9)],
    "regularised_boosting": [{"n_trees": 100, "max_depth": d, "learning_rate": eta, "min_gain": g, "l1": a, "l2": b}
                             for eta in (0.1, 0.4, 0.7, 1.0) for g in (0.0, 0.3, 0.6, 1.0) for d in (3, 6, 9)
                             for a in (0.3, 0.6, 1.0, 5.0) for b in (0.3, 0.6, 1.0, 5.0)],
}


def grid_search_tuning(spark: SparkSession, folder: str, period: int = 1,
                       grids: dict[str, list[dict]] | None = None, log: str | None = None,
                       workers: int = DEFAULT_WORKERS, shared: FoldScores | None = None) -> DataFrame:
    """CV scores of every grid point per model; ``best`` marks the highest mean test recall.

    ``grids`` defaults to the complete search, ``FULL_GRIDS``.
    """
    grids = grids or FULL_GRIDS
    shared = shared or FoldScores(train_rows(spark, folder, period), workers=workers)
    jobs = [(name, point) for name, grid in grids.items() for point in grid]
    rows = [(name, json.dumps(point, sort_keys=True), metric, part, mean, std)
            for (name, point), found in zip(jobs, shared.search(jobs, {}))
            for _, metric, part, mean, std in _summarise(spark, name, found)]
    df = spark.createDataFrame(rows, "model string, params string, metric string, part string, mean double, std double")
    recall = df.where((F.col("metric") == "recall") & (F.col("part") == "test"))
    w = Window.partitionBy("model").orderBy(F.col("mean").desc_nulls_last(), F.col("params"))
    best = recall.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        "model", "params", F.lit(True).alias("best"))
    result = df.join(best, ["model", "params"], "left").withColumn("best", F.coalesce("best", F.lit(False)))
    append_metrics(spark, result, "grid_search_tuning", log)
    return result


def nb_grid_cross_validate(rows_with_folds: DataFrame, smoothings: list[float],
                           features: tuple[str, ...] | None = None, seed: int = prep.DEFAULT_SEED,
                           n_folds: int = prep.N_FOLDS) -> list[list[dict]]:
    """``cross_validate`` of Gaussian naive Bayes for every var_smoothing value at once.

    Scaling and class moments do not depend on the smoothing, so each fold is
    fitted once; every grid point becomes a probability column, and one keyed
    confusion aggregate plus one keyed rank-AUC pass score all points per part.
    Returns, per grid point, the per-fold rows ``cross_validate`` returns.
    """
    feats = tuple(features or PRESETS["gaussian_nb"]["features"])

    def score(k: int) -> DataFrame:
        fit_rows = rows_with_folds.where(F.col("fold") != k).drop("fold")
        expanded = prep.expand_copies(fit_rows, oversampling_copies(fit_rows, seed))
        stats = prep.scaler_stats(expanded, feats)
        moments = class_moments(prep.apply_scaling(expanded.select(TARGET, *feats), stats), feats)
        points = [nb_classes(moments, feats, v)[0] for v in smoothings]
        part = F.when(F.col("fold") == k, "test").otherwise("train").alias("part")
        return (prep.apply_scaling(rows_with_folds.select(F.col(TARGET).cast("int"), part, *feats), stats)
                .mapInPandas(lambda frames: _nb_scores(frames, points, k, feats),
                             "setting int, fold int, part string, s double, pos long, neg long"))

    scores = reduce(DataFrame.unionByName, parallel_map(score, range(n_folds), n_folds))
    out: list[list[dict]] = [[] for _ in smoothings]
    for r in metrics.metrics_of_counts(scores, ["setting", "fold", "part"]).collect():
        row = r.asDict()
        out[row.pop("setting")].append(row)
    return [sorted(x, key=lambda r: (r["fold"], r["part"] == "test")) for x in out]


def _nb_scores(frames: Iterator[pd.DataFrame], points: list[dict], fold: int,
               features: tuple[str, ...]) -> Iterator[pd.DataFrame]:
    """Probability of class 1 under each smoothing."""
    for frame in frames:
        x, label = frame[list(features)].to_numpy(float), frame[TARGET].to_numpy(np.int64)
        for i, classes in enumerate(points):
            joint = nb_log_joint(x, classes)
            with np.errstate(over="ignore"):
                chance = 1 / (1 + np.exp(joint[0] - joint[1]))
            yield pd.DataFrame({"setting": i, "fold": fold, "part": frame["part"], "s": chance,
                                "pos": label, "neg": 1 - label})


def knn_grid_cross_validate(rows_with_folds: DataFrame, settings: list[tuple[int, str]],
                            features: tuple[str, ...] | None = None, seed: int = prep.DEFAULT_SEED,
                            n_folds: int = prep.N_FOLDS) -> list[list[dict]]:
    """``cross_validate`` of kNN for every (k, weighting) setting at once.

    Per fold the training blocks are built once and one block-pair pass finds
    the nearest max(k) rows; every setting votes over its own first k.
    Returns, per setting, the per-fold rows ``cross_validate`` returns.
    """
    feats = tuple(features or PRESETS["knn"]["features"])
    checkpoint_root(rows_with_folds.sparkSession)

    def score(k: int) -> DataFrame:
        fit_rows = rows_with_folds.where(F.col("fold") != k).drop("fold")
        expanded = prep.expand_copies(fit_rows, oversampling_copies(fit_rows, seed))
        stats = prep.scaler_stats(expanded, feats)
        blocks, _, n_blocks = knn_training_blocks(expanded, feats, stats)
        scaled = prep.apply_scaling(rows_with_folds.select("address", *feats), stats)
        part = F.when(F.col("fold") == k, "test").otherwise("train").alias("part")
        return (knn_probabilities(blocks, n_blocks, scaled, [feats], 0, votes=settings)
                .join(rows_with_folds.select("address", F.col(TARGET).cast("long").alias("pos"), part), "address")
                .select("setting", F.lit(k).alias("fold"), "part", F.col("probability").alias("s"), "pos",
                        (1 - F.col("pos")).alias("neg")))

    scores = written(reduce(DataFrame.unionByName, parallel_map(score, range(n_folds), n_folds)), "knn_scores")
    out: list[list[dict]] = [[] for _ in settings]
    for r in metrics.metrics_of_counts(scores, ["setting", "fold", "part"]).collect():
        row = r.asDict()
        out[row.pop("setting")].append(row)
    return [sorted(x, key=lambda r: (r["fold"], r["part"] == "test")) for x in out]


def nb_candidate_f1(rows_with_folds: DataFrame, chosen: tuple[str, ...], candidates: list[str],
                    seed: int = prep.DEFAULT_SEED, var_smoothing: float | None = None,
                    n_folds: int = prep.N_FOLDS, fitted: dict | None = None) -> list[float]:
    """Mean held-out F1 of Gaussian naive Bayes on ``chosen`` + each candidate, all candidates at once.

    Scaling and class moments are per feature, so one fit per fold covers
    every candidate subset: two small aggregates give the moments of all
    features, one pass over the held-out rows scores every candidate, and one
    grouped aggregate counts their confusions.  Same numbers as fitting each
    subset on its own (``cross_validate``).  ``fitted`` keeps what a fold's fit
    found for further calls over the same rows and features.
    """
    smoothing = PRESETS["gaussian_nb"]["var_smoothing"] if var_smoothing is None else var_smoothing
    pool = sorted({*chosen, *candidates})
    fitted = {} if fitted is None else fitted

    def score(k: int) -> DataFrame:
        if k not in fitted:
            fit_rows = rows_with_folds.where(F.col("fold") != k).drop("fold")
            expanded = prep.expand_copies(fit_rows, oversampling_copies(fit_rows, seed))
            stats = prep.scaler_stats(expanded, pool)
            held = written(prep.apply_scaling(rows_with_folds.where(F.col("fold") == k)
                                              .select(F.col(TARGET).cast("int"), *pool), stats), "held-out")
            fitted[k] = class_moments(prep.apply_scaling(expanded.select(TARGET, *pool), stats), pool), held
        moments, held = fitted[k]
        subsets = [nb_classes(moments, (*chosen, cand), smoothing)[0] for cand in candidates]
        return held.mapInPandas(lambda frames: _nb_predictions(frames, subsets, chosen, candidates),
                                f"candidate int, {TARGET} int, prediction int").withColumn("fold", F.lit(k))

    folds = reduce(DataFrame.unionByName, parallel_map(score, range(n_folds), n_folds))
    return _mean_f1(folds, len(candidates), n_folds)


def _nb_predictions(frames: Iterator[pd.DataFrame], subsets: list[dict], chosen: tuple[str, ...],
                    candidates: list[str]) -> Iterator[pd.DataFrame]:
    """Class that naive Bayes predicts with each candidate; as expressions, sixty times sixty log
    densities would be more plan than data."""
    for frame in frames:
        fixed, parts = frame[list(chosen)].to_numpy(float), []
        for i, (cand, classes) in enumerate(zip(candidates, subsets)):
            x = np.c_[fixed, frame[cand].to_numpy(float)]
            joint = nb_log_joint(x, classes)
            parts.append(pd.DataFrame({"candidate": i, TARGET: frame[TARGET],
                                       "prediction": (joint[1] > joint[0]).astype(int)}))
        yield pd.concat(parts)


def knn_candidate_f1(rows_with_folds: DataFrame, chosen: tuple[str, ...], candidates: list[str],
                     seed: int = prep.DEFAULT_SEED, n_folds: int = prep.N_FOLDS,
                     fitted: dict | None = None) -> list[float]:
    """Mean held-out F1 of the kNN preset on ``chosen`` + each candidate, all candidates at once.

    The scaled training blocks and held-out rows of every fold are built once;
    one block-pair pass over all folds scores every candidate subset, and one
    grouped aggregate counts their confusions.  Same numbers as fitting each
    subset on its own.  ``fitted`` keeps the blocks for further calls over the
    same rows and features.
    """
    preset = PRESETS["knn"]
    pool = sorted({*chosen, *candidates})
    fitted = {} if fitted is None else fitted

    def prepare(k: int) -> tuple[DataFrame, DataFrame, int]:
        fit_rows = rows_with_folds.where(F.col("fold") != k).drop("fold")
        expanded = prep.expand_copies(fit_rows, oversampling_copies(fit_rows, seed))
        stats = prep.scaler_stats(expanded, pool)
        blocks, _, n_blocks = knn_training_blocks(expanded, pool, stats)
        held = prep.apply_scaling(rows_with_folds.where(F.col("fold") == k).select("address", TARGET, *pool), stats)
        return blocks.withColumn("fold", F.lit(k)), held.withColumn("fold", F.lit(k)), n_blocks

    if not fitted:
        blocks, held, n_blocks = zip(*parallel_map(prepare, range(n_folds), n_folds))
        held = written(reduce(DataFrame.unionByName, held), "held-out")
        fitted |= {"blocks": written(reduce(DataFrame.unionByName, blocks), "knn-blocks"), "held": held,
                   "n_blocks": max(n_blocks), "count": held.count()}
    held = fitted["held"]
    probs = knn_probabilities(fitted["blocks"], fitted["n_blocks"], held, [(*chosen, cand) for cand in candidates],
                              preset["k"], preset.get("weights", "distance"), query_rows=fitted["count"],
                              within=("fold",))
    return _mean_f1(probs.join(held.select("address", "fold", TARGET).dropDuplicates(["address"]), "address")
                    .select("fold", F.col("subset").alias("candidate"), TARGET,
                            (F.col("probability") > 0.5).cast("int").alias("prediction")), len(candidates), n_folds)


def _mean_f1(predictions: DataFrame, candidates: int, n_folds: int) -> list[float]:
    """Mean F1 of each candidate over the folds."""
    total = [0.0] * candidates
    for r in metrics.confusion_counts(predictions, keys=["fold", "candidate"]).collect():
        total[r["candidate"]] += r["f1"]
    return [x / n_folds for x in total]


class LogisticSteps:
    """Forward selection for the logistic-regression preset. The fits of a step start from the weights
    that the feature chosen before had."""

    def __init__(self, folds: FoldScores, pool: tuple[str, ...]) -> None:
        self.rows = LogisticRows(folds.table, tuple(pool), folds.n_folds)
        self.fitted: dict[tuple[str, ...], np.ndarray] = {}

    def candidate_f1(self, chosen: tuple[str, ...], candidates: list[str]) -> list[float]:
        """Mean held-out F1 on ``chosen`` and each candidate."""
        n, preset = self.rows.n_folds, PRESETS["logistic_regression"]
        models = [Logistic((*chosen, c), preset["C"], preset["l1_ratio"]) for c in candidates]
        folds, before = list(range(n)) * len(models), self.fitted.get(chosen)
        weights = self.rows.fit([m for m in models for _ in range(n)], folds,
                                None if before is None else np.tile(before, (len(models), 1)))
        self.fitted = {m.features: w for m, w in zip(models, weights.reshape(len(models), n, -1))}
        return self.rows.held_out_f1(weights, folds).reshape(-1, n).mean(1).tolist()


def forward_feature_selection(spark: SparkSession, folder: str, period: int = 1,
                              models: tuple[str, ...] = ("gaussian_nb", "knn", "logistic_regression"),
                              max_features: int | None = None, candidates: dict[str, tuple[str, ...]] | None = None,
                              log: str | None = None, workers: int = DEFAULT_WORKERS,
                              shared: FoldScores | None = None) -> DataFrame:
    """Greedy forward selection per model: each step adds the candidate with the best mean CV F1.

    Candidates default to all sixty features.  The search runs until the pool is used up unless
    ``max_features`` stops it earlier.  Returns one row per (model, size) with
    the chosen subset and its F1; ``best`` marks the size with the highest F1.
    """
    shared = shared or FoldScores(train_rows(spark, folder, period), workers=workers)
    folds = shared.rows.persist()

    def select(name: str) -> list[tuple]:
        pool = (candidates or {}).get(name) or FEATURES
        chosen: list[str] = []
        rows, fitted = [], {}
        linear = LogisticSteps(shared, pool) if name == "logistic_regression" else None
        for size in range(1, min(max_features or len(pool), len(pool)) + 1):
            options = [c for c in pool if c not in chosen]

            def mean_f1(cand: str, chosen=tuple(chosen)) -> float:
                res = cross_validate(spark, folds, name, features=chosen + (cand,))
                f1s = [r["f1"] for r in res if r["part"] == "test"]
                return sum(f1s) / len(f1s)

            # Candidates of a step share their passes over the data.
            if name == "gaussian_nb":
                scores = nb_candidate_f1(folds, tuple(chosen), options, fitted=fitted)
            elif name == "knn":
                scores = knn_candidate_f1(folds, tuple(chosen), options, fitted=fitted)
            elif linear:
                scores = linear.candidate_f1(tuple(chosen), options)
            else:
                scores = parallel_map(mean_f1, options, workers)
            best_score, best = max(zip(scores, options), key=lambda x: (x[0], -options.index(x[1])))
            chosen.append(best)
            rows.append((name, size, ",".join(chosen), best_score))
        return rows

    rows = [r for part in parallel_map(select, models, workers) for r in part]
    folds.unpersist()
    df = spark.createDataFrame(rows, "model string, size int, features string, f1 double")
    w = Window.partitionBy("model").orderBy(F.col("f1").desc(), F.col("size"))
    result = df.withColumn("best", F.row_number().over(w) == 1)
    append_metrics(spark, result, "forward_feature_selection", log)
    return result


def tuning_on_selected_features(spark: SparkSession, folder: str, period: int = 1,
                                models: tuple[str, ...] = ("gaussian_nb", "logistic_regression", "knn"),
                                grids: dict[str, list[dict]] | None = None, max_features: int | None = None,
                                log: str | None = None, workers: int = DEFAULT_WORKERS,
                                shared: FoldScores | None = None) -> DataFrame:
    """Full grid of each model on the features that forward selection chose for it: one row per
    (model, setting, part) with the features and the means of four metrics over the folds.

    ``best`` marks the setting with the highest recall on held-out rows. The scores of every subset
    size and of every setting go to the metrics log.
    """
    shared, grids = shared or FoldScores(train_rows(spark, folder, period), workers=workers), grids or FULL_GRIDS
    chosen = {r["model"]: tuple(r["features"].split(",")) for r in forward_feature_selection(
        spark, folder, period, models, max_features, log=log, workers=workers, shared=shared).where("best").collect()}
    jobs, rows = [(name, point) for name in models for point in grids[name]], []
    for (name, point), found in zip(jobs, shared.search(jobs, chosen)):
        means = {(part, metric): mean for _, metric, part, mean, _ in _summarise(spark, name, found)}
        rows += [(name, json.dumps(point, sort_keys=True), part, list(chosen[name]),
                  *(means[part, m] for m in ("roc_auc", "f1", "precision", "recall"))) for part in ("train", "test")]
    table = spark.createDataFrame(rows, "model string, setting string, part string, features array<string>, "
                                        "roc_auc double, f1 double, precision double, recall double")
    order = Window.partitionBy("model").orderBy(F.desc_nulls_last("recall"), "setting")
    best = (table.where("part = 'test'").withColumn("place", F.row_number().over(order)).where("place = 1")
            .select("model", "setting", F.lit(True).alias("best")))
    result = (table.join(F.broadcast(best), ["model", "setting"], "left")
              .select(*table.columns, F.coalesce("best", F.lit(False)).alias("best")))
    append_metrics(spark, result, "tuning_on_selected_features", log)
    return result


def model_search_job(spark: SparkSession, folder: str, period: int = 1, log: str | None = None,
                     workers: int = DEFAULT_WORKERS) -> DataFrame:
    """Whole model-search run of a period: cleaned features, split, oversampling, CV shortlist,
    grid search, forward selection, hold-out test and the stack search.

    Every step appends its metric rows to one metrics log; the result lists
    (step, rows) and the log location.
    """
    from chainlens.plans.evaluation import stacking_search

    log = log or metrics_log(spark)
    folds = FoldScores(train_rows(spark, folder, period))
    steps = {"no_skill_baseline": no_skill_baseline(spark, folder, period),
             "upsample_factor": upsample_factor(spark, folder, period)}

    def tune() -> dict[str, DataFrame]:
        """The steps that share fits, one after the other."""
        return {
            "model_shortlist_cv": model_shortlist_cv(spark, folder, period, log=log, workers=workers, folds=folds),
            "grid_search_tuning": grid_search_tuning(spark, folder, period, log=log, workers=workers, shared=folds),
            "stacking_search": stacking_search(spark, folder, period, log=log, workers=workers, folds=folds)}

    def select() -> dict[str, DataFrame]:
        return {
            "forward_feature_selection": forward_feature_selection(spark, folder, period, log=log, workers=workers,
                                                                   shared=folds),
            "holdout_evaluation": holdout_evaluation(spark, folder, period, log=log)}

    for part in parallel_map(lambda branch: branch(), (tune, select)):
        steps |= part
    append_metrics(spark, steps["no_skill_baseline"], "no_skill_baseline", log)
    append_metrics(spark, steps["upsample_factor"], "upsample_factor", log)
    summary = [(name, df.count()) for name, df in steps.items()]
    return spark.createDataFrame(summary, "step string, rows bigint").withColumn("log", F.lit(log))
