"""Evaluation queries: out-of-time scoring, tuned thresholds, stacks, importances, propagation.

Models are trained on period 1 and scored on period 2 where the query says
"out of time"; period-2 rows are never resampled.
"""

from __future__ import annotations

import itertools
import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.ml import metrics, prep, stacking
from chainlens.ml.logistic_grid import Logistic, LogisticRows
from chainlens.ml.models import (
    KNN_FEATURES,
    MODEL_NAMES,
    PRESETS,
    feature_importances,
    knn_probabilities,
    knn_training_blocks,
)
from chainlens.ml.tree_grid import TreeModel, score_models
from chainlens.operators import propagation
from chainlens.operators.address_features import tx_address_grain
from chainlens.operators.feature_table import FEATURES, TARGET, scope_rows
from chainlens.plans.features import feature_table, stored_rows
from chainlens.plans.modeling import (
    FoldScores,
    append_metrics,
    clean_features,
    fit_upsampled,
    metrics_log,
    oversampling_copies,
    scored,
    test_rows,
    train_rows,
)
from chainlens.session import checkpoint_root, written


def _materialised(result: DataFrame) -> DataFrame:
    """Store a small metric table once, so logging and returning it fit no model twice."""
    checkpoint_root(result.sparkSession)
    return result.checkpoint()


def _oot_logistic(spark: SparkSession, folder: str, train_period: int = 1, test_period: int = 2):
    model = fit_upsampled("logistic_regression", clean_features(spark, folder, train_period))
    return model, scored(model, clean_features(spark, folder, test_period))


def out_of_time_evaluation(spark: SparkSession, folder: str, log: str | None = None,
                           fitted: tuple | None = None) -> DataFrame:
    """Logistic regression fitted on period 1, metrics on period 2 for the twenty thresholds.

    ``fitted``, here and below: the model and its scores of period 2, if they exist already."""
    _, test = fitted or _oot_logistic(spark, folder)
    result = metrics.threshold_sweep(test)
    result = _materialised(result)
    append_metrics(spark, result, "out_of_time_evaluation", log)
    return result


def tuned_threshold_logreg(spark: SparkSession, folder: str, min_recall: float = 0.97,
                           log: str | None = None, fitted: tuple | None = None) -> DataFrame:
    """Operating point chosen on period-1 probabilities, applied to period 2 (prediction = p >= t)."""
    model, test = fitted or _oot_logistic(spark, folder)
    train = scored(model, clean_features(spark, folder, 1))
    point = metrics.operating_point(metrics.pr_curve(train), min_recall).first()
    threshold = float(point["threshold"]) if point else 0.5
    parts = []
    for part, rows in (("train", train), ("test", test)):
        cut = rows.withColumn("prediction", (F.col("probability") >= threshold).cast("int"))
        parts.append(metrics.confusion_counts(cut).select(F.lit(part).alias("part"),
                                                          F.lit(threshold).alias("threshold"), "*"))
    result = reduce(DataFrame.unionByName, parts)
    result = _materialised(result)
    append_metrics(spark, result, "tuned_threshold_logreg", log)
    return result


# The five evaluated stacks: three base models each, under a logistic meta learner.
FINAL_STACKS: tuple[tuple[str, str, str], ...] = (
    ("decision_tree", "knn", "regularised_boosting"),
    ("knn", "adaboost", "regularised_boosting"),
    ("decision_tree", "adaboost", "regularised_boosting"),
    ("knn", "random_forest", "regularised_boosting"),
    ("decision_tree", "random_forest", "regularised_boosting"),
)


def _stack_name(bases: tuple[str, ...]) -> str:
    return "+".join(bases)


def final_stacked_models(spark: SparkSession, folder: str, stacks=FINAL_STACKS, workers: int = stacking.DEFAULT_WORKERS,
                         log: str | None = None, with_weights: bool = False):
    """Five stacks trained on period 1 (out-of-fold base probabilities, logistic meta learner
    C = 0.1, L1 ratio 0.6; bases refitted on all rows) and scored on period 2 at 0.5."""
    train = clean_features(spark, folder, 1)
    test = clean_features(spark, folder, 2)
    bases = {b for s in stacks for b in s}
    matrix = FoldScores(train, workers=workers).out_of_fold(tuple(sorted(bases)))
    refit = dict(zip(sorted(bases), stacking.parallel_map(lambda n: fit_upsampled(n, train), sorted(bases), workers)))
    parts, weights = [], []
    for stack in stacks:
        meta = stacking.fit_meta(matrix, stack)
        probs = meta.predict(stacking.base_probabilities(refit, test, stack))
        cut = probs.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
        parts.append(metrics.confusion_counts(cut).select(F.lit(_stack_name(stack)).alias("stack"), "*"))
        weights += [(_stack_name(stack), name, float(w)) for name, w in meta.coefficients()]
    result = reduce(DataFrame.unionByName, parts)
    result = _materialised(result)
    append_metrics(spark, result, "final_stacked_models", log)
    if with_weights:
        return result, spark.createDataFrame(weights, "stack string, input string, weight double")
    return result


def ledger_wide_scoring(spark: SparkSession, folder: str,
                        stack: tuple[str, ...] = ("decision_tree", "random_forest", "regularised_boosting"),
                        workers: int = stacking.DEFAULT_WORKERS) -> DataFrame:
    """Illicit probability of every address of period 2: address, illicit, probability, prediction (1 above
    0.5).

    A stack learns from every address of period 1, with the illicit class oversampled; licit addresses
    are not sampled. Its meta learner sees probabilities of base models that haven't seen the row.
    """
    train, test = (clean_features(spark, folder, period, "all") for period in (1, 2))
    matrix = FoldScores(train, workers=workers).out_of_fold(stack)
    refit = dict(zip(stack, stacking.parallel_map(lambda name: fit_upsampled(name, train), stack, workers)))
    scores = stacking.fit_meta(matrix, stack).predict(stacking.base_probabilities(refit, test, stack))
    return scores.select("address", F.col(TARGET).cast("int").alias(TARGET), "probability",
                         (F.col("probability") > 0.5).cast("int").alias("prediction"))


def feature_importance_top10(spark: SparkSession, folder: str, period: int = 1, top: int = 10) -> DataFrame:
    """Ten most important features of the random forest and gradient boosting presets."""
    train = train_rows(spark, folder, period)
    rows = []
    for name in ("random_forest", "gradient_boosting"):
        importances = feature_importances(fit_upsampled(name, train))
        rows += [(name, f, v) for f, v in importances]
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature"))
    return (df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("model", F.col("rank").cast("int"), "feature", "importance"))


def knn_drop_column_importance(spark: SparkSession, folder: str, period: int = 1,
                               features: tuple[str, ...] = KNN_FEATURES, seed: int = prep.DEFAULT_SEED) -> DataFrame:
    """Metric lost on the test rows when each kNN feature is left out (full minus reduced)."""
    return knn_drop_importance(train_rows(spark, folder, period, seed), test_rows(spark, folder, period, seed),
                               features, seed)


def knn_drop_importance(train: DataFrame, test: DataFrame, features: tuple[str, ...] = KNN_FEATURES,
                        seed: int = prep.DEFAULT_SEED) -> DataFrame:
    """(feature, metric, drop) of the kNN preset fitted on oversampled ``train``, scored on ``test``.

    The full feature set and every leave-one-out set are scored in one
    block-pair pass over the same training blocks (per-feature scaling does
    not depend on the set), and one grouped aggregate gives their confusions.
    """
    preset = PRESETS["knn"]
    expanded = prep.expand_copies(train, oversampling_copies(train, seed))
    stats = prep.scaler_stats(expanded, features)
    blocks, _, n_blocks = knn_training_blocks(expanded, features, stats)
    subsets = [tuple(features)] + [tuple(x for x in features if x != f) for f in features]
    scaled = prep.apply_scaling(test.select("address", TARGET, *features), stats)
    probs = knn_probabilities(blocks, n_blocks, scaled, subsets, preset["k"], preset.get("weights", "distance"))
    cut = (probs.join(test.select("address", TARGET).dropDuplicates(["address"]), "address", "inner")
           .select("subset", TARGET, (F.col("probability") > 0.5).cast("int").alias("prediction")))
    names = ("precision", "recall", "f1", "roc_auc")
    counts = metrics.confusion_counts(cut, keys=["subset"]).checkpoint()
    full = counts.where(F.col("subset") == 0).select(*names).first()
    left_out = F.element_at(F.array(*[F.lit(f) for f in features]), F.col("subset"))
    drops = counts.where(F.col("subset") > 0).select(
        left_out.alias("feature"),
        F.stack(F.lit(len(names)), *[x for m in names
                                      for x in (F.lit(m), F.lit(full[m] if full else None).cast("double") - F.col(m))])
        .alias("metric", "drop"))
    return drops.select("feature", "metric", F.col("drop").cast("double"))


def _propagation_graph(spark: SparkSession, folder: str, period: int,
                       labelled: DataFrame | None = None) -> propagation.VoteGraph:
    """Co-occurrence votes among ``labelled`` addresses (default: the training addresses), on the
    ledger grain of their transactions."""
    checkpoint_root(spark)
    labelled = labelled or train_rows(spark, folder, period)
    labelled = labelled.select("address", TARGET).checkpoint()
    grain = tx_address_grain(scope_rows(stored_rows(spark, folder, period), labelled))
    return propagation.ledger_graph(grain, labelled)


def label_propagation(spark: SparkSession, folder: str, period: int = 1, log: str | None = None) -> DataFrame:
    """Neighbour-vote propagation to convergence for nine thresholds; metrics per threshold are logged."""
    result = propagation.propagate(_propagation_graph(spark, folder, period))
    scores = metrics.confusion_counts(result, keys=["threshold"])
    append_metrics(spark, scores, "label_propagation", log)
    return result


def label_propagation_three_rounds(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    return propagation.propagate_fixed(_propagation_graph(spark, folder, period), rounds=3)


def two_period_baselines(spark: SparkSession, folder: str, log: str | None = None,
                         fitted: tuple | None = None) -> DataFrame:
    """Both baselines at each of their thresholds, on period 1 ('train') and on period 2 ('test').

    Logistic regression learns from period 1. Label propagation learns nothing: in each period it
    starts from that period's labels.
    """
    model, test = fitted or _oot_logistic(spark, folder)
    train = scored(model, clean_features(spark, folder, 1))
    parts = [metrics.threshold_sweep(rows).select(F.lit("logistic_regression").alias("method"),
                                                  F.lit(part).alias("part"), "*")
             for part, rows in (("train", train), ("test", test))]
    for part, graph in (("train", _propagation_graph(spark, folder, 1)),
                        ("test", _propagation_graph(spark, folder, 2, clean_features(spark, folder, 2)))):
        parts.append(metrics.confusion_counts(propagation.propagate(graph), keys=["threshold"])
                     .select(F.lit("label_propagation").alias("method"), F.lit(part).alias("part"), "*"))
    result = _materialised(reduce(DataFrame.unionByName, parts))
    append_metrics(spark, result, "two_period_baselines", log)
    return result


# Meta learners of the stack search and their grids. A forest sees all three base models at every split.
META_GRIDS: dict[str, list[dict]] = {
    "logistic": [{"kind": "logistic", "C": c, "l1_ratio": r}
                 for c in (0.1, 0.5, 1.0, 5.0) for r in (0.0, 0.3, 0.6, 1.0)],
    "forest": [{"kind": "forest", "n_trees": n, "max_depth": d, "max_features": 3}
               for n in (100, 200, 300) for d in (3, 9, 15, 21)],
}


def stacking_search(spark: SparkSession, folder: str, period: int = 1, models: tuple[str, ...] = MODEL_NAMES,
                    meta_grids: dict[str, list[dict]] | None = None, workers: int = stacking.DEFAULT_WORKERS,
                    log: str | None = None, folds: FoldScores | None = None) -> DataFrame:
    """Every triple of base models under each meta learner and grid point.

    Out-of-fold base probabilities are computed once per base model; each (triple, meta setting) is
    scored by five-fold CV of the meta learner on them: rank ROC-AUC and hard-label F1, precision,
    recall at 0.5, over the rows learnt from (part 'train') and those held out ('test').
    """
    grids = meta_grids or META_GRIDS
    folds = folds or FoldScores(train_rows(spark, folder, period), workers=workers)
    matrix = folds.out_of_fold(tuple(sorted(models)))
    settings = [(triple, point) for triple in itertools.combinations(sorted(models), 3)
                for grid in grids.values() for point in grid]
    columns = tuple(stacking.column_of(x) for x in sorted(models))
    table = written(matrix.withColumn("copies", F.array(*((F.col("fold") != k).cast("double")
                                                          for k in range(folds.n_folds)))), "meta_inputs")
    linear = [i for i, (_, point) in enumerate(settings) if point["kind"] == "logistic"]
    forests = [i for i, (_, point) in enumerate(settings) if point["kind"] != "logistic"]
    parts = []
    if linear:
        rows = LogisticRows(table, columns, folds.n_folds, scaled=False)
        learners = [Logistic(tuple(map(stacking.column_of, triple)), point["C"], point["l1_ratio"])
                    for triple, point in (settings[i] for i in linear) for _ in range(folds.n_folds)]
        held = list(range(folds.n_folds)) * len(linear)
        parts.append(rows.scores(rows.fit(learners, held), held,
                                 [i for i in linear for _ in range(folds.n_folds)]))
    if forests:
        learners = [TreeModel("forest", point["n_trees"], point["max_depth"], point["max_features"], sampled=True,
                              columns=tuple(columns.index(stacking.column_of(x)) for x in triple))
                    for triple, point in (settings[i] for i in forests)]
        place = F.array(*map(F.lit, forests))[F.col("setting")]
        parts.append(score_models(table, learners, columns, folds.n_folds).withColumn("setting", place))
    scores = written(reduce(DataFrame.unionByName, parts), "meta_scores")
    found = metrics.metrics_of_counts(scores, ["setting", "part"]).collect()
    rows = [(_stack_name(settings[r["setting"]][0]), settings[r["setting"]][1]["kind"],
             json.dumps(settings[r["setting"]][1], sort_keys=True), r["part"], r["roc_auc"], r["f1"], r["precision"],
             r["recall"]) for r in found]
    result = spark.createDataFrame(
        rows, "stack string, meta string, params string, part string, roc_auc double, f1 double, precision double, "
              "recall double")
    append_metrics(spark, result, "stacking_search", log)
    return result


def display_name(feature: str) -> str:
    """Readable name of a feature column, e.g. ``transaction_volume_sender_btc`` ->
    ``Transaction volume sender (coins)``."""
    words = {"btc": "(coins)", "euro": "(euro)"}
    text = feature.replace("_s_equal_r", " where sender equals receiver")
    name = " ".join(words.get(p, p) for p in text.split("_") if p).strip()
    return name[:1].upper() + name[1:]


def feature_display_names(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    """Readable names of the sixty features with a profile of their values, for reports.

    One row per feature of the period's feature table: position, feature,
    display_name and the count of values, count of nulls, mean, minimum and
    maximum.  The table is unpivoted with ``stack`` so one grouped aggregate
    profiles every feature; the 60-row name list is joined by broadcast.
    """
    table = feature_table(spark, folder, period)
    pairs = [x for f in FEATURES for x in (F.lit(f), F.col(f).cast("double"))]
    long = table.select(F.stack(F.lit(len(FEATURES)), *pairs).alias("feature", "value"))
    profile = long.groupBy("feature").agg(
        F.count("value").alias("n_values"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"),
        F.avg("value").alias("mean"), F.min("value").alias("min"), F.max("value").alias("max"))
    names = spark.createDataFrame([(i + 1, f, display_name(f)) for i, f in enumerate(FEATURES)],
                                  "position int, feature string, display_name string")
    return (F.broadcast(names).join(profile, "feature", "left")
            .select("position", "feature", "display_name",
                    F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint").alias("n_values"),
                    F.coalesce(F.col("n_null"), F.lit(0)).cast("bigint").alias("n_null"),
                    "mean", "min", "max"))


def evaluation_job(spark: SparkSession, folder: str, log: str | None = None, workers: int = stacking.DEFAULT_WORKERS) -> DataFrame:
    """Whole evaluation run: out-of-time LR with thresholds, tuned threshold, both baselines on both
    periods, the five stacks with meta weights and the tree importances.  Every part is appended to the
    metrics log; the returned table lists (part, rows logged)."""
    log = log or metrics_log(spark)
    model, test = _oot_logistic(spark, folder)
    fitted = model, written(test, "out_of_time_scores")

    def stacks() -> dict[str, DataFrame]:
        metric_rows, weights = final_stacked_models(spark, folder, workers=workers, log=log, with_weights=True)
        append_metrics(spark, weights, "meta_learner_weights", log)
        return {"final_stacked_models": metric_rows, "meta_learner_weights": weights}

    def importances() -> dict[str, DataFrame]:
        rows = feature_importance_top10(spark, folder)
        append_metrics(spark, rows, "feature_importance_top10", log)
        return {"feature_importance_top10": rows}

    jobs = (lambda: {"out_of_time_evaluation": out_of_time_evaluation(spark, folder, log, fitted)},
            lambda: {"tuned_threshold_logreg": tuned_threshold_logreg(spark, folder, log=log, fitted=fitted)},
            lambda: {"two_period_baselines": two_period_baselines(spark, folder, log, fitted)}, stacks, importances)
    parts = {name: rows for part in stacking.parallel_map(lambda job: job(), jobs) for name, rows in part.items()}
    summary = [(name, df.count()) for name, df in parts.items()]
    return spark.createDataFrame(summary, "part string, rows bigint").withColumn("log", F.lit(log))
