"""Models that are fitted together: against hand calculations, single fits and other block sizes."""

from __future__ import annotations

import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlens.ml import tree_grid
from chainlens.ml.models import TREE_MODELS
from chainlens.ml.tree_grid import TreeModel, boosted_probability, fit_boosted, score_models
from chainlens.operators.feature_table import FEATURES, TARGET
from chainlens.plans import evaluation, modeling


@pytest.fixture(scope="module")
def folds(spark):
    """Made-up features: the first three tell the classes apart, one row in five is illicit."""
    rng, out = random.Random(21), []
    for i in range(120):
        label = int(i % 5 == 0)
        out.append((f"a{i}", label, *(rng.gauss(2.0 * label if k < 3 else 0.0, 1.0) for k in range(len(FEATURES)))))
    columns = ", ".join(f"`{f}` double" for f in FEATURES)
    rows = spark.createDataFrame(out, f"address string, {TARGET} int, {columns}").coalesce(2)
    return modeling.FoldScores(rows, n_folds=3)


def test_leaf_values_follow_the_penalties(spark):
    rows = spark.createDataFrame([(f"a{i}", int(i > 4), float(i > 4)) for i in range(8)],
                                 f"address string, {TARGET} int, x double")
    cuts, trees = fit_boosted(rows, TreeModel("boosted", 1, 1, rate=0.7, l1=0.3, l2=0.6), ("x",))
    found = boosted_probability(np.array([[0.0], [1.0]]), cuts, trees)
    # Each row has a slope of one half and a curvature of a quarter.
    low, high = -0.7 * (5 / 2 - 0.3) / (5 / 4 + 0.6), 0.7 * (3 / 2 - 0.3) / (3 / 4 + 0.6)
    assert found == pytest.approx([1 / (1 + math.exp(-low)), 1 / (1 + math.exp(-high))])
    _, trees = fit_boosted(rows, TreeModel("boosted", 1, 1, min_gain=100.0), ("x",))
    assert len(set(boosted_probability(np.array([[0.0], [1.0]]), cuts, trees))) == 1


def test_block_size_does_not_change_the_trees(folds, monkeypatch):
    models = [TreeModel("boosted", 4, 3, tried=20, rate=0.3, l2=1.0), TreeModel("forest", 3, 4, 10, sampled=True),
              TreeModel("forest", 3, 2, 10, sampled=True), TreeModel("stumps", 5, 1)]

    def scores():
        found = score_models(folds.table, models, FEATURES, 3, by_row=True).collect()
        return {(r.setting, r.fold, r.address): r.probability for r in found}

    whole = scores()
    assert len(whole) == 4 * 3 * 120
    monkeypatch.setattr(tree_grid, "BLOCK_ROWS", 50)
    assert scores() == pytest.approx(whole)


def _block(count: int) -> tuple[tree_grid.Rows, np.ndarray]:
    """Made-up rows of three features; the first tells the classes apart."""
    rng = np.random.default_rng(5)
    label = (np.arange(count) % 3 == 0).astype(float)
    cuts = [np.arange(0.1, 1, 0.1)] * 3
    values = np.c_[0.8 * label + 0.1 * rng.random(count), rng.random((count, 2))]
    return (tree_grid.Rows(tree_grid.bins_of(values, cuts), label, np.ones((count, 1)),
                           np.arange(count, dtype=np.uint64), np.arange(count)), np.array([0, 10, 20, 30]))


def test_nodes_that_no_split_improves_are_not_searched(monkeypatch):
    rows, starts = _block(60)
    searched, histogram = [], tree_grid.Rows.histogram

    def counted(self, nodes, *rest):
        searched.append(len(nodes))
        return histogram(self, nodes, *rest)

    monkeypatch.setattr(tree_grid.Rows, "histogram", counted)
    tree_grid.grow_all(rows, {0: TreeModel("forest", 1, 5)}, [0], starts)
    assert searched == [1]
    assert rows.read[0, 0].tolist() == rows.label.tolist()


def test_histograms_taken_from_each_other_give_the_same_trees(monkeypatch):
    model = TreeModel("boosted", 6, 4, rate=0.3, l1=0.1, l2=0.3)
    found = []
    for kept in (0, 2048):
        monkeypatch.setattr(tree_grid, "_KEPT", kept)
        rows, starts = _block(300)
        rows.label = np.where(np.arange(300) % 7 == 0, 1 - rows.label, rows.label)
        tree_grid.grow_all(rows, {0: model}, [0], starts)
        found.append(rows.read[0, 0])
    assert len(set(found[0].round(9))) > 10
    assert found[1] == pytest.approx(found[0], abs=1e-9)


def test_only_the_asked_trees_are_grown(folds, monkeypatch):
    asked, score = [], modeling.score_models

    def noted(table, models, *rest, **named):
        asked.extend(m.kind for m in models)
        return score(table, models, *rest, **named)

    monkeypatch.setattr(modeling, "score_models", noted)
    monkeypatch.setattr(folds, "_probabilities", {})
    assert folds.out_of_fold(("decision_tree",)).count() == 120
    assert asked == ["forest"]


def test_shorter_models_are_read_from_longer_runs(folds):
    models = [TreeModel("stumps", 2, 1), TreeModel("stumps", 6, 1), TreeModel("forest", 2, 2, 9),
              TreeModel("forest", 4, 5, 9)]
    together = score_models(folds.table, models, FEATURES, 3, by_row=True).collect()
    for i in (0, 2):
        alone = {(r.fold, r.address): r.probability
                 for r in score_models(folds.table, models[i:i + 1], FEATURES, 3, by_row=True).collect()}
        assert alone == pytest.approx({(r.fold, r.address): r.probability for r in together if r.setting == i})


def test_grid_search_scores_every_setting(spark, folds):
    grids = {name: [grid[0], grid[-1]] for name, grid in modeling.FULL_GRIDS.items()}
    grids["random_forest"] = [{"n_trees": n, "max_depth": 4, "max_features": 10} for n in (2, 5)]
    for name in ("gradient_boosting", "regularised_boosting"):
        grids[name] = [{**point, "n_trees": 5} for point in grids[name]]
    found = modeling.grid_search_tuning(spark, "", grids=grids, shared=folds).collect()
    assert len(found) == 8 * 2 * 4 * 2
    assert {r.model for r in found if r.best} == set(grids)
    auc = {r.model: r.mean for r in found if r.metric == "roc_auc" and r.part == "test" and r.best}
    # The other models' own features tell nothing here.
    assert min(auc[name] for name in TREE_MODELS) > 0.8
    assert len(modeling.FULL_GRIDS["regularised_boosting"]) == 768


def test_selection_steps_equal_single_fits(spark, folds):
    steps = modeling.LogisticSteps(folds, FEATURES[:4])
    steps.candidate_f1((), list(FEATURES[:2]))
    found = steps.candidate_f1(FEATURES[:1], list(FEATURES[2:4]))
    for candidate, f1 in zip(FEATURES[2:4], found):
        rows = modeling.cross_validate(spark, folds.rows, "logistic_regression",
                                       features=(FEATURES[0], candidate), n_folds=3)
        assert f1 == pytest.approx(np.mean([r["f1"] for r in rows if r["part"] == "test"]))


def test_tuning_on_selected_features(spark, folds):
    grids = {name: modeling.FULL_GRIDS[name][:3] for name in ("gaussian_nb", "logistic_regression")}
    found = modeling.tuning_on_selected_features(spark, "", models=tuple(grids), grids=grids, max_features=2,
                                                 shared=folds).collect()
    assert len(found) == 2 * 3 * 2
    assert {r.model: r.best for r in found if r.best and r.part == "test"} == dict.fromkeys(grids, True)
    for name in grids:
        features = {tuple(r.features) for r in found if r.model == name}
        assert len(features) == 1 and len(set(*features)) == len(*features)


def test_stack_search_scores_every_triple(spark, folds):
    grids = {"logistic": evaluation.META_GRIDS["logistic"][:2],
             "forest": [{"kind": "forest", "n_trees": 3, "max_depth": d, "max_features": 3} for d in (2, 4)]}
    found = evaluation.stacking_search(spark, "", models=("decision_tree", "random_forest", "adaboost", "gaussian_nb"),
                                       meta_grids=grids, folds=folds).collect()
    assert len(found) == 4 * 4 * 2
    assert max(r.roc_auc for r in found if r.part == "test") > 0.8
    assert {json.loads(r.params)["kind"] for r in found} == set(grids)
