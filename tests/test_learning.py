"""The learning jobs: shared fits against separate ones, settings, periods and the metrics log."""

from __future__ import annotations

import random

import pytest

from chainlens.ml import prep
from chainlens.ml.models import fit_adaboost, fit_model
from chainlens.operators.feature_table import FEATURES, TARGET
from chainlens.plans import evaluation, modeling, preparation


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up features: the first three tell the classes apart, nine of ten rows are licit."""
    rng, out = random.Random(21), []
    for i in range(240):
        label = int(i % 10 == 0)
        values = [rng.gauss(2.0 * label if k < 3 else 0.0, 1.0) for k in range(len(FEATURES))]
        out.append((f"a{i}", label, *values))
    columns = ", ".join(f"`{f}` double" for f in FEATURES)
    return spark.createDataFrame(out, f"address string, {TARGET} int, {columns}").coalesce(2).persist()


@pytest.mark.parametrize("name", ["gaussian_nb", "logistic_regression"])
def test_shared_fits_equal_separate_ones(spark, rows, name):
    shared = modeling.FoldScores(rows)
    want = modeling.cross_validate(spark, shared.rows, name)
    got = {(r["fold"], r["part"]): r for r in shared.metrics(name)}
    assert len(got) == len(want) == 10
    for row in want:
        assert got[row["fold"], row["part"]] == pytest.approx(row)
    assert shared.probabilities(name) is shared.probabilities(name, {})


def test_feature_selection_covers_three_models(spark, rows, monkeypatch):
    """Made-up scores stand in for the fits."""
    monkeypatch.setattr(modeling, "train_rows", lambda *_: rows)
    for name in ("nb_candidate_f1", "knn_candidate_f1"):
        monkeypatch.setattr(modeling, name, lambda folds, chosen, options, **_: [0.5] * len(options))
    monkeypatch.setattr(modeling, "cross_validate", lambda *_, **__: [{"part": "test", "f1": 0.5}])
    found = modeling.forward_feature_selection(spark, "", max_features=2).collect()
    assert sorted((r["model"], r["size"]) for r in found) == [
        (m, n) for m in ("gaussian_nb", "knn", "logistic_regression") for n in (1, 2)]


def test_regularised_boosting_splits_an_unbalanced_class(rows):
    model = fit_model("regularised_boosting", rows, params={"n_trees": 5})
    scored = modeling.scored(model, rows)
    assert scored.select("probability").distinct().count() > 1
    assert modeling.score_metrics(scored)["roc_auc"] > 0.8


def test_boosting_weights_stay_finite_at_high_learning_rates(rows):
    stats = prep.scaler_stats(rows, FEATURES[:5])
    model = fit_adaboost(rows, tuple(FEATURES[:5]), stats, rounds=30, learning_rate=50.0)
    assert model.predict(rows).where("isnan(probability) or probability is null").count() == 0


@pytest.mark.parametrize(("licit", "illicit"), [(3_000_000_000, 50_000), (100, 10), (0, 5), (900, 1)])
def test_factor_is_the_smallest_that_reaches_the_share(licit, illicit):
    factor, share = prep.upsample_factor_of(licit, illicit)
    assert share >= prep.TARGET_SHARE
    below = round(factor - prep.FACTOR_STEP, 10)
    assert below <= 1.0 or prep._share(below, licit, illicit) < prep.TARGET_SHARE


def test_preparation_keeps_both_periods_in_any_session(spark, sf0001):
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        counts = {(r.table_name, r.period): r.n_rows
                  for r in preparation.ledger_preparation(spark, sf0001).collect()}
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    assert counts["enriched_tx_out", 1] > 0 and counts["enriched_tx_out", 2] > 0


def test_metrics_of_all_runs_go_to_one_log(spark):
    table = spark.createDataFrame([(1.0,)], "f1 double")
    paths = {modeling.append_metrics(spark, table, "two runs") for _ in range(2)}
    assert len(paths) == 1
    log = spark.read.parquet(paths.pop()).where("job = 'two runs'")
    assert log.select("run_id").distinct().count() >= 2


def test_baselines_cover_both_periods(spark, sf001):
    found = evaluation.two_period_baselines(spark, sf001).collect()
    assert len(found) == len({(r.method, r.part, r.threshold) for r in found}) == 58
    for part, period in (("train", 1), ("test", 2)):
        ours = sorted((r for r in found if r.part == part and r.method == "logistic_regression"),
                      key=lambda r: r.threshold)
        everyone = modeling.clean_features(spark, sf001, period).count()
        assert {r.tn + r.fp + r.fn + r.tp for r in ours} == {everyone}
        flagged = [r.tp + r.fp for r in ours]
        assert flagged == sorted(flagged, reverse=True)
