"""Laws of the learning steps, metrics against brute force, propagation against a plain loop."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlens.ml import metrics, prep
from chainlens.ml.models import MODEL_NAMES, _smallest, fit_model
from chainlens.operators import propagation
from chainlens.operators.feature_table import FEATURES, TARGET


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up addresses with a label and a few informative features (all others constant)."""
    rnd = random.Random(7)
    rows = []
    for i in range(240):
        y = 1 if i % 4 == 0 else 0
        base = {f: 0.0 for f in FEATURES}
        base["count_transactions_receiver"] = rnd.gauss(3.0 if y else 0.0, 1.0)
        base["count_transactions_s_equal_r"] = rnd.gauss(2.0 if y else 0.0, 1.0)
        base["max_addresses_per_transaction_receiver"] = rnd.gauss(1.5 if y else 0.0, 1.0)
        base["transaction_fee_sender"] = rnd.gauss(-2.0 if y else 0.0, 1.0)
        base["lifetime"] = rnd.gauss(2.0 if y else 0.0, 1.0)
        base["darknet_markets"] = rnd.gauss(1.0 if y else 0.0, 1.0)
        base["transaction_volume_btc"] = rnd.gauss(2.0 if y else 0.0, 1.0)
        rows.append((f"addr{i:04d}", y, *[base[f] for f in FEATURES]))
    schema = "address string, illicit int, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, schema)


def test_split_sizes(labelled):
    split = prep.stratified_split(labelled).groupBy(TARGET, "split").count().collect()
    counts = {(r[TARGET], r["split"]): r["count"] for r in split}
    for cls, n in ((0, 180), (1, 60)):
        assert abs(counts[(cls, "test")] - 0.3 * n) <= 1
        assert counts[(cls, "test")] + counts[(cls, "train")] == n


def test_split_independent_of_partitions(labelled):
    a = {r["address"]: r["split"] for r in prep.stratified_split(labelled.repartition(7)).collect()}
    b = {r["address"]: r["split"] for r in prep.stratified_split(labelled.coalesce(1)).collect()}
    assert a == b


def test_folds_balanced(labelled):
    folds = prep.stratified_folds(labelled).groupBy(TARGET, "fold").count().collect()
    for cls in (0, 1):
        sizes = [r["count"] for r in folds if r[TARGET] == cls]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_upsample_laws(labelled):
    n0, n1 = prep.class_sizes(labelled)
    factor, share = prep.upsample_factor_of(n0, n1)
    assert share >= 0.2 and prep.upsample_factor_of(n0, n1)[0] == factor
    assert prep._share(factor - 0.001, n0, n1) < 0.2 or factor == 1.001
    copies = prep.upsample_copies(labelled, factor).collect()
    assert len(copies) == n0 + n1
    licit = [r["copies"] for r in copies if r[TARGET] == 0]
    illicit = [r["copies"] for r in copies if r[TARGET] == 1]
    assert set(licit) == {1} and min(illicit) >= 1
    drawn = round(factor * n1)
    never = sum(1 for c in illicit if c == 1) - (drawn - sum(c for c in illicit if c >= 1)
                                                  + sum(1 for c in illicit if c == 1))
    assert sum(illicit) >= drawn and never <= n1


@pytest.fixture(scope="module")
def scores(spark):
    rnd = random.Random(3)
    # Made-up scores with ties (two decimals) and both classes.
    rows = [(f"s{i}", int(rnd.random() < 0.3), round(rnd.random(), 2)) for i in range(300)]
    return rows, spark.createDataFrame(rows, "address string, illicit int, probability double")


def _confusion(pairs):
    tp = sum(1 for y, p in pairs if y == 1 and p == 1)
    fp = sum(1 for y, p in pairs if y == 0 and p == 1)
    fn = sum(1 for y, p in pairs if y == 1 and p == 0)
    tn = sum(1 for y, p in pairs if y == 0 and p == 0)
    return tn, fp, fn, tp


def test_threshold_sweep_brute_force(scores):
    rows, df = scores
    got = {r["threshold"]: r for r in metrics.threshold_sweep(df).collect()}
    for t in metrics.SWEEP_THRESHOLDS:
        tn, fp, fn, tp = _confusion([(y, int(p > t)) for _, y, p in rows])
        r = got[t]
        assert (r["tn"], r["fp"], r["fn"], r["tp"]) == (tn, fp, fn, tp)
        assert r["precision"] == pytest.approx(tp / (tp + fp) if tp + fp else 0.0)
        assert r["roc_auc"] == pytest.approx((tp / (tp + fn) + tn / (tn + fp)) / 2)


def test_pr_curve_and_auc_brute_force(scores):
    rows, df = scores
    curve = {r["threshold"]: r for r in metrics.pr_curve(df).collect()}
    positives = sum(y for _, y, _ in rows)
    for s in {p for _, _, p in rows}:
        tp = sum(1 for _, y, p in rows if y == 1 and p >= s)
        fp = sum(1 for _, y, p in rows if y == 0 and p >= s)
        assert curve[s]["precision"] == pytest.approx(tp / (tp + fp))
        assert curve[s]["recall"] == pytest.approx(tp / positives)
    assert curve[None]["precision"] == 1.0 and curve[None]["recall"] == 0.0
    pos = [p for _, y, p in rows if y == 1]
    neg = [p for _, y, p in rows if y == 0]
    won = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    assert metrics.rank_auc(df).first()["auc"] == pytest.approx(won / (len(pos) * len(neg)))


def _propagate_loop(edges, labels, threshold, max_rounds=100):
    """Plain-Python statement of the propagation rule with its stop rule."""
    pred = dict(labels)
    den = {a: 0 for a in labels}
    for (a, b), n in edges.items():
        if a in den:
            den[a] += n
    eq_prev, repeats, rounds = 0, 0, 0
    for _ in range(max_rounds):
        new = {}
        for a in labels:
            num = sum(n for (x, b), n in edges.items() if x == a and b in pred and pred[b] == 1)
            new[a] = 1 if den[a] == 0 else (0 if num / den[a] < threshold else 1)
        changed = sum(1 for a in labels if new[a] != pred[a])
        unchanged = len(labels) - changed
        if changed == 0 or repeats >= 4:
            break
        if eq_prev == unchanged:
            repeats += 1
        eq_prev = unchanged
        pred, rounds = new, rounds + 1
    return pred, rounds


def test_propagation_matches_loop(spark):
    rnd = random.Random(11)
    addresses = [f"p{i}" for i in range(12)]
    labels = {a: int(rnd.random() < 0.4) for a in addresses[:9]}
    edges = {}
    for a in addresses[:9]:
        for b in rnd.sample(addresses, 4):
            if b != a:
                edges[(a, b)] = rnd.randint(1, 3)
    neighbours = spark.createDataFrame([(a, b, n) for (a, b), n in edges.items()],
                                       "address string, neighbour string, n bigint")
    labelled = spark.createDataFrame(list(labels.items()), "address string, illicit int")
    graph = propagation.pair_graph(neighbours, labelled)
    got = propagation.propagate(graph).collect()
    for t in propagation.THRESHOLDS:
        want, rounds = _propagate_loop(edges, labels, t)
        mine = {r["address"]: r for r in got if r["threshold"] == t}
        assert {a: r["prediction"] for a, r in mine.items()} == want
        assert {r["rounds"] for r in mine.values()} == {rounds}


def test_propagation_oscillation_stops(spark):
    """Two addresses that only see each other swap labels every round until the stop rule."""
    neighbours = spark.createDataFrame([("a", "b", 1), ("b", "a", 1)], "address string, neighbour string, n bigint")
    labelled = spark.createDataFrame([("a", 1), ("b", 0)], "address string, illicit int")
    got = propagation.propagate(propagation.pair_graph(neighbours, labelled), thresholds=(0.5,)).collect()
    want, rounds = _propagate_loop({("a", "b"): 1, ("b", "a"): 1}, {"a": 1, "b": 0}, 0.5)
    assert {r["address"]: r["prediction"] for r in got} == want
    # Unchanged count is 0 every round, equal to the initial 0: four applied rounds, then stop.
    assert got[0]["rounds"] == rounds == 4


def test_ledger_graph_equals_pair_graph(spark):
    """Votes from the ledger grain equal votes from the neighbour table built out of it.

    Made-up transactions: some addresses occur twice in one transaction, one
    transaction is a batch with many members, and some rows have no address.
    """
    from chainlens.operators.network import neighbour_table

    rnd = random.Random(5)
    addresses = [f"g{i:02d}" for i in range(30)]
    grain_rows = []
    for t in range(60):
        members = rnd.sample(addresses, 25 if t == 0 else rnd.randint(1, 5))
        for a in members:
            grain_rows.append((f"tx{t:03d}", a, rnd.randint(1, 3)))
        if t % 7 == 0:
            grain_rows.append((f"tx{t:03d}", None, 1))
    grain = spark.createDataFrame(grain_rows, "txid string, address string, m bigint")
    labelled = spark.createDataFrame([(a, int(rnd.random() < 0.4)) for a in addresses[:18]] + [("lonely", 1)],
                                     "address string, illicit int")
    neighbours = neighbour_table(grain, labelled)
    for fn in (propagation.propagate, lambda g: propagation.propagate_fixed(g, 3)):
        by_pairs = sorted(map(tuple, fn(propagation.pair_graph(neighbours, labelled)).collect()))
        by_ledger = sorted(map(tuple, fn(propagation.ledger_graph(grain, labelled)).collect()))
        assert by_pairs == by_ledger


def test_isolated_address_predicted_illicit(spark):
    neighbours = spark.createDataFrame([("x", "y", 2)], "address string, neighbour string, n bigint")
    labelled = spark.createDataFrame([("x", 0), ("z", 0)], "address string, illicit int")
    graph = propagation.pair_graph(neighbours, labelled)
    got = {r["address"]: r["prediction"] for r in propagation.propagate_fixed(graph, 1, (0.1,)).collect()}
    # z has no neighbours at all; x has only an unlabelled neighbour (in the denominator only).
    assert got == {"z": 1, "x": 0}


# Fewer boosting rounds than the presets keep this test quick; the presets themselves are
# exercised by the model queries.
FAST = {"adaboost": {"rounds": 30}, "gradient_boosting": {"n_trees": 20}, "regularised_boosting": {"n_trees": 20},
        "random_forest": {"n_trees": 20}}


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_models_learn_separable_signal(labelled, name):
    split = prep.stratified_split(labelled)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    model = fit_model(name, train, params=FAST.get(name))
    scored = model.predict(test).select("address", TARGET, "probability")
    rows = scored.collect()
    assert len(rows) == test.count()
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert metrics.rank_auc(scored).first()["auc"] > 0.7
    again = {r["address"]: r["probability"] for r in
             fit_model(name, train, params=FAST.get(name)).predict(test).collect()}
    assert all(math.isclose(again[r["address"]], r["probability"], abs_tol=1e-9) for r in rows)


def test_knn_exact_match_takes_all_weight(spark):
    cols = ", ".join(f"{f} double" for f in FEATURES)
    zero = [0.0] * len(FEATURES)

    def row(a, y, x):
        v = list(zero)
        v[FEATURES.index("count_transactions_receiver")] = x
        return (a, y, *v)

    train = spark.createDataFrame([row("t1", 1, 0.0), row("t2", 0, 1.0), row("t3", 0, 2.0), row("t4", 0, 3.0)],
                                  f"address string, illicit int, {cols}")
    test = spark.createDataFrame([row("q1", 0, 0.0), row("q2", 0, 1.5)], f"address string, illicit int, {cols}")
    model = fit_model("knn", train)
    got = {r["address"]: r["probability"] for r in model.predict(test).collect()}
    assert got["q1"] == 1.0
    assert got["q2"] < 0.5


def test_knn_blocks_match_brute_force(spark):
    """Many small blocks give the same votes as one pass over all training rows.

    Made-up rows on an integer grid, so distances tie often; two training rows
    are repeated (as oversampling copies are) and some scored rows sit exactly
    on training rows.
    """
    import numpy as np

    from chainlens.ml.models import KNN_FEATURES, fit_knn
    from chainlens.ml.prep import apply_scaling, scaler_stats

    rnd = random.Random(11)
    feats = KNN_FEATURES
    schema = "address string, illicit int, " + ", ".join(f"{f} double" for f in feats)
    train_rows = [(f"t{i:03d}", rnd.randint(0, 1), *[float(rnd.randint(0, 3)) for _ in feats]) for i in range(90)]
    train_rows += [train_rows[5], train_rows[17]]
    query_rows = [(f"q{i:03d}", 0, *[float(rnd.randint(0, 3)) for _ in feats]) for i in range(40)]
    query_rows += [("q_on_t5", 0, *train_rows[5][2:]), ("q_on_t9", 0, *train_rows[9][2:])]
    train = spark.createDataFrame(train_rows, schema)
    query = spark.createDataFrame(query_rows, schema)
    stats = scaler_stats(train, feats)
    tr = apply_scaling(train, stats).toPandas().sort_values("address", kind="stable")
    qs = apply_scaling(query, stats).toPandas()
    xs, ys = tr[list(feats)].to_numpy(), tr[TARGET].to_numpy(dtype=float)
    for weights in ("distance", "uniform"):
        model = fit_knn(train, feats, stats, k=3, block_rows=16, weights=weights)
        assert model.extra["train_blocks"] > 1
        got = {r["address"]: r["probability"] for r in model.predict(query).collect()}
        expected = {}
        for _, q in qs.iterrows():
            d = np.sqrt(((xs - q[list(feats)].to_numpy(dtype=float)) ** 2).sum(axis=1))
            idx = np.argsort(d, kind="stable")[:3]
            dist, votes = d[idx], ys[idx]
            if weights == "uniform":
                w = np.ones(len(idx))
            else:
                w = (dist == 0).astype(float) if (dist == 0).any() else 1.0 / dist
            expected[q["address"]] = float((w * votes).sum() / w.sum())
        assert set(got) == set(expected)
        assert all(math.isclose(got[a], expected[a], abs_tol=1e-12) for a in expected), weights


def test_nb_candidates_at_once_equal_separate_fits(spark, labelled):
    """The batched naive Bayes step gives each candidate the F1 of fitting it on its own."""
    from chainlens.plans.modeling import cross_validate, nb_candidate_f1

    folds = prep.stratified_folds(labelled).drop("_n_class")
    chosen = ("lifetime",)
    options = ["darknet_markets", "transaction_volume_btc", "mean_balance"]
    batched = nb_candidate_f1(folds, chosen, options)
    for cand, got in zip(options, batched):
        res = cross_validate(spark, folds, "gaussian_nb", features=chosen + (cand,))
        f1s = [r["f1"] for r in res if r["part"] == "test"]
        assert got == pytest.approx(sum(f1s) / len(f1s), abs=1e-12), cand


def test_nearest_rows_in_order_and_first_among_equals():
    places, values = _smallest(np.array([[2.0, 1.0, 3.0, 1.0], [0.0, 0.0, 5.0, 0.0]]), 3)
    assert places.tolist() == [[1, 3, 0], [0, 1, 3]]
    assert values.tolist() == [[1.0, 1.0, 2.0], [0.0, 0.0, 0.0]]


def test_knn_candidates_at_once_equal_separate_fits(spark, labelled):
    """The batched kNN step gives each candidate the F1 of fitting it on its own."""
    from chainlens.plans.modeling import cross_validate, knn_candidate_f1

    folds = prep.stratified_folds(labelled).drop("_n_class")
    chosen = ("count_transactions_receiver",)
    options = ["transaction_fee_sender", "lifetime"]
    batched = knn_candidate_f1(folds, chosen, options)
    for cand, got in zip(options, batched):
        res = cross_validate(spark, folds, "knn", features=chosen + (cand,))
        f1s = [r["f1"] for r in res if r["part"] == "test"]
        assert got == pytest.approx(sum(f1s) / len(f1s), abs=1e-12), cand


def test_knn_drop_importance_equals_separate_fits(spark, labelled):
    """Leave-one-out kNN metrics from one pass equal refitting without each feature."""
    from chainlens.ml.models import KNN_FEATURES
    from chainlens.plans.evaluation import knn_drop_importance
    from chainlens.plans.modeling import fit_upsampled, scored

    split = prep.stratified_split(labelled)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    got = {(r["feature"], r["metric"]): r["drop"] for r in knn_drop_importance(train, test).collect()}

    def hard(feats):
        row = metrics.confusion_counts(scored(fit_upsampled("knn", train, features=feats), test)).first()
        return {m: row[m] for m in ("precision", "recall", "f1", "roc_auc")}

    full = hard(KNN_FEATURES)
    assert len(got) == 4 * len(KNN_FEATURES)
    for f in KNN_FEATURES:
        reduced = hard(tuple(x for x in KNN_FEATURES if x != f))
        for m in ("precision", "recall", "f1", "roc_auc"):
            assert got[(f, m)] == pytest.approx(full[m] - reduced[m], abs=1e-12), (f, m)


def test_nb_grid_at_once_equals_separate_cross_validation(spark, labelled):
    """Every var_smoothing point scored from one fit per fold equals its own cross-validation."""
    from chainlens.plans.modeling import cross_validate, nb_grid_cross_validate

    folds = prep.stratified_folds(labelled).drop("_n_class")
    grid = [1.0, 0.05, 2.85e-4]
    batched = nb_grid_cross_validate(folds, grid)
    for v, got in zip(grid, batched):
        want = cross_validate(spark, folds, "gaussian_nb", params={"var_smoothing": v})
        assert len(got) == len(want)
        for g, w in zip(sorted(got, key=lambda r: (r["fold"], r["part"])),
                        sorted(want, key=lambda r: (r["fold"], r["part"]))):
            assert (g["fold"], g["part"]) == (w["fold"], w["part"])
            for m in ("roc_auc", "f1", "precision", "recall"):
                assert g[m] == pytest.approx(w[m], abs=1e-9), (v, g["fold"], g["part"], m)


def test_crowded_scores_spread_over_bins(spark):
    rng = np.random.default_rng(8)
    near = 10.0 ** -rng.uniform(4, 15, 2000)
    values = np.concatenate([near, 1 - near, rng.random(500), [0.0, 1.0, 0.5, 1 / 4096, 1 - 1 / 4096]])
    labels = (rng.random(len(values)) < 0.2 + 0.5 * values).astype(int)
    scored = spark.createDataFrame([(float(s), int(y)) for s, y in zip(values, labels)],
                                   "probability double, illicit int")
    binned = scored.select(metrics._score_bin(F.col("probability"), metrics.SCORE_BINS).alias("b"), "probability")
    assert binned.groupBy("b").count().agg(F.max("count")).first()[0] < 20
    bins = [r.b for r in binned.orderBy("probability").collect()]
    assert bins == sorted(bins)
    order = np.sign(np.subtract.outer(values[labels == 1], values[labels == 0]))
    assert metrics.rank_auc(scored).first()["auc"] == pytest.approx((order.mean() + 1) / 2)


def test_keyed_rank_auc_matches_one_at_a_time(spark, scores):
    _, scores = scores
    keyed = scores.select(F.lit(1).alias("k"), "illicit", "probability").unionByName(
        scores.select(F.lit(2).alias("k"), "illicit", (1 - F.col("probability")).alias("probability")))
    got = {r["k"]: r["auc"] for r in metrics.rank_auc(keyed, keys=["k"]).collect()}
    one = metrics.rank_auc(scores).first()["auc"]
    flipped = metrics.rank_auc(scores.select("illicit", (1 - F.col("probability")).alias("probability"))).first()["auc"]
    assert got[1] == pytest.approx(one, abs=1e-12)
    assert got[2] == pytest.approx(flipped, abs=1e-12)


def test_knn_grid_at_once_equals_separate_cross_validation(spark, labelled):
    """Every (k, weighting) setting voted from one neighbour search per fold equals its own cross-validation."""
    from chainlens.plans.modeling import cross_validate, knn_grid_cross_validate

    folds = prep.stratified_folds(labelled).drop("_n_class")
    settings = [(1, "uniform"), (3, "distance"), (4, "uniform")]
    batched = knn_grid_cross_validate(folds, settings)
    for (k, w), got in zip(settings, batched):
        want = cross_validate(spark, folds, "knn", params={"k": k, "weights": w})
        for g, x in zip(sorted(got, key=lambda r: (r["fold"], r["part"])),
                        sorted(want, key=lambda r: (r["fold"], r["part"]))):
            assert (g["fold"], g["part"]) == (x["fold"], x["part"])
            for m in ("roc_auc", "f1", "precision", "recall"):
                assert g[m] == pytest.approx(x[m], abs=1e-9), (k, w, g["fold"], g["part"], m)
