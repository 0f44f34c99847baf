"""Feature profile against pandas, on made-up values with ties, nulls and an empty feature."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from chainlens.operators.address_features import time_gap_stats
from chainlens.operators.feature_profile import feature_profile


def test_profile_equals_pandas(spark):
    rng = np.random.default_rng(5)
    table = pd.DataFrame({
        "illicit": (rng.random(500) < 0.1).astype("int32"), "crowded": rng.integers(0, 3, 500).astype(float),
        "spread": rng.lognormal(0, 4, 500), "missing": np.nan, "single": np.nan})
    table.loc[::3, "spread"] = np.nan
    table.loc[7, "single"] = 2.5
    names = ("crowded", "spread", "missing", "single")
    rows = [tuple(None if x != x else x for x in r) for r in table.itertuples(index=False)]
    source = spark.createDataFrame(rows, "illicit int, crowded double, spread double, missing double, single double")
    found = {(r.feature, r.illicit): r for r in feature_profile(source, names, "illicit").collect()}
    assert len(found) == 2 * len(names)
    for (name, label), row in found.items():
        values = table.loc[table.illicit == label, name]
        assert (row.n_rows, row.n_null) == (len(values), values.isna().sum())
        expected = [values.mean(), values.std(), values.min(), *values.quantile([0.25, 0.5, 0.75]), values.max()]
        assert [np.nan if x is None else x for x in row[4:]] == pytest.approx(expected, nan_ok=True)


def test_empty_table_has_no_profile(spark):
    assert feature_profile(spark.createDataFrame([], "illicit int, x double"), ("x",), "illicit").isEmpty()


def test_rows_move_to_their_time_bucket_before_they_are_doubled(spark):
    # Made-up ledger rows: two payments an hour apart, and one input between them.
    rows = spark.createDataFrame([("a", 0, "out"), ("a", 3600, "out"), ("a", 1800, "in"), ("b", 60, "in")],
                                 "address string, t long, side string")
    gaps = time_gap_stats(rows)
    plan = gaps._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Generate explode") < plan.index("RepartitionByExpression")
    found = {r["address"]: r for r in gaps.collect()}
    assert found["a"]["mean_time_diff_transaction"] == 30 and found["a"]["mean_time_diff_transaction_receiver"] == 60
    assert found["b"]["mean_time_diff_transaction"] is None
