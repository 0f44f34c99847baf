"""Every query with reference SQL returns exactly what the SQL states (DuckDB over the same tables)."""

from __future__ import annotations

import os

import pytest

from chainlens.plans import features, preparation, score_metrics
from chainlens.plans.reference_sql import available, reference_sql
from tests.compare import assert_same, duck

MODULES = (preparation, features, score_metrics)


def _query(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, sf001, name):
    result = _query(name)(spark, sf001).toPandas()
    assert_same(result, duck(sf001, reference_sql(name)))


ODD_CASES = ("enriched_tx_in", "tx_counts", "unique_counterparties", "balance_stats", "time_gap_stats",
             "fee_per_address", "neighbour_table", "volume_euro", "market_activity")


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_tables(spark, data_dir, name):
    """The copy with nulls, repeated rows and repeated keys gives the same answers as the SQL."""
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the test data")
    assert_same(_query(name)(spark, odd).toPandas(), duck(odd, reference_sql(name)))
