"""A stored result is all that a query leaves behind."""

from __future__ import annotations

import os
import tempfile
from urllib.parse import urlparse

import pytest

from chainlens.plans import modeling, preparation
from chainlens.session import work_root, written
from chainlens.sources.sinks import store_result


def left_behind(spark):
    return {x for x in os.listdir(urlparse(work_root(spark)).path) if not x.startswith("rdd-")}


def test_only_the_result_stays(spark, sf0001):
    expected = sorted(preparation.wallet_clusters(spark, sf0001).collect())
    before = left_behind(spark)
    output = os.path.join(tempfile.mkdtemp(prefix="result-"), "table")
    stored = store_result(spark, preparation.wallet_clusters, sf0001, output)
    assert sorted(stored.collect()) == expected
    assert left_behind(spark) == before
    with pytest.raises(Exception, match="(?i)exists"):
        store_result(spark, preparation.wallet_clusters, sf0001, output)
    assert left_behind(spark) == before


def test_runs_share_no_deleted_tables(spark, sf0001):
    """The training queries look up a table that an earlier one has written."""
    folder, counts = tempfile.mkdtemp(prefix="result-"), []
    for name in ("first", "second"):
        stored = store_result(spark, modeling.stratified_split, sf0001, os.path.join(folder, name))
        counts.append(sorted(stored.collect()))
    assert counts[0] == counts[1] == sorted(modeling.stratified_split(spark, sf0001).collect())


def test_a_failed_query_leaves_nothing(spark, sf0001):
    def broken(session, folder):
        written(session.range(5), "numbers")
        raise ValueError("made up for this test")

    before = left_behind(spark)
    with pytest.raises(ValueError, match="made up"):
        store_result(spark, broken, sf0001, "unused")
    assert left_behind(spark) == before
