"""Result tables survive a write and read in every supported format."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from chainlens.plans import preparation
from chainlens.sources.sinks import FORMATS, read_written, write_table


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Made-up rows: separators and quotes inside text, nulls, extreme and long numbers."""
    rows = [
        ("1Plain", 1, 0.1, 123456789012, dt.datetime(2020, 1, 1, 0, 0, 0)),
        ("bc1q;semi", -2, 1 / 3, -5, dt.datetime(2021, 12, 31, 23, 59, 59)),
        ('3"quoted\'', 0, 1e-300, 0, None),
        (None, None, None, None, dt.datetime(2020, 2, 29, 12, 0, 0)),
        ("", 3, 0.0, 1, dt.datetime(2020, 3, 1, 0, 0, 1)),
        ("1Micro", 4, 2.0, 2, dt.datetime(2021, 7, 4, 5, 6, 7, 123456)),
        ("with,comma and space ", 7, -2.5e17, 9007199254740993, dt.datetime(2020, 6, 1, 8, 30, 0)),
    ]
    return spark.createDataFrame(rows, "address string, label int, share double, sat bigint, t timestamp")


@pytest.mark.parametrize("fmt", FORMATS)
def test_round_trip(spark, odd_rows, fmt):
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "table")
    write_table(odd_rows, path, fmt)
    back = read_written(spark, path, fmt, odd_rows.schema)
    assert back.schema == odd_rows.schema
    assert sorted(back.collect(), key=repr) == sorted(odd_rows.collect(), key=repr)


def test_unknown_format_is_refused(odd_rows):
    with pytest.raises(ValueError):
        write_table(odd_rows, tempfile.mkdtemp(prefix="sink-"), "xlsx")


def test_enriched_outputs_same_in_csv(spark, sf0001):
    root = tempfile.mkdtemp(prefix="sink-")
    as_parquet = preparation.enriched_tx_out(spark, sf0001, 1, os.path.join(root, "p"))
    as_csv = preparation.enriched_tx_out(spark, sf0001, 1, os.path.join(root, "c"), fmt="csv")
    assert as_csv.schema == as_parquet.schema
    assert as_csv.exceptAll(as_parquet).count() == 0
    assert as_parquet.exceptAll(as_csv).count() == 0
