from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Make a documents table from (doc_id, text) pairs, with extra columns whose names operators
    might use themselves."""
    def make(rows):
        return spark.createDataFrame(
            [(i, text, "x", 7, "en", f"s{(i or 0) % 3}") for i, text in rows],
            "doc_id long, text string, key string, pos int, lang string, source string")
    return make
