"""Groups by shared shingles against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from chainlens.llm import jaccard
from chainlens.llm.jaccard import PERCENT, jaccard_groups, slice_keys


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return set(zip(words, words[1:], words[2:])) if len(words) >= 3 else {tuple(words)} - {()}


def near(a: set, b: set) -> bool:
    return bool(a) and 100 * len(a & b) >= PERCENT * len(a | b)


def expected(rows: list[tuple]) -> list[tuple]:
    sets, group = [shingle_set(x[1]) for x in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if near(sets[i], sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None)
             for g in group}
    return [(r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group)]


def family(rng: random.Random, words: int, copies: int) -> list[str]:
    """Made-up texts, each the one before with a few words changed."""
    text, out = [f"w{rng.randrange(5000)}" for _ in range(words)], []
    for _ in range(copies):
        out.append(" ".join(text))
        for _ in range(rng.randrange(3)):
            text[rng.randrange(len(text))] = f"v{rng.randrange(5000)}"
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    texts = [x for n in (8, 11, 12, 20, 21, 40, 90, 400) for x in family(rng, n, 12)]
    texts += [None, "", " \t", "one", "ONE", "one two", "one two", texts[0].upper(), texts[-1] + " end"]
    rng.shuffle(texts)
    return [(None if i % 17 == 0 else 10 * i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("region_sets", [500, 5])
def test_groups_equal_a_comparison_of_all_pairs(spark, rows, monkeypatch, region_sets):
    monkeypatch.setattr(jaccard, "REGION_SETS", region_sets)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string")
    found = [tuple(r) for r in jaccard_groups(docs).collect()]
    key = str
    assert sorted(found, key=key) == sorted(expected(rows), key=key)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(3, "a b c d"), (3, "a b c d"), (1, "a b c d")], "doc_id long, text string")
    assert sorted(map(tuple, jaccard_groups(docs).collect())) == [(1, 2, 1), (3, 2, 1), (3, 2, 1)]
    assert jaccard_groups(docs.limit(0)).count() == 0


def test_near_sets_have_a_key_in_common():
    rng = np.random.default_rng(3)
    for size in [*range(9, 60), 100, 333, 1000, 5000]:
        for _ in range(20):
            whole = np.unique(rng.integers(0, 1 << 63, size, np.uint64))
            lost = int(size * (100 - PERCENT) / 100)  # from the union of both
            gone = rng.permutation(size)[:lost]
            cut = rng.integers(0, lost + 1)
            a, b = np.delete(whole, gone[:cut]), np.delete(whole, gone[cut:])
            if lost:
                assert np.intersect1d(slice_keys(a), slice_keys(b)).size
