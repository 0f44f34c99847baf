"""Benchmark leaks against plain greedy string tiling."""

from __future__ import annotations

import random
import re

import numpy as np

from chainlens.llm import decontaminate
from chainlens.llm.decontaminate import SeededText, greedy_tiles, leaked_items, rarest_stretch


def plain_tiles(left, right, shortest):
    """Try every pair of starts for the longest free match, mark it, and start again."""
    used_left, used_right, tiles = set(), set(), []
    while True:
        best = (0, 0, 0)
        for b in range(len(right)):
            for a in range(len(left)):
                n = 0
                while (a + n < len(left) and b + n < len(right) and left[a + n] == right[b + n]
                       and a + n not in used_left and b + n not in used_right):
                    n += 1
                if n > best[2]:
                    best = (a, b, n)
        if best[2] < shortest:
            return tiles
        tiles.append(best)
        used_left.update(range(best[0], best[0] + best[2]))
        used_right.update(range(best[1], best[1] + best[2]))


def test_tiles_equal_the_plain_search():
    rng = random.Random(2)
    for _ in range(150):
        kinds = rng.choice([1, 2, 3, 8])
        left, right = ([rng.randrange(1, kinds + 1) for _ in range(rng.randrange(30))]
                       for _ in range(2))
        hashes = [np.array(x, np.uint64) * np.uint64(0xD6E8FEB86659FD93) for x in (left, right)]
        shortest = rng.randrange(1, 5)
        expected = plain_tiles(left, right, shortest)
        assert greedy_tiles(*hashes, shortest) == expected
        if len(right) >= shortest:
            found = SeededText(hashes[0]).tiles(hashes[1], shortest, 0.0)
            assert [(x["start"], x["words"]) for x in found] == [(a, n) for a, _, n in expected]


def test_repeated_words_take_little_room():
    text = SeededText(np.full(300_000, 7, np.uint64))
    item = np.full(200, 7, np.uint64)
    assert text.tiles(item, 5, 0.8) == [{"start": 0, "words": 200}]
    item[::50] = 8
    assert sum(x["words"] for x in text.tiles(item, 5, 0.8)) == 196


def test_stretch_avoids_common_seeds_and_no_leak_misses_it():
    uses = np.array([20_000] * 20 + [1] * 16)  # 40 words that open like many others
    chosen = rarest_stretch(uses, 5, 0.8)
    assert chosen.start >= 20
    rng = np.random.default_rng(1)
    for _ in range(500):
        words, seed = rng.integers(5, 40), 5
        chosen = rarest_stretch(rng.integers(1, 9, words - seed + 1), seed, 0.8)
        # Passages of random length, with as many words left out as a leak may have.
        marked, at, left_out = np.zeros(words, bool), 0, int(0.2 * words + 1e-6)
        while words - at >= seed:
            n = min(words - at, int(rng.integers(seed, 12)))
            marked[at:at + n] = True
            skip = int(rng.integers(0, left_out + 1))
            at, left_out = at + n + skip, left_out - skip
        if marked.mean() >= 0.8:
            shared = [i for i in range(words - seed + 1) if marked[i:i + seed].all()]
            assert set(shared) & set(range(chosen.start, chosen.stop))


def test_leaks_are_found_whole_and_reordered(spark, documents):
    item = [f"i{k}" for k in range(40)]
    filler = [f"f{k}" for k in range(300)]
    rows = [(0, " ".join(filler + item + filler)), (1, " ".join(item[20:] + filler + item[:20])),
            (2, " ".join(item[:30] + filler)), (3, " ".join(filler)), (4, None), (5, ""),
            (6, ", ".join(item).upper()), (0, " ".join(item)), (None, " ".join(item)),
            (7, "this is Too short.")]
    benchmark = spark.createDataFrame(
        [(1, " ".join(item)), (2, None), (3, "too short"), (4, " ".join(item)), (5, "..."), (6, "")],
        "item_id long, text string")
    found = leaked_items(documents(rows), benchmark).collect()
    assert sorted((r.doc_id or 0, r.item_id) for r in found) == sorted(
        [(d, i) for d in (0, 0, 0, 1, 6) for i in (1, 4)] + [(7, 3)])
    assert leaked_items(documents(rows), benchmark.limit(0)).count() == 0
    assert leaked_items(documents([]), benchmark).count() == 0


def test_leaks_equal_the_plain_search(spark, documents, monkeypatch):
    """Items share openings and words; a document with many items meets them in several groups."""
    monkeypatch.setattr(decontaminate, "ITEMS_TOGETHER", 3)
    rng = random.Random(6)
    opening = [f"o{k}" for k in range(12)]
    items = [opening + [f"w{rng.randrange(30)}" for _ in range(rng.randrange(1, 25))]
             for _ in range(12)]
    texts = [opening * 3, sum(items, [])]
    for _ in range(25):
        text = []
        for _ in range(3):
            item = rng.choice(items)
            cut = rng.randrange(len(item))
            text += item[cut:] + item[:cut] + [f"w{rng.randrange(30)}"]
        texts.append([x for x in text if rng.random() > 0.03])
    benchmark = spark.createDataFrame(
        [(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = leaked_items(documents(list(enumerate(map(" ".join, texts)))), benchmark).collect()
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            share = sum(x[2] for x in plain_tiles(text, item, 5)) / len(item)
            if share >= 0.8:
                expected[d, i] = share
    assert {(r.doc_id, r.item_id): r.coverage for r in found} == expected
    assert len(found) == len(expected) > 30
    words = {d: re.split(" ", " ".join(x)) for d, x in enumerate(texts)}
    for r in found:
        for tile in r.tiles:
            passage = " ".join(words[r.doc_id][tile.start:tile.start + tile.words])
            assert passage in " ".join(items[r.item_id])
