"""SimHash groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import xxhash

from chainlens.llm import simhash


def test_fingerprint_is_the_majority_of_shingle_bits():
    words = "A b c d b c d é".encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint("A b c d b\tc d é".encode()) == expected
    assert simhash.fingerprint(b"Two words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint(b" \n") == 0


def test_cells_join_all_prints_within_three_bits():
    """Also in a large cell, where links come from a walk."""
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2 ** 63, 60, dtype=np.uint64)
    prints = list(centres)
    for centre in [*centres, *[centres[0]] * 300]:
        for _ in range(2):
            bits = rng.choice(64, rng.integers(1, 6), replace=False).astype(np.uint64)
            prints.append(centre ^ np.bitwise_or.reduce(np.uint64(1) << bits))
    prints = np.unique(np.array(prints, np.uint64))
    rows = pa.RecordBatch.from_arrays(
        [pa.array(prints.view(np.int64)), pa.array(np.arange(len(prints)))], ["print", "node"])
    cells = pa.Table.from_batches(simhash._cells(iter([rows]))).sort_by(
        [("cell", "ascending"), ("node", "ascending")])
    links = {tuple(sorted(x.values())) for b in simhash._links(iter(cells.to_batches(1000)))
             for x in b.to_pylist()}
    close = {(a, b) for a in range(len(prints)) for b in range(a + 1, len(prints))
             if int(prints[a] ^ prints[b]).bit_count() <= 3}
    assert _components(links, len(prints)) == _components(close, len(prints))
    assert len(links) < len(close)


def _components(links, count):
    root = list(range(count))
    for _ in range(count):
        before = list(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root
    return root


def test_components_follow_long_chains(spark):
    chain = random.Random(4).sample(range(100), 60)
    links = spark.createDataFrame(list(zip(chain, chain[1:], strict=False)), "node long, other long")
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert found == dict.fromkeys(chain, min(chain))


def test_groups_of_odd_rows(documents):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(5, text), (3, text.upper()), (8, None), (7, ""), (2, "quite another text of its own"),
            (None, text), (5, text)]
    found = simhash.near_duplicate_groups(documents(rows)).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in found) == [
        (-1, 3), (2, 2), (3, 3), (5, 3), (5, 3), (7, 7), (8, 7)]
    assert {r.fingerprint for r in found if r.doc_id in (7, 8)} == {"0" * 16}
    assert simhash.near_duplicate_groups(documents([])).count() == 0
