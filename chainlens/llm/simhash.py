"""SimHash near-duplicates: group documents whose fingerprints differ in a few bits.

A fingerprint is embedded as the bit counts of its two-bit segments. The Manhattan distance of two
such vectors never exceeds the number of differing bits, so fingerprints within three bits agree,
in the 16 segments of one half, up to a distance of one. Each half vector is a cell of a grid;
fingerprints enter their own cell and, on one side of each pair, the cells at distance one. Inside
a cell the distance is then checked bit by bit.

Copies are collapsed before the join, and a cell gives one link for each member it connects, never
all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.operators.components import connected_components
from chainlens.session import written

MAX_BITS = 3  # what the two halves of the grid are made for
_FEW = 8


def near_duplicate_groups(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Group near-duplicates: doc_id, fingerprint (16 hex digits) and component_id.

    ``docs`` has doc_id and text; other columns are ignored. Fingerprints that differ in at most
    three bits are linked; component_id is the smallest doc_id that can be reached over links.

    Every row of ``docs`` has a row here. Texts without words, null ones included, share the
    fingerprint zero and are linked like any other. Rows without a doc_id link nothing and belong
    to the component of their fingerprint, or to none.
    """
    prints = written(docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary")
                                 .alias("text"))
                     .mapInArrow(lambda x: _fingerprints(x, shingle), "doc_id long, print long"),
                     "fingerprints")
    nodes = (prints.groupBy("print").agg(F.min("doc_id").alias("node"))
             .where("node is not null"))
    links = (nodes.mapInArrow(_cells, "cell long, print long, node long")
             .repartition("cell").sortWithinPartitions("cell", "node")
             .mapInArrow(_links, "node long, other long").distinct())
    # Written, so that the join below can split a fingerprint that very many documents share.
    groups = written(nodes.join(connected_components(links), "node", "left")
                     .select("print", F.coalesce("component", "node").alias("component_id")),
                     "near-duplicates")
    return (prints.join(groups, "print", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(x.as_py(), shingle) for x in batch.column("text")],
                          np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                         names=["doc_id", "print"])


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Each bit says whether most word shingles, repeats included, have it set in their hash."""
    words = text.lower().split()
    if not words:
        return 0
    parts = (zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle
             else [words])
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(x), 42) for x in parts], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at:at + 65_536].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Own cell of each half vector, and the cells at distance one if its bit count is odd: of two
    neighbours exactly one has an odd count."""
    fives = np.uint64(0x5555555555555555)
    for batch in batches:
        prints = batch.column("print").to_numpy().view(np.uint64)
        segments = prints - ((prints >> np.uint64(1)) & fives)  # counts 0 to 2, two bits each
        cells, rows = [], []
        for half in (0, 1):
            own = ((segments >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)).astype(np.int64)
            own |= half << 32
            cells.append(own)
            rows.append(np.arange(len(own)))
            bits = (prints >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
            odd = np.flatnonzero(np.bitwise_count(bits) & 1)
            for at in range(0, 32, 2):
                count = (own[odd] >> at) & 3
                for move, able in ((1, count < 2), (-1, count > 0)):
                    cells.append(own[odd[able]] + (move << at))
                    rows.append(odd[able])
        row = pa.array(np.concatenate(rows))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(cells)), batch.column("print").take(row),
             batch.column("node").take(row)], names=["cell", "print", "node"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each cell of the sorted rows; only the last cell is carried on."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch.column(i).to_numpy() for i in range(3)]
        rows = rows if held is None else [np.concatenate(x) for x in zip(held, rows, strict=True)]
        last = np.searchsorted(rows[0], rows[0][-1])
        held = [x[last:] for x in rows]
        yield _linked(*(x[:last] for x in rows))
    if held is not None:
        yield _linked(*held)


def _linked(cell: np.ndarray, prints: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
    prints, out = prints.view(np.uint64), []
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]) if len(cell) else np.empty(0, int)
    sizes = np.diff(np.r_[starts, len(cell)]) if len(cell) else starts
    few = np.repeat(sizes <= _FEW, sizes)
    for lag in range(1, _FEW):
        at = np.flatnonzero(few[lag:] & (cell[lag:] == cell[:-lag]))
        at = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= MAX_BITS]
        out.append((node[at], node[at + lag]))
    for start, size in zip(starts[sizes > _FEW], sizes[sizes > _FEW], strict=True):
        out.extend(_stars(prints[start:start + size], node[start:start + size]))
    pairs = [np.concatenate(x) for x in zip(*out, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in pairs], names=["node", "other"])


def _stars(prints: np.ndarray, node: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walk each connected group of a large cell, and link its members to its smallest node."""
    while len(prints) > 1:
        root, queue, (prints, node) = node[0], [prints[0]], (prints[1:], node[1:])
        while queue and len(prints):
            near = np.bitwise_count(prints ^ queue.pop()) <= MAX_BITS
            if near.any():
                yield np.full(near.sum(), root), node[near]
                queue.extend(prints[near])
                prints, node = prints[~near], node[~near]
