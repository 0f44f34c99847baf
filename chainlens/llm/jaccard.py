"""Shingle near-duplicates: group documents whose sets of word shingles have most in common.

The Jaccard distance of unrelated texts is near 1, whatever pivot they are compared with, so pivots
can't divide a whole corpus. The sets are therefore first cut into more slices than two near sets can
have differences: near sets have a whole slice in common, and others hardly ever. Sets that hang
together by common slices make a region.

A region of more than a few hundred sets is divided by pivots. Every set belongs to its nearest pivot,
and by the triangle inequality also to each pivot that is nearest to a possible partner. The parts
are divided again until they are small, and then all near sets in them are found exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.text import mixed, window_hashes, word_hashes
from chainlens.operators.components import connected_components
from chainlens.session import written

PERCENT = 90         # of their union that near sets share
REGION_SETS = 500    # compared in one task
_PIVOTS = 8          # in a region at a time
_REACH = 1 - PERCENT / 100
_FAR = 0.6           # from its pivot; sets further away make a part of their own
_SMALL = (2 * (100 + PERCENT) // (100 - PERCENT) - 1) // 2  # such near sets differ by one at most


def jaccard_groups(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Group near-duplicates: doc_id, n_shingles (distinct) and component_id.

    ``docs`` has doc_id and text; other columns are ignored. Words part at ASCII white space, with
    A-Z lower-cased. Two documents are linked if they share at least PERCENT of the shingles that
    either has; component_id is the smallest doc_id that can be reached over links.

    A text of fewer words is one shingle. Texts without words, null ones included, have none and
    are linked with nothing. Every row has a row in the result, repeated ones too; rows without a
    doc_id belong to the group of their text, or to none.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = written(texts.mapInArrow(
        lambda x: _keys(x, shingle), "doc_id long, n_shingles long, node binary, keys array<long>"),
        "shingle-keys")
    nodes = (found.where("n_shingles > 0").groupBy("node")
             .agg(F.min("doc_id").alias("first"), F.min_by("keys", "doc_id").alias("keys"))
             .where("first is not null"))
    cells = written(nodes.select("first", "node", F.explode("keys").alias("key")), "slices")
    shared = cells.groupBy("key").agg(F.min("node").alias("other"), F.count("*").alias("sets"))
    met = (cells.join(shared.where("sets > 1"), "key").where("node <> other")
           .select("node", "other", F.min("other").over(Window.partitionBy("node")).alias("least")))
    # A set needs one link; what else it meets hangs together by links between a few.
    met = (met.select("node", F.col("least").alias("other"))
           .unionByName(met.where("other <> least").select(F.col("other").alias("node"),
                                                           F.col("least").alias("other"))).distinct())
    regions = written(connected_components(met)
                      .select(F.col("component").alias("region"), "node"), "regions")
    firsts = nodes.select("node", F.col("first").alias("doc_id")).join(regions.select("node"), "node")
    sets = written(texts.join(firsts, "doc_id").mapInArrow(
        lambda x: _sets(x, shingle), "node binary, shingles array<long>"), "shingle-sets")
    groups = connected_components(_near_sets(regions, sets))
    named = written(nodes.select("node", "first").join(groups, "node", "left")
                    .withColumn("component", F.coalesce("component", "node")), "components")
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    # Written, so that the join below can split a text that very many documents share.
    named = written(named.join(least, "component").select("node", "component_id"), "near-duplicates")
    return (found.join(named, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def shingles(text: bytes, size: int = 3) -> np.ndarray:
    """Hashes of the distinct word shingles, sorted."""
    words = text.lower().split()
    return np.unique(window_hashes(word_hashes(words, len(words)), min(size, max(1, len(words)))))


def _digest(found: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(found.tobytes())


def _keys(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(x.as_py(), size) for x in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()),
             pa.array([_digest(x) for x in sets], pa.binary()),
             pa.array([slice_keys(x).view(np.int64) for x in sets], pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "node", "keys"])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Sets of the texts that have the digest asked for: rows may share a doc_id."""
    for batch in batches:
        sets = [shingles(x.as_py(), size) for x in batch.column("text")]
        asked = batch.column("node").to_pylist()
        own = [(node, x.view(np.int64)) for node, x in zip(asked, sets, strict=True)
               if _digest(x) == node]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x for x, _ in own], pa.binary()),
             pa.array([x for _, x in own], pa.list_(pa.int64()))], names=["node", "shingles"])


def _apart(sizes: int) -> int:
    """Most shingles that only one of two near sets has, by the sum of their sizes."""
    return sizes * (100 - PERCENT) // (100 + PERCENT)


def _classes() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set sizes from which classes begin, slices in each class, and how many of these may be empty
    without hiding a common one."""
    starts = [_SMALL + 1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 5 // 4)
    apart = np.array([_apart(2 * x - 2) for x in starts[1:]])
    spare = 1 + apart // 100
    return np.array(starts), apart + 1 + spare, spare


_STARTS, _SLICES, _SPARE = _classes()


def slice_keys(found: np.ndarray) -> np.ndarray:
    """Keys of a set. Any other near set has one of them too.

    A small set and the same with one shingle more meet in a key for the set without each of its
    shingles. Larger ones are cut into slices by the hash of the shingles. A set that may have
    partners in the next class of sizes has the keys of both.
    """
    size, keys = len(found), [np.empty(0, np.uint64)]
    if size <= _SMALL and 100 * size >= PERCENT * (size + 1):
        parts = mixed(found)
        total = parts.sum(dtype=np.uint64)
        keys.append(np.append(total, total - parts))
    for c in sorted({int(np.searchsorted(_STARTS, n, side="right")) - 1
                     for n in (size, size * 100 // PERCENT) if n > _SMALL}):
        place = (found % np.uint64(_SLICES[c])).astype(np.int64)
        order = np.argsort(place, kind="stable")
        sizes = np.bincount(place, minlength=_SLICES[c])
        used, sums = np.flatnonzero(sizes), np.zeros(_SLICES[c], np.uint64)
        sums[used] = np.add.reduceat(mixed(found[order]), (np.cumsum(sizes) - sizes)[used])
        # Sets with an empty slice in common are seldom near; they meet there only if they have
        # too few others to be sure of one.
        chosen = used if _SLICES[c] - len(used) <= _SPARE[c] else np.arange(_SLICES[c])
        keys.append(mixed(sums[chosen] + mixed((chosen + (c << 40)).astype(np.uint64))))
    return np.concatenate(keys)


def _near_sets(regions: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the near sets of each region: node, other. Pairs that other links connect may be
    left out."""
    links = []
    while True:
        sizes = regions.groupBy("region").agg(F.count("*").alias("sets"))
        links.append(_compared(regions.join(sizes.where(F.col("sets") <= REGION_SETS), "region"), sets))
        large = written(regions.join(sizes.where(F.col("sets") > REGION_SETS), "region"), "large-regions")
        if large.isEmpty():
            return reduce(DataFrame.unionByName, links)
        measured = _measured(large, sets)
        links.append(measured.where((F.col("distance") <= _REACH) & (F.col("node") != F.col("pivot")))
                     .select("node", F.col("pivot").alias("other")))
        parts = _parts(measured)
        # Where all sets are about as far from each other as near ones may be, pivots don't divide.
        held = parts.groupBy("region", "part").count().groupBy("region").agg(
            F.sum("count").alias("all"), F.max("count").alias("most"))
        divided = (sizes.join(held, "region")
                   .where((F.col("all") <= 2 * F.col("sets")) & (4 * F.col("most") <= 3 * F.col("sets")))
                   .select("region"))
        links.append(_compared(_block_pairs(large.join(divided, "region", "left_anti")), sets))
        regions = written(parts.join(divided, "region").select(F.col("part").alias("region"), "node"),
                          "regions")


def _measured(regions: DataFrame, sets: DataFrame) -> DataFrame:
    """Distance of every set to some pivots of its region: region, node, pivot, distance."""
    bucket = F.pmod(F.xxhash64("region", "node"), F.lit(_PIVOTS))
    pivots = (regions.groupBy("region", bucket).agg(F.min("node").alias("pivot"))
              .select("region", "pivot")
              .join(sets.select(F.col("node").alias("pivot"), F.col("shingles").alias("own")), "pivot"))
    common = F.size(F.array_intersect("shingles", "own"))
    return written(regions.join(sets, "node").join(pivots, "region").select(
        "region", "node", "pivot",
        (1 - common / (F.size("shingles") + F.size("own") - common)).alias("distance")), "distances")


def _parts(measured: DataFrame) -> DataFrame:
    """Parts of each region, one for each pivot and one for what is far from all: region, part, node.
    Near sets have a part in common."""
    nearest = F.min("distance").over(Window.partitionBy("region", "node"))
    rows = measured.withColumn("nearest", nearest)
    reach = _REACH + 1e-9
    around = rows.where((F.col("distance") <= F.col("nearest") + 2 * reach)
                        & (F.col("distance") <= _FAR + reach))
    # The links to a pivot connect a part that lies within its reach.
    wide = around.groupBy("region", "pivot").agg(F.max("distance").alias("widest")).where(
        F.col("widest") > _REACH).drop("widest")
    rest = rows.where(F.col("nearest") > _FAR - reach).select(
        "region", F.lit(b"").alias("pivot"), "node").distinct()
    return (around.join(wide, ["region", "pivot"]).select("region", "pivot", "node").unionByName(rest)
            .select("region", F.unhex(F.md5(F.concat("region", "pivot"))).alias("part"), "node"))


def _block_pairs(regions: DataFrame) -> DataFrame:
    """Blocks of each region in pairs, so that any two sets meet."""
    blocks = F.ceil(2 * F.col("sets") / REGION_SETS)
    own = F.pmod(F.xxhash64("node"), blocks)
    return (regions.select("region", "node", own.alias("own"),
                           F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
            .select(F.struct("region", F.least("own", "other"), F.greatest("own", "other"))
                    .alias("region"), "node"))


def _compared(regions: DataFrame, sets: DataFrame) -> DataFrame:
    return written(regions.select("region", "node").join(sets, "node").groupBy("region")
                   .applyInArrow(_linked, "node binary, other binary"), "near-sets")


def _linked(rows: pa.Table) -> pa.Table:
    """Compare all sets of a region, and link each connected group to one of its members."""
    lists = rows["shingles"].combine_chunks()
    owner = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
    _, place, holders = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    owner, place = owner[holders[place] > 1], place[holders[place] > 1]
    _, place = np.unique(place, return_inverse=True)
    common = np.zeros((len(rows), len(rows)), np.float32)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        at = slice(*np.searchsorted(place, (start, start + 4096)))
        held = np.zeros((len(rows), 4096), np.float32)
        held[owner[at], place[at] - start] = 1
        common += held @ held.T
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    common = common.astype(np.int64)
    near = 100 * common >= PERCENT * (sizes[:, None] + sizes - common)
    todo, left, right = np.ones(len(rows), bool), [], []
    for root in range(len(rows)):
        queue = [root] if todo[root] else []
        todo[root] = False
        while queue:
            found = np.flatnonzero(near[queue.pop()] & todo)
            todo[found] = False
            queue.extend(found)
            left += [root] * len(found)
            right.extend(found)
    nodes = rows["node"].combine_chunks()
    return pa.table({"node": nodes.take(pa.array(left, pa.int64())),
                     "other": nodes.take(pa.array(right, pa.int64()))})
