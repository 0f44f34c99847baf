"""Benchmark decontamination: find test items that occur in documents, also in changed order.

A document and an item that share a run of five words may be a leak. They are compared by greedy
string tiling: the longest common passage that overlaps no earlier one is marked, again and again,
and the item counts as leaked if the marked passages cover most of it. Reordered passages are found
as well as whole ones.

Most shared runs say little, such as an opening that thousands of items have. So an item is looked
for by its rarest stretch alone. The stretch has more words than a leak may leave uncovered, so every
leak touches it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.text import covered, folded_words, window_hashes, word_hashes
from chainlens.session import written

ITEMS_TOGETHER = 1000  # compared with one document in one task
_BITS = 1 << 27        # of the filter that every task holds: 16 MB, whatever the benchmark's size
_FACTOR = 0x9E3779B97F4A7C15  # of the running hash; odd, so that multiplying by it can be undone


def leaked_items(docs: DataFrame, benchmark: DataFrame, seed_words: int = 5,
                 min_coverage: float = 0.8) -> DataFrame:
    """Items that documents hold: doc_id, item_id, coverage, tiles (first word and length in the
    document).

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored. Case
    and punctuation of ASCII characters don't count. An item is leaked if common passages of at
    least ``seed_words`` words cover ``min_coverage`` of its words. An item with fewer words is
    leaked where it occurs whole, so leave out items too short to tell anything.

    Clean documents have no row; repeated documents and items have a row each. Null texts and those
    without words neither leak nor hold anything.
    """
    copies = benchmark.where("text is not null").select(
        "item_id", F.col("text").cast("binary").alias("text")).withColumn("item", F.md5("text"))
    items = copies.groupBy("item").agg(F.first("text").alias("text"))
    anchors = written(_anchors(items, seed_words, min_coverage), "benchmark-anchors")
    suspects = written(_suspects(docs, anchors), "benchmark-suspects")
    pairs = written(suspects.select("row", F.explode("seeds").alias("seed")).join(anchors, "seed")
                    .select("row", "item").distinct(), "benchmark-pairs")

    # A document that holds very many items meets them in several groups.
    groups = pairs.groupBy("row").agg(
        (F.floor(F.count("*") / ITEMS_TOGETHER) + 1).cast("int").alias("groups"))
    texts = suspects.join(groups, "row").select(
        "row", "doc_id", "text", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"))
    wanted = pairs.join(groups, "row").join(items, "item").select(
        "row", F.pmod(F.xxhash64("item"), "groups").cast("int").alias("group"), "item", "text")
    return (texts.groupBy("row", "group").cogroup(wanted.groupBy("row", "group"))
            .applyInArrow(_compare(seed_words, min_coverage), "doc_id long, item string, "
                          "coverage double, tiles array<struct<start:int,words:int>>")
            .join(copies.select("item", "item_id"), "item")
            .select("doc_id", "item_id", "coverage", "tiles"))


def _anchors(items: DataFrame, seed_words: int, min_coverage: float) -> DataFrame:
    """The seeds to look for: item, words (of a seed), seed."""
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [_hashed(x.as_py()) for x in batch.column("text")]
            sizes = [min(seed_words, len(x)) for x in words]
            yield pa.RecordBatch.from_arrays([
                batch.column("item"), pa.array(sizes, pa.int32()),
                pa.array([window_hashes(x, n).view(np.int64) if n else [] for x, n in
                          zip(words, sizes, strict=True)], pa.list_(pa.int64()))],
                ["item", "words", "seeds"])

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = [rarest_stretch(np.array([x["uses"] for x in row["places"]]), row["words"],
                                     min_coverage) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("item"), batch.column("words"),
                pa.array([[x["seed"] for x in places.as_py()[own]] for places, own in
                          zip(batch.column("places"), chosen, strict=True)],
                         pa.list_(pa.int64()))], ["item", "words", "seeds"])

    kind = "item string, words int, seeds array<long>"
    places = items.mapInArrow(seeds, kind).select("item", "words", F.posexplode("seeds").alias(
        "at", "seed"))
    uses = places.groupBy("seed").agg(F.count("*").alias("uses"))
    return (places.join(uses, "seed").groupBy("item", "words")
            .agg(F.array_sort(F.collect_list(F.struct("at", "seed", "uses"))).alias("places"))
            .mapInArrow(rarest, kind).select("item", "words", F.explode("seeds").alias("seed"))
            .distinct())


def rarest_stretch(uses: np.ndarray, seed_words: int, min_coverage: float) -> slice:
    """The seeds of an item that every leak of it shares at least one of.

    ``uses`` tells how often the seed at each place occurs in the benchmark. A leak covers a word of
    any stretch that is longer than what it may leave out, so it has a seed that touches the stretch.
    Of all such stretches this is the one whose seeds are used least.
    """
    words = len(uses) + seed_words - 1
    length = min(words, int((1 - min_coverage) * words + 1e-6) + 1)
    starts = np.arange(words - length + 1)
    first, last = np.maximum(0, starts - seed_words + 1), np.minimum(len(uses), starts + length)
    total = np.concatenate([[0], np.cumsum(uses)])
    best = np.argmin(total[last] - total[first])
    return slice(int(first[best]), int(last[best]))


def _suspects(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    """Documents that may hold a seed of ``anchors``: row (a number for each), doc_id, text, seeds.

    A bit for each seed's hash decides. Chance hits do no harm, since the seeds are joined later.
    """
    spark, bit = docs.sparkSession, F.pmod("seed", F.lit(_BITS)) + 1
    table = np.zeros((_BITS >> 15, 1 << 12), np.uint8)
    for part in (anchors.groupBy(F.bitmap_bucket_number(bit).alias("part"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()):
        table[part["part"] - 1] = np.frombuffer(part["bits"], np.uint8)
    shared = spark.sparkContext.broadcast(table.ravel())
    sizes = [x["words"] for x in anchors.select("words").distinct().collect()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, row = shared.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            at, found = [], []
            for i, text in enumerate(batch.column("text")):
                words = _hashed(text.as_py())
                seeds = np.concatenate([np.empty(0, np.uint64),
                                        *(window_hashes(words, n) for n in sizes)])
                place = seeds & np.uint64(_BITS - 1)
                hit = bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1
                if hit.any():
                    at.append(i)
                    found.append(np.unique(seeds[hit > 0]).view(np.int64))
            kept = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + len(at)), pa.int64()), kept.column("doc_id"),
                 kept.column("text"), pa.array(found, pa.list_(pa.int64()))],
                ["row", "doc_id", "text", "seeds"])
            row += len(at)

    return (docs.where("text is not null")
            .select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(search, "row long, doc_id long, text binary, seeds array<long>"))


def _hashed(text: bytes) -> np.ndarray:
    words = folded_words(text)
    return word_hashes(words, len(words))


def _compare(seed_words: int, min_coverage: float) -> Callable:
    def run(texts: pa.Table, items: pa.Table) -> pa.Table:
        doc, rows = SeededText(_hashed(texts["text"][0].as_py())), []
        for item, text in zip(items["item"], items["text"], strict=True):
            words = _hashed(text.as_py())
            tiles = doc.tiles(words, min(seed_words, len(words)), min_coverage)
            coverage = sum(x["words"] for x in tiles) / len(words)
            if coverage >= min_coverage:
                rows.append((texts["doc_id"][0].as_py(), item.as_py(), coverage, tiles))
        kind = pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32())]))
        return pa.table([pa.array(list(x), t) for x, t in zip(
            zip(*rows, strict=True) if rows else ([],) * 4,
            (pa.int64(), pa.string(), pa.float64(), kind), strict=True)],
            names=["doc_id", "item", "coverage", "tiles"])
    return run


class SeededText:
    """The word hashes of a document, with its seeds sorted for many items to search."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def tiles(self, item: np.ndarray, seed_words: int, min_coverage: float) -> list[dict[str, int]]:
        """The passages shared with an item, or none if its seeds can't cover enough of it."""
        if seed_words not in self.sorted:
            seeds = window_hashes(self.words, seed_words)
            order = np.argsort(seeds, kind="stable")
            self.sorted[seed_words] = seeds[order], order
        seeds, order = self.sorted[seed_words]
        own, place = np.unique(window_hashes(item, seed_words), return_inverse=True)
        first, last = (np.searchsorted(seeds, own, side) for side in ("left", "right"))
        shared = np.flatnonzero((last > first)[place])
        if covered(shared, seed_words, len(item)).sum() < min_coverage * len(item):
            return []
        starts = np.concatenate([order[a:b] for a, b in zip(first, last, strict=True)])
        kept = np.unique(starts[:, None] + np.arange(seed_words))
        # Only words in shared seeds matter; a gap stands for those between.
        kept = np.insert(kept, np.flatnonzero(np.diff(kept) > 1) + 1, -1)
        return [{"start": int(kept[a]), "words": n} for a, _, n in
                greedy_tiles(self.words[kept], item, seed_words, kept < 0)]


class RunningHash:
    """Hashes of all windows of any size, each from two sums over the words before its ends."""

    def __init__(self, words: np.ndarray, used: np.ndarray) -> None:
        self.words, self.used = words, used.copy()
        powers, self.undo = (np.cumprod(np.full(len(words), x, np.uint64)) for x in (
            _FACTOR, pow(_FACTOR, -1, 1 << 64)))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of each window without a used word."""
        used = np.concatenate([[0], np.cumsum(self.used)])
        starts = np.flatnonzero(used[size:] == used[:len(used) - size])
        return starts, (self.sums[starts + size] - self.sums[starts]) * self.undo[starts]


def greedy_tiles(left: np.ndarray, right: np.ndarray, shortest: int,
                 gaps: np.ndarray | None = None) -> list[tuple[int, int, int]]:
    """Longest common passages that don't overlap: start on the left, start on the right, words.

    Of equally long ones the first on the right is taken first, where it comes first on the left.
    ``gaps`` marks places on the left that are in no passage. Memory grows with the words of both
    sides, however often they repeat.
    """
    a = RunningHash(left, np.zeros(len(left), bool) if gaps is None else gaps)
    b = RunningHash(right, np.zeros(len(right), bool))
    tiles, size = [], min(len(left), len(right))
    while (size := _longest(a, b, shortest, size)) >= shortest:
        (starts, hashes), (places, wanted) = a.windows(size), b.windows(size)
        order = np.argsort(hashes, kind="stable")
        starts, hashes = starts[order], hashes[order]
        first, last = (np.searchsorted(hashes, wanted, side) for side in ("left", "right"))
        for i in np.flatnonzero(last > first):
            there = slice(places[i], places[i] + size)
            if b.used[there].any():
                continue
            for start in starts[first[i]:last[i]].tolist():
                here = slice(start, start + size)
                if not a.used[here].any() and np.array_equal(left[here], right[there]):
                    tiles.append((start, int(places[i]), size))
                    a.used[here] = b.used[there] = True
                    break
        size -= 1
    return tiles


def _longest(a: RunningHash, b: RunningHash, shortest: int, longest: int) -> int:
    """Words of the longest common window, up to ``longest``; below ``shortest`` if there is none."""
    low = shortest - 1
    while low < longest:
        middle = (low + longest + 1) // 2
        if np.isin(b.windows(middle)[1], a.windows(middle)[1]).any():
            low = middle
        else:
            longest = middle - 1
    return low
