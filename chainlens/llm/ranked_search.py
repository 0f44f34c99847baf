"""Ranked search: the documents that match each item of a query set best, by weighted terms.

The index is cut into blocks of documents, and inside a block its terms are dealt to owners: rare
terms to the first, common ones to the last. A bundle of items visits the owners one after the
other. It carries a sparse sum for each item and document, and each owner adds the contributions of
its terms. Sums that the owners to come can't lift among a block's best are dropped on the way, so
the many documents that share only common words with an item hardly travel.

All contributions are integers, so the order of adding doesn't matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.text import folded_words, word_hashes
from chainlens.session import written

#: Owners after the first have the terms that at least one in so many documents holds.
COMMON = (64, 8)
BLOCK_DOCS = 4096
BLOCK_BYTES = 16_000_000  # of text
BUNDLE_TERMS = 200_000    # of the items that travel together
_BLOCKS_OF_TASK = 256     # that get their bundles from one task
_MOST = 1_000_000         # above the contribution of any term of weight 1
_INDEX = ("block long, owner int, docs array<long>, terms binary, sizes binary, doc binary, "
          "parts binary")
_BUNDLE = ("block long, bundle long, items array<long>, terms binary, weights binary, "
           "owners binary, of binary, sum_of binary, sum_doc binary, sums binary")
_RESULT = "item_id long, doc_id long, score long"


def rank_documents(docs: DataFrame, items: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` highest-scoring documents of each item: item_id, rank (from 1), doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored. Terms are
    runs of letters and digits, with A-Z lower-cased. Of equal scores the smaller doc_id comes
    first; documents without a term of the item are never returned.

    Null texts have no terms. Documents without a doc_id are left out. Items that share an item_id,
    or have none, are one item with the terms of all; equal rows count once. Repeated documents are
    ranked one by one.
    """
    texts = (docs.where("doc_id is not null and text is not null")
             .select("doc_id", F.col("text").cast("binary")))
    found = written(texts.mapInArrow(_count, "term long, docs long, words long").groupBy("term")
                    .agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")), "terms")
    total = found.where("term is null").agg(F.sum("docs"), F.sum("words")).first()
    size, words = (x or 0 for x in total)
    terms = found.where("term is not null")
    # A document with k terms counts in k of them, so the common terms are no more than COMMON[0]
    # times as many as a document has on average.
    common = terms.where(F.col("docs") * COMMON[0] >= size).select("term", "docs").collect()
    owned = [np.array(sorted(t for t, n in common if n * share >= size), np.int64)
             for share in COMMON]
    index = written(texts.mapInArrow(_index(owned, size, words), _INDEX), "index")

    state, bundles = _bundles(items, terms, size, index)
    for owner in range(len(COMMON) + 1):
        postings = index.where(F.col("owner") == owner).withColumn(
            "bundle", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1).cast("long"))))
        state = (state.groupBy("block", "bundle").cogroup(postings.groupBy("block", "bundle"))
                 .applyInArrow(_visit(owner, limit), _RESULT if owner == len(COMMON) else _BUNDLE))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (state.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
            .select("item_id", "rank", "doc_id", "score"))


def _hashed(text: bytes) -> np.ndarray:
    words = folded_words(text)
    return word_hashes(words, len(words)).view(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that hold each term, and in a row without a term how many have any, with the
    number of their words."""
    held, size, docs, words = [], 0, 0, 0

    def counted() -> pa.RecordBatch:
        terms, count = np.unique(np.concatenate([np.empty(0, np.int64), *held]), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([None, *terms], pa.int64()), pa.array(np.r_[docs, count]),
             pa.array(np.r_[words, np.zeros(len(terms), np.int64)])], names=["term", "docs", "words"])

    for batch in batches:
        for text in batch.column("text"):
            hashes = _hashed(text.as_py())
            held.append(np.unique(hashes))
            size, docs, words = size + len(held[-1]), docs + (len(hashes) > 0), words + len(hashes)
            if size > 4_000_000:
                yield counted()
                held, size, docs, words = [], 0, 0, 0
    yield counted()


def _index(owned: list[np.ndarray], size: int, words: int) -> Callable:
    """Blocks of documents, each with one row for every owner: its terms there, how many documents
    hold each, these, and what a term of weight 1 adds to their scores."""
    def block(number: int, docs: list, terms: list, parts: list) -> pa.RecordBatch:
        doc = np.repeat(np.arange(len(docs), dtype=np.uint16), [len(x) for x in terms])
        terms, parts = np.concatenate([np.empty(0, np.int64), *terms]), np.concatenate(
            [np.empty(0, np.int32), *parts])
        order = np.argsort(terms, kind="stable")
        terms, parts, doc = terms[order], parts[order], doc[order]
        owner, rows = sum(np.isin(terms, x) for x in owned), []
        for k in range(len(owned) + 1):
            own = owner == k
            distinct, sizes = np.unique(terms[own], return_counts=True)
            rows.append((number, k, docs if k == len(owned) else [], distinct.tobytes(),
                         sizes.astype(np.int32).tobytes(), doc[own].tobytes(), parts[own].tobytes()))
        return _batch(rows, _INDEX)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        docs, terms, parts, held = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                hashes, held = _hashed(text.as_py()), held + len(text.as_py())
                if len(hashes):
                    distinct, count = np.unique(hashes, return_counts=True)
                    length = 75 + 25 * len(hashes) * size // words
                    docs.append(doc_id.as_py())
                    terms.append(distinct)
                    parts.append((10 ** 9 * count // (1000 * count + 12 * length)).astype(np.int32))
                if len(docs) == BLOCK_DOCS or held > BLOCK_BYTES:
                    yield block(number, docs, terms, parts)
                    number, docs, terms, parts, held = number + 1, [], [], [], 0
        if docs:
            yield block(number, docs, terms, parts)
    return run


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(),
             "array<long>": pa.list_(pa.int64())}
    names, types = zip(*(x.split() for x in schema.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(x, kinds[t]) for x, t in zip(columns, types, strict=True)], names=list(names))


def _bundles(items: DataFrame, terms: DataFrame, size: int,
             index: DataFrame) -> tuple[DataFrame, int]:
    """Items with their weighted terms, once for each block, and the number of bundles they fill."""
    asked = written(
        items.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary")
                     .alias("text")).distinct()
        .mapInArrow(_terms_of_items, "item_id long, term long, repeats long")
        .groupBy("item_id", "term").agg(F.sum("repeats").alias("repeats")), "item-terms")
    count = asked.count() // BUNDLE_TERMS + 1
    weight = F.floor(1000 * F.log((2.0 * size + 2) / (2.0 * F.col("docs") + 1)))
    owner = sum((F.col("docs") * share >= size).cast("int") for share in COMMON)
    packed = (asked.join(terms, "term")
              .select("item_id", "term", (weight * F.col("repeats")).alias("weight"),
                      owner.alias("owner"),
                      F.pmod(F.xxhash64("item_id"), F.lit(count)).alias("bundle"))
              .groupBy("bundle").applyInArrow(_pack, _BUNDLE).drop("block"))
    # Copies of a bundle come from several tasks where there are many blocks.
    blocks = index.where("owner = 0").select(F.col("block").alias("place"))
    tasks = blocks.count() // _BLOCKS_OF_TASK + 1
    copies = packed.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    places = blocks.withColumn("task", F.pmod(F.xxhash64("place"), F.lit(tasks)).cast("int"))
    return places.join(copies, "task").drop("task").withColumnRenamed("place", "block"), count


def _terms_of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, text in zip(*batch.columns, strict=True):
            terms, count = np.unique(_hashed(text.as_py()), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([item.as_py()] * len(terms), pa.int64()), pa.array(terms), pa.array(count)],
                names=["item_id", "term", "repeats"])


def _pack(rows: pa.Table) -> pa.Table:
    items = rows["item_id"].unique()
    of = np.array([{x: i for i, x in enumerate(items.to_pylist())}[x]
                   for x in rows["item_id"].to_pylist()], np.int32)
    raw = [rows[x].to_numpy().astype(t).tobytes()
           for x, t in (("term", np.int64), ("weight", np.int64), ("owner", np.int8))]
    return pa.Table.from_batches([_batch(
        [(0, rows["bundle"][0].as_py(), items.to_pylist(), *raw, of.tobytes(), b"", b"", b"")],
        _BUNDLE)])


def _visit(owner: int, limit: int) -> Callable:
    """Add what the terms of one owner contribute inside a block. The last owner returns the best
    documents of the block for each item, the others the bundle with its sums."""
    def run(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        last, rows, out = owner == len(COMMON), [], ([], [], [])
        if not len(bundle):
            return pa.Table.from_batches([_batch([], _RESULT if last else _BUNDLE)])
        own = bundle.to_pylist()[0]
        terms, weights, of, sum_of, sum_doc, sums = (
            np.frombuffer(own[x], t) for x, t in (
                ("terms", np.int64), ("weights", np.int64), ("of", np.int32), ("sum_of", np.int32),
                ("sum_doc", np.uint16), ("sums", np.int64)))
        owners, block = np.frombuffer(own["owners"], np.int8), postings.to_pylist()[0]
        known, sizes, doc, parts = (np.frombuffer(block[x], t) for x, t in (
            ("terms", np.int64), ("sizes", np.int32), ("doc", np.uint16), ("parts", np.int32)))
        ends = np.cumsum(sizes)
        to_come = np.zeros(len(own["items"]), np.int64)
        np.add.at(to_come, of[owners > owner], weights[owners > owner] * _MOST)
        here = np.flatnonzero((owners == owner) & np.isin(terms, known))
        here = here[np.argsort(of[here], kind="stable")]
        place = np.searchsorted(known, terms[here])
        bounds = np.searchsorted(of[here], np.arange(len(to_come) + 1))
        before = np.searchsorted(sum_of, np.arange(len(to_come) + 1))
        for i, item in enumerate(own["items"]):
            total, at = np.zeros(BLOCK_DOCS, np.int64), slice(before[i], before[i + 1])
            total[sum_doc[at]] = sums[at]
            for k in range(bounds[i], bounds[i + 1]):
                end = ends[place[k]]
                at = slice(end - sizes[place[k]], end)
                total[doc[at]] += weights[here[k]] * parts[at].astype(np.int64)
            found = np.flatnonzero(total)
            if len(found) > limit:
                least = np.partition(total[found], -limit)[-limit]
                found = found[total[found] + to_come[i] >= least]
            if last:
                ids = np.array(block["docs"], np.int64)[found]
                best = np.lexsort((ids, -total[found]))[:limit]
                rows += [(item, int(ids[x]), int(total[found[x]])) for x in best]
            else:
                for x, values in zip(out, (np.full(len(found), i, np.int32),
                                           found.astype(np.uint16), total[found]), strict=True):
                    x.append(values)
        if not last:
            raw = [np.concatenate(x).tobytes() for x in out]
            rows = [(*(own[x.split()[0]] for x in _BUNDLE.split(", ")[:7]), *raw)]
        return pa.Table.from_batches([_batch(rows, _RESULT if last else _BUNDLE)])
    return run
