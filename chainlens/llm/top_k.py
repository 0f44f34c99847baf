"""Exact top-k search by inner product, with blocks that are skipped when they can't matter.

Vectors lie in blocks, each a range of ids, with the largest and smallest value of every component
in the block. From these follows the most that any vector of the block can score for a query. A
query scores its most promising blocks first and stops where the bound falls below its k-th score.

Blocks and queries meet in cells of bounded size: a group of blocks and a group of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 512            # vectors in a block
CELL = (32_768, 2048)  # vectors and queries that meet in one task, about

#: Score and id of a place that no candidate has taken.
_LEAST, _NONE = -np.iinfo(np.int64).max, np.iinfo(np.int64).max

_BLOCKS = "ids binary, rows binary, kind string, size int, width int"


def quantised(vector: Column, scale: int = 64) -> Column:
    """Components as whole numbers, floor(scale * x); null if the vector is null or has a null or
    non-finite component."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: query_id, rank, vec_id,
    score.

    ``vectors`` has vec_id and vector, an array of whole numbers; ``is_query`` is a condition on
    vec_id. A query is no candidate of its own; equal scores rank by vec_id. With fewer candidates
    than ``k`` all are returned. Rows with a null id or vector take no part. Of rows that share
    an id only the first takes part, in order of the vectors. Missing components at the end of
    shorter vectors count as 0. Scores have to fit in 64 bits.
    """
    known = vectors.select("vec_id", "vector").where("vec_id is not null and vector is not null")
    queries = known.where(is_query)
    count, asked = known.select(F.count(F.lit(1)), F.count(F.when(is_query, 1))).first()
    groups, batches = (max(1, -(-n // most)) for n, most in zip((count, asked), CELL, strict=True))
    cells = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (batches, groups)]
    left = (_blocks(known).withColumn("group", _place(groups))
            .withColumn("batch", cells[0]))
    right = (_blocks(queries).withColumn("batch", _place(batches))
             .withColumn("group", cells[1]))
    found = (left.groupBy("group", "batch").cogroup(right.groupBy("group", "batch"))
             .applyInPandas(lambda x, y: _search(x, y, k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _place(count: int) -> Column:
    """One of ``count`` places for a block, by its ids."""
    return F.pmod(F.xxhash64("ids"), F.lit(count)).cast("int")


def _blocks(vectors: DataFrame) -> DataFrame:
    """Pack ranges of ids into blocks."""
    return (vectors.repartitionByRange("vec_id").sortWithinPartitions("vec_id", "vector")
            .mapInPandas(_pack, _BLOCKS))


def _pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    last = None
    for frame in frames:
        frame = frame[(frame.vec_id != frame.vec_id.shift()) & (frame.vec_id != last)]
        last = frame.vec_id.iloc[-1] if len(frame) else last
        out = []
        for at in range(0, len(frame), BLOCK):
            part = frame.iloc[at:at + BLOCK]
            rows = _matrix(list(part.vector))
            kind = np.result_type(*map(np.min_scalar_type, (rows.min(initial=-1),
                                                            rows.max(initial=0))))
            out.append((part.vec_id.to_numpy(np.int64).tobytes(), rows.astype(kind).tobytes(),
                        kind.str, len(rows), rows.shape[1]))
        yield pd.DataFrame(out, columns=["ids", "rows", "kind", "size", "width"])


def _matrix(rows: list[np.ndarray], width: int = 0) -> np.ndarray:
    """Rows of one length, filled up with zeros."""
    width = max([width, *map(len, rows)])
    if all(len(x) == width for x in rows):
        return np.array(rows, np.int64).reshape(len(rows), width)
    return np.array([np.pad(np.asarray(x, np.int64), (0, width - len(x))) for x in rows])


def _unpack(frame: pd.DataFrame, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    out = []
    for x in frame.itertuples():
        rows = np.frombuffer(x.rows, x.kind).reshape(x.size, x.width).astype(np.int64)
        out.append((np.frombuffer(x.ids, np.int64), np.pad(rows, ((0, 0), (0, width - x.width)))))
    return out


def _search(left: pd.DataFrame, right: pd.DataFrame, k: int) -> pd.DataFrame:
    if left.empty or right.empty:
        return pd.DataFrame({x: np.empty(0, np.int64) for x in ("query_id", "vec_id", "score")})
    width = max(left.width.max(), right.width.max())
    blocks = _unpack(left, width)
    ids, queries = (np.concatenate(x) for x in zip(*_unpack(right, width), strict=True))
    high, low = (np.array([f(x[1], axis=0) for x in blocks]) for f in (np.max, np.min))
    # Floating-point products are fast, and exact as long as no sum can pass 2**53.
    largest = float(max(np.abs(high).max(initial=0), np.abs(low).max(initial=0)))
    exact = largest * float(np.abs(queries).max(initial=0)) * max(1, width) < 2.0 ** 53
    kind = np.float64 if exact else np.int64
    queries, high, low = (x.astype(kind) for x in (queries, high, low))
    blocks = [(x, rows.astype(kind)) for x, rows in blocks]
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(ids), k), _LEAST, np.int64)
    names = np.full((len(ids), k), _NONE, np.int64)
    active = np.arange(len(ids))
    for place in range(len(blocks)):
        block = order[active, place]
        # An equal bound still counts: the block may hold the same score with a smaller id.
        going = bounds[active, block] >= best[active, -1]
        active, block = active[going], block[going]
        for b in np.unique(block):
            own = active[block == b]
            scores = (queries[own] @ blocks[b][1].T).astype(np.int64)
            _merge(best, names, own, scores, blocks[b][0], ids, k)
    filled = names != _NONE
    return pd.DataFrame({"query_id": np.repeat(ids, filled.sum(1)), "vec_id": names[filled],
                         "score": best[filled]})


def _merge(best: np.ndarray, names: np.ndarray, own: np.ndarray, scores: np.ndarray,
           ids: np.ndarray, query_ids: np.ndarray, k: int) -> None:
    """Put a block's scores into the best of the queries ``own``."""
    candidates = np.broadcast_to(ids, scores.shape)
    itself = candidates == query_ids[own, None]
    scores = np.where(itself, _LEAST, scores)
    candidates = np.where(itself, _NONE, candidates)
    scores = np.concatenate([best[own], scores], axis=1)
    candidates = np.concatenate([names[own], candidates], axis=1)
    order = np.lexsort((candidates, -scores), axis=1)[:, :k]
    best[own] = np.take_along_axis(scores, order, 1)
    names[own] = np.take_along_axis(candidates, order, 1)
