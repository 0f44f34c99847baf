"""Find keys that repeat in a sorted, range-partitioned stream.

Rows are range-partitioned by (key, document), so a key that holds a large share of all rows is
spread over many tasks, each with a range of its documents. A task streams its sorted rows and
decides every key that has enough members inside it. Only the first and the last key of a task can
go on in a neighbour: their few undecided rows stay open until the counts of all tasks are added
up, in a table of at most two rows a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.session import written


COLUMNS = ["key", "doc_id", "version", "pos"]
_DECIDED, _OPEN, _COUNT = 0, 1, 2
_SCHEMA = "key long, doc_id long, version int, pos int, kind int, members long"


def repeated_rows(rows: DataFrame, at_least: int, by_document: bool, name: str) -> DataFrame:
    """Place (doc_id, version, pos) of the rows whose key has ``at_least`` members. ``rows`` has these
    columns and key.

    A member is a document if ``by_document``, and then the rows of the key's largest doc_id are
    left out: they are the occurrence to keep. Otherwise each row is a member and all are returned.
    """
    last = F.col("doc_id").desc()
    within = [] if by_document else ["version", "pos"]
    ordered = (rows.select(*COLUMNS).repartitionByRange("key", last, *within)
               .sortWithinPartitions("key", last, "version", "pos"))
    found = written(ordered.mapInArrow(
        lambda batches: _stream(batches, at_least, by_document), _SCHEMA), name)
    # At most two rows of each task reach this sum, so it is small enough to broadcast.
    totals = (found.where(F.col("kind") == _COUNT).groupBy("key")
              .agg(F.sum("members").alias("total"), F.max("doc_id").alias("kept"))
              .where(F.col("total") >= at_least))
    opened = found.where(F.col("kind") == _OPEN).join(F.broadcast(totals), "key")
    if by_document:
        opened = opened.where(F.col("doc_id") != F.col("kept"))
    decided = found.where(F.col("kind") == _DECIDED)
    return decided.select(*COLUMNS[1:]).unionByName(opened.select(*COLUMNS[1:]))


def _stream(batches: Iterator[pa.RecordBatch], at_least: int,
            by_document: bool) -> Iterator[pa.RecordBatch]:
    """Decide each run of equal keys in the sorted rows of one task.

    Between batches it carries the rows of the last run while that run has too few members, and
    after that only its counts, so memory does not grow with a run.
    """
    first = run = carried = None  # run: (key, members, last document, first document)
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(len(COLUMNS))]
        if carried is not None:
            rows, carried = [np.concatenate(x) for x in zip(carried, rows, strict=True)], None
        key, doc = rows[0], rows[1]
        first = key[0] if first is None else first
        if run is not None and run[0] != key[0]:
            if run[0] == first:
                yield _count(run)
            run = None
        starts = np.r_[0, np.flatnonzero(key[1:] != key[:-1]) + 1]
        sizes = np.diff(np.r_[starts, len(key)])
        fresh = _members(key, doc, by_document)
        if run is not None and by_document and doc[0] == run[2]:
            fresh[0] = 0
        upto = np.cumsum(fresh)
        total = np.add.reduceat(fresh, starts)
        ordinal = upto - np.repeat(upto[starts] - fresh[starts], sizes)
        top = doc[starts]
        if run is not None:
            total[0] += run[1]
            ordinal[:sizes[0]] += run[1]
            top[0] = run[3]
        enough = total >= at_least
        chosen = np.repeat(enough, sizes) & ((ordinal > 1) | (not by_document))
        # Nobody asks for the keys of decided rows, and they would take most of the space.
        yield _rows([np.zeros(chosen.sum()), *(x[chosen] for x in rows[1:])], _DECIDED)
        if key[0] == first:
            # With enough members here, only the first of them may be the one to keep.
            undecided = (ordinal[:sizes[0]] == 1) & by_document if enough[0] else len(starts) > 1
            yield _rows([x[:sizes[0]][np.broadcast_to(undecided, sizes[:1])] for x in rows], _OPEN)
            if len(starts) > 1:
                yield _count((first, total[0], None, top[0]))
        if enough[-1]:
            run = (key[-1], total[-1], doc[-1], top[-1])
        else:
            run, carried = None, [x[starts[-1]:] for x in rows]
    if carried is not None:
        yield _rows(carried, _OPEN)
        run = (carried[0][0], _members(*carried[:2], by_document).sum(), None, carried[1][0])
    if run is not None:
        yield _count(run)


def _members(key: np.ndarray, doc: np.ndarray, by_document: bool) -> np.ndarray:
    """1 where a new member of a run begins."""
    fresh = np.ones(len(key), np.int64)
    if by_document:
        fresh[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
    return fresh


def _rows(rows: list[np.ndarray], kind: int, members: int = 0) -> pa.RecordBatch:
    size = len(rows[0])
    arrays = [x.astype(t) for x, t in zip(rows, (np.int64, np.int64, np.int32, np.int32),
                                          strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in [*arrays, np.full(size, kind, np.int32),
                               np.full(size, members, np.int64)]],
        names=[*COLUMNS, "kind", "members"])


def _count(run: tuple) -> pa.RecordBatch:
    """The member count of a run that may go on in another task."""
    key, members, _, top = run
    return _rows([np.array([x]) for x in (key, top, 0, 0)], _COUNT, members)
