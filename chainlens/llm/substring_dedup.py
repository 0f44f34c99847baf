"""Substring deduplication: remove every long word sequence that occurs more than once.

Hashing every window of 35 words would shuffle a row for each word of the corpus. A difference
cover avoids that: for any two positions there is a shift below the period that takes both to
cover positions. So two equal windows always share a shorter word sequence, an anchor, that
begins at a cover position in both. Only anchors are hashed everywhere, about a quarter of all
positions; a window is hashed in full only where it holds an anchor that occurs again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.repeats import COLUMNS, repeated_rows
from chainlens.llm.text import covered, window_hashes, word_hashes

#: Every difference modulo PERIOD occurs between two members of COVER.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)
_ROWS = "key long, doc_id long, version int, pos int"


def dedup_substrings(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove repeated word sequences: doc_id, n_words, n_removed and the text that is left.

    ``docs`` has doc_id and text; other columns are ignored. Words are runs of anything but ASCII
    white space. Each word in a window of ``window`` words that also begins anywhere else, in the
    same document or another, is removed; the rest is joined by single spaces. All windows are
    judged on the input texts.

    Every row of ``docs`` has a row here. Null and empty texts have no words. Repeated rows repeat
    each other's windows. Rows without a doc_id take no part and keep all words. Invalid UTF-8
    becomes the replacement character U+FFFD.
    """
    if window < PERIOD + 4:
        raise ValueError(f"a window needs at least {PERIOD + 4} words")
    texts = docs.select("doc_id", F.hash("text").alias("version"),
                        F.coalesce(F.make_valid_utf8("text"), F.lit("")).cast("binary").alias("text"))
    known = texts.where("doc_id is not null")
    anchors = known.mapInArrow(_each(lambda h, _: _anchors(h, window)), _ROWS)
    shared = _positions(repeated_rows(anchors, 2, False, "anchor-repeats"))
    windows = (known.join(shared, ["doc_id", "version"])
               .mapInArrow(_each(lambda h, at: _windows(h, at, window)), _ROWS))
    repeated = _positions(repeated_rows(windows, 2, False, "window-repeats"))
    return (texts.join(repeated, ["doc_id", "version"], "left")
            .mapInArrow(lambda x: _without(x, window),
                        "doc_id long, n_words long, n_removed long, text string"))


def _positions(rows: DataFrame) -> DataFrame:
    return rows.groupBy("doc_id", "version").agg(F.collect_list("pos").alias("at"))


def _anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the word sequences that begin at cover positions."""
    found = window_hashes(hashes, window - PERIOD + 1)
    at = np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[np.arange(len(found)) % PERIOD])
    return found[at], at


def _windows(hashes: np.ndarray, anchors: np.ndarray,
             window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the windows that hold one of the anchors."""
    found = window_hashes(hashes, window)
    at = np.flatnonzero(covered(anchors - PERIOD + 1, PERIOD, len(found)))
    return found[at], at


def _each(select: Callable) -> Callable:
    """Apply ``select`` to the word hashes of each document, and give rows for its results."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, held = [], 0
            at = batch.column("at") if "at" in batch.schema.names else None
            for i in range(batch.num_rows):
                words = batch.column("text")[i].as_py().split()
                near = None if at is None else at[i].values.to_numpy(zero_copy_only=False)
                keys, positions = select(word_hashes(words, len(words)), near)
                parts.append((i, keys, positions))
                held += len(keys)
                if held > 500_000:
                    yield _flat(batch, parts)
                    parts, held = [], 0
            if parts:
                yield _flat(batch, parts)
    return run


def _flat(batch: pa.RecordBatch, parts: list[tuple]) -> pa.RecordBatch:
    row = np.repeat([p[0] for p in parts], [len(p[1]) for p in parts])
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([p[1] for p in parts]).view(np.int64)),
         batch.column("doc_id").take(pa.array(row)), batch.column("version").take(pa.array(row)),
         pa.array(np.concatenate([p[2] for p in parts]).astype(np.int32))], names=COLUMNS)


def _without(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, texts = [], [], []
        for text, at in zip(batch.column("text"), batch.column("at"), strict=True):
            words = text.as_py().split()
            total.append(len(words))
            if at.is_valid:
                gone = covered(at.values.to_numpy(zero_copy_only=False), window, len(words))
                words = [w for w, x in zip(words, gone.tolist(), strict=True) if not x]
            removed.append(total[-1] - len(words))
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(texts, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "text"])
