"""Importance resampling: draw the documents of a corpus that look most like a target collection.

Both collections are counted in a fixed number of hash buckets, by single words and pairs of words.
A bucket's gain is how much more often the target has it; a document weighs the mean gain of its
features, read from an array of gains. Seeded noise on top of the weight turns the highest scores
into a random draw without replacement.

The cutoff of the draw is found without sorting the corpus: a quantile sketch proposes a bracket of
scores, exact counts outside of it confirm or widen the bracket, and only the rows inside are sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.text import folded_words
from chainlens.session import written

BUCKETS = 10_000
_CHUNK = 1_000_000  # features counted together


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
             seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words: doc_id, n_words,
    n_features, weight, score, rank (from 1, by falling score and then rising doc_id; null if not
    drawn).

    ``docs`` has doc_id and text, ``target`` text; other columns are ignored. Null texts have no
    words and weigh 0. Rows without a doc_id weigh what their text does, but have no score and are
    never drawn. Repeated rows are drawn one by one. With an empty target every bucket only loses
    what the corpus has of it.
    """
    gains = bucket_gains(_bucket_counts(docs), _bucket_counts(target))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")),
                                      256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296)))
    scored = written(
        _texts(docs, "doc_id").mapInArrow(
            _weigh(gains), "doc_id long, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + noise), "scores")
    able = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    size = scored.where(able).count() * percent // 100
    drawn = F.coalesce(able & _reaches_cutoff(scored.where(able), size), F.lit(False))
    rank = F.when(F.col("place") <= size, F.col("place"))  # equal rows may straddle the cutoff
    return (numbered(scored.where(drawn)).withColumn("rank", rank).drop("place")
            .unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long"))))


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more likely each bucket is in the target."""
    share = (target + 1.0) * (corpus.sum() + float(BUCKETS))
    return np.floor(1000 * np.log(share / ((corpus + 1.0) * (target.sum() + float(BUCKETS))))
                    ).astype(np.int64)


def feature_buckets(words: list[bytes]) -> np.ndarray:
    """Buckets of all words and all pairs of neighbours."""
    single = [*map(crc32, words)]
    # The checksum of a pair goes on from that of its first word.
    pairs = map(crc32, [b" " + x for x in words[1:]], single)
    return np.fromiter(chain(single, pairs), np.int64, max(0, 2 * len(words) - 1)) % BUCKETS


def _texts(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.select(*columns, F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def _bucket_counts(rows: DataFrame) -> np.ndarray:
    """Features in each bucket over all texts: one number a bucket reaches the driver."""
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, count in (_texts(rows).mapInArrow(_count, "bucket int, count long")
                          .groupBy("bucket").agg(F.sum("count")).collect()):
        counts[bucket] = count
    return counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for buckets, _, _ in _features(batches):
        counts += np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])],
                                     names=["bucket", "count"])


def _weigh(gains: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets, words, ids in _features(batches):
            features = np.maximum(2 * words - 1, 0)
            upto = np.r_[0, np.cumsum(gains[buckets])]
            ends = np.cumsum(features)
            weight = (upto[ends] - upto[ends - features]) // np.maximum(features, 1)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(words), pa.array(features), pa.array(weight)],
                names=["doc_id", "n_words", "n_features", "weight"])
    return run


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Buckets of many texts in a row, words of each text, and the first column."""
    for batch in batches:
        held, words, size = [], [], 0
        for i, text in enumerate(batch.column("text"), 1):
            own = folded_words(text.as_py())
            held.append(feature_buckets(own))
            words.append(len(own))
            size += len(held[-1])
            if size > _CHUNK or i == batch.num_rows:
                yield (np.concatenate(held), np.array(words, np.int64),
                       batch.column(0).slice(i - len(words), len(words)))
                held, words, size = [], [], 0


def _reaches_cutoff(rows: DataFrame, size: int) -> Column:
    """Whether a row is among the first ``size`` ones."""
    if size <= 0:
        return F.lit(False)
    wanted = 1 - size / max(size, rows.count())
    margin = 0.001
    while True:
        low, high = rows.approxQuantile("score", [max(0.0, wanted - margin),
                                                  min(1.0, wanted + margin)], margin / 2)
        above, inside = rows.agg(F.count_if(F.col("score") > high),
                                 F.count_if(F.col("score").between(low, high))).first()
        if above < size <= above + inside:
            break
        margin *= 2
    last = (numbered(rows.where(F.col("score").between(low, high)))
            .where(F.col("place") == size - above).first())
    return ((F.col("score") > last["score"])
            | ((F.col("score") == last["score"]) & (F.col("doc_id") <= last["doc_id"])))


def numbered(rows: DataFrame) -> DataFrame:
    """Adds ``place``, from 1, by falling score and then rising doc_id.

    Ranges of the order are sorted in tasks of their own. A row's place is its place in its range
    and the size of all ranges before.
    """
    order = [F.desc("score"), F.asc("doc_id")]
    # Spark puts the number of the task above bit 33 and counts its rows below.
    found = written(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("at", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("at", 33).alias("part")
    before = (found.groupBy(part).count().select(  # one row for each task
        "part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before")))
    return (found.withColumn("part", part).join(F.broadcast(before), "part")
            .withColumn("place", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1)
            .drop("part", "before", "at"))
