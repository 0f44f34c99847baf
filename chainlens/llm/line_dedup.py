"""Line deduplication: lines that many documents share stay in one of them only.

The hashes of long lines are range-partitioned, sorted by document and position, and streamed;
what comes back to each document is a compressed bitmap of the lines to keep, never text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType

from chainlens.llm.repeats import COLUMNS, repeated_rows


def line_keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Bitmaps of the lines to keep: doc_id, version, n_dropped, keep (zlib, first line first).

    ``docs`` has doc_id and text; other columns are ignored. Lines are compared without white
    space at their ends and without regard to the case of A-Z. A line of at least ``min_chars``
    code points that occurs in at least ``min_docs`` documents is kept in the document with the
    largest doc_id (there every time it occurs) and dropped from all others.

    Only documents that lose a line have a row. ``version`` is ``hash(text)``: rows that share a
    doc_id but not a text have bitmaps of their own and count as one document. Rows without a
    doc_id take no part. Null and empty texts have one empty line, which is never dropped. Invalid
    UTF-8 counts as the replacement character U+FFFD.
    """
    lines = (docs.where("doc_id is not null and text is not null")
             .select("doc_id", F.hash("text").alias("version"),
                     F.make_valid_utf8("text").cast("binary").alias("text"))
             .mapInArrow(lambda x: _long_lines(x, min_chars),
                         "key long, doc_id long, version int, pos int"))
    dropped = repeated_rows(lines, min_docs, True, "line-repeats")
    return (dropped.groupBy("doc_id", "version")
            .agg(F.sort_array(F.collect_set("pos")).alias("dropped"))
            .select("doc_id", "version", F.size("dropped").cast("long").alias("n_dropped"),
                    _packed("dropped").alias("keep")))


def _long_lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """Hash and position of each line that is long enough. ``bytes`` methods know ASCII white space
    and letters only, as lines are compared."""
    for batch in batches:
        keys, rows, positions = [], [], []
        for row, text in enumerate(batch.column("text")):
            for pos, line in enumerate(text.as_py().split(b"\n")):
                line = line.strip().lower()
                if len(line) >= min_chars and len(line.decode()) >= min_chars:
                    keys.append(xxhash.xxh3_64_intdigest(line))
                    rows.append(row)
                    positions.append(pos)
        rows = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.array(keys, np.uint64).view(np.int64)), batch.column("doc_id").take(rows),
             batch.column("version").take(rows), pa.array(positions, pa.int32())], names=COLUMNS)


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Apply ``line_keep_bitmaps``: row, n_lines, n_dropped.

    ``row`` is a struct of all columns of ``docs``, whatever their names, with what is left of the
    text in ``text``. Every row of ``docs`` has a row here; a null text becomes an empty one, and
    invalid UTF-8 in it becomes U+FFFD.
    """
    bitmaps = line_keep_bitmaps(docs, min_chars, min_docs)
    text = F.coalesce(F.make_valid_utf8("row.text"), F.lit(""))
    kept = F.filter("lines", lambda x, i: F.coalesce(F.get("bits", i), F.lit(True)))
    return (docs.select("doc_id", F.hash("text").alias("version"), F.struct("*").alias("row"))
            .join(bitmaps, ["doc_id", "version"], "left")
            .withColumn("lines", F.split(text, "\n", -1)).withColumn("bits", _unpacked("keep"))
            .select(F.col("row").withField("text", F.when(F.col("bits").isNull(), text)
                                           .otherwise(F.array_join(kept, "\n"))).alias("row"),
                    F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped")))


@F.pandas_udf(BinaryType())
def _packed(dropped: pd.Series) -> pd.Series:
    """Bitmap in whole bytes up to the last dropped line; every line behind it stays."""
    def pack(positions: np.ndarray) -> bytes:
        keep = np.ones((positions[-1] // 8 + 1) * 8, bool)
        keep[positions] = False
        return zlib.compress(np.packbits(keep).tobytes())
    return dropped.map(pack)


@F.pandas_udf(ArrayType(BooleanType()))
def _unpacked(keep: pd.Series) -> pd.Series:
    return keep.map(lambda x: None if x is None else np.unpackbits(
        np.frombuffer(zlib.decompress(x), np.uint8)).astype(bool))
