"""What the text operators share: words, rolling hashes, and samples."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: One word for native expressions: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Letters and digits, lower-cased; other ASCII characters part words.
_FOLD = bytes(ord(chr(i).lower()) if i > 127 or chr(i).isalnum() else 32 for i in range(128)
              ) + bytes(range(128, 256))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fixed_sample(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """About ``size`` rows, and never more: a pseudo-random choice that depends on doc_id and the
    seed only. Rows without a doc_id are left out."""
    known, places = rows.where("doc_id is not null"), 1 << 40
    place = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(places))
    share = min(1.0, size / max(1, known.count()))
    # Few rows pass the filter in any task, so the ordered limit gathers little more than it keeps.
    return (known.where(place < int(share * places)).withColumn("place", place)
            .orderBy("place", "doc_id").limit(size).drop("place"))


def folded_words(text: bytes) -> list[bytes]:
    """Runs of letters and digits, with A-Z lower-cased. Characters beyond ASCII count as letters."""
    return text.translate(_FOLD).split()


def word_hashes(words: Iterable[bytes], count: int) -> np.ndarray:
    """64-bit hash of each word. ``bytes.split()`` gives the words: it splits at ASCII white
    space only, as ``WORD`` does."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, count)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` consecutive words, by the position of its first word."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count].copy()
    for k in range(1, size):
        out *= _STEP
        out += hashes[k:k + count]
    return mixed(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Mask of the positions below ``length`` that a window of ``size`` from ``starts`` covers."""
    steps = np.zeros(length + 1, np.int32)
    np.add.at(steps, np.clip(starts, 0, length), 1)
    np.add.at(steps, np.clip(starts + size, 0, length), -1)
    return np.cumsum(steps[:-1]) > 0
