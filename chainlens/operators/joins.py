"""Join helpers."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a dimension may have to be shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000

_CHECKED: dict[tuple, bool] = {}
_LOCK = threading.Lock()


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    Used for dimensions whose size is bounded by the calendar (blocks, days,
    months) or by a selection.  The check is one count over the small side,
    done once per session, plan and set of input files; above the bound the join stays a shuffle
    join and adaptive execution decides.
    """
    key = (id(df.sparkSession), df.semanticHash(), hash(frozenset(df.inputFiles())), max_rows)
    with _LOCK:
        known = _CHECKED.get(key)
    if known is None:
        known = df.limit(max_rows + 1).count() <= max_rows
        with _LOCK:
            _CHECKED[key] = known
    return F.broadcast(df) if known else df
