"""Column expressions shared by the jobs (all JVM-side, no Python UDFs)."""

from chainlens.functions.columns import (
    COINBASE_PREVOUT,
    SAT_PER_COIN,
    SECONDS_PER_DAY,
    coins,
    concentration,
    day_ceil,
    day_floor,
    epoch_day,
    hash_unit,
    period_of,
    ratio,
    stand_in_score,
    to_timestamp,
)

__all__ = [
    "COINBASE_PREVOUT", "SAT_PER_COIN", "SECONDS_PER_DAY", "coins", "concentration",
    "day_ceil", "day_floor", "epoch_day", "hash_unit", "period_of", "ratio",
    "stand_in_score", "to_timestamp",
]
