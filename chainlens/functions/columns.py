"""Scalar column expressions.

Times stay epoch seconds (BIGINT) inside the jobs, so day boundaries and years
are computed arithmetically and do not depend on the session time zone.
Amounts stay in the smallest coin unit (BIGINT) until the final division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SAT_PER_COIN = 100_000_000
SECONDS_PER_DAY = 86_400
# Previous-output hash of an input that creates new coins: 64 zero characters.
COINBASE_PREVOUT = "0" * 64
# Calendar year of period 1; period n is the year FIRST_PERIOD_YEAR + n - 1.
FIRST_PERIOD_YEAR = 2020


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coins(sat: Column | str) -> Column:
    """Smallest-unit integer amount as a double in coins."""
    return _col(sat).cast("double") / F.lit(float(SAT_PER_COIN))


def epoch_day(seconds: Column | str) -> Column:
    """Whole days since 1970-01-01 (UTC) of an epoch-seconds column."""
    return F.floor(_col(seconds) / F.lit(SECONDS_PER_DAY)).cast("int")


def day_floor(seconds: Column | str) -> Column:
    """Epoch seconds of the preceding UTC midnight."""
    s = _col(seconds)
    return s - F.pmod(s, F.lit(SECONDS_PER_DAY))


def day_ceil(seconds: Column | str) -> Column:
    """Epoch seconds of the next UTC midnight, unchanged when already midnight."""
    s = _col(seconds)
    rest = F.pmod(s, F.lit(SECONDS_PER_DAY))
    return F.when(rest == 0, s).otherwise(s - rest + F.lit(SECONDS_PER_DAY))


def to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds as a timestamp."""
    return F.timestamp_seconds(_col(seconds))


def period_of(seconds: Column | str, first_year: int = FIRST_PERIOD_YEAR) -> Column:
    """Period number of a block time: its UTC calendar year counted from ``first_year``.

    Years before ``first_year`` have no period (null).
    """
    year = F.year(F.date_from_unix_date(epoch_day(seconds)))
    return F.when(year >= first_year, (year - F.lit(first_year - 1)).cast("int"))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double; null when either is null or the divisor is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def concentration(n_addresses: Column | str, n_transactions: Column | str) -> Column:
    """How concentrated an address's counterparties are given its transaction count.

    1 for at most one transaction, otherwise 1 - (a/t - 1/t) / (1 - 1/t); null in, null out.
    """
    a = _col(n_addresses).cast("double")
    t = _col(n_transactions).cast("double")
    return (F.when(a.isNull() | t.isNull(), F.lit(None).cast("double"))
            .when(t <= 1, F.lit(1.0))
            .otherwise(1.0 - (a / t - 1.0 / t) / (1.0 - 1.0 / t)))


def _md5_prefix_int(text: Column) -> Column:
    """Integer value of the first 8 hex digits of the MD5 digest of a string."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_unit(key: Column | str, seed: int) -> Column:
    """Deterministic pseudo-random number in [0, 1) of a key and a seed.

    Depends only on the key text, so it is the same on any cluster layout.
    """
    text = F.concat(_col(key).cast("string"), F.lit(f"|{seed}"))
    return _md5_prefix_int(text).cast("double") / F.lit(4294967296.0)


def stand_in_score(address: Column | str) -> Column:
    """Score in [0, 1) derived from the address text, for metric checks without a model."""
    text = F.concat(_col(address), F.lit("|p"))
    return F.pmod(_md5_prefix_int(text), F.lit(1000)).cast("double") / F.lit(1000.0)
