"""Per-address features of a period ledger.

Three side variants are computed together by conditional aggregation in one
grouping per grain: no suffix = all rows of the address, ``_sender`` = its
input rows, ``_receiver`` = its output rows.  A variant without rows is null.

Hot addresses (exchange wallets can own a tenth of all outputs) are handled by
partial aggregation for sums and moments, and by two-level windows (address x
time bucket, then bucket offsets) for the ordered features, so no single task
ever holds all rows of one address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.columns import coins, day_ceil, day_floor, epoch_day
from chainlens.operators.joins import bounded_broadcast

VARIANTS: tuple[tuple[str, str | None], ...] = (("", None), ("_sender", "in"), ("_receiver", "out"))
DEFAULT_BUCKET_SECONDS = 3600


def _in_variant(side: str | None):
    return F.lit(True) if side is None else (F.col("side") == side)


def address_rows(rows: DataFrame) -> DataFrame:
    """Rows that belong to an address (null-address rows join no address group)."""
    return rows.where(F.col("address").isNotNull())


def tx_address_grain(rows: DataFrame) -> DataFrame:
    """One row per (txid, address) including the null address of a transaction.

    has_in / has_out flag the sides the address occupies, m is its row count and
    net_sat the signed amount (outputs minus inputs) it gets in the transaction.
    """
    return rows.groupBy("txid", "address").agg(
        F.max(F.when(F.col("side") == "in", 1).otherwise(0)).alias("has_in"),
        F.max(F.when(F.col("side") == "out", 1).otherwise(0)).alias("has_out"),
        F.count(F.lit(1)).alias("m"),
        F.sum(F.when(F.col("side") == "out", F.col("sat")).otherwise(-F.col("sat"))).alias("net_sat"),
        F.max("t").alias("t"))


def transaction_counts(grain: DataFrame) -> DataFrame:
    """Distinct transactions per address and variant, and self-transfers.

    count_transactions_s_equal_r counts transactions where the address both
    sends and receives; null for an address that never sends.
    """
    agg = address_rows(grain).groupBy("address").agg(
        F.count(F.lit(1)).alias("count_transactions"),
        F.sum("has_in").alias("_n_in"),
        F.sum("has_out").alias("_n_out"),
        F.sum(F.col("has_in") * F.col("has_out")).alias("_n_self"))
    return agg.select(
        "address",
        F.col("count_transactions").cast("bigint").alias("count_transactions"),
        F.when(F.col("_n_in") > 0, F.col("_n_in")).cast("bigint").alias("count_transactions_sender"),
        F.when(F.col("_n_out") > 0, F.col("_n_out")).cast("bigint").alias("count_transactions_receiver"),
        F.when(F.col("_n_in") > 0, F.col("_n_self")).cast("bigint").alias("count_transactions_s_equal_r"))


def _fee_row(side: str | None, fee_per_row: bool):
    if fee_per_row:
        return F.lit(True)
    return F.col("_first_all") if side is None else F.col("_first_side")


def row_statistics(rows_tx: DataFrame, rates: DataFrame | None = None, fee_per_row: bool = True) -> DataFrame:
    """Row-level aggregates per address in one grouping.

    ``rows_tx`` are ledger rows with in_n, out_n, tot_n and fee_sat of their
    transaction attached.  Returns volumes (coins, euro), value min/max/std,
    fee sums, transaction-size statistics, lifetime and the time span
    (t_min, t_max) of the address.

    Fees count once per row by default, so an address with three inputs in a
    transaction carries its fee three times; ``fee_per_row=False`` counts each
    transaction's fee once per address and variant instead.
    """
    df = address_rows(rows_tx)
    if not fee_per_row:
        # First row of the address in the transaction, overall and per side.
        # rows_tx is partitioned by txid, so these windows add no shuffle.
        df = df.select("*", *[
            (F.row_number().over(Window.partitionBy(*keys).orderBy("side")) == 1).alias(flag)
            for flag, keys in (("_first_all", ("txid", "address")), ("_first_side", ("txid", "address", "side")))])
    if rates is not None:
        day_rates = bounded_broadcast(rates.select(F.unix_date("day").alias("_day"), F.col("close").alias("_rate")))
        df = df.join(day_rates, epoch_day("t") == F.col("_day"), "left")
    aggs = []
    for suffix, side in VARIANTS:
        cond = _in_variant(side)
        aggs += [
            F.count(F.when(cond, 1)).alias(f"_n{suffix}"),
            F.sum(F.when(cond, F.col("sat"))).alias(f"_vol{suffix}"),
            F.min(F.when(cond, F.col("sat"))).alias(f"_min{suffix}"),
            F.max(F.when(cond, F.col("sat"))).alias(f"_max{suffix}"),
            F.stddev_samp(F.when(cond, coins("sat"))).alias(f"std_transaction_value{suffix}"),
            F.sum(F.when(cond & _fee_row(side, fee_per_row), F.col("fee_sat"))).alias(f"_fee{suffix}"),
        ]
        if rates is not None:
            aggs.append(F.sum(F.when(cond, coins("sat") * F.col("_rate"))).alias(f"_eur{suffix}"))
    for suffix, size in (("", "tot_n"), ("_sender", "in_n"), ("_receiver", "out_n")):
        x = F.col(size).cast("double")
        aggs += [F.avg(x).alias(f"mean_addresses_per_transaction{suffix}"),
                 F.min(x).alias(f"min_addresses_per_transaction{suffix}"),
                 F.max(x).alias(f"max_addresses_per_transaction{suffix}"),
                 F.stddev_samp(x).alias(f"std_addresses_per_transaction{suffix}")]
    aggs += [F.min("t").alias("t_min"), F.max("t").alias("t_max")]
    agg = df.groupBy("address").agg(*aggs)

    out = [F.col("address")]
    for suffix, _ in VARIANTS:
        has_rows = F.col(f"_n{suffix}") > 0
        out += [
            coins(f"_vol{suffix}").alias(f"transaction_volume{suffix}_btc"),
            coins(f"_min{suffix}").alias(f"min_transaction_value{suffix}"),
            coins(f"_max{suffix}").alias(f"max_transaction_value{suffix}"),
            F.col(f"std_transaction_value{suffix}"),
            F.when(has_rows, coins(F.coalesce(F.col(f"_fee{suffix}"), F.lit(0)))).alias(f"transaction_fee{suffix}"),
        ]
        if rates is not None:
            out.append(F.when(has_rows, F.coalesce(F.col(f"_eur{suffix}"), F.lit(0.0)))
                       .alias(f"transaction_volume{suffix}_euro"))
    for suffix in ("", "_sender", "_receiver"):
        out += [F.col(f"{stat}_addresses_per_transaction{suffix}") for stat in ("mean", "min", "max", "std")]
    lifetime = ((day_ceil("t_max") - day_floor("t_min")) / F.lit(60.0)).alias("lifetime")
    out += [lifetime, "t_min", "t_max"]
    return agg.select(*out)


def market_activity(spans: DataFrame, markets: DataFrame) -> DataFrame:
    """Mean marketplace count over the month starts inside each address's life.

    The life runs from the midnight before the first row to the midnight after
    the last; the mean is rounded to one decimal, ties to even; null without a
    month start.  The monthly table is tiny and bounded by the calendar, so it is
    broadcast and the range condition is evaluated map-side on the address rows.
    """
    months = bounded_broadcast(markets.select(
        (F.unix_date("datum").cast("bigint") * F.lit(86400)).alias("_m_t"), F.col("anzahl").alias("_n")))
    first, last = day_floor("t_min"), day_ceil("t_max")
    joined = spans.select("address", first.alias("_first"), last.alias("_last")).join(
        months, (F.col("_m_t") >= F.col("_first")) & (F.col("_m_t") <= F.col("_last")), "left")
    return joined.groupBy("address").agg(F.bround(F.avg("_n"), 1).alias("darknet_markets"))


def time_gap_stats(rows: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Mean and sample std of the minutes between consecutive rows, for every address.

    Gaps inside a time bucket come from a window over (address, variant,
    bucket); the gap that crosses into a bucket comes from a second window over
    the per-bucket first and last times, which has at most one row per bucket.
    Together they are exactly the gaps of the full ordering.
    """
    # Rows move to their bucket once, before they are doubled; all that needs a bucket together finds it there.
    r = (address_rows(rows).select("address", "t", "side", F.floor(F.col("t") / F.lit(bucket_seconds)).alias("_b"))
         .repartition("address", "_b")
         .select("address", "t", "_b", F.explode(F.array(F.lit("all"), F.col("side"))).alias("variant")))
    w_in = Window.partitionBy("address", "variant", "_b").orderBy("t")
    inner = r.select("address", "variant", (F.col("t") - F.lag("t").over(w_in)).alias("gap"))
    buckets = r.groupBy("address", "variant", "_b").agg(F.min("t").alias("_lo"), F.max("t").alias("_hi"))
    w_b = Window.partitionBy("address", "variant").orderBy("_b")
    crossing = buckets.select("address", "variant", (F.col("_lo") - F.lag("_hi").over(w_b)).alias("gap"))
    # First rows keep their null gap, so every address gets a row (null
    # statistics when it has a single row); the aggregates skip nulls.
    gaps = inner.unionByName(crossing)
    minutes = F.col("gap") / F.lit(60.0)
    variants = (("", "all"), ("_sender", "in"), ("_receiver", "out"))
    means = [F.avg(F.when(F.col("variant") == v, minutes)).alias(f"mean_time_diff_transaction{s}")
             for s, v in variants]
    stds = [F.stddev_samp(F.when(F.col("variant") == v, minutes)).alias(f"std_time_diff_transaction{s}")
            for s, v in variants]
    return gaps.groupBy("address").agg(*means, *stds)


def balance_stats(grain: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Mean and sample std of each address's running balance over its transactions.

    Signed amounts per (address, txid) are ordered by (time, txid).  The running
    total is a prefix sum inside (address, bucket) plus the sum of all earlier
    buckets, found by a window over the per-bucket totals (one row per bucket).
    Amounts stay integers until the final aggregate, so the totals are exact.
    """
    g = address_rows(grain).select("address", "txid", "t", "net_sat").withColumn(
        "_b", F.floor(F.col("t") / F.lit(bucket_seconds)))
    w_run = (Window.partitionBy("address", "_b").orderBy("t", "txid")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = g.select("address", "_b", F.sum("net_sat").over(w_run).alias("_local"))
    totals = g.groupBy("address", "_b").agg(F.sum("net_sat").alias("_total"))
    w_prev = Window.partitionBy("address").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("address", "_b", F.coalesce(F.sum("_total").over(w_prev), F.lit(0)).alias("_offset"))
    balances = local.join(offsets, ["address", "_b"], "inner").select(
        "address", coins(F.col("_offset") + F.col("_local")).alias("balance"))
    return balances.groupBy("address").agg(F.avg("balance").alias("mean_balance"),
                                          F.stddev_samp("balance").alias("std_balance"))
