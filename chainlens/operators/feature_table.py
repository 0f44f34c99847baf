"""The per-address feature table: sixty features, the address and the illicit target.

All pieces are address-grain aggregates of one period ledger; they are joined
once on the address.  With ``targets`` the ledger is first cut to the
transactions touching those addresses (every transaction stays whole, so
transaction sizes, fees and counterparties are unchanged) and only target
addresses are aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.columns import concentration, ratio
from chainlens.operators.address_features import (
    DEFAULT_BUCKET_SECONDS,
    address_rows,
    balance_stats,
    market_activity,
    row_statistics,
    time_gap_stats,
    transaction_counts,
    tx_address_grain,
)
from chainlens.operators.joins import bounded_broadcast
from chainlens.operators.network import counterparty_counts
from chainlens.operators.tx_stats import with_tx_stats
from chainlens.session import checkpoint_root, written

SIDES = ("", "_sender", "_receiver")

FEATURES: tuple[str, ...] = (
    *[f"count_addresses{s}" for s in SIDES],
    *[f"count_transactions{s}" for s in SIDES], "count_transactions_s_equal_r",
    "darknet_markets",
    "lifetime",
    *[f"{stat}_transaction_value{s}" for stat in ("min", "max", "std") for s in SIDES],
    "mean_balance", "std_balance",
    *[f"{stat}_addresses_per_transaction{s}" for stat in ("mean", "min", "max", "std") for s in SIDES],
    *[f"transaction_volume{s}_btc" for s in SIDES],
    *[f"transaction_volume{s}_euro" for s in SIDES],
    *[f"transaction_fee{s}" for s in SIDES],
    *[f"{stat}_time_diff_transaction{s}" for stat in ("mean", "std") for s in SIDES],
    *[f"mean_transactions{s}" for s in SIDES], "mean_transactions_s_equal_r",
    *[f"mean_transactions_fee{s}" for s in SIDES],
    *[f"mean_transactions_volume{s}" for s in SIDES],
    *[f"concentration_addresses{s}" for s in SIDES],
)
TARGET = "illicit"


def derived_ratios(df: DataFrame) -> DataFrame:
    """Transactions per minute of life, fee per transaction and volume per transaction."""
    cols = []
    for s in SIDES:
        cols.append(ratio(f"count_transactions{s}", "lifetime").alias(f"mean_transactions{s}"))
    cols.append(ratio("count_transactions_s_equal_r", "lifetime").alias("mean_transactions_s_equal_r"))
    for s in SIDES:
        cols.append(ratio(f"transaction_fee{s}", f"count_transactions{s}").alias(f"mean_transactions_fee{s}"))
    for s in SIDES:
        cols.append(ratio(f"transaction_volume{s}_btc", f"count_transactions{s}")
                    .alias(f"mean_transactions_volume{s}"))
    return df.select("*", *cols)


def address_concentration(df: DataFrame) -> DataFrame:
    return df.select("*", *[concentration(f"count_addresses{s}", f"count_transactions{s}")
                            .alias(f"concentration_addresses{s}") for s in SIDES])


def illicit_target(addresses: DataFrame, illicit: DataFrame) -> DataFrame:
    """Adds illicit = 1 for addresses on the illicit list, else 0 (exact match)."""
    flagged = bounded_broadcast(illicit.select("address").distinct().withColumn("_flag", F.lit(1)))
    return (addresses.join(flagged, "address", "left")
            .withColumn(TARGET, F.coalesce(F.col("_flag"), F.lit(0)).cast("int")).drop("_flag"))


def scope_rows(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Ledger rows of the transactions in which a target address has a row."""
    # Stored, as its size is checked first. Sent to the rows, it saves moving those of the whole ledger.
    touched = written(rows.join(bounded_broadcast(targets.select("address")), "address", "left_semi")
                      .select("txid").distinct(), "transactions_in_scope", "zstd")
    return rows.join(bounded_broadcast(touched), "txid", "left_semi")


def address_features(rows: DataFrame, rates: DataFrame, markets: DataFrame, illicit: DataFrame,
                     targets: DataFrame | None = None,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The 62-column table (address, 60 features, illicit) of a period ledger.

    With ``targets``, ``rows`` must hold every row of each transaction a target
    takes part in (see ``scope_rows``); transactions without a target may be
    present or not, the result is the same.
    """
    rows_tx = with_tx_stats(rows)
    # Five passes read the (txid, address) grain with different column subsets,
    # so Spark could not reuse one shuffle for them: materialise it once.
    checkpoint_root(rows.sparkSession)
    grain = tx_address_grain(rows).checkpoint()
    own_rows, own_grain = address_rows(rows_tx), grain
    if targets is not None:
        keep = bounded_broadcast(targets.select("address"))
        own_rows = own_rows.join(keep, "address", "left_semi")
        own_grain = grain.join(keep, "address", "left_semi")

    stats = row_statistics(own_rows, rates)
    pieces = [
        transaction_counts(own_grain),
        market_activity(stats.select("address", "t_min", "t_max"), markets),
        time_gap_stats(own_rows, bucket_seconds),
        balance_stats(own_grain, bucket_seconds),
        counterparty_counts(grain, targets),
    ]
    df = stats.drop("t_min", "t_max")
    for piece in pieces:
        df = df.join(piece, "address", "left")
    df = address_concentration(derived_ratios(df))
    df = illicit_target(df, illicit)
    return df.select("address", *[F.col(c).cast("double").alias(c) for c in FEATURES], TARGET)
