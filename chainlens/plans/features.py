"""Per-address and per-transaction feature queries of one period.

Each function reads the ledger tables from ``folder``, builds the period
ledger (inputs resolved to the outputs they spend, coinbase removed) and
returns one feature group for every address of that ledger.  The complete
feature table restricts to the selected addresses and is written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainlens.operators import address_features as af
from chainlens.operators import feature_table as ft
from chainlens.operators import feature_profile as profiles
from chainlens.operators import network, tx_stats
from chainlens.operators.ledger import read_ledger_rows
from chainlens.plans.preparation import selected
from chainlens.session import checkpoint_root, work_folder, work_root
from chainlens.sources.reference_lists import read_euro_rates, read_illicit_addresses, read_markets
from chainlens.sources.sinks import write_and_read
from chainlens.sources.tables import input_version

SIDES = ft.SIDES

_STORED: dict[tuple, tuple[str, StructType]] = {}


def _rows(spark: SparkSession, folder: str, period: int) -> DataFrame:
    return read_ledger_rows(spark, folder, period)


def stored_rows(spark: SparkSession, folder: str, period: int) -> DataFrame:
    """Ledger rows of a period, written once per session, and again if its input changes."""
    key = (work_root(spark), folder, input_version(spark, folder), period)
    if key not in _STORED:
        path, rows = work_folder(spark, "ledger_rows"), _rows(spark, folder, period)
        rows.write.option("compression", "zstd").parquet(path)
        _STORED[key] = path, rows.schema
    path, schema = _STORED[key]
    return spark.read.schema(schema).parquet(path)


def _stats(spark: SparkSession, folder: str, period: int, with_rates: bool = False,
           fee_per_row: bool = True) -> DataFrame:
    rows = tx_stats.with_tx_stats(_rows(spark, folder, period))
    return af.row_statistics(rows, read_euro_rates(spark, folder) if with_rates else None, fee_per_row)


def _counts(spark: SparkSession, folder: str, period: int) -> DataFrame:
    return af.transaction_counts(af.tx_address_grain(_rows(spark, folder, period)))


def tx_counts(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    return _counts(spark, folder, period).select("address", *[f"count_transactions{s}" for s in SIDES])


def self_transfers(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    return (_counts(spark, folder, period).where(F.col("count_transactions_sender").isNotNull())
            .select("address", "count_transactions_s_equal_r"))


def address_lifetime(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    return _stats(spark, folder, period).select("address", "lifetime")


def volume_btc(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    return _stats(spark, folder, period).select("address", *[f"transaction_volume{s}_btc" for s in SIDES])


def volume_euro(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    return _stats(spark, folder, period, with_rates=True).select(
        "address", *[f"transaction_volume{s}_euro" for s in SIDES])


def value_stats(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    return _stats(spark, folder, period).select(
        "address", *[f"{stat}_transaction_value{s}" for stat in ("min", "max", "std") for s in SIDES])


def fee_per_tx(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    return tx_stats.fee_per_tx(_rows(spark, folder, period))


def fee_per_address(spark: SparkSession, folder: str, period: int = 1, fee_per_row: bool = True) -> DataFrame:
    """Fees of the transactions an address takes part in, once per row (or once per transaction)."""
    return _stats(spark, folder, period, fee_per_row=fee_per_row).select(
        "address", *[f"transaction_fee{s}" for s in SIDES])


def rows_per_tx(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    return tx_stats.rows_per_tx(_rows(spark, folder, period))


def addresses_per_tx_stats(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    return _stats(spark, folder, period).select(
        "address", *[f"{stat}_addresses_per_transaction{s}" for stat in ("mean", "min", "max", "std") for s in SIDES])


def time_gap_stats(spark: SparkSession, folder: str, period: int = 1,
                   bucket_seconds: int = af.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    return af.time_gap_stats(_rows(spark, folder, period), bucket_seconds)


def tx_address_lists(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    return tx_stats.tx_address_lists(_rows(spark, folder, period))


def unique_counterparties(spark: SparkSession, folder: str, period: int = 1,
                          exclude_self: bool = False) -> DataFrame:
    """Distinct addresses met per address and side; the address itself counts unless excluded."""
    # Read twice, to count each address and to attach that count.
    checkpoint_root(spark)
    return network.counterparty_counts(af.tx_address_grain(_rows(spark, folder, period)).checkpoint(),
                                       exclude_self=exclude_self)


def balance_stats(spark: SparkSession, folder: str, period: int = 1,
                  bucket_seconds: int = af.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    return af.balance_stats(af.tx_address_grain(_rows(spark, folder, period)), bucket_seconds)


def market_activity(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    spans = _stats(spark, folder, period).select("address", "t_min", "t_max")
    return af.market_activity(spans, read_markets(spark, folder))


def derived_ratios(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    rows = _rows(spark, folder, period)
    stats = af.row_statistics(tx_stats.with_tx_stats(rows))
    df = stats.join(af.transaction_counts(af.tx_address_grain(rows)), "address", "inner")
    names = [f"mean_transactions{s}" for s in SIDES] + ["mean_transactions_s_equal_r"]
    names += [f"mean_transactions_fee{s}" for s in SIDES] + [f"mean_transactions_volume{s}" for s in SIDES]
    return ft.derived_ratios(df).select("address", *names)


def address_concentration(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    checkpoint_root(spark)
    grain = af.tx_address_grain(_rows(spark, folder, period)).checkpoint()
    df = af.transaction_counts(grain).join(network.counterparty_counts(grain), "address", "inner")
    return ft.address_concentration(df).select("address", *[f"concentration_addresses{s}" for s in SIDES])


def illicit_target(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    owners = af.address_rows(_rows(spark, folder, period)).select("address").distinct()
    return ft.illicit_target(owners, read_illicit_addresses(spark, folder))


def class_counts(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    counts = illicit_target(spark, folder, period).groupBy(ft.TARGET).agg(F.count(F.lit(1)).alias("n"))
    # At most two rows (one per class) reach this window.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(ft.TARGET, "n", (F.col("n") / total).alias("share"))


def feature_table(spark: SparkSession, folder: str, period: int = 1, population: str = "selected") -> DataFrame:
    """Plan of the 62-column table; ``population`` 'selected' or 'all' addresses.

    The period's ledger rows are written first, so that no feature pass resolves
    the inputs again. For the selected population, the selection and the rows of
    the transactions it touches are checkpointed too (shared checkpoint folder):
    every pass then reads only those, and size checks of the selection are cheap.
    """
    checkpoint_root(spark)
    rows = stored_rows(spark, folder, period)
    targets = None
    if population == "selected":
        targets = selected(spark, folder, period).checkpoint()
        rows = ft.scope_rows(rows, targets).checkpoint()
    return ft.address_features(rows, read_euro_rates(spark, folder), read_markets(spark, folder),
                               read_illicit_addresses(spark, folder), targets)


def address_feature_table(spark: SparkSession, folder: str, period: int = 1,
                          population: str = "selected", output: str | None = None,
                          fmt: str = "parquet") -> DataFrame:
    """Writes the feature table of a period once (Parquet, CSV or JSON) and returns the written table."""
    path = output or work_folder(spark, f"address_features_p{period}")
    return write_and_read(spark, feature_table(spark, folder, period, population), path, fmt)


def address_feature_table_all(spark: SparkSession, folder: str, period: int = 1,
                              output: str | None = None, fmt: str = "parquet") -> DataFrame:
    """The same 62 columns for every address of the period, for scoring the whole ledger."""
    return address_feature_table(spark, folder, period, "all", output, fmt)


def neighbour_table(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    grain = af.tx_address_grain(_rows(spark, folder, period))
    return network.neighbour_table(grain, selected(spark, folder, period))


def feature_profile(spark: SparkSession, folder: str, period: int = 1) -> DataFrame:
    """Missing values, mean, spread and quartiles of each feature per class, over all addresses of
    the period and before any cleaning, to see the data before modelling."""
    return profiles.feature_profile(feature_table(spark, folder, period, "all"), ft.FEATURES, ft.TARGET)
