"""Comparison of a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

from datetime import date

import duckdb
import pandas as pd

from chainlens.sources.tables import INPUT_TABLES


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con.sql(sql).df()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        col = df[c]
        if str(col.dtype).startswith("datetime"):
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_localize(None)
            df[c] = col.astype("datetime64[us]").astype("int64")
        elif col.dtype == object and any(isinstance(v, date) for v in col):
            df[c] = pd.to_datetime(col).astype("datetime64[us]").astype("int64")
        elif col.dtype == object:
            df[c] = col.map(lambda v: None if v is None else str(v))
        else:
            df[c] = col.astype(float).round(6)
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


def assert_same(spark_df: pd.DataFrame, duck_df: pd.DataFrame) -> None:
    assert list(spark_df.columns) == list(duck_df.columns)
    a, b = _normal(spark_df), _normal(duck_df)
    assert a.shape == b.shape, (a.shape, b.shape)
    diff = (a != b) & ~(a.isna() & b.isna())
    assert not diff.any().any(), pd.concat([a[diff.any(axis=1)].head(), b[diff.any(axis=1)].head()])
