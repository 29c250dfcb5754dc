"""Helpers that compare a Spark result with DuckDB's answer to the reference SQL.

Both sides travel as Arrow batches and are compared as sorted pandas frames, doubles within a
relative tolerance, so large row-level results stay quick to check.
"""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

TABLES = ("regions", "customer_nodes", "customer_transactions", "txn_feed")


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    table = con.sql(sql).to_arrow_table()
    con.close()
    return _frame(table)


def spark_frame(df) -> pd.DataFrame:
    return _frame(df.toArrow())


def _frame(table: pa.Table) -> pd.DataFrame:
    cols = {}
    for name, col in zip(table.column_names, table.columns):
        t = col.type
        if pa.types.is_decimal(t) or pa.types.is_integer(t):
            cols[name] = pd.array(col.cast(pa.float64()).to_pylist(), dtype="Float64")
        elif pa.types.is_floating(t):
            cols[name] = pd.array(col.to_pylist(), dtype="Float64")
        elif pa.types.is_timestamp(t):
            v = col.cast(pa.timestamp("us", tz="UTC")) if t.tz else col.cast(pa.timestamp("us"))
            cols[name] = pd.Series(v.cast(pa.int64()).to_pylist(), dtype="Int64")
        elif pa.types.is_date(t):
            cols[name] = pd.Series(col.cast(pa.int32()).to_pylist(), dtype="Int64")
        else:
            cols[name] = pd.Series(col.to_pylist(), dtype="object")
    return pd.DataFrame(cols, columns=table.column_names)


def frames_match(got: pd.DataFrame, want: pd.DataFrame, ordered: bool = False, rel: float = 1e-9):
    """Compare two frames as multisets of rows (or in order); doubles within ``rel``."""
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered and len(got):
        keys = list(got.columns)
        got = got.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
        want = want.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], want[c]
        assert (a.isna().to_numpy() == b.isna().to_numpy()).all(), f"NULLs differ in {c}"
        m = ~a.isna().to_numpy()
        if str(a.dtype) == "Float64":
            x = a.to_numpy(dtype="float64", na_value=np.nan)[m]
            y = b.to_numpy(dtype="float64", na_value=np.nan)[m]
            bad = ~np.isclose(x, y, rtol=rel, atol=1e-9)
            assert not bad.any(), f"{c}: {x[bad][:5]} != {y[bad][:5]}"
        else:
            x, y = a.to_numpy()[m], b.to_numpy()[m]
            bad = x != y
            assert not bad.any(), f"{c}: {x[bad][:5]} != {y[bad][:5]}"
