"""Comparing a Spark result with rows computed another way (DuckDB SQL)."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables as views, times in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(folder: str, sql: str) -> pd.DataFrame:
    return duck(folder).execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s) or pd.api.types.is_integer_dtype(s):
            out[c] = s.astype("Int64") if not pd.api.types.is_bool_dtype(s) else s.astype(object)
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.astype(float)
        else:
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else v).astype(object)
    return out


def _missing(v) -> bool:
    if v is None or v is pd.NA or v is pd.NaT:
        return True
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _sort_key(df: pd.DataFrame) -> pd.DataFrame:
    keys = {}
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_float_dtype(s):
            keys[c] = s.map(lambda v: "~" if pd.isna(v) else f"{v:.6e}")
        else:
            keys[c] = s.map(lambda v: "~" if _missing(v) else str(v))
    return pd.DataFrame(keys)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, *, ordered: bool = False, rel: float = 1e-9):
    """Assert two frames hold the same rows (as bags unless ``ordered``)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, e = _normalise(actual), _normalise(expected)
    if not ordered:
        floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c])]
        others = [c for c in a.columns if c not in floats]
        ka, ke = _sort_key(a), _sort_key(e)
        order = others + floats
        a = a.iloc[ka.sort_values(order).index].reset_index(drop=True)
        e = e.iloc[ke.sort_values(order).index].reset_index(drop=True)
    else:
        a, e = a.reset_index(drop=True), e.reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            same = np.isclose(xv, yv, rtol=rel, atol=1e-9, equal_nan=True)
            assert same.all(), f"column {c}: first difference at {np.argmin(same)}: {xv[~same][:3]} vs {yv[~same][:3]}"
        else:
            xs = [None if _missing(v) else v for v in x.tolist()]
            ys = [None if _missing(v) else v for v in y.tolist()]
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q and not (p is None and q is None)]
            assert not bad, f"column {c}: {len(bad)} differences, first {xs[bad[0]]!r} vs {ys[bad[0]]!r}"


def assert_matches_sql(df, folder: str, sql: str, *, ordered: bool = False, rel: float = 1e-9):
    assert_same_rows(df.toPandas(), sql_rows(folder, sql), ordered=ordered, rel=rel)
