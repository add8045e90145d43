"""Helpers that compare a Spark result with DuckDB running expected-result SQL."""

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["incidents", "cities", "stations", "temperatures", "model_specs", "embeddings"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _flat(v, digits):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_flat(x, digits) for x in v)
    if isinstance(v, (float, np.floating)):
        return None if np.isnan(v) else round(float(v), digits) + 0.0
    return v


def _micros(v) -> float:
    if isinstance(v, dt.datetime):
        return (v.replace(tzinfo=None) - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1)
    return float((v - dt.date(1970, 1, 1)).days) * 86400e6


def _is_array_col(s: pd.Series) -> bool:
    for v in s:
        if v is not None:
            return isinstance(v, (list, tuple, np.ndarray))
    return False


def _as_float_array(v):
    if v is None:
        return None
    if len(v) and isinstance(v[0], (list, tuple, np.ndarray)):
        if isinstance(v[0], np.ndarray):
            return np.stack(list(v)).astype(float)
        return np.array(v, dtype=float)
    return np.asarray(v, dtype=float)


def _normalise(pdf: pd.DataFrame, digits: int, key=None) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(pdf)))
    for c in pdf.columns:
        s = pdf[c].reset_index(drop=True)
        if key and c not in key and _is_array_col(s):
            out[c] = pd.Series([_as_float_array(v) for v in s], dtype=object)
            continue
        if pd.api.types.is_float_dtype(s):
            out[c] = s.astype("float64").round(digits)
        elif pd.api.types.is_integer_dtype(s) or pd.api.types.is_bool_dtype(s):
            out[c] = s.astype("float64")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]").astype("int64").astype("float64").where(s.notna())
        else:
            vals = [_flat(v, digits) for v in s]
            if any(isinstance(v, tuple) for v in vals):
                out[c] = pd.Series(vals, dtype=object)
            elif all(v is None or isinstance(v, (int, float, np.integer)) and not isinstance(v, bool)
                     for v in vals):
                out[c] = pd.Series([np.nan if v is None else float(v) for v in vals])
            elif all(v is None or hasattr(v, "toordinal") for v in vals):
                out[c] = pd.Series([np.nan if v is None else _micros(v) for v in vals])
            else:
                out[c] = pd.Series([None if v is None else str(v) for v in vals], dtype=object)
    keys = []
    for c in (key or out.columns):
        k = f"__k_{c}"
        if out[c].dtype == object:
            out[k] = out[c].map(lambda v: "" if v is None else repr(v))
        else:
            out[k] = out[c].fillna(-1e300)
        keys.append(k)
    out = out.sort_values(keys, kind="mergesort").drop(columns=keys).reset_index(drop=True)
    return out


def _close(a, b, rel, abs_tol):
    if isinstance(a, np.ndarray) and isinstance(b, np.ndarray):
        return a.shape == b.shape and bool(np.all(np.abs(a - b) <= np.maximum(abs_tol, rel * np.abs(b))))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= max(abs_tol, rel * max(abs(a), abs(b)))
    return a == b


def assert_frames_equal(got: pd.DataFrame, expected: pd.DataFrame, digits: int = 6, rel: float = 1e-6,
                        key=None):
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = _normalise(got, digits, key), _normalise(expected, digits, key)
    abs_tol = 2 * 10 ** -digits
    for c in g.columns:
        a, b = g[c], e[c]
        if a.dtype != object and b.dtype != object:
            av, bv = a.to_numpy(dtype=float), b.to_numpy(dtype=float)
            ok = (np.isnan(av) & np.isnan(bv)) | (np.abs(av - bv) <= np.maximum(abs_tol, rel * np.maximum(np.abs(av), np.abs(bv))))
            bad = np.where(~ok)[0]
            assert len(bad) == 0, (c, g.iloc[bad[:3]].to_dict("records"), e.iloc[bad[:3]].to_dict("records"))
        else:
            for i, (x, y) in enumerate(zip(a, b)):
                if isinstance(x, float) and np.isnan(x):
                    x = None
                if isinstance(y, float) and np.isnan(y):
                    y = None
                assert _close(x, y, rel, abs_tol), (c, i, g.iloc[i].to_dict(), e.iloc[i].to_dict())


def assert_same(df, sql: str, data_dir: str, digits: int = 6, rel: float = 1e-6, key=None):
    """Same columns, same row multiset; doubles agree to ``digits`` places or ``rel``.

    With ``key`` (columns unique per row), rows are matched by key, which keeps
    the comparison of large array columns fast.
    """
    expected = duck(data_dir).execute(sql).df()
    assert_frames_equal(df.toPandas(), expected, digits, rel, key)
