"""Compare a Spark DataFrame with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _plain(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.datetime64) and np.isnat(v):
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]")
    if isinstance(v, np.generic):
        return v.item()
    return v


def _frame(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_plain(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, np.datetime64) or isinstance(b, np.datetime64):
        return np.datetime64(a, "us") == np.datetime64(b, "us")
    return a == b


def _as_json(v):
    """Text holding a JSON value, compared by its parsed content."""
    import json
    if v is None:
        return None
    try:
        return json.dumps(json.loads(v), sort_keys=True)
    except (TypeError, ValueError):
        return v


def assert_matches(df, root: str, sql: str, tol: float = 1e-6, ordered: bool = False,
                   json_columns: tuple = ()) -> None:
    """Row sets (or sequences, when ``ordered``) of ``df`` and ``sql`` agree.

    ``json_columns`` hold JSON text and are compared by parsed content.
    """
    got_pdf = df.toPandas()
    want_pdf = duck(root, sql)
    for c in json_columns:
        got_pdf[c] = got_pdf[c].map(_as_json)
        want_pdf[c] = want_pdf[c].map(_as_json)
    assert list(got_pdf.columns) == list(want_pdf.columns), (
        f"columns differ: {list(got_pdf.columns)} vs {list(want_pdf.columns)}")
    got, want = _frame(got_pdf), _frame(want_pdf)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert all(_same(a, b, tol) for a, b in zip(g, w)), f"row {i} differs:\n{g}\n{w}"
