"""Comparison of a Spark result with the same query run by DuckDB."""

from __future__ import annotations

import datetime

import duckdb
import numpy as np
import pandas as pd

LOAD_TABLES = (
    "load_readings",
    "load_series",
    "forecast_submissions",
    "csv_lines",
    "people",
    "split_plans",
    "grid_zones",
    "control_areas",
    "area_load",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in LOAD_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        first = out[c].dropna().head(1)
        if out[c].dtype == object and len(first) and isinstance(first.iloc[0], datetime.date):
            out[c] = pd.to_datetime(out[c])
        if str(out[c].dtype).startswith("datetime64"):
            out[c] = pd.to_datetime(out[c]).dt.tz_localize(None).astype("datetime64[us]")
    return out.sort_values(keys, kind="mergesort").reset_index(drop=True)


def frame_diff(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], rtol: float = 1e-9) -> list[str]:
    """Differences between two result frames, compared row by row after sorting by ``keys``."""
    problems = []
    if sorted(got.columns) != sorted(want.columns):
        return [f"columns differ: {sorted(got.columns)} vs {sorted(want.columns)}"]
    if len(got) != len(want):
        return [f"row counts differ: {len(got)} vs {len(want)}"]
    a, b = _norm(got, keys), _norm(want[list(got.columns)], keys)
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype.kind in "fc" or y.dtype.kind in "fc":
            xf = pd.to_numeric(x, errors="coerce").astype(float).to_numpy()
            yf = pd.to_numeric(y, errors="coerce").astype(float).to_numpy()
            eq = np.isclose(xf, yf, rtol=rtol, atol=1e-9, equal_nan=True)
        else:
            xs = x.astype(object).where(x.notna(), None).map(str)
            ys = y.astype(object).where(y.notna(), None).map(str)
            eq = (xs == ys).to_numpy()
        if not eq.all():
            bad = np.flatnonzero(~eq)[:3]
            problems.append(
                f"{c}: {a.iloc[bad][keys + [c]].to_dict('records')} vs {b.iloc[bad][[c]].to_dict('records')}"
            )
    return problems
