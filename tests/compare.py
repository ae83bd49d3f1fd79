"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["daily_bars", "sector_lookup", "market_episodes", "search_grid", "run_log", "predictions"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
        return v.date()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _key(r):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (1, v) for v in r)


def same(a: pd.DataFrame, b: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-9) -> tuple[bool, str]:
    if list(a.columns) != list(b.columns):
        return False, f"columns differ: {list(a.columns)} vs {list(b.columns)}"
    ra, rb = sorted(rows_of(a), key=_key), sorted(rows_of(b), key=_key)
    if len(ra) != len(rb):
        return False, f"row counts differ: {len(ra)} vs {len(rb)}"
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if u is None or v is None:
                if not (u is None and v is None):
                    return False, f"null mismatch: {x} vs {y}"
            elif isinstance(u, float) or isinstance(v, float):
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_):
                    return False, f"value mismatch: {x} vs {y}"
            elif str(u) != str(v):
                return False, f"mismatch: {x} vs {y}"
    return True, ""
