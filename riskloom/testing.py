"""Helpers to compare a job's DataFrame with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("applications", "risk_scores", "label_feedback", "placeholder_values")


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        v = v.to_pydatetime() if isinstance(v, pd.Timestamp) else v
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.date() if v.time() == dt.time(0) else v
    return v


def frames_differ(spark_df: DataFrame, expected: pd.DataFrame, keys: list[str], rel_tol: float = 1e-6) -> list[str]:
    """Return a list of differences (empty when equal) between a Spark result and an expected frame."""
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(expected.columns):
        problems.append(f"columns {list(got.columns)} != {list(expected.columns)}")
        return problems
    if len(got) != len(expected):
        problems.append(f"rows {len(got)} != {len(expected)}")
    g = {tuple(_norm(r[k]) for k in keys): r for _, r in got.iterrows()}
    e = {tuple(_norm(r[k]) for k in keys): r for _, r in expected.iterrows()}
    if set(g) != set(e):
        problems.append(f"keys differ: only got {list(set(g) - set(e))[:5]}, only expected {list(set(e) - set(g))[:5]}")
    for key in list(set(g) & set(e)):
        for c in got.columns:
            a, b = _norm(g[key][c]), _norm(e[key][c])
            if a is None or b is None:
                if a is not b and not (a is None and b is None):
                    problems.append(f"{key} {c}: {a} != {b}")
            elif isinstance(a, float) or isinstance(b, float):
                if not math.isclose(float(a), float(b), rel_tol=rel_tol, abs_tol=1e-6):
                    problems.append(f"{key} {c}: {a} != {b}")
            elif a != b:
                problems.append(f"{key} {c}: {a} != {b}")
        if len(problems) > 20:
            break
    return problems
