"""Run a DuckDB reference query over a lake folder and compare with Spark output."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("transfers", "fraud_runs", "code_list", "watch_list", "enrollments", "enrolled_courses",
          "assessments", "billing", "term_withdrawals", "course_withdrawals", "class_sessions",
          "absences")


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    try:
        if pd.isna(v) is True:
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    try:
        from decimal import Decimal
        if isinstance(v, Decimal):
            return float(v)
    except ImportError:
        pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x))
                                           for x in r))


def assert_same(spark_df, base_dir: str, sql: str, float_tol: float = 1e-6):
    cols = spark_df.columns
    got = rows(spark_df.toPandas(), cols)
    exp_df = duck(base_dir, sql)
    assert list(exp_df.columns) == cols, f"columns differ: {list(exp_df.columns)} vs {cols}"
    exp = rows(exp_df, cols)
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs sql {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e, float_tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def _close(a, b, tol):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > tol * max(1.0, abs(y)) + 1e-9:
                return False
        elif isinstance(x, float) and isinstance(y, int) or isinstance(y, float) and isinstance(x, int):
            if abs(x - y) > tol:
                return False
        elif x != y:
            return False
    return True
