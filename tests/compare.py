"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd


def duck_tables(root: str, names=("legacy_trips", "monthly_rides", "scenario_grid")) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{root}/{n}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date)):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6g}") if isinstance(v, float) else (1, str(v)) for v in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.astype(object).itertuples(index=False)), key=_key)


def same(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, name: str = "") -> None:
    assert list(spark_pdf.columns) == list(duck_pdf.columns), f"{name}: columns {list(spark_pdf.columns)} != {list(duck_pdf.columns)}"
    left, right = rows_of(spark_pdf), rows_of(duck_pdf)
    assert len(left) == len(right), f"{name}: {len(left)} rows != {len(right)}"
    for i, (l, r) in enumerate(zip(left, right)):
        for c, a, b in zip(spark_pdf.columns, l, r):
            assert same(a, b), f"{name}: row {i} column {c}: {a!r} != {b!r}\n{l}\n{r}"
