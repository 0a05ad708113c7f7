"""Result comparison between a Spark query and its reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("survey_samples", "asv_counts", "image_files", "thumbnail_index",
          "env_cells", "taxon_checklist")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB connection with each table as a view of its Parquet file."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        r = round(value, digits)
        return 0.0 if r == 0 else r
    if isinstance(value, (np.floating,)):
        return _canon(float(value), digits)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        return value.tz_localize(None).to_pydatetime() if value.tzinfo else value.to_pydatetime()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo else value
    if isinstance(value, dt.date):
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, _canon(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple, np.ndarray)):
        items = list(value)
        if items and isinstance(items[0], tuple) and len(items[0]) == 2 and not isinstance(items[0][0], (list, tuple)):
            return tuple(sorted((k, _canon(v, digits)) for k, v in items))
        return tuple(_canon(v, digits) for v in items)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def canonical_rows(rows: list[tuple], digits: int = 6) -> list[tuple]:
    canon = [tuple(_canon(v, digits) for v in row) for row in rows]
    return sorted(canon, key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(r) for r in rows]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    """The Spark DataFrame and the SQL result hold the same rows and column names.

    Rows are ordered on values rounded to ``digits`` places and then compared
    with a tight tolerance on floating-point values.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a = _sorted_exact(s_rows, digits)
    b = _sorted_exact(d_rows, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert _close(x, y), f"row {i} differs:\n spark {x}\n sql   {y}"


def _sorted_exact(rows: list[tuple], digits: int) -> list[tuple]:
    exact = [tuple(_canon(v, 15) for v in row) for row in rows]
    rounded = [tuple(_canon(v, digits) for v in row) for row in rows]
    order = sorted(range(len(rows)), key=lambda i: tuple(
        (v is None, str(type(v)), str(v)) for v in rounded[i]))
    return [exact[i] for i in order]
