"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import json
import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

FLEET_TABLES = (
    "ride_history", "deployment_history", "pickup_history", "qr_codes",
    "ride_feed", "deployment_feed", "pickup_feed", "lookup_requests",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in FLEET_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (np.floating,)):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x, digits) for x in v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    return v


def _norm_json(text, digits: int):
    if text is None:
        return None

    def walk(x):
        if isinstance(x, dict):
            return tuple((k, walk(v)) for k, v in x.items() if v is not None)
        if isinstance(x, list):
            return tuple(walk(v) for v in x)
        if isinstance(x, float):
            return float(f"{x:.{digits}g}")
        return x

    return walk(json.loads(text))


def rows_of(pdf: pd.DataFrame, json_cols=(), digits: int = 9) -> list[tuple]:
    out = []
    cols = list(pdf.columns)
    for rec in pdf.itertuples(index=False, name=None):
        row = []
        for c, v in zip(cols, rec):
            if c in json_cols:
                row.append(_norm_json(v, digits))
            else:
                if v is pd.NaT:
                    v = None
                elif not isinstance(v, (list, tuple, np.ndarray)) and pd.isna(v):
                    v = None
                row.append(_norm_value(v, digits))
        out.append(tuple(row))
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def assert_matches(spark_df, con, sql: str, json_cols=(), digits: int = 9, check_columns=True):
    """Spark rows equal the DuckDB rows as multisets, after numeric rounding."""
    left = spark_df.toPandas()
    right = con.execute(sql).fetchdf()
    if check_columns:
        assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    else:
        right.columns = left.columns
    a = rows_of(left, json_cols, digits)
    b = rows_of(right, json_cols, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    if a != b:
        only_a = [r for r in a if r not in set(b)][:5]
        only_b = [r for r in b if r not in set(a)][:5]
        raise AssertionError(f"rows differ\nspark only: {only_a}\nduckdb only: {only_b}")
