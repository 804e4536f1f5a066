"""Helpers that compare a Spark result with rows computed another way."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

FLOW_TABLES = ["flow_messages", "flow_csv_lines", "labelled_flows", "scored_flows", "rate_snapshots", "servers", "traffic_classes"]


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FLOW_TABLES:
        path = os.path.join(tables, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return f"{value:.6g}"
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_canon(v) for v in value)
    if hasattr(value, "tolist"):
        return _canon(value.tolist())
    if isinstance(value, bool):
        return str(value)
    return str(value) if not isinstance(value, int) else str(value)


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in frame.itertuples(index=False):
        out.append(tuple(_canon(None if (not isinstance(v, (list, tuple)) and not hasattr(v, "tolist") and pd.isna(v)) else v) for v in rec))
    return sorted(out, key=lambda r: tuple("" if x is None else str(x) for x in r))


def spark_rows(df) -> list[tuple]:
    return rows_of(pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns))


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    frame = con.execute(sql).fetchdf()
    return list(frame.columns), rows_of(frame)
