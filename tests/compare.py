"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("ais_pings", "ais_nmea_lines", "ais_json_files", "voyage_tracks", "terminals", "sea_areas")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict) is False and hasattr(v, "asDict"):
        return _norm_value(v.asDict(recursive=True))
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.tz_localize(None) if v.tzinfo else v
    if v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm_value(v.item())
        except (ValueError, AttributeError):
            return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        vals = []
        for v in rec:
            try:
                missing = pd.isna(v)
            except (TypeError, ValueError):
                missing = False
            vals.append(None if (missing is True) else _norm_value(v))
        out.append(tuple(vals))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(sdf, columns=None) -> list[tuple]:
    cols = columns or sdf.columns
    pdf = pd.DataFrame([tuple(r) for r in sdf.select(*cols).collect()], columns=cols, dtype=object)
    return _rows(pdf, cols)


def duck_rows(con, sql: str, columns=None) -> list[tuple]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    pdf = pd.DataFrame(cur.fetchall(), columns=names, dtype=object)
    cols = columns or names
    return _rows(pdf, cols)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark={len(a)} ref={len(b)}\nonly spark: {only_a}\nonly ref: {only_b}"
