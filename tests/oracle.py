"""Compare a Spark result with DuckDB SQL run over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb


def duckdb_rows(sql: str, source_dir: str):
    con = duckdb.connect()
    for p in sorted(Path(source_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.6g}")
    if isinstance(v, int) and not isinstance(v, bool):
        return (1, f"{float(v):.6g}")
    return (2, str(v))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_matches(df, sql: str, source_dir: str, ordered: bool = False):
    """Assert equal column names and equal rows (as multisets unless ``ordered``)."""
    names, expected = duckdb_rows(sql, source_dir)
    assert list(df.columns) == names, (list(df.columns), names)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got.sort(key=lambda r: tuple(_key(v) for v in r))
        exp.sort(key=lambda r: tuple(_key(v) for v in r))
    bad = [(g, e) for g, e in zip(got, exp) if not _same(g, e)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
