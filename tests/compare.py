"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

RAW_TABLES = ["book_meta", "accounts", "tags", "payees", "txns", "txn_lines", "securities", "positions",
              "lots", "price_quotes", "fx_quotes", "rate_payloads"]


def duck(path: str):
    """A DuckDB connection with every raw table as a view; copied rows appear once."""
    import duckdb

    con = duckdb.connect()
    for name in RAW_TABLES:
        f = os.path.join(path, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT DISTINCT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0) for x in row)


def assert_same_rows(df, con, sql: str, columns: list[str] | None = None) -> int:
    """Both sides hold the same multiset of rows (decimals compared as floats)."""
    columns = columns or df.columns
    got = sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=_key)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    want = sorted((tuple(_norm(r[i]) for i in idx) for r in res.fetchall()), key=_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the reference SQL"
    for g, w in zip(got, want):
        assert _close(g, w), f"first difference: spark {g} != reference {w}"
    return len(got)
