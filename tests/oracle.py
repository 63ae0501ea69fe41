"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ("all_sessions", "analytics", "products", "sales_by_sku", "sales_report",
              "session_export_lines", "old_price_list")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def run_sql(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def assert_same_rows(df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    """Same columns and the same multiset of rows (or sequence, if ``ordered``)."""
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    cols, want = run_sql(tables_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for x, y in zip(g, w):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (g, w)
            else:
                assert x == y, (g, w)
