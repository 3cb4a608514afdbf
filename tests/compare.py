"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["currencies", "feeds", "rate_docs", "raw_quotes", "rates", "weekly_store", "corrections", "events", "payments"]
RUN_TIME_COLUMNS = {"loaded_at", "version", "landed_at"}


def duck(root: str, sql: str, replace=()):
    """Run ``sql`` with the tables as views; ``replace`` is a list of (table, statement) applied in order."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    for i, (t, stmt) in enumerate(replace):
        con.execute(f"CREATE TABLE {t}_{i} AS {stmt}")
        con.execute(f"DROP VIEW IF EXISTS {t}")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM {t}_{i}")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, root: str, sql: str, drop=RUN_TIME_COLUMNS, replace=()):
    """The Spark result and the DuckDB statement hold the same multiset of rows."""
    cols = [c for c in spark_df.columns if c not in drop]
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    dcols, drows = duck(root, sql, replace)
    idx = [dcols.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in drows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]} (columns {cols})"
