"""Compare a Spark DataFrame with a DuckDB query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "neo_feed_responses",
    "neo_browse_pages",
    "neo_lookups",
    "neo_approaches",
    "neo_predictions",
    "model_runs",
    "model_aliases",
    "events",
    "lineitem",
    "part",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v) if abs(v) < 2**53 else v
    return v


def _coarse(x):
    if isinstance(x, float) and not math.isinf(x) and not x.is_integer():
        return float(f"{x:.6g}")
    return x


def _key(row):
    return tuple((x is None, str(type(x)), _coarse(x) if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _row_close(x, y) -> bool:
    return len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y))


def _same_rows(a, b) -> bool:
    if len(a) != len(b):
        return False
    if all(_row_close(x, y) for x, y in zip(a, b)):
        return True
    # Rows whose sort keys tie may come in another order: match greedily.
    pending = list(b)
    for x in a:
        for i, y in enumerate(pending):
            if _row_close(x, y):
                pending.pop(i)
                break
        else:
            return False
    return True


def spark_rows(df, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)


def duck_rows(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in res.fetchall()), key=_key)


def assert_same(df, con, sql, cols=None):
    cols = cols or df.columns
    a = spark_rows(df, cols)
    b = duck_rows(con, sql, cols)
    if not _same_rows(a, b):
        pairs = [(x, y) for x, y in zip(a, b) if not _row_close(x, y)]
        only_spark = [x for x, _ in pairs][:5]
        only_duck = [y for _, y in pairs][:5]
        raise AssertionError(
            f"rows differ: spark {len(a)} vs duckdb {len(b)}\n"
            f"only in spark: {only_spark}\nonly in duckdb: {only_duck}\ncolumns: {cols}"
        )
