"""Helpers shared by the tests: data folders, DuckDB views and value normalisation."""

import datetime
import math
import os

TABLES = ("reviews", "review_lines", "features", "user_factors", "item_factors", "request_log", "response_log")


def data_dir(scale: str) -> str:
    """A scale folder under TEST_DATA_DIR; the small 'odd' copy is optional and skipped when absent."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if scale == "odd" and not os.path.isdir(path):
        import pytest

        pytest.skip("no 'odd' table folder beside the scale folders")
    return path


def duck(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    """A hashable, order-insensitive-for-maps, tolerance-friendly form of a value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.5g}")
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and all(isinstance(x, tuple) and len(x) == 2 for x in v):
            # duckdb maps arrive as lists of (key, value) pairs
            return tuple(sorted((norm(k), norm(x)) for k, x in v))
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def spark_rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(norm(r[c]) if not isinstance(r[c], dict) else norm(r[c]) for c in df.columns))
    return out


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    res = []
    for row in rel.fetchall():
        vals = []
        for v in row:
            if isinstance(v, dict) and set(v) == {"key", "value"}:
                v = dict(zip(v["key"], v["value"]))
            vals.append(norm(v))
        res.append(tuple(vals))
    return cols, res


def same_bag(a, b):
    key = lambda r: repr(r)
    return sorted(a, key=key) == sorted(b, key=key)
