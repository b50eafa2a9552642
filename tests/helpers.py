"""Test helpers: the test-data folder and a comparison of a Spark result
with reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os

STORED = (
    "item_master",
    "bins",
    "invoice_lines",
    "channel_map",
    "warehouse_rules",
    "item_pages",
    "bin_pages",
    "sales_export",
)


def data_dir(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


def duck(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for name in STORED:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/**/*.parquet' , union_by_name=true)"
                        if os.path.isdir(path) else f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((x is None, str(_norm(x))) for x in row)


def assert_same_rows(df, folder: str, sql: str):
    """The Spark DataFrame and the SQL give the same multiset of rows and columns."""
    expected, names = duck(folder, sql)
    assert df.columns == names, f"columns differ:\n{df.columns}\n{names}"
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    got.sort(key=_key)
    expected = sorted((tuple(r) for r in expected), key=_key)
    for g, e in zip(got, expected):
        assert all(_close(x, y) for x, y in zip(g, e)), f"row differs:\n{g}\n{e}"
