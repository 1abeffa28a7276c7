"""Helpers for tests: run reference SQL on DuckDB and compare result bags with a tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("market_posts", "post_changes", "phone_main", "phone_models", "price_targets", "band_overrides")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, data_dir: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 3)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_bag(actual_rows, expected_rows, columns=None, rel=1e-9, abs_tol=1e-6):
    """Rows equal as multisets, floats compared with a tolerance; reports the first mismatch."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual_rows), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    unmatched = []
    for ra, re_ in zip(a, e):
        if not all(_close(x, y, rel, abs_tol) for x, y in zip(ra, re_)):
            unmatched.append((ra, re_))
    if unmatched:
        # Sorting can pair rows differently when floats differ slightly; fall back to matching.
        pool = list(e)
        missing = []
        for ra in a:
            for i, re_ in enumerate(pool):
                if all(_close(x, y, rel, abs_tol) for x, y in zip(ra, re_)):
                    pool.pop(i)
                    break
            else:
                missing.append(ra)
        assert not missing, f"{len(missing)} rows unmatched, e.g. {missing[:2]} vs {pool[:2]} ({columns})"
