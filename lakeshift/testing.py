"""Helpers for checking jobs against independent SQL statements of their results.

`duckdb_rows` runs a DuckDB statement over a folder of Parquet tables (each registered as a
view under its table name); `spark_rows` collects a Spark result; both come back as lists of
plain Python tuples with timestamps in UTC, nested values as tuples and lists, so that
`assert_same_rows` can compare them as multisets.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row


def _plain(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, Row):
        return tuple(_plain(v) for v in value)
    if isinstance(value, dict):
        return tuple(_plain(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return [_plain(v) for v in value]
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return _plain(value.tolist())
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def duckdb_rows(sql: str, tables_dir: str, tables: Iterable[str] | None = None) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB over the Parquet tables of `tables_dir`; return (columns, rows)."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    names = tables or [os.path.basename(p)[: -len(".parquet")] for p in glob.glob(os.path.join(tables_dir, "*.parquet"))]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    rows = [tuple(_plain(v) for v in row) for row in cursor.fetchall()]
    con.close()
    return columns, rows


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    """Collect a (small) Spark result as (columns, rows) of plain values."""
    return df.columns, [tuple(_plain(v) for v in row) for row in df.collect()]


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _rounded(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_rounded(v) for v in value)
    return value


def assert_same_rows(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]], rel: float = 1e-9, ordered: bool = False) -> None:
    """Assert equal column names and equal rows (as multisets unless `ordered`)."""
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert list(a_cols) == list(e_cols), f"columns differ: {a_cols} != {e_cols}"
    assert len(a_rows) == len(e_rows), f"row counts differ: {len(a_rows)} != {len(e_rows)}"
    if ordered:
        pairs = zip(a_rows, e_rows)
    else:
        a_sorted = sorted(a_rows, key=lambda r: repr(_rounded(r)))
        e_sorted = sorted(e_rows, key=lambda r: repr(_rounded(r)))
        pairs = zip(a_sorted, e_sorted)
    mismatches = [(a, e) for a, e in pairs if not _close(a, e, rel)]
    if mismatches and not ordered:
        missing = Counter(map(_rounded, e_rows)) - Counter(map(_rounded, a_rows))
        extra = Counter(map(_rounded, a_rows)) - Counter(map(_rounded, e_rows))
        if not missing and not extra:
            return
        raise AssertionError(
            f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
            f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}"
        )
    assert not mismatches, f"{len(mismatches)} rows differ, e.g. {mismatches[:3]}"
