"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return ("n", float(value))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, (int, float)):
        return ("n", float(value))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None))
    if isinstance(value, dt.date):
        return ("d", value)
    if value is None:
        return ("", None)
    return ("s", value)


def _sort_key(row):
    return tuple((k, "" if v is None else repr(v) if k != "n" else f"{v:+030.10f}") for k, v in row)


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        x, y = a[1], b[1]
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return a[1] == b[1]


def assert_same_rows(spark_df, duck_result, ordered: bool = False) -> None:
    """Same column names and the same multiset of rows (numbers within 1e-9)."""
    names = [d[0] for d in duck_result.description]
    assert spark_df.columns == names, f"columns differ: {spark_df.columns} vs {names}"
    left = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    right = [tuple(_norm(v) for v in row) for row in duck_result.fetchall()]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    if not ordered:
        left, right = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if not all(_close(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"row {i} differs:\n spark  {a}\n duckdb {b}")
