"""Reusable data-quality checks, each returning the offending rows as a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldvein.functions.text import untrimmed


def duplicate_keys(df: DataFrame, key: str, null_is_violation: bool = True, count_name: str = "duplicate_count") -> DataFrame:
    """Keys occurring more than once (NULL counting as one key, and as a violation if asked)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    bad = F.col(count_name) > 1
    if null_is_violation:
        bad = bad | F.col(key).isNull()
    return counts.where(bad)


def untrimmed_values(df: DataFrame, column: str) -> DataFrame:
    """One row per row whose text has leading or trailing spaces (repeats stay repeated)."""
    return df.where(untrimmed(column)).select(column)


def untrimmed_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Whole rows where any of ``columns`` has leading or trailing spaces."""
    test = None
    for c in columns:
        test = untrimmed(c) if test is None else test | untrimmed(c)
    return df.where(F.coalesce(test, F.lit(False)))


def distinct_values(df: DataFrame, column: str, sort: bool = False) -> DataFrame:
    """Distinct values of one column, for review."""
    out = df.select(column).distinct()
    return out.orderBy(F.col(column).asc_nulls_first()) if sort else out


def rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """Whole rows meeting ``condition`` (a NULL comparison is not a violation)."""
    return df.where(F.coalesce(condition, F.lit(False)))


def orphans(
    fact: DataFrame,
    links: Sequence[tuple[str, DataFrame]],
    unknown_key: int | None = None,
) -> DataFrame:
    """Fact rows whose key has no row in its dimension; ``unknown_key`` may count as unmatched too.

    The fact is read once and meets each dimension's distinct keys in a left
    join. Repeated rows stay repeated.
    """
    out, missing = fact, F.lit(False)
    for i, (key, dim) in enumerate(links):
        flag = f"__known_{i}"
        known = dim.select(key).where(F.col(key).isNotNull()).distinct()
        if unknown_key is not None:
            known = known.where(F.col(key) != unknown_key)
        out = out.join(known.withColumn(flag, F.lit(True)), key, "left")
        missing = missing | F.col(flag).isNull()
    return out.where(missing).select(*fact.columns)
