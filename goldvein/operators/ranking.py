"""Ordered reports: top-n, bottom-n and rank-with-ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows under ``order`` (planned as a single top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)


def rank_at_most(df: DataFrame, order: Sequence[Column], n: int, rank_name: str) -> DataFrame:
    """Rows whose rank (1 + rows strictly ahead) is at most ``n``; ties may give more than ``n`` rows.

    Spark inserts a ``WindowGroupLimit`` before the single-partition window, so
    each task forwards at most its own top-``n`` ties.
    """
    window = Window.orderBy(*order)
    ranked = df.withColumn(rank_name, F.rank().over(window).cast("int"))
    return ranked.where(F.col(rank_name) <= n)
