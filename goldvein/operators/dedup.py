"""Best row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_best_per_key(df: DataFrame, key: Sequence[Column | str], order: Sequence[Column]) -> DataFrame:
    """Keep one whole row per key: the first under ``order``.

    Filtering directly on ``row_number() == 1`` lets Spark insert a
    ``WindowGroupLimit`` on both sides of the shuffle, so a key holding a large
    share of the rows is cut to one row per map task before it is exchanged.
    """
    rank_col = "__best_rank"
    window = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) == 1).drop(rank_col)
