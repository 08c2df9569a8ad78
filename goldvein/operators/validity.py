"""Validity intervals for versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Copies of one row that are expanded from a single array.
COPIES_AT_ONCE = 10_000


def derive_validity(df: DataFrame, group: str, start: str, order: Sequence[str], end: str) -> DataFrame:
    """Set ``end`` to the next version's start minus one day; NULL for the latest version.

    Versions of one record share ``group``; they are ordered by ``start``
    (NULL first), then by ``order`` and any remaining columns (NULL first).
    The result equals ``date_sub(lead(start), 1)`` over that order, computed
    without putting all versions of a record into one task:

    * identical rows are counted once (partial aggregation before the shuffle);
    * the next start is found over the record's *distinct* start dates, whose
      number is bounded by the calendar, not by the data;
    * among rows tied on a start, every row but the last ends the day before
      its own start (its successor starts the same day), and the last one
      ends the day before the next distinct start;
    * the counted copies are expanded again, in parts of bounded size.

    Each join is on (record, start) with one row per key on the right, so
    adaptive execution can split a dominant record across tasks.
    """
    others = [c for c in df.columns if c not in (group, start, *order)]
    tie_order = list(order) + others
    counted = df.groupBy(group, start, *tie_order).agg(F.count(F.lit(1)).alias("__copies"))

    # One row per (record, start): the last row of the tie, then the next distinct start.
    per_start = counted.groupBy(F.col(group).alias("__g"), F.col(start).alias("__s")).agg(
        F.max(F.struct(*[F.col(c) for c in tie_order])).alias("__last")
    )
    by_start = Window.partitionBy("__g").orderBy(F.col("__s").asc_nulls_first())
    per_start = per_start.withColumn("__next", F.lead("__s").over(by_start))

    joined = counted.join(
        per_start, (F.col(group) == F.col("__g")) & F.col(start).eqNullSafe(F.col("__s")), "inner"
    )
    copies = F.least(F.lit(COPIES_AT_ONCE), F.col("__copies") - F.col("__done")).cast("int")
    day_before = F.date_sub(F.col(start), 1)
    is_last = (F.col("__done") == 0) & F.struct(*[F.col(c) for c in tie_order]).eqNullSafe(F.col("__last"))
    parts = F.sequence(F.lit(0).cast("long"), F.col("__copies") - 1, F.lit(COPIES_AT_ONCE).cast("long"))
    joined = joined.withColumn("__done", F.explode(parts))
    ends = F.when(
        is_last,
        F.concat(F.array_repeat(day_before, copies - 1), F.array(F.date_sub(F.col("__next"), 1))),
    ).otherwise(F.array_repeat(day_before, copies))
    return joined.select(*df.columns, F.explode(ends).alias(end))
