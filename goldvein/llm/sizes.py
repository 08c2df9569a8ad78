"""Limits on what is broadcast and on what a Python task holds at once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``df``, marked for broadcast only when its counted rows are few; a larger one joins by shuffle.

    Meant for narrow tables such as ids with a label, where a million rows take a few dozen MB.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def in_few_parts(df: DataFrame, rows: int, rows_a_part: int = 50_000, least: int = 8) -> DataFrame:
    """``df`` in as many partitions as its ``rows`` need.

    Every partition writes files of its own for each shuffle and checkpoint. Small tables that go
    through many of them would otherwise leave far more bookkeeping than data behind.
    """
    return df.coalesce(max(least, rows // rows_a_part))


def bound_batches(spark: SparkSession, most_bytes: int = 8_000_000) -> None:
    """Hand texts to Python tasks in batches of a few MB, however long they are, unless the session says otherwise."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if setting not in spark.conf.getAll:
        spark.conf.set(setting, most_bytes)
