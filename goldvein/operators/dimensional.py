"""Building blocks of a star schema: collapsing, current versions, unknown members, key lookup."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from goldvein.functions.text import NOT_AVAILABLE


def collapse_to_key(
    df: DataFrame,
    key: Column,
    key_name: str,
    text_columns: Sequence[str] = (),
    max_columns: Sequence[str] = (),
    missing: str = NOT_AVAILABLE,
) -> DataFrame:
    """One row per key; each column independently takes its maximum.

    Text columns ignore the ``missing`` marker and fall back to it, so the
    result can combine values from different source rows.  The aggregation is
    partial (map-side) before the shuffle, so a hot key costs one row per task.
    """
    aggs = [F.coalesce(F.max(F.nullif(F.col(c), F.lit(missing))), F.lit(missing)).alias(c) for c in text_columns]
    aggs += [F.max(F.col(c)).alias(c) for c in max_columns]
    return df.groupBy(key.alias(key_name)).agg(*aggs)


def add_unknown_member(
    spark: SparkSession,
    dim: DataFrame,
    key: str,
    values: Mapping[str, object],
    unknown_key: int = -1,
) -> DataFrame:
    """Drop rows keyed ``unknown_key`` or NULL, then append one Unknown row built from literals."""
    schema: StructType = dim.schema
    literals = []
    for field in schema.fields:
        value = unknown_key if field.name == key else values.get(field.name)
        literals.append(F.lit(value).cast(field.dataType).alias(field.name))
    unknown = spark.range(1).select(*literals)
    kept = dim.where(F.col(key).isNotNull() & (F.col(key) != unknown_key))
    return kept.unionByName(unknown)


def lookup_key(
    fact: DataFrame,
    fact_key: Column,
    dim: DataFrame,
    dim_key: Column,
    surrogate: str,
    out_name: str,
    unknown_key: int = -1,
) -> DataFrame:
    """Swap a business key on ``fact`` for the dimension's key; ``unknown_key`` when unmatched.

    The Unknown member is excluded from matching, and NULL keys match nothing.
    The join strategy is left to the planner: adaptive execution broadcasts the
    dimension only when its measured size is under the broadcast threshold,
    and otherwise shuffles both sides on the key, splitting a skewed key (a
    dominant customer, or the NULL keys) across several tasks.

    The lookup has each business key once, which lets the optimizer drop the
    join from any query that does not use the key. It is dealt out by the
    dimension's key so that the join shuffles both of its sides itself; only
    then can a skewed key be split.
    """
    match_col = "__lookup_match"
    out_col = "__lookup_key"
    lookup = (
        dim.where(F.col(surrogate) != unknown_key)
        .select(dim_key.alias(match_col), F.col(surrogate).alias(out_col))
        .where(F.col(match_col).isNotNull())
        .groupBy(match_col)
        .agg(F.min(out_col).alias(out_col))
        .repartition(F.col(out_col))
    )
    joined = fact.withColumn(match_col, fact_key).join(lookup, on=match_col, how="left")
    return joined.withColumn(out_name, F.coalesce(F.col(out_col), F.lit(unknown_key).cast("long"))).drop(
        match_col, out_col
    )
