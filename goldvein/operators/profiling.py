"""Table previews, row counts and column profiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType

from goldvein.functions import fold_key, percent_of


def preview(df: DataFrame, n: int = 20, order_by: list | None = None) -> DataFrame:
    """Any ``n`` unchanged rows of a table; with ``order_by``, the first ``n`` in that order (a top-k)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each table (repeated and all-NULL rows counted)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _value_columns(col: Column, dtype) -> tuple[Column, Column, Column]:
    """(text form, numeric form, blank flag) of a value; exactly one form is set for a non-NULL value.

    Text is folded (upper case, trailing spaces removed) so that distinct
    values are counted the way keys are compared.  Integers and dates are
    carried as longs, which hash far faster than their text; other types
    fall back to their text form.
    """
    if isinstance(dtype, StringType):
        return fold_key(col), F.lit(None).cast("long"), F.coalesce(F.trim(col) == "", F.lit(False))
    if isinstance(dtype, IntegralType):
        return F.lit(None).cast("string"), col.cast("long"), F.lit(False)
    if isinstance(dtype, DateType):
        return F.lit(None).cast("string"), F.unix_date(col).cast("long"), F.lit(False)
    return col.cast("string"), F.lit(None).cast("long"), F.lit(False)


def _cells(df: DataFrame, table_id: int) -> DataFrame:
    """Unpivot a table into (table id, column position, value forms, blank flag) cells."""
    entries = []
    for i, field in enumerate(df.schema.fields, start=1):
        text, number, blank = _value_columns(F.col(f"`{field.name}`"), field.dataType)
        entries.append(F.struct(F.lit(i).alias("column_id"), text.alias("text"), number.alias("number"),
                                blank.alias("blank")))
    return df.select(F.lit(table_id).alias("table_id"), F.inline(F.array(*entries)))


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Column profile of several tables: rows, NULLs, blanks and distinct values per column.

    Every table is unpivoted into (table, column, normalised value) cells and
    all cells are counted together in two aggregation steps: per value (with
    partial aggregation before the shuffle, so a dominant value costs one row
    per task), then per column.  Text values are compared ignoring case and
    trailing spaces; blank means non-NULL and empty after trimming spaces.
    An empty table gives 0 rows, 0 distinct values and NULL for the rest.
    Ordered by table name and column position.
    """
    cells = None
    meta_rows = []
    for table_id, (name, df) in enumerate(tables.items()):
        part = _cells(df, table_id)
        cells = part if cells is None else cells.unionByName(part)
        meta_rows += [
            (table_id, name, i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields, start=1)
        ]
    per_value = cells.groupBy("table_id", "column_id", "text", "number").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("blank").alias("n_blank")
    )
    is_null = F.col("text").isNull() & F.col("number").isNull()
    per_column = per_value.groupBy("table_id", "column_id").agg(
        F.sum("n").alias("total_rows"),
        F.sum(F.when(is_null, F.col("n")).otherwise(0)).alias("null_count"),
        F.sum("n_blank").alias("blank_count"),
        F.count_if(~is_null).alias("distinct_count"),
    )
    meta = spark.createDataFrame(
        meta_rows, "table_id int, table_name string, column_id int, column_name string, data_type string"
    )
    joined = meta.join(per_column, ["table_id", "column_id"], "left")
    total = F.coalesce(F.col("total_rows"), F.lit(0)).cast("long")
    empty = total == 0
    return joined.select(
        "table_name",
        F.col("column_id").cast("int").alias("column_id"),
        "column_name",
        "data_type",
        total.alias("total_rows"),
        F.when(~empty, F.col("null_count")).cast("long").alias("null_count"),
        F.when(~empty, F.col("blank_count")).cast("long").alias("blank_count"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
        percent_of("null_count", total, 2, "decimal(6,2)").alias("null_percentage"),
        percent_of("blank_count", total, 2, "decimal(6,2)").alias("blank_percentage"),
    ).orderBy("table_name", "column_id")
