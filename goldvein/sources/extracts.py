"""Typed reads of the six source extracts.

Extracts bind columns by position to a fixed declared schema; nothing is
inferred.  CSV extracts are read with a header line, comma separators and
``"`` quotes, failing on the first malformed row.  Parquet extracts are read
as stored, renamed by position and cast to the declared types (ANSI casts
fail on a value that does not fit).
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from goldvein.schemas import SOURCE_SCHEMAS
from goldvein.session import fit_tasks


class ExtractError(ValueError):
    """An extract that cannot be read with its declared schema."""


def read_csv_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Positional, typed CSV read: one header line skipped, FAILFAST on malformed rows.

    A quoted text may hold line breaks, so a file is read by one task; deliver large extracts as a
    folder of several files.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_parquet_extract(spark: SparkSession, path: str, schema: StructType, verify: bool = True) -> DataFrame:
    """Parquet read with the declared schema.

    With ``verify`` the file's own schema is read first; columns are bound
    by position and cast to the declared types, and a column-count mismatch
    fails.  Without it the declared schema is handed to the reader directly
    (columns bound by name, no footer read while planning); analyses use that
    fast path on extracts the loads have already verified.
    """
    if not verify:
        return spark.read.schema(schema).parquet(path)
    raw = spark.read.parquet(path)
    if len(raw.columns) != len(schema.fields):
        raise ExtractError(
            f"{path}: expected {len(schema.fields)} columns, found {len(raw.columns)} ({', '.join(raw.columns)})"
        )
    return raw.select(
        *[F.col(f"`{src}`").cast(field.dataType).alias(field.name) for src, field in zip(raw.columns, schema.fields)]
    )


def read_extract(
    spark: SparkSession, path: str, schema: StructType, fmt: str | None = None, verify: bool = True
) -> DataFrame:
    """Read one extract; the format follows ``fmt`` or the file extension."""
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        return read_csv_extract(spark, path, schema)
    if fmt == "parquet":
        return read_parquet_extract(spark, path, schema, verify)
    raise ExtractError(f"unsupported extract format {fmt!r}")


def extract_paths(source_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Conventional locations of the six extracts in one folder: ``<table>.<fmt>``."""
    return {name: os.path.join(source_dir, f"{name}.{fmt}") for name in SOURCE_SCHEMAS}


def find_extracts(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """Locations of the six extracts in one folder on any storage Spark reads; each is CSV where such a file exists."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    found = extract_paths(source_dir)
    for name, path in extract_paths(source_dir, "csv").items():
        location = hadoop.Path(path)
        if location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location):
            found[name] = path
    return found


def stored_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Size of the files at or under ``paths``, on any storage Spark reads; a missing path has none."""
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    locations = [hadoop.Path(path) for path in paths]
    stores = [(location.getFileSystem(conf), location) for location in locations]
    return sum(store.getContentSummary(location).getLength() for store, location in stores if store.exists(location))


def read_sources(spark: SparkSession, source_dir: str, verify: bool = True) -> dict[str, DataFrame]:
    """The six extracts of one folder as typed DataFrames, keyed by table name; the session's tasks are fitted to their size."""
    paths = find_extracts(spark, source_dir)
    fit_tasks(spark, stored_bytes(spark, paths.values()))
    return {name: read_extract(spark, path, SOURCE_SCHEMAS[name], verify=verify) for name, path in paths.items()}
