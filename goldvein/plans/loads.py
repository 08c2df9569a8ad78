"""Warehouse loads: bronze, silver, gold publication, the whole refresh, and the audit.

Row counts are read from the footers of the files just written, so counting
costs no second pass over the data.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldvein.plans import gold, quality, reports, silver
from goldvein.plans.gold_views import create_gold_views
from goldvein.plans.silver import DEFAULT_AS_OF
from goldvein.schemas import SOURCE_SCHEMAS
from goldvein.session import fit_tasks
from goldvein.sources.extracts import read_extract, stored_bytes
from goldvein.sources.warehouse import FAILED, SALES, SUCCESS, AUDIT_COLUMNS, AuditRow, Warehouse, new_batch_id

LOAD_RESULT_SCHEMA = "table_name string, row_count bigint, seconds double, status string"
GOLD_RELATIONS = ("dim_customers", "dim_products", "fact_sales", "report_customers", "report_products")


class LoadFailed(RuntimeError):
    """A load stopped at a failing table; ``result`` holds the rows reported so far."""

    def __init__(self, message: str, result: DataFrame):
        super().__init__(message)
        self.result = result


def write_counted(df: DataFrame, location: str) -> int:
    """Write ``df`` as Parquet to a new folder and return the number of rows written.

    The count comes from the Parquet footers of the new folder (Spark answers
    ``count()`` from row-group metadata), so no data is read a second time.
    """
    df.write.mode("errorifexists").parquet(location)
    return spark_count(df.sparkSession, df.schema, location)


def spark_count(spark: SparkSession, schema, location: str) -> int:
    """Rows stored in a Parquet folder, from its footers."""
    return spark.read.schema(schema).parquet(location).count()


def full_refresh(
    warehouse: Warehouse, layer: str, table: str, df: DataFrame, batch_id: str, schema=None
) -> tuple[str, int]:
    """Replace the rows of ``layer.table`` with ``df`` coerced to ``schema``; returns (folder, rows written).

    The rows go to a new folder for ``batch_id`` (never over the current
    rows), so a rerun replaces rather than adds; the caller makes the folder
    current by auditing it.
    """
    if schema is not None:
        df = df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
    location = warehouse.table_folder(layer, table, batch_id)
    return location, write_counted(df, location)


def _result(spark: SparkSession, rows: list[AuditRow]) -> DataFrame:
    return spark.createDataFrame(
        [(r.table_name, r.row_count, float(r.seconds), r.status) for r in rows], LOAD_RESULT_SCHEMA
    )


# ------------------------------------------------------------------ bronze

def load_bronze(
    spark: SparkSession,
    sources: Mapping[str, str],
    warehouse: Warehouse | None = None,
    fmt: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Load the six extracts unchanged into ``bronze.<name>``, in source order.

    Each extract is read with its declared schema and written to a new batch
    folder; the table then points there, so a rerun replaces rather than adds
    rows.  The first failing source stops the load: earlier tables stay
    loaded, the failure is audited and :class:`LoadFailed` is raised.
    """
    wh = warehouse or Warehouse(spark)
    fit_tasks(spark, stored_bytes(spark, sources.values()))
    spark.sql("CREATE NAMESPACE IF NOT EXISTS bronze")
    batch = batch_id or new_batch_id()
    done: list[AuditRow] = []
    started = time.monotonic()
    for name, schema in SOURCE_SCHEMAS.items():
        t0 = time.monotonic()
        try:
            extract = read_extract(spark, sources[name], schema, fmt, verify=True)
            location, rows = full_refresh(wh, "bronze", name, extract, batch)
        except Exception as exc:
            failed = AuditRow(batch, "bronze", f"bronze.{name}", None, time.monotonic() - t0, FAILED, str(exc))
            total = AuditRow(batch, "bronze", None, sum(r.row_count for r in done), time.monotonic() - started,
                             FAILED, f"bronze.{name}: {exc}")
            wh.append_audit(done + [failed, total])
            raise LoadFailed(f"bronze load stopped at {name}", _result(spark, done + [failed])) from exc
        done.append(AuditRow(batch, "bronze", f"bronze.{name}", rows, time.monotonic() - t0, SUCCESS, None, location))
        wh.register("bronze", name, location, schema)
    total = AuditRow(batch, "bronze", None, sum(r.row_count for r in done), time.monotonic() - started, SUCCESS)
    wh.append_audit(done + [total])
    return _result(spark, done)


def load_csv_extracts(spark: SparkSession, sources: Mapping[str, str], warehouse: Warehouse | None = None) -> DataFrame:
    """Load six CSV extracts into ``bronze.<name>`` and report rows and missing values per table.

    An empty field is NULL; every other value arrives unchanged, with its
    padding, quotes and line breaks. A row with too few or too many fields, or
    a value that does not fit its type, stops the load at that table like any
    other failure of :func:`load_bronze`. Missing values are counted in the
    columns just stored.
    """
    wh = warehouse or Warehouse(spark)
    loaded = load_bronze(spark, sources, wh, fmt="csv").collect()
    stored = read_bronze(spark, wh)

    def missing(df: DataFrame) -> DataFrame:
        return df.agg(sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0)).alias("nulls"))

    rows = [(r.table_name, r.row_count, missing(stored[r.table_name.split(".")[1]]).first()["nulls"], r.status) for r in loaded]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, null_count bigint, status string")


def read_bronze(spark: SparkSession, warehouse: Warehouse | None = None) -> dict[str, DataFrame]:
    """The current bronze tables."""
    wh = warehouse or Warehouse(spark)
    current = wh.current_bronze()
    missing = [name for name in SOURCE_SCHEMAS if name not in current]
    if missing:
        raise LoadFailed(f"bronze tables never loaded: {', '.join(missing)}", _result(spark, []))
    return {name: spark.read.schema(SOURCE_SCHEMAS[name]).parquet(current[name]) for name in SOURCE_SCHEMAS}


def silver_schemas(spark: SparkSession) -> dict:
    """Schemas of the six silver tables, derived from the transforms (no data is read)."""
    empty = {name: spark.createDataFrame([], schema) for name, schema in SOURCE_SCHEMAS.items()}
    return {name: df.schema for name, df in silver.build_silver(empty).items()}


# ------------------------------------------------------------------ silver

def load_silver(
    spark: SparkSession,
    warehouse: Warehouse | None = None,
    loaded_at=None,
    as_of=DEFAULT_AS_OF,
    batch_id: str | None = None,
) -> DataFrame:
    """Clean the current bronze tables into six silver tables published together.

    All six are written under one new batch folder with one load stamp.  Only
    after the sixth write succeeds is the batch row appended to the audit,
    which makes the batch current, also for readers of ``silver.<name>``; a
    failure leaves the previous batch current.
    """
    wh = warehouse or Warehouse(spark)
    stamp = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    tables = silver.build_silver(read_bronze(spark, wh), as_of, stamp)
    batch = batch_id or new_batch_id()
    done: list[AuditRow] = []
    started = time.monotonic()
    for name, df in tables.items():
        t0 = time.monotonic()
        try:
            location, rows = full_refresh(wh, "silver", name, df, batch)
        except Exception as exc:
            failed = AuditRow(batch, "silver", f"silver.{name}", None, time.monotonic() - t0, FAILED, str(exc))
            total = AuditRow(batch, "silver", None, None, time.monotonic() - started, FAILED,
                             f"silver.{name}: {exc}")
            wh.append_audit(done + [failed, total])
            raise LoadFailed(f"silver load stopped at {name}; previous batch stays current",
                             _result(spark, done + [failed])) from exc
        done.append(AuditRow(batch, "silver", f"silver.{name}", rows, time.monotonic() - t0, SUCCESS, None, location))
    for name, df in tables.items():
        wh.register_current("silver", name, df.columns)
    total = AuditRow(batch, "silver", None, sum(r.row_count for r in done), time.monotonic() - started, SUCCESS)
    wh.append_audit(done + [total])
    return _result(spark, done)


def read_silver(spark: SparkSession, warehouse: Warehouse | None = None) -> dict[str, DataFrame]:
    """The six tables of the current silver batch, the sales with the lines streamed since."""
    wh = warehouse or Warehouse(spark)
    batch, current = wh.current_silver()
    if batch is None:
        raise LoadFailed("no successful silver batch", _result(spark, []))
    schemas = silver_schemas(spark)
    added = {SALES: wh.streamed_sales()}
    return {
        name: spark.read.schema(schemas[name]).parquet(current[name], *added.get(name, [])) for name in SOURCE_SCHEMAS
    }


# -------------------------------------------------------------------- gold

def publish_gold(
    spark: SparkSession,
    warehouse: Warehouse | None = None,
    as_of=DEFAULT_AS_OF,
    materialize: bool = True,
) -> DataFrame:
    """Make the star schema and both reports queryable as ``gold.<name>`` over the current silver batch.

    With ``materialize`` each relation is written once to a new folder, all
    from the same silver batch: dimensions first, then the fact from the
    stored dimensions, then the reports from the stored fact. The audit row
    written last makes all five current in one step, so readers never see a
    report without its fact; a failure leaves the previous ones current.
    Otherwise the names are views over the silver tables, evaluated on read.
    Either way they are part of the catalog and outlive the session, and both
    forms have the same rows.
    """
    wh = warehouse or Warehouse(spark)
    s = read_silver(spark, wh)
    batch = new_batch_id()
    started = time.monotonic()
    done: list[AuditRow] = []

    def finished(name: str, rows: int, since: float, location: str | None = None) -> None:
        done.append(AuditRow(batch, "gold", f"gold.{name}", rows, time.monotonic() - since, SUCCESS, None, location))

    def stored(name: str, df: DataFrame) -> DataFrame:
        since = time.monotonic()
        location, rows = full_refresh(wh, "gold", name, df, batch)
        finished(name, rows, since, location)
        return spark.read.schema(df.schema).parquet(location)

    try:
        if materialize:
            customers = stored("dim_customers", gold.dim_customers(
                spark, s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]))
            products = stored("dim_products", gold.dim_products(spark, s["crm_prd_info"], s["erp_px_cat_g1v2"]))
            fact = stored("fact_sales", gold.fact_sales(s["crm_sales_details"], products, customers))
            reported = [stored("report_customers", reports.report_customers(fact, customers, as_of)),
                        stored("report_products", reports.report_products(fact, products, as_of))]
        else:
            create_gold_views(wh, as_of)
            for name in GOLD_RELATIONS:
                since = time.monotonic()
                finished(name, spark.table(f"gold.{name}").count(), since)
    except Exception as exc:
        wh.append_audit(done + [AuditRow(batch, "gold", None, None, time.monotonic() - started, FAILED, str(exc))])
        raise
    wh.append_audit(done + [
        AuditRow(batch, "gold", None, sum(r.row_count for r in done), time.monotonic() - started, SUCCESS)
    ])
    if materialize:
        for name, df in zip(GOLD_RELATIONS, [customers, products, fact, *reported], strict=True):
            wh.register_current("gold", name, df.columns)
    return spark.createDataFrame([(r.table_name, r.row_count) for r in done], "relation_name string, row_count bigint")


def read_gold(spark: SparkSession) -> gold.StarSchema:
    """The published star schema, by its catalog names."""
    return gold.StarSchema(
        customers=spark.table("gold.dim_customers"),
        products=spark.table("gold.dim_products"),
        fact=spark.table("gold.fact_sales"),
    )


# ----------------------------------------------------------------- refresh

def refresh_warehouse(
    spark: SparkSession,
    sources: Mapping[str, str],
    warehouse: Warehouse | None = None,
    loaded_at=None,
    as_of=DEFAULT_AS_OF,
    materialize: bool = True,
    fmt: str | None = None,
) -> DataFrame:
    """Bronze load, silver load, silver checks, gold publication and gold checks, in order.

    A failed load raises :class:`LoadFailed` and stops the run (the previous
    silver batch stays readable); check violations are only reported. Loads,
    publication and checks are all recorded in the load audit.
    Returns ``stage, name, row_count`` (rows written, or violations).
    """
    wh = warehouse or Warehouse(spark)
    out: list[tuple[str, str, int]] = []
    for r in load_bronze(spark, sources, wh, fmt).collect():
        out.append(("bronze", r["table_name"], r["row_count"]))
    for r in load_silver(spark, wh, loaded_at, as_of).collect():
        out.append(("silver", r["table_name"], r["row_count"]))
    stored_silver = read_silver(spark, wh)
    raw_sales = read_bronze(spark, wh)["crm_sales_details"]

    def check(stage: str, results: DataFrame) -> None:
        since, batch = time.monotonic(), new_batch_id()
        found = [(r["check_name"], r["violation_count"]) for r in results.collect()]
        seconds = time.monotonic() - since
        wh.append_audit([AuditRow(batch, stage, name, count, seconds, SUCCESS) for name, count in found])
        out.extend((stage, name, count) for name, count in found)

    check("silver_checks", quality.silver_quality_checks(stored_silver, raw_sales, as_of))
    for r in publish_gold(spark, wh, as_of, materialize).collect():
        out.append(("gold", r["relation_name"], r["row_count"]))
    check("gold_checks", quality.gold_quality_checks(read_gold(spark), stored_silver))
    return spark.createDataFrame(out, "stage string, name string, row_count bigint")


def load_audit(spark: SparkSession, warehouse: Warehouse | None = None, batch_ids=None) -> DataFrame:
    """Audit rows (all, or those of the given batches): rows, seconds and outcome per table and batch."""
    wh = warehouse or Warehouse(spark)
    audit = wh.audit()
    if batch_ids is not None:
        audit = audit.where(F.col("batch_id").isin(list(batch_ids)))
    return audit.select(*AUDIT_COLUMNS)


def latest_batches(spark: SparkSession, warehouse: Warehouse | None = None, layers=("bronze", "silver")) -> list[str]:
    """Batch id of the latest batch row of each layer."""
    wh = warehouse or Warehouse(spark)
    rows = (
        wh.audit()
        .where(F.col("table_name").isNull() & F.col("layer").isin(list(layers)))
        .groupBy("layer")
        .agg(F.max_by("batch_id", "recorded_at").alias("batch_id"))
        .collect()
    )
    return [r["batch_id"] for r in rows]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the extracts registered under their names) for
# the row counts that the publication reports.

def _gold_counts() -> str:
    from goldvein.plans.gold import GOLD_RELATIONS_SQL
    from goldvein.plans.silver import SILVER_RELATIONS_SQL
    from goldvein.plans.sqltext import with_relations

    star = SILVER_RELATIONS_SQL + GOLD_RELATIONS_SQL
    named = [(f"gold.{name}", with_relations(f"SELECT * FROM {name}", star)) for name in GOLD_RELATIONS[:3]]
    named += [("gold.report_customers", reports.REPORT_CUSTOMERS_SQL),
              ("gold.report_products", reports.REPORT_PRODUCTS_SQL)]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS relation_name, (SELECT count(*) FROM ({sql})) AS row_count" for name, sql in named
    )


PUBLISH_GOLD_SQL = _gold_counts()
