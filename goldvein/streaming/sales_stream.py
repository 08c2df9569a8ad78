"""Streaming jobs over incoming sales lines.

Sales extracts arrive as files appended to a folder.  Each job reads them as
a file stream with the declared sales schema, cleans every line with the same
expressions as the silver batch load, and keeps its progress in a checkpoint
folder, so a stopped job restarts where it left off: nothing is lost and
nothing is written twice.

* :func:`start_sales_ingest` adds cleaned lines to the silver sales table. Each
  micro-batch is a batch folder of its own that an audit row makes part of the
  table; one that is run again after a stop finds its audit row and adds nothing.
* :func:`start_sales_violations` appends one alert row per line and broken rule.
* :func:`start_monthly_sales` keeps running monthly totals in the streaming
  state store (one row per calendar month, no watermark, so late lines of any
  age still update their month) and publishes the complete totals after every
  micro-batch as a new version folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from goldvein.functions import month_start
from goldvein.plans.quality import arithmetic_broken
from goldvein.plans.silver import SILVER_SALES_COLUMNS_SQL, clean_sales_columns
from goldvein.schemas import CRM_SALES_DETAILS
from goldvein.sources.warehouse import SALES, STREAMED, SUCCESS, AuditRow, Warehouse

SILVER_SALES_COLUMNS = (
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
    "sls_sales", "sls_quantity", "sls_price",
)


def read_sales_stream(
    spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sales lines as a stream of appended files, with the declared (never inferred) schema."""
    reader = spark.readStream.schema(CRM_SALES_DETAILS).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("mode", "FAILFAST")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_sales_ingest(
    stream: DataFrame, warehouse: Warehouse, name: str, checkpoint: str,
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Add every incoming line, cleaned by the silver rules, to the warehouse's silver sales table.

    The lines can be read as ``silver.crm_sales_details`` at once, next to
    those of the last full load. The next full load replaces both, so it has to
    find the streamed lines in its extract. ``name`` marks the stream's batches
    and stays the same over restarts. ``dwh_create_date`` is the processing
    time of the line's micro-batch.
    """
    cleaned = clean_sales_columns(stream).withColumn(
        "dwh_create_date", F.current_timestamp().cast("timestamp_ntz")
    )

    def add(batch: DataFrame, epoch: int) -> None:
        marked = f"{name}-{epoch:012d}"
        if warehouse.streamed_sales(marked):
            return
        started = time.monotonic()
        batch_id = f"{marked}-{uuid.uuid4().hex[:8]}"
        location = warehouse.table_folder("silver", SALES, batch_id)
        batch.write.parquet(location)
        rows = batch.sparkSession.read.parquet(location).count()
        seconds = time.monotonic() - started
        warehouse.append_audit([AuditRow(batch_id, STREAMED, f"silver.{SALES}", rows, seconds, SUCCESS, None, location)])
        warehouse.register_current("silver", SALES, batch.columns)

    writer = cleaned.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    return _trigger(writer, available_now, processing_time).start()


def flag_violations(cleaned: DataFrame) -> DataFrame:
    """One row per cleaned line and broken rule: ``date_order`` and/or ``arithmetic``."""
    order = F.col("sls_order_dt")
    date_order = F.coalesce((order > F.col("sls_ship_dt")) | (order > F.col("sls_due_dt")), F.lit(False))
    rules = F.array(
        F.when(date_order, F.lit("date_order")),
        F.when(arithmetic_broken(), F.lit("arithmetic")),
    )
    return cleaned.select(*SILVER_SALES_COLUMNS, F.explode(F.array_compact(rules)).alias("rule"))


def start_sales_violations(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Append alert rows for incoming lines that break date order or sales arithmetic."""
    writer = (
        flag_violations(clean_sales_columns(stream))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start(sink)


def monthly_totals(cleaned: DataFrame) -> DataFrame:
    """Monthly sales, units and line count of cleaned dated lines (batch or stream)."""
    return (
        cleaned.where(F.col("sls_order_dt").isNotNull())
        .groupBy(month_start("sls_order_dt").alias("order_month"))
        .agg(
            F.sum(F.col("sls_sales").cast("long")).alias("total_sales"),
            F.sum(F.col("sls_quantity").cast("long")).alias("total_quantity"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


def start_monthly_sales(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Keep monthly totals current; each micro-batch publishes the complete totals as a new version.

    A version folder is ``epoch=<n>/attempt=<id>``; a replayed epoch writes a
    new attempt beside any partial one instead of overwriting it.  Only after
    a version is fully written is it recorded in ``<sink>/_commits``; readers
    take the newest recorded version (see :func:`read_monthly_sales`), so a
    version cut short by a lost driver or executor is never read.
    """

    def publish(batch: DataFrame, epoch: int) -> None:
        attempt = uuid.uuid4().hex
        batch.coalesce(1).write.parquet(f"{sink}/epoch={epoch:012d}/attempt={attempt}")
        marker = batch.sparkSession.createDataFrame([(epoch, attempt)], "epoch long, attempt string")
        marker.write.mode("append").parquet(f"{sink}/_commits")

    writer = (
        monthly_totals(clean_sales_columns(stream))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return _trigger(writer, available_now, processing_time).start()


MONTHLY_SALES_SCHEMA = "order_month date, total_sales bigint, total_quantity bigint, line_count bigint"


def read_monthly_sales(spark: SparkSession, sink: str) -> DataFrame:
    """The newest committed version of the monthly totals (empty before the first commit)."""
    try:
        commits = spark.read.schema("epoch long, attempt string").parquet(f"{sink}/_commits")
        newest = commits.agg(F.max(F.struct("epoch", "attempt")).alias("v")).first()["v"]
    except Exception as exc:  # no micro-batch has committed yet
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        newest = None
    if newest is None:
        return spark.createDataFrame([], MONTHLY_SALES_SCHEMA)
    folder = f"{sink}/epoch={newest['epoch']:012d}/attempt={newest['attempt']}"
    return spark.read.schema(MONTHLY_SALES_SCHEMA).parquet(folder).orderBy("order_month")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the final result over the whole sales extract.

STREAM_MONTHLY_SALES_SQL = f"""
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month,
       CAST(sum(sls_sales) AS BIGINT) AS total_sales, CAST(sum(sls_quantity) AS BIGINT) AS total_quantity,
       count(*) AS line_count
FROM ({SILVER_SALES_COLUMNS_SQL}) WHERE sls_order_dt IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

STREAM_SALES_VIOLATIONS_SQL = f"""
WITH s AS ({SILVER_SALES_COLUMNS_SQL})
SELECT *, 'date_order' AS rule FROM s WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
UNION ALL
SELECT *, 'arithmetic' AS rule FROM s
WHERE CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price
   OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
"""
