"""New, corrected and cancelled orders applied to the stored silver sales."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldvein.functions.text import fold_key
from goldvein.plans import silver
from goldvein.plans.loads import LOAD_RESULT_SCHEMA, full_refresh, read_silver
from goldvein.sources.warehouse import CHANGED, FAILED, SALES, SUCCESS, AuditRow, Warehouse, new_batch_id


def changed_sales(stored: DataFrame, delivered: DataFrame, cancelled: DataFrame) -> DataFrame:
    """The silver sales after a delivery of cleaned lines and cancelled order numbers (``sls_ord_num``).

    Order numbers match ignoring case and trailing spaces. The delivered lines
    of an order replace all its stored ones; a cancelled order keeps none, not
    even delivered ones. All other lines stay as they are, repeated lines and
    those without an order number included.
    """
    number = fold_key("sls_ord_num").alias("number")
    dropped = cancelled.select(number).distinct()
    replaced = delivered.select(number).union(dropped).distinct()

    def without(lines: DataFrame, numbers: DataFrame) -> DataFrame:
        return lines.join(numbers, fold_key(lines["sls_ord_num"]) == numbers["number"], "left_anti")

    return without(stored, replaced).unionByName(without(delivered, dropped))


def apply_order_changes(
    spark: SparkSession, delivered: DataFrame, cancelled: DataFrame, warehouse: Warehouse | None = None, loaded_at=None
) -> DataFrame:
    """Apply a delivery to the silver sales table and report the rows it holds afterwards.

    ``delivered`` has the raw form of the sales extract and is cleaned by the
    silver rules. The table is written anew beside the old one, and the audit
    row written last switches readers from one to the other. After a failure,
    which is audited too, the old table stays current. Applying a delivery
    again changes nothing, so a delivered line without an order number, which
    could not be recognised the next time, is refused. So is a delivery during
    which a load or a stream has changed the table: apply it again.
    """
    wh = warehouse or Warehouse(spark)
    stamp = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    batch, started, table = new_batch_id(), time.monotonic(), f"silver.{SALES}"

    def current() -> tuple[str | None, list[str]]:
        return wh.current_silver()[1].get(SALES), sorted(wh.streamed_sales())

    try:
        if not delivered.where(F.col("sls_ord_num").isNull()).isEmpty():
            raise ValueError("the delivery holds lines without an order number")
        before = current()
        stored = read_silver(spark, wh)[SALES]
        changed = changed_sales(stored, silver.silver_sales(delivered, stamp), cancelled)
        location, rows = full_refresh(wh, "silver", SALES, changed, batch)
        wh.register_current("silver", SALES, changed.columns)
        if current() != before:
            raise RuntimeError("the sales table has changed since the delivery was begun")
    except Exception as exc:
        wh.append_audit([AuditRow(batch, CHANGED, table, None, time.monotonic() - started, FAILED, str(exc))])
        raise
    seconds = time.monotonic() - started
    wh.append_audit([AuditRow(batch, CHANGED, table, rows, seconds, SUCCESS, None, location)])
    return spark.createDataFrame([(table, rows, seconds, SUCCESS)], LOAD_RESULT_SCHEMA)
