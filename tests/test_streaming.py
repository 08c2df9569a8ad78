"""Streams: restart from checkpoints without loss or repeats; late lines update their month."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from goldvein.plans import loads
from goldvein.plans.silver import clean_sales_columns
from goldvein.sources.extracts import extract_paths, read_extract
from goldvein.schemas import CRM_SALES_DETAILS
from goldvein.sources.warehouse import Warehouse
from goldvein.streaming import sales_stream
from tests.conftest import data_root


@pytest.fixture(scope="module")
def arrivals(spark):
    """Sales lines arriving in two drops; the second holds the older (late) lines."""
    sales = read_extract(spark, os.path.join(data_root(), "sf0.01", "crm_sales_details.parquet"), CRM_SALES_DETAILS)
    newer = F.col("sls_order_dt") >= 20230101
    folder = tempfile.mkdtemp(prefix="goldvein-arrivals-")
    drops = [sales.where(newer), sales.where(~newer | F.col("sls_order_dt").isNull())]
    return sales, folder, drops


def run_in_two_drops(spark, arrivals, start):
    sales, folder, drops = arrivals
    source = tempfile.mkdtemp(dir=folder)
    sink = tempfile.mkdtemp(dir=folder) + "/out"
    checkpoint = tempfile.mkdtemp(dir=folder) + "/cp"
    for i, drop in enumerate(drops):
        drop.coalesce(2).write.parquet(f"{source}/drop={i}")
        stream = sales_stream.read_sales_stream(spark, f"{source}/*/*.parquet", max_files_per_trigger=1)
        start(stream, sink, checkpoint).awaitTermination()
    return sales, sink


def same_multiset(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_ingest_restarts_without_loss_or_repeats(spark, arrivals):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="goldvein-wh-"))

    def start(stream, sink, checkpoint):
        return sales_stream.start_sales_ingest(stream, warehouse, "shop", checkpoint)

    sales, _ = run_in_two_drops(spark, arrivals, start)
    written = spark.table("silver.crm_sales_details")
    assert written.where(F.col("dwh_create_date").isNull()).count() == 0
    same_multiset(written.drop("dwh_create_date"), clean_sales_columns(sales))


def test_a_micro_batch_run_again_adds_nothing(spark, arrivals):
    """Progress that was lost makes the stream start over; its batches are already in the table."""
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="goldvein-wh-"))
    source = f"{tempfile.mkdtemp(dir=arrivals[1])}/crm_sales_details.parquet"
    arrivals[0].limit(500).write.parquet(source)
    for attempt in range(2):
        stream = sales_stream.read_sales_stream(spark, f"{source}/*.parquet")
        sales_stream.start_sales_ingest(stream, warehouse, "shop", f"{warehouse.root}/_progress/{attempt}").awaitTermination()
    assert spark.table("silver.crm_sales_details").count() == 500


def test_streamed_lines_belong_to_silver_until_the_next_load(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="goldvein-wh-"))
    folder = os.path.join(data_root(), "sf0.001")
    loads.load_bronze(spark, extract_paths(folder), warehouse)
    loads.load_silver(spark, warehouse)
    rows = spark.table("silver.crm_sales_details").count()
    stream = sales_stream.read_sales_stream(spark, f"{folder}/crm_sales_details*.parquet")
    sales_stream.start_sales_ingest(stream, warehouse, "shop", f"{warehouse.root}/_progress").awaitTermination()
    assert spark.table("silver.crm_sales_details").count() == 2 * rows
    assert loads.read_silver(spark, warehouse)["crm_sales_details"].count() == 2 * rows
    loads.load_silver(spark, warehouse)
    assert spark.table("silver.crm_sales_details").count() == rows
    assert loads.read_silver(spark, warehouse)["crm_sales_details"].count() == rows


def test_monthly_totals_include_late_lines(spark, arrivals):
    sales, sink = run_in_two_drops(spark, arrivals, sales_stream.start_monthly_sales)
    same_multiset(sales_stream.read_monthly_sales(spark, sink), sales_stream.monthly_totals(clean_sales_columns(sales)))


def test_violation_alerts_once_per_line_and_rule(spark, arrivals):
    sales, sink = run_in_two_drops(spark, arrivals, sales_stream.start_sales_violations)
    alerts = spark.read.parquet(sink)
    same_multiset(alerts, sales_stream.flag_violations(clean_sales_columns(sales)))
    assert {r.rule for r in alerts.select("rule").distinct().collect()} == {"date_order", "arithmetic"}
