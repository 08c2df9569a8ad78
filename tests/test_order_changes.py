"""Order changes: what a delivery replaces, keeps and refuses. All orders are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from goldvein.plans import loads
from goldvein.plans.order_changes import apply_order_changes, changed_sales
from goldvein.schemas import SOURCE_SCHEMAS
from goldvein.sources.extracts import extract_paths
from goldvein.sources.warehouse import CHANGED, SALES, Warehouse
from tests.conftest import data_root


def lines(spark, *rows):
    return spark.createDataFrame(list(rows), "sls_ord_num string, sls_quantity int")


def test_a_delivery_replaces_whole_orders(spark):
    stored = lines(spark, ("A1", 1), ("a1 ", 2), ("B2", 3), ("B2", 3), ("C3", 4), (None, 5), (None, 5), ("", 6))
    delivered = lines(spark, ("A1", 10), ("A1", 10), ("D4", 11), ("c3", 12))
    cancelled = lines(spark, ("C3 ", 0), ("C3", 0), (None, 0), ("Z9", 0)).select("sls_ord_num")
    after = changed_sales(stored, delivered, cancelled)
    expected = [("", 6), ("A1", 10), ("A1", 10), ("B2", 3), ("B2", 3), ("D4", 11), (None, 5), (None, 5)]
    order = lambda row: (row[0] is None, row)
    assert sorted(map(tuple, after.collect()), key=order) == expected
    again = changed_sales(after, delivered, cancelled)
    assert sorted(map(tuple, again.collect()), key=order) == expected


def test_readers_see_the_table_before_or_after(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="goldvein-wh-"))
    loads.load_bronze(spark, extract_paths(os.path.join(data_root(), "sf0.001")), warehouse)
    loads.load_silver(spark, warehouse)
    before = spark.table(f"silver.{SALES}").count()
    number = spark.table(f"silver.{SALES}").where("sls_ord_num IS NOT NULL").agg(F.min("sls_ord_num")).first()[0]
    removed = spark.table(f"silver.{SALES}").where(F.upper(F.rtrim("sls_ord_num")) == number.rstrip().upper()).count()
    raw = lambda order: spark.createDataFrame([(order, "P-1", 7, 20240105, 20240106, 20240107, None, 2, 5)], SOURCE_SCHEMAS[SALES])
    cancelled = spark.createDataFrame([(number,)], "sls_ord_num string")

    with pytest.raises(ValueError):
        apply_order_changes(spark, raw(None), cancelled, warehouse)
    assert spark.table(f"silver.{SALES}").count() == before

    for _ in range(2):
        result = apply_order_changes(spark, raw("NEW-1"), cancelled, warehouse, dt.datetime(2026, 1, 2)).first()
        assert result.row_count == before - removed + 1
        for table in (spark.table(f"silver.{SALES}"), loads.read_silver(spark, warehouse)[SALES]):
            assert table.count() == result.row_count
            new = table.where("sls_ord_num = 'NEW-1'").collect()
            assert [(r.sls_sales, r.sls_order_dt, r.dwh_create_date) for r in new] == [
                (10, dt.date(2024, 1, 5), dt.datetime(2026, 1, 2))
            ]
    audit = warehouse.audit().where(F.col("layer") == CHANGED).orderBy("recorded_at").collect()
    assert [r.status for r in audit] == ["failed", "success", "success"]

    loads.load_silver(spark, warehouse)
    assert spark.table(f"silver.{SALES}").count() == loads.read_silver(spark, warehouse)[SALES].count() == before
