"""Every violation check fires on dirty input and stays quiet on clean input."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from goldvein import jobs
from goldvein.plans import quality, silver
from tests.conftest import data_root

D = dt.date
TS = dt.datetime(2026, 1, 1)


def test_customer_checks(spark):
    dirty = spark.createDataFrame(
        [(1, "AW1", "Single", "Male"), (1, "AW1 ", "Single", "Male"), (None, " AW3", "n/a", "n/a"), (4, "AW4", "n/a", "n/a")],
        "cst_id bigint, cst_key string, cst_marital_status string, cst_gndr string",
    )
    assert {(r.cst_id, r.duplicate_count) for r in quality.check_customer_id(dirty).collect()} == {(1, 2), (None, 1)}
    assert sorted(r.cst_key for r in quality.check_customer_key_spaces(dirty).collect()) == [" AW3", "AW1 "]
    assert {r.cst_marital_status for r in quality.marital_status_values(dirty).collect()} == {"Single", "n/a"}
    clean = dirty.where("cst_id = 4")
    assert quality.check_customer_id(clean).count() == 0 and quality.check_customer_key_spaces(clean).count() == 0


def test_product_checks(spark):
    rows = [(1, "Bike ", -5, "Road", D(2012, 7, 1), D(2012, 6, 30)), (1, "Bike", None, "n/a", D(2011, 7, 1), None),
            (None, "Helmet", 3, "Touring", None, D(2020, 1, 1))]
    dirty = spark.createDataFrame(
        rows, "prd_id bigint, prd_nm string, prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date")
    assert {(r.prd_id, r.duplicate_count) for r in quality.check_product_id(dirty).collect()} == {(1, 2), (None, 1)}
    assert [r.prd_nm for r in quality.check_product_name_spaces(dirty).collect()] == ["Bike "]
    assert sorted(quality.check_product_cost(dirty).collect(), key=str) == sorted(
        [(-5,), (None,)], key=str)
    assert [r.prd_start_dt for r in quality.check_product_dates(dirty).collect()] == [D(2012, 7, 1)]
    assert {r.prd_line for r in quality.product_line_values(dirty).collect()} == {"Road", "n/a", "Touring"}


def test_sales_checks(spark):
    raw = spark.createDataFrame([(v,) for v in (0, -1, 5489, 20500102, 18991231, 20230230, 20240101, None)],
                                "sls_due_dt int")
    assert sorted(quality.check_raw_due_dates(raw).collect(), key=str) == sorted(
        [(None,), (-1,), (5489,), (20500102,), (18991231,)], key=str)
    sales = spark.createDataFrame([
        (D(2020, 1, 5), D(2020, 1, 4), D(2020, 1, 9), 10, 3, 3),
        (D(2020, 1, 5), None, D(2020, 1, 9), 20, 2, 10),
        (D(2020, 1, 5), D(2020, 1, 6), D(2020, 1, 4), None, 1, 5),
        (D(2020, 1, 5), D(2020, 1, 6), D(2020, 1, 9), 20, 2, 10),
    ], "sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int")
    assert quality.check_sales_date_order(sales).count() == 2
    assert [tuple(r) for r in quality.check_sales_arithmetic(sales).collect()] == [(None, 1, 5), (10, 3, 3)]


def test_erp_checks(spark):
    demo = spark.createDataFrame([(D(1900, 1, 1),), (D(1900, 1, 1),), (D(2030, 1, 1),), (D(1980, 1, 1),), (None,)],
                                 "bdate date")
    assert sorted(r.bdate for r in quality.check_birthdates(demo).collect()) == [D(1900, 1, 1), D(2030, 1, 1)]
    cats = silver.silver_categories(spark.createDataFrame(
        [("A_B", "Bikes", "Road", "Yes"), ("C_D", " Gear", "Bags", None)], "id string, cat string, subcat string, maintenance string"))
    assert quality.check_category_spaces(cats).count() == 0
    padded = spark.createDataFrame([("A", "Bikes ", "x", "Yes", TS), ("B", "Bikes", "x", None, TS)],
                                   "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp_ntz")
    assert [r.id for r in quality.check_category_spaces(padded).collect()] == ["A"]
    locs = spark.createDataFrame([("b",), ("a",), (None,), ("a",)], "cntry string")
    assert [r.cntry for r in quality.country_values(locs).collect()] == [None, "a", "b"]


def test_gold_checks(spark):
    dim = spark.createDataFrame([(1,), (1,), (2,), (-1,)], "customer_key bigint")
    assert [tuple(r) for r in quality.check_dim_customer_key(dim).collect()] == [(1, 2)]
    fact = spark.createDataFrame([("O1", 1, 7), ("O2", -1, 7), ("O3", 3, 7), ("O3", 3, 7), ("O4", 2, -1)],
                                 "order_number string, customer_key bigint, product_key bigint")
    products = spark.createDataFrame([(7,), (-1,)], "product_key bigint")
    strict = sorted(r.order_number for r in quality.check_fact_orphans(fact, dim, products, True).collect())
    assert strict == ["O2", "O3", "O3", "O4"]
    lenient = sorted(r.order_number for r in quality.check_fact_orphans(fact, dim, products, False).collect())
    assert lenient == ["O3", "O3"]


def test_join_fanout_counts_extract_rows(spark):
    customers = spark.createDataFrame([(1, "AW1"), (2, "AW2"), (3, "AW3")], "cst_id bigint, cst_key string")
    demo = spark.createDataFrame([("aw1",), ("AW1 ",), ("AW2",)], "cid string")
    loc = spark.createDataFrame([("AW1",), ("AW1",), ("AW1",), ("AW3",)], "cid string")
    assert [tuple(r) for r in quality.check_join_fanout(customers, demo, loc).collect()] == [(1, 6)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_check_counts_are_those_of_the_single_checks(spark, folder):
    path = os.path.join(data_root(), folder)
    counts = {r.check_name: r.violation_count for r in jobs.silver_quality_checks(spark, path).collect()}
    assert len(counts) == 11 and counts["check_raw_due_dates"] > 0 and counts["check_sales_arithmetic"] > 0
    assert counts == {name: getattr(jobs, name)(spark, path).count() for name in counts}
