"""Whole-warehouse properties over the test tables, including the odd copy."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from goldvein import jobs
from goldvein.plans import analytics, gold, silver
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def star(spark, request):
    return jobs.star(spark, os.path.join(data_root(), request.param))


def test_one_unknown_row_per_dimension(star):
    assert star.customers.where(F.col("customer_key") == -1).count() == 1
    assert star.products.where(F.col("product_key") == -1).count() == 1


def test_fact_keeps_every_line_and_category_revenue_adds_up(star):
    total = analytics.total_sales(star.fact).first()[0]
    by_category = analytics.revenue_by_category(star.fact, star.products).agg(F.sum("total_revenue")).first()[0]
    assert by_category == total


def test_results_do_not_depend_on_partitioning(spark, star):
    reference = analytics.revenue_by_customer(star.fact, star.customers).collect()
    shuffled = star.fact.repartition(7, "order_number")
    assert analytics.revenue_by_customer(shuffled, star.customers).collect() == reference


def test_fact_rows_equal_silver_sales_rows(spark):
    folder = os.path.join(data_root(), "odd")
    bronze = jobs.bronze(spark, folder)
    s = silver.build_silver(bronze)
    star = gold.build_star(spark, s)
    assert star.fact.count() == s["crm_sales_details"].count() == bronze["crm_sales_details"].count()
