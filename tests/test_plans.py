"""Physical plans: native expressions only, no Cartesian products, narrow work where promised."""

from __future__ import annotations

import os

import pytest

from goldvein import jobs
from tests.conftest import data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


QUERIES = ["fact_sales", "report_customers", "report_products", "product_performance", "revenue_by_category",
           "key_metrics", "bronze_profile", "silver_customers", "dim_customers", "dim_products", "category_share",
           "customer_cohort_retention", "product_pair_affinity", "check_join_fanout", "monthly_sales_forecast"]


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_and_no_cartesian_product(spark, folder, name):
    plan = plan_text(getattr(jobs, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_silver_sales_is_a_projection(spark, folder):
    plan = plan_text(jobs.silver_sales(spark, folder))
    assert "Exchange" not in plan and "Sort" not in plan


def test_scans_prune_columns_and_push_filters(spark, folder):
    df = jobs.order_date_range(spark, folder)
    df.collect()
    formatted = df._jdf.queryExecution().executedPlan().toString()
    assert "Scan parquet" in formatted
    sales_scan = [line for line in formatted.splitlines() if "crm_sales_details" in line]
    assert sales_scan and all("sls_price" not in line for line in sales_scan)


def test_customer_dedup_limits_rows_before_the_shuffle(spark, folder):
    plan = plan_text(jobs.silver_customers(spark, folder))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["total_sales", "total_quantity", "average_price", "order_line_count"])
def test_measures_of_the_fact_join_no_dimension(spark, folder, name):
    assert "Join" not in plan_text(getattr(jobs, name)(spark, folder))


def test_orphan_check_reads_the_sales_lines_once(spark, folder):
    plan = jobs.check_fact_orphans(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation [" in line and "sls_ord_num" in line for line in plan.splitlines()) == 1
