"""Every job with reference SQL returns the same rows as DuckDB over the same extracts."""

from __future__ import annotations

import os

import pytest

from goldvein import jobs
from goldvein.plans import analytics, gold, loads, quality, reports, silver
from goldvein.streaming import sales_stream
from goldvein.plans.sqltext import with_relations
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_over

_STAR = silver.SILVER_RELATIONS_SQL + gold.GOLD_RELATIONS_SQL

CASES = {
    "silver_customers": silver.SILVER_CUSTOMERS_SQL,
    "silver_products": silver.SILVER_PRODUCTS_SQL,
    "silver_sales": silver.SILVER_SALES_SQL,
    "silver_demographics": silver.SILVER_DEMOGRAPHICS_SQL,
    "silver_locations": silver.SILVER_LOCATIONS_SQL,
    "silver_categories": silver.SILVER_CATEGORIES_SQL,
    "dim_customers": with_relations(gold.DIM_CUSTOMERS_SQL, _STAR),
    "dim_products": with_relations(gold.DIM_PRODUCTS_SQL, _STAR),
    "fact_sales": with_relations(gold.FACT_SALES_SQL, _STAR),
    "dashboard_extract_rows": with_relations(gold.DASHBOARD_EXTRACT_SQL, _STAR),
    "report_customers": reports.REPORT_CUSTOMERS_SQL,
    "report_products": reports.REPORT_PRODUCTS_SQL,
}
for _name in (
    "distinct_countries product_hierarchy order_date_range customer_age_range total_sales total_quantity "
    "average_price order_line_count order_count product_count customer_count ordering_customer_count key_metrics "
    "customers_by_country customers_by_gender products_by_category avg_cost_by_category revenue_by_category "
    "revenue_by_customer items_by_country top_products ranked_products bottom_products top_customers "
    "fewest_order_customers sales_by_year_month sales_by_month_start sales_by_month_label cumulative_sales "
    "cumulative_sales_monthly product_performance category_share cost_segments customer_segments"
).split():
    CASES[_name] = getattr(analytics, _name.upper() + "_SQL")
for _name in (
    "check_customer_id check_customer_key_spaces marital_status_values check_product_id check_product_name_spaces "
    "check_product_cost product_line_values check_product_dates check_sales_date_order "
    "check_birthdates gender_values country_values check_category_spaces maintenance_values "
    "check_dim_customer_key check_dim_product_key check_fact_orphans check_join_fanout "
    "gold_quality_checks"
).split():
    CASES[_name] = getattr(quality, _name.upper() + "_SQL")

CASES["bronze_row_counts"] = jobs.BRONZE_ROW_COUNTS_SQL
CASES["publish_gold"] = loads.PUBLISH_GOLD_SQL
CASES["bronze_profile"] = jobs.BRONZE_PROFILE_SQL
CASES["dashboard_extract"] = with_relations(gold.DASHBOARD_EXTRACT_SQL, _STAR)
CASES["stream_monthly_sales"] = sales_stream.STREAM_MONTHLY_SALES_SQL
CASES["stream_sales_violations"] = sales_stream.STREAM_SALES_VIOLATIONS_SQL

# Ordered results whose order is total (ties broken by a key).
ORDERED = {"sales_by_year_month", "sales_by_month_start", "sales_by_month_label", "cumulative_sales",
           "cumulative_sales_monthly", "product_performance", "country_values",
           "product_hierarchy", "distinct_countries", "top_products", "bottom_products", "top_customers",
           "fewest_order_customers", "revenue_by_customer", "bronze_profile", "category_year_over_year",
           "customer_cohort_retention", "product_pair_affinity", "monthly_sales_forecast", "stream_monthly_sales"}

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duck_over(folder)
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, duck, name):
    result = getattr(jobs, name)(spark, folder)
    assert_same_rows(result, duck.execute(CASES[name]), ordered=name in ORDERED)
