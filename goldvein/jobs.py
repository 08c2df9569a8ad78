"""Runnable jobs: each takes a session and the folder holding the six extracts.

These are the entry points a scheduler calls.  Every job reads the whole of
its input tables and returns a lazy DataFrame (load jobs write first and
return their audit rows).  ``as_of`` defaults to 2026-01-01 and the silver
load stamp to midnight of that day, so that reruns are reproducible; the load
jobs stamp wall-clock time instead.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from goldvein.plans import (
    analytics, dashboards, gold, history, insights, loads, quality, recommendations, reconciliation, reports, silver,
)
from goldvein.plans.silver import DEFAULT_AS_OF
from goldvein.sources.extracts import find_extracts, read_sources
from goldvein.sources.warehouse import Warehouse, new_batch_id
from goldvein.session import checkpoint_root
from goldvein.streaming import sales_stream
from goldvein.operators.profiling import preview, profile_columns, row_counts


def bronze(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The six extracts with their declared schemas: the content of the bronze layer."""
    return read_sources(spark, source_dir, verify=False)


def silver_tables(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, loaded_at=None) -> dict[str, DataFrame]:
    """The six silver tables computed from the extracts."""
    return silver.build_silver(bronze(spark, source_dir), as_of, loaded_at)


def star(spark: SparkSession, source_dir: str) -> gold.StarSchema:
    """Dimensions and fact computed from the extracts."""
    return gold.build_star(spark, silver_tables(spark, source_dir))


# ------------------------------------------------------------------ silver

def silver_customers(spark, source_dir):
    """Silver customers: one row per id, trimmed text, decoded codes, latest and most complete record."""
    return silver_tables(spark, source_dir)["crm_cust_info"]


def silver_products(spark, source_dir):
    """Silver product versions: split key, filled cost, decoded line, rebuilt validity end dates."""
    return silver_tables(spark, source_dir)["crm_prd_info"]


def silver_sales(spark, source_dir):
    """Silver sales lines: parsed yyyyMMdd dates, repaired sales and price."""
    return silver_tables(spark, source_dir)["crm_sales_details"]


def silver_demographics(spark, source_dir):
    """Silver demographics: ids aligned with CRM keys, future birth dates cleared, gender decoded."""
    return silver_tables(spark, source_dir)["erp_cust_az12"]


def silver_locations(spark, source_dir):
    """Silver locations: ids aligned with CRM keys, country names normalised."""
    return silver_tables(spark, source_dir)["erp_loc_a101"]


def silver_categories(spark, source_dir):
    """Silver categories: trimmed text, missing descriptions filled with n/a."""
    return silver_tables(spark, source_dir)["erp_px_cat_g1v2"]


# -------------------------------------------------------------------- gold

def dim_customers(spark, source_dir):
    """Customer dimension with ERP birth date, gender and country, plus the Unknown member."""
    return star(spark, source_dir).customers


def dim_products(spark, source_dir):
    """Product dimension: current version of each product number with its category, plus the Unknown member."""
    return star(spark, source_dir).products


def fact_sales(spark, source_dir):
    """Sales fact: every silver sales line with its product and customer keys (-1 when unmatched)."""
    return star(spark, source_dir).fact


def dashboard_extract_rows(spark, source_dir):
    """The dashboard feed as a lazy, sorted DataFrame (not written)."""
    s = silver_tables(spark, source_dir)
    return gold.customer_extract(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def report_customers(spark, source_dir):
    """Customer report: orders, spend, recency, lifespan, age group and segment per customer with a dated sale."""
    g = star(spark, source_dir)
    return reports.report_customers(g.fact, g.customers, fact_is_stored=False)


def report_products(spark, source_dir):
    """Product report: orders, customers, revenue, recency, lifespan and segment per product with a dated sale."""
    g = star(spark, source_dir)
    return reports.report_products(g.fact, g.products, fact_is_stored=False)


# ---------------------------------------------------------------- analyses

def distinct_countries(spark, source_dir):
    """Distinct customer countries, sorted."""
    return analytics.distinct_countries(star(spark, source_dir).customers)


def product_hierarchy(spark, source_dir):
    """Distinct category, subcategory and product name combinations, sorted."""
    return analytics.product_hierarchy(star(spark, source_dir).products)


def order_date_range(spark, source_dir):
    """First and last order date and the months between them."""
    return analytics.order_date_range(star(spark, source_dir).fact)


def customer_age_range(spark, source_dir):
    """Oldest and youngest birth dates and the ages they give at the reference date."""
    return analytics.customer_age_range(star(spark, source_dir).customers)


def total_sales(spark, source_dir):
    """Sum of all sales amounts."""
    return analytics.total_sales(star(spark, source_dir).fact)


def total_quantity(spark, source_dir):
    """Sum of all quantities sold."""
    return analytics.total_quantity(star(spark, source_dir).fact)


def average_price(spark, source_dir):
    """Integer mean of the recorded prices."""
    return analytics.average_price(star(spark, source_dir).fact)


def order_line_count(spark, source_dir):
    """Fact lines carrying an order number."""
    return analytics.order_line_count(star(spark, source_dir).fact)


def order_count(spark, source_dir):
    """Distinct order numbers."""
    return analytics.order_count(star(spark, source_dir).fact)


def product_count(spark, source_dir):
    """Product dimension rows with a name."""
    return analytics.product_count(star(spark, source_dir).products)


def customer_count(spark, source_dir):
    """Customer dimension keys, Unknown member included."""
    return analytics.customer_count(star(spark, source_dir).customers)


def ordering_customer_count(spark, source_dir):
    """Distinct customers on sales lines (all unmatched lines count as one)."""
    return analytics.ordering_customer_count(star(spark, source_dir).fact)


def key_metrics(spark, source_dir):
    """Headline measures as one long table of name and value."""
    g = star(spark, source_dir)
    return analytics.key_metrics(g.fact, g.products, g.customers)


def customers_by_country(spark, source_dir):
    """Customers per country, largest first."""
    return analytics.customers_by_country(star(spark, source_dir).customers)


def customers_by_gender(spark, source_dir):
    """Customers per gender, largest first."""
    return analytics.customers_by_gender(star(spark, source_dir).customers)


def products_by_category(spark, source_dir):
    """Current products per category, largest first."""
    return analytics.products_by_category(star(spark, source_dir).products)


def avg_cost_by_category(spark, source_dir):
    """Exact mean product cost per category, highest first."""
    return analytics.avg_cost_by_category(star(spark, source_dir).products)


def revenue_by_category(spark, source_dir):
    """Sales revenue per product category, highest first."""
    g = star(spark, source_dir)
    return analytics.revenue_by_category(g.fact, g.products)


def revenue_by_customer(spark, source_dir):
    """Sales revenue per customer with names, highest first."""
    g = star(spark, source_dir)
    return analytics.revenue_by_customer(g.fact, g.customers)


def items_by_country(spark, source_dir):
    """Units sold per customer country, highest first."""
    g = star(spark, source_dir)
    return analytics.items_by_country(g.fact, g.customers)


def top_products(spark, source_dir):
    """The five product names with the highest revenue."""
    g = star(spark, source_dir)
    return analytics.top_products(g.fact, g.products)


def ranked_products(spark, source_dir):
    """Product names ranked five or better by revenue, ties included."""
    g = star(spark, source_dir)
    return analytics.ranked_products(g.fact, g.products)


def bottom_products(spark, source_dir):
    """The five sold product names with the lowest revenue."""
    g = star(spark, source_dir)
    return analytics.bottom_products(g.fact, g.products)


def top_customers(spark, source_dir):
    """The ten customers with the highest revenue."""
    g = star(spark, source_dir)
    return analytics.top_customers(g.fact, g.customers)


def fewest_order_customers(spark, source_dir):
    """The three buying customers with the fewest distinct orders."""
    g = star(spark, source_dir)
    return analytics.fewest_order_customers(g.fact, g.customers)


def sales_by_year_month(spark, source_dir):
    """Monthly sales, distinct customers and units by year and month number."""
    return analytics.sales_by_year_month(star(spark, source_dir).fact)


def sales_by_month_start(spark, source_dir):
    """Monthly sales, distinct customers and units by the month's first day."""
    return analytics.sales_by_month_start(star(spark, source_dir).fact)


def sales_by_month_label(spark, source_dir):
    """Monthly sales, distinct customers and units by a yyyy-MMM text label."""
    return analytics.sales_by_month_label(star(spark, source_dir).fact)


def cumulative_sales(spark, source_dir):
    """Yearly sales with a running total and an expanding mean of yearly mean prices."""
    return analytics.cumulative_sales(star(spark, source_dir).fact, "year")


def cumulative_sales_monthly(spark, source_dir):
    """Monthly sales with a running total and an expanding mean of monthly mean prices."""
    return analytics.cumulative_sales(star(spark, source_dir).fact, "month")


def product_performance(spark, source_dir):
    """Yearly sales per product name against its own mean year and its previous year."""
    g = star(spark, source_dir)
    return analytics.product_performance(g.fact, g.products)


def category_share(spark, source_dir):
    """Each category's sales and its percentage of all sales."""
    g = star(spark, source_dir)
    return analytics.category_share(g.fact, g.products)


def cost_segments(spark, source_dir):
    """Current products per cost band."""
    return analytics.cost_segments(star(spark, source_dir).products)


def customer_segments(spark, source_dir):
    """Customers per value segment (VIP, Regular, New)."""
    return analytics.customer_segments(star(spark, source_dir).fact)


# ------------------------------------------------------------------ checks

def _silver_check(name):
    def run(spark, source_dir):
        raw = bronze(spark, source_dir)
        s = silver.build_silver(raw)
        return quality.silver_check_results(s, raw["crm_sales_details"])[name]
    run.__name__ = name
    run.__doc__ = getattr(quality, name).__doc__
    return run


check_customer_id = _silver_check("check_customer_id")
check_customer_key_spaces = _silver_check("check_customer_key_spaces")
check_product_id = _silver_check("check_product_id")
check_product_name_spaces = _silver_check("check_product_name_spaces")
check_product_cost = _silver_check("check_product_cost")
check_product_dates = _silver_check("check_product_dates")
check_raw_due_dates = _silver_check("check_raw_due_dates")
check_sales_date_order = _silver_check("check_sales_date_order")
check_sales_arithmetic = _silver_check("check_sales_arithmetic")
check_birthdates = _silver_check("check_birthdates")
check_category_spaces = _silver_check("check_category_spaces")


def marital_status_values(spark, source_dir):
    """Distinct silver marital status values, for review."""
    return quality.marital_status_values(silver_tables(spark, source_dir)["crm_cust_info"])


def product_line_values(spark, source_dir):
    """Distinct silver product lines, for review."""
    return quality.product_line_values(silver_tables(spark, source_dir)["crm_prd_info"])


def gender_values(spark, source_dir):
    """Distinct silver ERP gender values, for review."""
    return quality.gender_values(silver_tables(spark, source_dir)["erp_cust_az12"])


def country_values(spark, source_dir):
    """Distinct silver countries, sorted, for review."""
    return quality.country_values(silver_tables(spark, source_dir)["erp_loc_a101"])


def maintenance_values(spark, source_dir):
    """Distinct silver maintenance values, for review."""
    return quality.maintenance_values(silver_tables(spark, source_dir)["erp_px_cat_g1v2"])


def check_dim_customer_key(spark, source_dir):
    """Customer dimension keys that appear more than once."""
    return quality.check_dim_customer_key(star(spark, source_dir).customers)


def check_dim_product_key(spark, source_dir):
    """Product dimension keys that appear more than once."""
    return quality.check_dim_product_key(star(spark, source_dir).products)


def check_fact_orphans(spark, source_dir):
    """Fact lines not connected to a real customer or product (-1 counts as unmatched)."""
    g = star(spark, source_dir)
    return quality.check_fact_orphans(g.fact, g.customers, g.products, unknown_is_orphan=True)


def check_join_fanout(spark, source_dir):
    """Customer ids the dashboard extract repeats, with their row count there."""
    s = silver_tables(spark, source_dir)
    return quality.check_join_fanout(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def silver_quality_checks(spark, source_dir):
    """Violation count of each silver check."""
    raw = bronze(spark, source_dir)
    return quality.silver_quality_checks(silver.build_silver(raw), raw["crm_sales_details"])


def gold_quality_checks(spark, source_dir):
    """Violation count of each gold check."""
    s = silver_tables(spark, source_dir)
    return quality.gold_quality_checks(gold.build_star(spark, s), s)


# --------------------------------------------------------------- profiling

def bronze_row_counts(spark, source_dir):
    """Row count of each raw table."""
    return row_counts(spark, bronze(spark, source_dir))


def bronze_profile(spark, source_dir):
    """Column profile of every raw table: rows, NULLs, blanks, distinct values, percentages."""
    return profile_columns(spark, {f"bronze.{name}": df for name, df in bronze(spark, source_dir).items()})


def bronze_preview(spark, source_dir):
    """Any 20 unchanged rows of the raw sales table."""
    return preview(bronze(spark, source_dir)["crm_sales_details"], 20)


# ------------------------------------------------------------------- loads
# These write into the session's warehouse (``spark.sql.warehouse.dir``).

def load_bronze(spark, source_dir):
    """Load the six extracts into bronze; rows, seconds and status per table."""
    return loads.load_bronze(spark, find_extracts(spark, source_dir))


def load_silver(spark, source_dir):
    """Load bronze from the extracts, then publish a new silver batch; rows per silver table."""
    loads.load_bronze(spark, find_extracts(spark, source_dir))
    return loads.load_silver(spark)


def publish_gold(spark, source_dir):
    """Load bronze and silver, then materialise the five gold relations; rows per relation."""
    loads.load_bronze(spark, find_extracts(spark, source_dir))
    loads.load_silver(spark)
    return loads.publish_gold(spark, materialize=True)


def refresh_warehouse(spark, source_dir):
    """The whole refresh over the extracts of ``source_dir``."""
    return loads.refresh_warehouse(spark, find_extracts(spark, source_dir))


def load_audit(spark, source_dir):
    """Audit rows of one bronze load and one silver load of the extracts."""
    batches = new_batch_id(), new_batch_id()
    loads.load_bronze(spark, find_extracts(spark, source_dir), batch_id=batches[0])
    loads.load_silver(spark, batch_id=batches[1])
    return loads.load_audit(spark, batch_ids=batches)


def dashboard_extract(spark, source_dir):
    """Write the dashboard feed, sorted by customer id, to a new export folder and return it."""
    location = Warehouse(spark).table_folder("exports", "dashboard_extract", new_batch_id())
    dashboard_extract_rows(spark, source_dir).write.parquet(location)
    return spark.read.parquet(location).orderBy("cst_id")


# --------------------------------------------------------------- streaming
# Stream jobs keep stable sink and checkpoint folders per source folder, so a
# rerun resumes from its checkpoint instead of starting over.

def _stream_folders(spark, job: str, source: str) -> tuple[str, str]:
    """Sink in the warehouse, keyed by source; its progress in the checkpoint folder, keyed by the sink.

    Keying the checkpoint by the sink location keeps the two paired: a sink
    in another warehouse never resumes progress recorded for a different one.
    """
    source_key = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:16]
    sink = f"{Warehouse(spark).root}/streams/{job}/{source_key}"
    sink_key = hashlib.sha1(sink.encode()).hexdigest()[:16]
    checkpoint = f"{checkpoint_root(spark)}/streams/{job}/{sink_key}"
    return sink, checkpoint


def _sales_source(source_dir: str) -> str:
    """Every sales extract file of the folder, including files appended later."""
    return os.path.join(source_dir, "crm_sales_details*.parquet")


def stream_sales_ingest(spark, source_dir):
    """Stream the sales extract into the silver sales table and return the lines this stream added."""
    sink, checkpoint = _stream_folders(spark, "sales_ingest", source_dir)
    name, warehouse = f"stream-{os.path.basename(sink)}", Warehouse(spark)
    stream = sales_stream.read_sales_stream(spark, _sales_source(source_dir))
    sales_stream.start_sales_ingest(stream, warehouse, name, checkpoint).awaitTermination()
    return spark.read.parquet(*warehouse.streamed_sales(name))


def stream_sales_violations(spark, source_dir):
    """Stream the sales extract through the violation rules and return the alert table."""
    sink, checkpoint = _stream_folders(spark, "sales_violations", source_dir)
    stream = sales_stream.read_sales_stream(spark, _sales_source(source_dir))
    sales_stream.start_sales_violations(stream, sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink)


def stream_monthly_sales(spark, source_dir):
    """Stream the sales extract into running monthly totals and return the newest totals."""
    sink, checkpoint = _stream_folders(spark, "monthly_sales", source_dir)
    stream = sales_stream.read_sales_stream(spark, _sales_source(source_dir))
    sales_stream.start_monthly_sales(stream, sink, checkpoint).awaitTermination()
    return sales_stream.read_monthly_sales(spark, sink)


# ---------------------------------------------------------------- insights

def approx_monthly_customers(spark, source_dir):
    """Approximate distinct buying customers per month (HyperLogLog++)."""
    return insights.approx_monthly_customers(star(spark, source_dir).fact)


def approx_product_reach(spark, source_dir):
    """Approximate distinct customers per product (HyperLogLog++)."""
    return insights.approx_product_reach(star(spark, source_dir).fact)


def approx_order_value_quantiles(spark, source_dir):
    """Orders per year with approximate median, 90th and 99th percentile order value."""
    return insights.approx_order_value_quantiles(star(spark, source_dir).fact)


def category_year_over_year(spark, source_dir):
    """Yearly sales per category with the previous calendar year and the percentage change."""
    g = star(spark, source_dir)
    return insights.category_year_over_year(g.fact, g.products)


def customer_cohort_retention(spark, source_dir):
    """Monthly retention of customers grouped by the month of their first purchase."""
    return insights.customer_cohort_retention(star(spark, source_dir).fact)


def product_pair_affinity(spark, source_dir):
    """Product pairs bought together in at least five orders, with their support."""
    return insights.product_pair_affinity(star(spark, source_dir).fact)


def customer_rfm_clusters(spark, source_dir):
    """Four behavioural customer clusters by standardised recency, frequency and spend."""
    g = star(spark, source_dir)
    return insights.customer_rfm_clusters(reports.report_customers(g.fact, g.customers, fact_is_stored=False))


def monthly_sales_forecast(spark, source_dir):
    """Straight-line forecast of the next twelve months of sales."""
    return insights.monthly_sales_forecast(star(spark, source_dir).fact)


def customer_churn_scores(spark, source_dir):
    """Probability that each customer buys nothing in the next six months."""
    return insights.customer_churn_scores(star(spark, source_dir).fact)


def product_recommendations(spark, source_dir):
    """Five products to offer each customer, by their links with what the customer owns."""
    return recommendations.product_recommendations(star(spark, source_dir).fact)


# ------------------------------------------------------- history and margins

def product_version_history(spark, source_dir):
    """Product dimension with every version and the dates on which it is valid."""
    s = silver_tables(spark, source_dir)
    return history.product_version_history(spark, s["crm_prd_info"], s["erp_px_cat_g1v2"])


def category_margin(spark, source_dir):
    """Yearly gross margin per category at the product cost valid on each order date."""
    s = silver_tables(spark, source_dir)
    products = gold.dim_products(spark, s["crm_prd_info"], s["erp_px_cat_g1v2"])
    versions = history.product_version_history(spark, s["crm_prd_info"], s["erp_px_cat_g1v2"])
    return history.category_margin(s["crm_sales_details"], products, versions)


# ------------------------------------------------------------- dashboards

def sales_cube(spark, source_dir):
    """Sales, orders and customers by year, country and category with every subtotal."""
    g = star(spark, source_dir)
    return dashboards.sales_cube(g.fact, g.customers, g.products)


def sales_by_country_month(spark, source_dir):
    """Monthly sales and distinct customers per customer country."""
    g = star(spark, source_dir)
    return dashboards.sales_by_country_month(g.fact, g.customers)


def shipping_times(spark, source_dir):
    """Monthly days from order to complete shipment, with split and incomplete orders."""
    return dashboards.shipping_times(star(spark, source_dir).fact)


# ---------------------------------------------------------- reconciliation

def source_conflicts(spark, source_dir):
    """Customers missing from a source system, or with conflicting gender, birth date or country."""
    s = silver_tables(spark, source_dir)
    return reconciliation.source_conflicts(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def check_repeated_sales_lines(spark, source_dir):
    """Sales lines that the extract holds more than once, with the revenue they may overstate."""
    return reconciliation.check_repeated_sales_lines(silver_tables(spark, source_dir)["crm_sales_details"])


def sales_reconciliation(spark, source_dir):
    """Turnover of the raw extract against the fact: unchanged, repaired or lost, and without date or owner."""
    g = star(spark, source_dir)
    return reconciliation.sales_reconciliation(bronze(spark, source_dir)["crm_sales_details"], g.products, g.customers)


def sales_anomalies(spark, source_dir):
    """Days on which a category's sales break from the four weeks before."""
    g = star(spark, source_dir)
    return reconciliation.sales_anomalies(g.fact, g.products)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the extracts registered under their names) for
# the profiling jobs, generated from the declared schemas.

def _row_counts_sql() -> str:
    from goldvein.schemas import SOURCE_TABLES

    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in SOURCE_TABLES
    )


def _percent_sql(count: str) -> str:
    half_up = f"({count} * 20000 + count(*)) // (2 * count(*))"
    return f"CASE WHEN count(*) > 0 THEN CAST(CAST({half_up} AS DOUBLE) / 100 AS DECIMAL(6, 2)) END"


def _profile_sql() -> str:
    from pyspark.sql.types import StringType

    from goldvein.schemas import SOURCE_SCHEMAS

    parts = []
    for table, schema in SOURCE_SCHEMAS.items():
        for i, field in enumerate(schema.fields, start=1):
            col = field.name
            text = isinstance(field.dataType, StringType)
            blank = f"count(*) FILTER (WHERE trim({col}, ' ') = '')" if text else "0"
            distinct = f"count(DISTINCT upper(rtrim({col}, ' ')))" if text else f"count(DISTINCT {col})"
            nulls = f"(count(*) - count({col}))"
            parts.append(
                f"SELECT 'bronze.{table}' AS table_name, {i} AS column_id, '{col}' AS column_name, "
                f"'{field.dataType.simpleString()}' AS data_type, count(*) AS total_rows, "
                f"CASE WHEN count(*) > 0 THEN {nulls} END AS null_count, "
                f"CASE WHEN count(*) > 0 THEN {blank} END AS blank_count, "
                f"{distinct} AS distinct_count, "
                f"{_percent_sql(nulls)} AS null_percentage, {_percent_sql(blank)} AS blank_percentage "
                f"FROM {table}"
            )
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) ORDER BY table_name, column_id"


BRONZE_ROW_COUNTS_SQL = _row_counts_sql()
BRONZE_PROFILE_SQL = _profile_sql()
