"""Data-quality checks of the silver and gold layers, and their roll-ups.

Violation checks return offending rows; review checks list a column's
distinct values.  The roll-ups count each check's rows and never raise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldvein.functions import fold_key
from goldvein.operators.checks import (
    distinct_values,
    duplicate_keys,
    orphans,
    rows_where,
    untrimmed_rows,
    untrimmed_values,
)
from goldvein.plans.gold import GOLD_RELATIONS_SQL
from goldvein.plans.silver import DEFAULT_AS_OF, SILVER_RELATIONS_SQL
from goldvein.plans.sqltext import with_relations

# Oldest birth date considered plausible.
EARLIEST_BIRTHDATE = "1924-01-01"
# Range a yyyyMMdd due date must lie in.
DUE_DATE_RANGE = (19000101, 20500101)


# ------------------------------------------------------------------ silver

def check_customer_id(customers: DataFrame) -> DataFrame:
    """Customer ids that are NULL or repeated, with their row count."""
    return duplicate_keys(customers, "cst_id")


def check_customer_key_spaces(customers: DataFrame) -> DataFrame:
    """Customer numbers with leading or trailing spaces."""
    return untrimmed_values(customers, "cst_key")


def marital_status_values(customers: DataFrame) -> DataFrame:
    """Distinct marital status values."""
    return distinct_values(customers, "cst_marital_status")


def check_product_id(products: DataFrame) -> DataFrame:
    """Product version ids that are NULL or repeated."""
    return duplicate_keys(products, "prd_id")


def check_product_name_spaces(products: DataFrame) -> DataFrame:
    """Product names with leading or trailing spaces."""
    return untrimmed_values(products, "prd_nm")


def check_product_cost(products: DataFrame) -> DataFrame:
    """Negative or NULL product costs."""
    return products.where((F.col("prd_cost") < 0) | F.col("prd_cost").isNull()).select("prd_cost")


def product_line_values(products: DataFrame) -> DataFrame:
    """Distinct product lines."""
    return distinct_values(products, "prd_line")


def check_product_dates(products: DataFrame) -> DataFrame:
    """Product versions that end before they start."""
    return rows_where(products, F.col("prd_end_dt") < F.col("prd_start_dt"))


def check_raw_due_dates(raw_sales: DataFrame) -> DataFrame:
    """Raw due dates that cannot be ``yyyyMMdd`` dates; 0 is shown as NULL."""
    due = F.col("sls_due_dt")
    low, high = DUE_DATE_RANGE
    bad = (due <= 0) | (F.length(due.cast("string")) != 8) | (due > high) | (due < low)
    return rows_where(raw_sales, bad).select(F.nullif(due, F.lit(0)).alias("sls_due_dt"))


def check_sales_date_order(sales: DataFrame) -> DataFrame:
    """Sales lines ordered after their ship or due date."""
    order = F.col("sls_order_dt")
    return rows_where(sales, (order > F.col("sls_ship_dt")) | (order > F.col("sls_due_dt")))


def arithmetic_broken(sales="sls_sales", quantity="sls_quantity", price="sls_price"):
    """sales != quantity x price (as bigint), or any of the three NULL or non-positive."""
    s, q, p = F.col(sales), F.col(quantity), F.col(price)
    return (
        s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0)
        | (s.cast("long") != q.cast("long") * p.cast("long"))
    )


def check_sales_arithmetic(sales: DataFrame) -> DataFrame:
    """Distinct sales, quantity and price combinations that break sales = quantity x price."""
    cols = ["sls_sales", "sls_quantity", "sls_price"]
    return (
        sales.where(arithmetic_broken())
        .select(*cols)
        .distinct()
        .orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    )


def check_birthdates(demographics: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct birth dates before 1924 or after ``as_of``."""
    b = F.col("bdate")
    bad = (b < F.lit(EARLIEST_BIRTHDATE).cast("date")) | (b > F.lit(str(as_of)).cast("date"))
    return rows_where(demographics, bad).select("bdate").distinct()


def gender_values(demographics: DataFrame) -> DataFrame:
    """Distinct ERP gender values."""
    return distinct_values(demographics, "gen")


def country_values(locations: DataFrame) -> DataFrame:
    """Distinct countries, sorted."""
    return distinct_values(locations, "cntry", sort=True)


def check_category_spaces(categories: DataFrame) -> DataFrame:
    """Category rows whose text has leading or trailing spaces."""
    return untrimmed_rows(categories, ["cat", "subcat", "maintenance"])


def maintenance_values(categories: DataFrame) -> DataFrame:
    """Distinct maintenance values."""
    return distinct_values(categories, "maintenance")


# -------------------------------------------------------------------- gold

def check_dim_customer_key(customers: DataFrame) -> DataFrame:
    """Customer dimension keys appearing more than once."""
    return duplicate_keys(customers, "customer_key", null_is_violation=False)


def check_dim_product_key(products: DataFrame) -> DataFrame:
    """Product dimension keys appearing more than once."""
    return duplicate_keys(products, "product_key", null_is_violation=False)


def check_fact_orphans(
    fact: DataFrame, customers: DataFrame, products: DataFrame, unknown_is_orphan: bool = True
) -> DataFrame:
    """Fact lines not connected to a real customer or product (-1 counts as unmatched if asked)."""
    return orphans(
        fact,
        [("customer_key", customers), ("product_key", products)],
        unknown_key=-1 if unknown_is_orphan else None,
    )


def check_join_fanout(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer ids the dashboard extract repeats, with their row count there.

    The extract gives a customer (matching demographic rows) x (matching
    location rows) rows, each factor at least 1.  Counting the ERP rows per
    folded key gives the same number without building the multiplied rows.
    """
    demo = demographics.groupBy(fold_key("cid").alias("__k")).agg(F.count(F.lit(1)).alias("__d"))
    loc = locations.groupBy(fold_key("cid").alias("__k")).agg(F.count(F.lit(1)).alias("__l"))
    base = customers.select("cst_id", fold_key("cst_key").alias("__k"))
    per_row = (
        base.join(demo, "__k", "left")
        .join(loc, "__k", "left")
        .select(
            "cst_id",
            (F.greatest(F.coalesce("__d", F.lit(1)), F.lit(1)) * F.greatest(F.coalesce("__l", F.lit(1)), F.lit(1)))
            .cast("long")
            .alias("rows"),
        )
    )
    return per_row.groupBy("cst_id").agg(F.sum("rows").alias("duplicate_count")).where(
        F.col("duplicate_count") > 1
    )


# ----------------------------------------------------------------- roll-ups

SILVER_CHECKS = (
    "check_customer_id", "check_customer_key_spaces", "check_product_id", "check_product_name_spaces",
    "check_product_cost", "check_product_dates", "check_raw_due_dates", "check_sales_date_order",
    "check_sales_arithmetic", "check_birthdates", "check_category_spaces",
)
GOLD_CHECKS = ("check_dim_customer_key", "check_dim_product_key", "check_fact_orphans", "check_join_fanout")


def _count_rows(named: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("violation_count")).select(F.lit(name).alias("check_name"), "violation_count")
        for name, df in named.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def silver_check_results(silver: dict[str, DataFrame], raw_sales: DataFrame, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The eleven silver violation checks, by name."""
    customers, products = silver["crm_cust_info"], silver["crm_prd_info"]
    return {
        "check_customer_id": check_customer_id(customers),
        "check_customer_key_spaces": check_customer_key_spaces(customers),
        "check_product_id": check_product_id(products),
        "check_product_name_spaces": check_product_name_spaces(products),
        "check_product_cost": check_product_cost(products),
        "check_product_dates": check_product_dates(products),
        "check_raw_due_dates": check_raw_due_dates(raw_sales),
        "check_sales_date_order": check_sales_date_order(silver["crm_sales_details"]),
        "check_sales_arithmetic": check_sales_arithmetic(silver["crm_sales_details"]),
        "check_birthdates": check_birthdates(silver["erp_cust_az12"], as_of),
        "check_category_spaces": check_category_spaces(silver["erp_px_cat_g1v2"]),
    }


def silver_quality_checks(silver: dict[str, DataFrame], raw_sales: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Violation count of every silver check (0 when clean); violations are reported, not raised."""
    return _count_rows(silver_check_results(silver, raw_sales, as_of))


def gold_check_results(star, silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The gold key and connectivity checks, by name."""
    return {
        "check_dim_customer_key": check_dim_customer_key(star.customers),
        "check_dim_product_key": check_dim_product_key(star.products),
        "check_fact_orphans": check_fact_orphans(star.fact, star.customers, star.products, True),
        "check_join_fanout": check_join_fanout(
            silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]
        ),
    }


def gold_quality_checks(star, silver: dict[str, DataFrame]) -> DataFrame:
    """Violation count of every gold check."""
    return _count_rows(gold_check_results(star, silver))


def count_checks(spark: SparkSession, results: dict[str, DataFrame]) -> DataFrame:
    """Violation counts for an arbitrary set of named checks."""
    return _count_rows(results)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the checks, with as_of = 2026-01-01.

_STAR = SILVER_RELATIONS_SQL + GOLD_RELATIONS_SQL


def _over_star(body: str) -> str:
    return with_relations(body, _STAR)


CHECK_CUSTOMER_ID_SQL = _over_star("""
SELECT cst_id, count(*) AS duplicate_count FROM silver_customers GROUP BY cst_id
HAVING count(*) > 1 OR cst_id IS NULL
""")
CHECK_CUSTOMER_KEY_SPACES_SQL = _over_star(
    "SELECT cst_key FROM silver_customers WHERE cst_key <> trim(cst_key, ' ')"
)
MARITAL_STATUS_VALUES_SQL = _over_star("SELECT DISTINCT cst_marital_status FROM silver_customers")
CHECK_PRODUCT_ID_SQL = _over_star("""
SELECT prd_id, count(*) AS duplicate_count FROM silver_products GROUP BY prd_id
HAVING count(*) > 1 OR prd_id IS NULL
""")
CHECK_PRODUCT_NAME_SPACES_SQL = _over_star("SELECT prd_nm FROM silver_products WHERE prd_nm <> trim(prd_nm, ' ')")
CHECK_PRODUCT_COST_SQL = _over_star("SELECT prd_cost FROM silver_products WHERE prd_cost < 0 OR prd_cost IS NULL")
PRODUCT_LINE_VALUES_SQL = _over_star("SELECT DISTINCT prd_line FROM silver_products")
CHECK_PRODUCT_DATES_SQL = _over_star("SELECT * FROM silver_products WHERE prd_end_dt < prd_start_dt")
CHECK_SALES_DATE_ORDER_SQL = _over_star(
    "SELECT * FROM silver_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt"
)
CHECK_BIRTHDATES_SQL = _over_star("""
SELECT DISTINCT bdate FROM silver_demographics WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2026-01-01'
""")
GENDER_VALUES_SQL = _over_star("SELECT DISTINCT gen FROM silver_demographics")
COUNTRY_VALUES_SQL = _over_star("SELECT DISTINCT cntry FROM silver_locations ORDER BY cntry NULLS FIRST")
CHECK_CATEGORY_SPACES_SQL = _over_star("""
SELECT * FROM silver_categories
WHERE cat <> trim(cat, ' ') OR subcat <> trim(subcat, ' ') OR maintenance <> trim(maintenance, ' ')
""")
MAINTENANCE_VALUES_SQL = _over_star("SELECT DISTINCT maintenance FROM silver_categories")
CHECK_DIM_CUSTOMER_KEY_SQL = _over_star("""
SELECT customer_key, count(*) AS duplicate_count FROM dim_customers GROUP BY customer_key HAVING count(*) > 1
""")
CHECK_DIM_PRODUCT_KEY_SQL = _over_star("""
SELECT product_key, count(*) AS duplicate_count FROM dim_products GROUP BY product_key HAVING count(*) > 1
""")
CHECK_FACT_ORPHANS_SQL = _over_star("""
SELECT f.* FROM fact_sales f
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key AND c.customer_key <> -1
LEFT JOIN dim_products p ON p.product_key = f.product_key AND p.product_key <> -1
WHERE c.customer_key IS NULL OR p.product_key IS NULL
""")
CHECK_JOIN_FANOUT_SQL = _over_star("""
SELECT cst_id, count(*) AS duplicate_count
FROM (
  SELECT c.cst_id FROM silver_customers c
  LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
  LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' ')))
GROUP BY cst_id HAVING count(*) > 1
""")


def _counts_sql(checks: dict[str, str]) -> str:
    parts = [f"SELECT '{name}' AS check_name, (SELECT count(*) FROM ({sql})) AS violation_count"
             for name, sql in checks.items()]
    return "\nUNION ALL\n".join(parts)


GOLD_QUALITY_CHECKS_SQL = _counts_sql({
    "check_dim_customer_key": CHECK_DIM_CUSTOMER_KEY_SQL,
    "check_dim_product_key": CHECK_DIM_PRODUCT_KEY_SQL,
    "check_fact_orphans": CHECK_FACT_ORPHANS_SQL,
    "check_join_fanout": CHECK_JOIN_FANOUT_SQL,
})
