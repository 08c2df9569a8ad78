"""Gold layer: the customer and product dimensions, the sales fact, and the dashboard extract.

String business keys are matched on their folded form (upper case, trailing
spaces removed), the way the source systems compare them.  Dimension keys are
the source ids widened to ``bigint``; each dimension carries one Unknown row
keyed -1, and fact lines that match nothing point to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldvein.functions import fold_key, full_name
from goldvein.functions.text import NOT_AVAILABLE
from goldvein.operators.dedup import keep_best_per_key
from goldvein.operators.dimensional import add_unknown_member, collapse_to_key, lookup_key
from goldvein.schemas import COST, DIM_CUSTOMERS_COLUMNS, DIM_PRODUCTS_COLUMNS, FACT_SALES_COLUMNS

UNKNOWN_KEY = -1
UNKNOWN_CUSTOMER = {
    "customer_id": None, "customer_number": "UNKNOWN", "first_name": "Unknown", "last_name": "Customer",
    "customer_name": "Unknown Customer", "country": NOT_AVAILABLE, "marital_status": NOT_AVAILABLE,
    "gender": NOT_AVAILABLE, "birthdate": None, "create_date": None,
}
UNKNOWN_PRODUCT = {
    "product_id": None, "product_number": "UNKNOWN", "product_name": "Unknown Product",
    "category_id": "UNKNOWN", "category": NOT_AVAILABLE, "subcategory": NOT_AVAILABLE,
    "maintenance": NOT_AVAILABLE, "cost": 0, "product_line": NOT_AVAILABLE, "start_date": None, "end_date": None,
}


def dim_customers(spark: SparkSession, customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension: silver customers enriched with ERP birth date, gender and country.

    Each ERP table is first collapsed to one row per folded customer number
    (attributes take their maximum, ignoring ``n/a``), so the two left joins
    cannot multiply customers.  Gender prefers the CRM value, then the ERP one.
    """
    demo = collapse_to_key(demographics, fold_key("cid"), "__erp_key", text_columns=["gen"], max_columns=["bdate"])
    loc = collapse_to_key(locations, fold_key("cid"), "__erp_key", text_columns=["cntry"])
    base = customers.withColumn("__erp_key", fold_key("cst_key"))
    joined = base.join(demo, "__erp_key", "left").join(loc, "__erp_key", "left")
    dim = joined.select(
        F.col("cst_id").cast("long").alias("customer_key"),
        F.col("cst_id").cast("long").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        full_name("cst_firstname", "cst_lastname").alias("customer_name"),
        F.coalesce("cntry", F.lit(NOT_AVAILABLE)).alias("country"),
        F.coalesce("cst_marital_status", F.lit(NOT_AVAILABLE)).alias("marital_status"),
        F.coalesce(
            F.nullif("cst_gndr", F.lit(NOT_AVAILABLE)), F.nullif("gen", F.lit(NOT_AVAILABLE)), F.lit(NOT_AVAILABLE)
        ).alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )
    return add_unknown_member(spark, dim, "customer_key", UNKNOWN_CUSTOMER, UNKNOWN_KEY).select(*DIM_CUSTOMERS_COLUMNS)


def dim_products(spark: SparkSession, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension: the current version of each product number with its category attributes.

    Among versions with no end date, one per folded product number is kept
    (latest start, then highest id); it is dropped afterwards if its id is -1
    or NULL, so no runner-up is promoted.  Categories are collapsed per folded
    id before the join; unmatched products get ``n/a``.
    """
    current = keep_best_per_key(
        products.where(F.col("prd_end_dt").isNull()),
        [fold_key("prd_key")],
        [
            F.col("prd_start_dt").desc_nulls_last(),
            F.col("prd_id").desc_nulls_last(),
            F.col("cat_id").desc_nulls_last(),
            F.col("prd_nm").desc_nulls_last(),
            F.col("prd_cost").desc_nulls_last(),
            F.col("prd_line").desc_nulls_last(),
            F.col("prd_key").desc_nulls_last(),
        ],
    ).where(F.col("prd_id").isNotNull() & (F.col("prd_id") != UNKNOWN_KEY))
    cats = collapse_to_key(categories, fold_key("id"), "__cat_key", text_columns=["cat", "subcat", "maintenance"])
    joined = current.withColumn("__cat_key", fold_key("cat_id")).join(cats, "__cat_key", "left")
    dim = joined.select(
        F.col("prd_id").cast("long").alias("product_key"),
        F.col("prd_id").cast("long").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.coalesce("cat", F.lit(NOT_AVAILABLE)).alias("category"),
        F.coalesce("subcat", F.lit(NOT_AVAILABLE)).alias("subcategory"),
        F.coalesce("maintenance", F.lit(NOT_AVAILABLE)).alias("maintenance"),
        F.col("prd_cost").cast(COST).alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
    )
    return add_unknown_member(spark, dim, "product_key", UNKNOWN_PRODUCT, UNKNOWN_KEY).select(*DIM_PRODUCTS_COLUMNS)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales fact: every silver sales line with its dimension keys (-1 when unmatched).

    Every line points to its product's current version, whatever its order
    date.  Repeated and undated lines stay.
    """
    with_product = lookup_key(
        sales, fold_key("sls_prd_key"), products, fold_key("product_number"), "product_key", "product_key", UNKNOWN_KEY
    )
    with_customer = lookup_key(
        with_product, F.col("sls_cust_id"), customers, F.col("customer_id"), "customer_key", "customer_key", UNKNOWN_KEY
    )
    return with_customer.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    ).select(*FACT_SALES_COLUMNS)


def customer_extract(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Dashboard feed: each silver customer with ERP birth date, gender and country.

    ERP rows are deliberately not collapsed, so a customer with several
    demographic or location rows appears several times (the fan-out check
    reports those customers).  Sorted by customer id.
    """
    demo = demographics.select(fold_key("cid").alias("__erp_key"), "bdate", "gen")
    loc = locations.select(fold_key("cid").alias("__erp_key"), "cntry")
    base = customers.select(
        "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
        "cst_create_date", fold_key("cst_key").alias("__erp_key"),
    )
    joined = base.join(demo, "__erp_key", "left").join(loc, "__erp_key", "left").drop("__erp_key")
    return joined.orderBy("cst_id")


@dataclass(frozen=True)
class StarSchema:
    """The three gold relations built from one set of silver tables."""

    customers: DataFrame
    products: DataFrame
    fact: DataFrame


def build_star(spark: SparkSession, silver: dict[str, DataFrame]) -> StarSchema:
    """Dimensions and fact from the six silver tables."""
    customers = dim_customers(spark, silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    products = dim_products(spark, silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    fact = fact_sales(silver["crm_sales_details"], products, customers)
    return StarSchema(customers=customers, products=products, fact=fact)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the star schema, over the silver relations.

DIM_CUSTOMERS_SQL = """
SELECT * FROM (
  SELECT CAST(c.cst_id AS BIGINT) AS customer_key, CAST(c.cst_id AS BIGINT) AS customer_id,
         c.cst_key AS customer_number, c.cst_firstname AS first_name, c.cst_lastname AS last_name,
         nullif(trim(concat_ws(' ', c.cst_firstname, c.cst_lastname), ' '), '') AS customer_name,
         coalesce(l.cntry, 'n/a') AS country,
         coalesce(c.cst_marital_status, 'n/a') AS marital_status,
         coalesce(nullif(c.cst_gndr, 'n/a'), nullif(d.gen, 'n/a'), 'n/a') AS gender,
         d.bdate AS birthdate, c.cst_create_date AS create_date
  FROM silver_customers c
  LEFT JOIN (SELECT upper(rtrim(cid, ' ')) AS k, max(bdate) AS bdate,
                    coalesce(max(nullif(gen, 'n/a')), 'n/a') AS gen
             FROM silver_demographics GROUP BY 1) d ON upper(rtrim(c.cst_key, ' ')) = d.k
  LEFT JOIN (SELECT upper(rtrim(cid, ' ')) AS k, coalesce(max(nullif(cntry, 'n/a')), 'n/a') AS cntry
             FROM silver_locations GROUP BY 1) l ON upper(rtrim(c.cst_key, ' ')) = l.k
  WHERE c.cst_id IS NOT NULL AND c.cst_id <> -1
  UNION ALL
  SELECT -1, NULL, 'UNKNOWN', 'Unknown', 'Customer', 'Unknown Customer', 'n/a', 'n/a', 'n/a', NULL, NULL)
"""

DIM_PRODUCTS_SQL = """
SELECT * FROM (
  SELECT CAST(p.prd_id AS BIGINT) AS product_key, CAST(p.prd_id AS BIGINT) AS product_id,
         p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
         coalesce(g.cat, 'n/a') AS category, coalesce(g.subcat, 'n/a') AS subcategory,
         coalesce(g.maintenance, 'n/a') AS maintenance,
         CAST(p.prd_cost AS DECIMAL(18, 2)) AS cost, p.prd_line AS product_line,
         p.prd_start_dt AS start_date, CAST(NULL AS DATE) AS end_date
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY upper(rtrim(prd_key, ' '))
             ORDER BY prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST, cat_id DESC NULLS LAST,
                      prd_nm DESC NULLS LAST, prd_cost DESC NULLS LAST, prd_line DESC NULLS LAST,
                      prd_key DESC NULLS LAST) AS rn
    FROM silver_products WHERE prd_end_dt IS NULL) p
  LEFT JOIN (SELECT upper(rtrim(id, ' ')) AS k,
                    coalesce(max(nullif(cat, 'n/a')), 'n/a') AS cat,
                    coalesce(max(nullif(subcat, 'n/a')), 'n/a') AS subcat,
                    coalesce(max(nullif(maintenance, 'n/a')), 'n/a') AS maintenance
             FROM silver_categories GROUP BY 1) g ON upper(rtrim(p.cat_id, ' ')) = g.k
  WHERE p.rn = 1 AND p.prd_id IS NOT NULL AND p.prd_id <> -1
  UNION ALL
  SELECT -1, NULL, 'UNKNOWN', 'Unknown Product', 'UNKNOWN', 'n/a', 'n/a', 'n/a', CAST(0 AS DECIMAL(18, 2)),
         'n/a', NULL, NULL)
"""

FACT_SALES_SQL = """
SELECT s.sls_ord_num AS order_number,
       coalesce(p.product_key, -1) AS product_key,
       coalesce(c.customer_key, -1) AS customer_key,
       s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
FROM silver_sales s
LEFT JOIN (SELECT product_key, upper(rtrim(product_number, ' ')) AS k FROM dim_products WHERE product_key <> -1) p
       ON upper(rtrim(s.sls_prd_key, ' ')) = p.k
LEFT JOIN (SELECT customer_key, customer_id FROM dim_customers WHERE customer_key <> -1) c
       ON s.sls_cust_id = c.customer_id
"""

DASHBOARD_EXTRACT_SQL = """
SELECT c.cst_id, c.cst_key, c.cst_firstname, c.cst_lastname, c.cst_marital_status, c.cst_gndr, c.cst_create_date,
       d.bdate, d.gen, l.cntry
FROM silver_customers c
LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
ORDER BY c.cst_id
"""

GOLD_RELATIONS_SQL = (
    ("dim_customers", DIM_CUSTOMERS_SQL),
    ("dim_products", DIM_PRODUCTS_SQL),
    ("fact_sales", FACT_SALES_SQL),
)
