"""The gold relations as Spark SQL views over the silver tables, evaluated whenever they are read.

They give the same rows as the DataFrame form in ``gold`` and ``reports``,
which writes the stored relations; a catalog view can only hold SQL text.
"""

from __future__ import annotations

from goldvein.plans.analytics import SEGMENT_MIN_LIFESPAN, SEGMENT_VIP_SPEND
from goldvein.plans.reports import AGE_GROUP_OTHER, AGE_GROUPS, HIGH_PERFORMER_SALES, MID_RANGE_SALES
from goldvein.plans.reports import REPORT_CUSTOMERS_COLUMNS, REPORT_PRODUCTS_COLUMNS
from goldvein.sources.warehouse import Warehouse


def _known(column: str) -> str:
    """The largest value of a text column that is not the marker for missing text."""
    return f"coalesce(max(nullif({column}, 'n/a')), 'n/a') AS {column}"


DIM_CUSTOMERS = f"""
SELECT cst_id AS customer_key, cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS first_name,
       cst_lastname AS last_name, nullif(trim(concat_ws(' ', cst_firstname, cst_lastname)), '') AS customer_name,
       coalesce(cntry, 'n/a') AS country, coalesce(cst_marital_status, 'n/a') AS marital_status,
       coalesce(nullif(cst_gndr, 'n/a'), nullif(gen, 'n/a'), 'n/a') AS gender, bdate AS birthdate,
       cst_create_date AS create_date
FROM silver.crm_cust_info
LEFT JOIN (SELECT upper(rtrim(cid)) AS demographics_of, max(bdate) AS bdate, {_known("gen")}
           FROM silver.erp_cust_az12 GROUP BY 1) ON upper(rtrim(cst_key)) = demographics_of
LEFT JOIN (SELECT upper(rtrim(cid)) AS location_of, {_known("cntry")}
           FROM silver.erp_loc_a101 GROUP BY 1) ON upper(rtrim(cst_key)) = location_of
WHERE cst_id <> -1
UNION ALL
SELECT -1, NULL, 'UNKNOWN', 'Unknown', 'Customer', 'Unknown Customer', 'n/a', 'n/a', 'n/a', NULL, NULL
"""

DIM_PRODUCTS = f"""
SELECT best.prd_id AS product_key, best.prd_id AS product_id, best.prd_key AS product_number,
       best.prd_nm AS product_name, best.cat_id AS category_id, coalesce(cat, 'n/a') AS category,
       coalesce(subcat, 'n/a') AS subcategory, coalesce(maintenance, 'n/a') AS maintenance,
       CAST(best.prd_cost AS decimal(18, 2)) AS cost, best.prd_line AS product_line,
       best.prd_start_dt AS start_date, CAST(NULL AS date) AS end_date
FROM (SELECT max(struct(prd_start_dt, prd_id, cat_id, prd_nm, prd_cost, prd_line, prd_key)) AS best
      FROM silver.crm_prd_info WHERE prd_end_dt IS NULL GROUP BY upper(rtrim(prd_key)))
LEFT JOIN (SELECT upper(rtrim(id)) AS category_of, {_known("cat")}, {_known("subcat")}, {_known("maintenance")}
           FROM silver.erp_px_cat_g1v2 GROUP BY 1) ON upper(rtrim(best.cat_id)) = category_of
WHERE best.prd_id <> -1
UNION ALL
SELECT -1, NULL, 'UNKNOWN', 'Unknown Product', 'UNKNOWN', 'n/a', 'n/a', 'n/a', 0, 'n/a', NULL, NULL
"""

FACT_SALES = """
SELECT sls_ord_num AS order_number, coalesce(product_key, -1) AS product_key, coalesce(customer_key, -1) AS customer_key,
       sls_order_dt AS order_date, sls_ship_dt AS shipping_date, sls_due_dt AS due_date,
       sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS price
FROM silver.crm_sales_details
LEFT JOIN (SELECT upper(rtrim(product_number)) AS number, min(product_key) AS product_key
           FROM gold.dim_products WHERE product_key <> -1 GROUP BY 1) ON upper(rtrim(sls_prd_key)) = number
LEFT JOIN (SELECT customer_id, customer_key FROM gold.dim_customers WHERE customer_key <> -1) ON sls_cust_id = customer_id
"""


def _measures(key: str, other: str, other_name: str) -> str:
    """Totals per entity over dated sales lines."""
    months = lambda end, start: f"CAST((year({end}) - year({start})) * 12 + month({end}) - month({start}) AS int)"
    return f"""
        SELECT *, {months("last_date", "first_date")} AS lifespan, {months("as_of", "last_date")} AS months_since
        FROM (SELECT {key}, count(DISTINCT order_number) AS total_orders, sum(CAST(sales_amount AS long)) AS total_sales,
                     sum(CAST(quantity AS long)) AS total_quantity, count(DISTINCT {other}) AS {other_name},
                     min(order_date) AS first_date, max(order_date) AS last_date,
                     avg(CAST(sales_amount AS double) / nullif(quantity, 0)) AS line_price
              FROM gold.fact_sales WHERE order_date IS NOT NULL GROUP BY {key})
        CROSS JOIN (SELECT DATE '{{as_of}}' AS as_of)"""


PER_ORDER = "CASE WHEN {zero} = 0 THEN 0L ELSE total_sales div nullif(total_orders, 0) END"
PER_MONTH = "CASE WHEN lifespan = 0 THEN total_sales ELSE total_sales div lifespan END"
_AGES = " ".join(f"WHEN age BETWEEN {low or -9999} AND {high} THEN '{label}'" for label, low, high in AGE_GROUPS)

REPORT_CUSTOMERS = f"""
SELECT {", ".join(REPORT_CUSTOMERS_COLUMNS)}
FROM (SELECT *, concat(coalesce(first_name, ''), ' ', coalesce(last_name, '')) AS customer_name,
             year(as_of) - year(birthdate) AS age, last_date AS last_order_date, months_since AS recency,
             CASE {_AGES} ELSE '{AGE_GROUP_OTHER}' END AS age_group,
             CASE WHEN lifespan >= {SEGMENT_MIN_LIFESPAN} AND total_sales > {SEGMENT_VIP_SPEND} THEN 'VIP'
                  WHEN lifespan >= {SEGMENT_MIN_LIFESPAN} AND total_sales <= {SEGMENT_VIP_SPEND} THEN 'Regular'
                  ELSE 'New' END AS customer_segment,
             {PER_ORDER.format(zero="total_sales")} AS avg_order_value, {PER_MONTH} AS avg_monthly_spend
      FROM ({_measures("customer_key", "product_key", "total_products")})
      LEFT JOIN (SELECT customer_key, customer_number, first_name, last_name, birthdate FROM gold.dim_customers)
      USING (customer_key))
"""

REPORT_PRODUCTS = f"""
SELECT {", ".join(REPORT_PRODUCTS_COLUMNS)}
FROM (SELECT *, last_date AS last_sale_date, months_since AS recency_in_months,
             CASE WHEN total_sales > {HIGH_PERFORMER_SALES} THEN 'High-Performer'
                  WHEN total_sales >= {MID_RANGE_SALES} THEN 'Mid-Range' ELSE 'Low-Performer' END AS product_segment,
             round(line_price, 1) AS avg_selling_price,
             {PER_ORDER.format(zero="total_orders")} AS avg_order_revenue, {PER_MONTH} AS avg_monthly_revenue
      FROM ({_measures("product_key", "customer_key", "total_customers")})
      LEFT JOIN (SELECT product_key, product_name, category, subcategory, cost FROM gold.dim_products) USING (product_key))
"""

GOLD_VIEWS = {
    "dim_customers": DIM_CUSTOMERS, "dim_products": DIM_PRODUCTS, "fact_sales": FACT_SALES,
    "report_customers": REPORT_CUSTOMERS, "report_products": REPORT_PRODUCTS,
}


def create_gold_views(warehouse: Warehouse, as_of) -> None:
    """Make every ``gold.<name>`` a view over the silver tables, each after the ones it reads."""
    for name, text in GOLD_VIEWS.items():
        warehouse.create_view("gold", name, text.replace("{as_of}", str(as_of)))
