"""Customer and product reports over dated sales lines.

Both aggregate the fact per dimension key first (two distinct counts, sums,
first and last order dates), then attach dimension attributes and derive the
ratios, ages and segments from the small per-entity aggregate.  An entity with
no dated sale is absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldvein.functions import int_div, month_boundaries, year_boundaries
from goldvein.plans.analytics import dated, value_segment
from goldvein.plans.gold import GOLD_RELATIONS_SQL
from goldvein.plans.silver import DEFAULT_AS_OF, SILVER_RELATIONS_SQL
from goldvein.plans.sqltext import with_relations

# Age groups by whole years; anything else (NULL too) is the last group.
AGE_GROUPS = (("Under 20", None, 19), ("20-29", 20, 29), ("30-39", 30, 39), ("40-49", 40, 49))
AGE_GROUP_OTHER = "50 and above"
# Product performance segments by total sales.
HIGH_PERFORMER_SALES = 50000
MID_RANGE_SALES = 10000

REPORT_CUSTOMERS_COLUMNS = (
    "customer_key", "customer_number", "customer_name", "age", "age_group", "customer_segment",
    "last_order_date", "recency", "total_orders", "total_sales", "total_quantity", "total_products",
    "lifespan", "avg_order_value", "avg_monthly_spend",
)
REPORT_PRODUCTS_COLUMNS = (
    "product_key", "product_name", "category", "subcategory", "cost", "last_sale_date", "recency_in_months",
    "product_segment", "lifespan", "total_orders", "total_sales", "total_quantity", "total_customers",
    "avg_selling_price", "avg_order_revenue", "avg_monthly_revenue",
)


def age_group(age):
    expr = None
    for label, low, high in AGE_GROUPS:
        test = age <= high if low is None else age.between(low, high)
        expr = (F.when if expr is None else expr.when)(test, F.lit(label))
    return expr.otherwise(F.lit(AGE_GROUP_OTHER))


def _entity_measures(
    fact: DataFrame, key: str, other_key: str, other_name: str, fact_is_stored: bool = True
) -> DataFrame:
    """Per entity of dated lines: distinct orders and distinct ``other_key``, sums, dates, mean line price.

    With ``fact_is_stored`` false (the fact is computed on the fly from the
    extracts) one aggregation does everything: Spark's distinct aggregation
    shuffles on (entity, value) pairs, so the fact is built once.

    The two exact distinct counts are computed as two grouped steps each
    (entity and order, then entity; entity and other key, then entity) and
    joined on the entity key.  Both steps aggregate partially before their
    shuffle, so a dominant entity is spread by its orders and keys, and the
    join only sees one row per entity on each side.
    """
    lines = dated(fact)
    line_price = F.when(
        F.col("quantity") != 0, F.col("sales_amount").cast("double") / F.col("quantity").cast("double")
    )
    if not fact_is_stored:
        return lines.groupBy(key).agg(
            F.count_distinct("order_number").alias("total_orders"),
            F.sum(F.col("sales_amount").cast("long")).alias("total_sales"),
            F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.avg(line_price).alias("mean_line_price"),
            F.count_distinct(other_key).alias(other_name),
        )
    per_order = lines.groupBy(key, "order_number").agg(
        F.sum(F.col("sales_amount").cast("long")).alias("sales"),
        F.sum(F.col("quantity").cast("long")).alias("quantity"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum(line_price).alias("price_sum"),
        F.count(line_price).alias("price_count"),
    )
    per_entity = per_order.groupBy(key).agg(
        F.count("order_number").alias("total_orders"),
        F.sum("sales").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        F.try_divide(F.sum("price_sum"), F.sum("price_count")).alias("mean_line_price"),
    )
    others = (
        lines.where(F.col(other_key).isNotNull())
        .select(key, other_key)
        .distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(other_name))
    )
    return per_entity.join(others, key, "left").withColumn(other_name, F.coalesce(other_name, F.lit(0)))


def _per_month(sales, lifespan):
    return F.when(lifespan == 0, sales).otherwise(int_div(sales, lifespan))


def report_customers(
    fact: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF, fact_is_stored: bool = True
) -> DataFrame:
    """One row per customer key with a dated sale: orders, spend, recency, lifespan, age group, segment.

    ``fact_is_stored`` says whether reading the fact twice is cheap (a stored
    table) or not (a plan computed from the extracts).
    """
    measures = _entity_measures(fact, "customer_key", "product_key", "total_products", fact_is_stored)
    joined = measures.join(
        customers.select("customer_key", "customer_number", "first_name", "last_name", "birthdate"),
        "customer_key",
        "left",
    )
    age = year_boundaries("birthdate", as_of).cast("int")
    lifespan = month_boundaries("first_order_date", F.col("last_order_date")).cast("int")
    sales = F.col("total_sales")
    report = joined.select(
        "customer_key",
        "customer_number",
        F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit(""))).alias(
            "customer_name"
        ),
        age.alias("age"),
        age_group(age).alias("age_group"),
        value_segment(lifespan, sales).alias("customer_segment"),
        "last_order_date",
        month_boundaries("last_order_date", as_of).cast("int").alias("recency"),
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        lifespan.alias("lifespan"),
        F.when(sales == 0, F.lit(0).cast("long")).otherwise(int_div(sales, F.col("total_orders"))).alias(
            "avg_order_value"
        ),
        _per_month(sales, lifespan).alias("avg_monthly_spend"),
    )
    return report.select(*REPORT_CUSTOMERS_COLUMNS)


def report_products(
    fact: DataFrame, products: DataFrame, as_of=DEFAULT_AS_OF, fact_is_stored: bool = True
) -> DataFrame:
    """One row per product key with a dated sale: orders, customers, revenue, recency, lifespan, segment.

    ``fact_is_stored`` is as for :func:`report_customers`.
    """
    measures = _entity_measures(fact, "product_key", "customer_key", "total_customers", fact_is_stored)
    joined = measures.join(
        products.select("product_key", "product_name", "category", "subcategory", "cost"), "product_key", "left"
    )
    lifespan = month_boundaries("first_order_date", F.col("last_order_date")).cast("int")
    sales = F.col("total_sales")
    segment = (
        F.when(sales > HIGH_PERFORMER_SALES, "High-Performer")
        .when(sales >= MID_RANGE_SALES, "Mid-Range")
        .otherwise("Low-Performer")
    )
    report = joined.select(
        "product_key",
        "product_name",
        "category",
        "subcategory",
        "cost",
        F.col("last_order_date").alias("last_sale_date"),
        month_boundaries("last_order_date", as_of).cast("int").alias("recency_in_months"),
        segment.alias("product_segment"),
        lifespan.alias("lifespan"),
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_customers",
        F.round("mean_line_price", 1).alias("avg_selling_price"),
        F.when(F.col("total_orders") == 0, F.lit(0).cast("long"))
        .otherwise(int_div(sales, F.col("total_orders")))
        .alias("avg_order_revenue"),
        _per_month(sales, lifespan).alias("avg_monthly_revenue"),
    )
    return report.select(*REPORT_PRODUCTS_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): join first, then group by the entity's attributes,
# with as_of = 2026-01-01.

REPORT_CUSTOMERS_SQL = with_relations("""
SELECT customer_key, customer_number, customer_name, age,
       CASE WHEN age < 20 THEN 'Under 20' WHEN age BETWEEN 20 AND 29 THEN '20-29'
            WHEN age BETWEEN 30 AND 39 THEN '30-39' WHEN age BETWEEN 40 AND 49 THEN '40-49'
            ELSE '50 and above' END AS age_group,
       CASE WHEN lifespan >= 12 AND total_sales > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND total_sales <= 5000 THEN 'Regular' ELSE 'New' END AS customer_segment,
       last_order_date,
       CAST(date_diff('month', last_order_date, DATE '2026-01-01') AS INTEGER) AS recency,
       total_orders, total_sales, total_quantity, total_products, lifespan,
       CASE WHEN total_sales = 0 THEN 0 WHEN total_orders <> 0 THEN total_sales // total_orders END
         AS avg_order_value,
       CASE WHEN lifespan = 0 THEN total_sales ELSE total_sales // lifespan END AS avg_monthly_spend
FROM (
  SELECT c.customer_key, c.customer_number,
         concat(coalesce(c.first_name, ''), ' ', coalesce(c.last_name, '')) AS customer_name,
         CAST(2026 - year(c.birthdate) AS INTEGER) AS age,
         count(DISTINCT f.order_number) AS total_orders,
         CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
         CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
         count(DISTINCT f.product_key) AS total_products,
         max(f.order_date) AS last_order_date,
         CAST(date_diff('month', min(f.order_date), max(f.order_date)) AS INTEGER) AS lifespan
  FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
  WHERE f.order_date IS NOT NULL
  GROUP BY 1, 2, 3, 4)
ORDER BY customer_key
""", SILVER_RELATIONS_SQL + GOLD_RELATIONS_SQL)

REPORT_PRODUCTS_SQL = with_relations("""
SELECT product_key, product_name, category, subcategory, cost, last_sale_date,
       CAST(date_diff('month', last_sale_date, DATE '2026-01-01') AS INTEGER) AS recency_in_months,
       CASE WHEN total_sales > 50000 THEN 'High-Performer' WHEN total_sales >= 10000 THEN 'Mid-Range'
            ELSE 'Low-Performer' END AS product_segment,
       lifespan, total_orders, total_sales, total_quantity, total_customers,
       round(avg_selling_price, 1) AS avg_selling_price,
       CASE WHEN total_orders = 0 THEN 0 ELSE total_sales // total_orders END AS avg_order_revenue,
       CASE WHEN lifespan = 0 THEN total_sales ELSE total_sales // lifespan END AS avg_monthly_revenue
FROM (
  SELECT p.product_key, p.product_name, p.category, p.subcategory, p.cost,
         max(f.order_date) AS last_sale_date,
         CAST(date_diff('month', min(f.order_date), max(f.order_date)) AS INTEGER) AS lifespan,
         count(DISTINCT f.order_number) AS total_orders,
         count(DISTINCT f.customer_key) AS total_customers,
         CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
         CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
         avg(CASE WHEN f.quantity <> 0 THEN CAST(f.sales_amount AS DOUBLE) / f.quantity END) AS avg_selling_price
  FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
  WHERE f.order_date IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5)
ORDER BY product_key
""", SILVER_RELATIONS_SQL + GOLD_RELATIONS_SQL)
