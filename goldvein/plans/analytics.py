"""Exploratory analyses over the gold star schema.

Every analysis that needs dimension attributes first aggregates the fact by
the dimension key (partial aggregation before the shuffle), then joins the
much smaller aggregate to the dimension.  That is exact because dimension keys
are unique, and it keeps the large fact out of any join exchange.  Windows
without a partition only ever run over already-aggregated periods or groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldvein.functions import int_div, int_mean, month_boundaries, month_start, percent_of, year_boundaries
from goldvein.operators.ranking import first_n, rank_at_most
from goldvein.plans.gold import GOLD_RELATIONS_SQL
from goldvein.plans.silver import DEFAULT_AS_OF, SILVER_RELATIONS_SQL
from goldvein.plans.sqltext import with_relations

# Cost bands, first match wins; anything else (NULL too) is the last band.
COST_BANDS = (("Below 100", "<", 100), ("100-500", "<=", 500), ("500-1000", "<=", 1000))
COST_BAND_OTHER = "Above 1000"
# Customer value segments: history of at least 12 months, then spend above 5000.
SEGMENT_MIN_LIFESPAN = 12
SEGMENT_VIP_SPEND = 5000


def dated(fact: DataFrame) -> DataFrame:
    """Fact lines with an order date."""
    return fact.where(F.col("order_date").isNotNull())


def by_key_then_dimension(
    fact: DataFrame, key: str, aggs: dict[str, Column], dim: DataFrame, dim_columns: list[str]
) -> DataFrame:
    """Aggregate the fact per dimension key, then attach dimension columns (left join on the key)."""
    per_key = fact.groupBy(key).agg(*[expr.alias(name) for name, expr in aggs.items()])
    return per_key.join(dim.select(key, *dim_columns), key, "left")


# ----------------------------------------------------------------- dimensions

def distinct_countries(customers: DataFrame) -> DataFrame:
    """Distinct customer countries (exact text), sorted."""
    return customers.select("country").distinct().orderBy(F.col("country").asc_nulls_first())


def product_hierarchy(products: DataFrame) -> DataFrame:
    """Distinct (category, subcategory, product name) combinations, sorted."""
    cols = ["category", "subcategory", "product_name"]
    return products.select(*cols).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def order_date_range(fact: DataFrame) -> DataFrame:
    """First and last order date and the month boundaries between them."""
    return fact.agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")
    ).select(
        "first_order_date",
        "last_order_date",
        month_boundaries("first_order_date", F.col("last_order_date")).cast("int").alias("order_range_months"),
    )


def customer_age_range(customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Oldest and youngest birth dates and their ages (year boundaries) at ``as_of``."""
    return customers.agg(
        F.min("birthdate").alias("oldest_birthdate"), F.max("birthdate").alias("youngest_birthdate")
    ).select(
        "oldest_birthdate",
        year_boundaries("oldest_birthdate", as_of).cast("int").alias("oldest_age"),
        "youngest_birthdate",
        year_boundaries("youngest_birthdate", as_of).cast("int").alias("youngest_age"),
    )


# ------------------------------------------------------------------- measures

def total_sales(fact: DataFrame) -> DataFrame:
    """Sum of all sales amounts."""
    return fact.agg(F.sum(F.col("sales_amount").cast("long")).alias("total_sales"))


def total_quantity(fact: DataFrame) -> DataFrame:
    """Sum of all quantities."""
    return fact.agg(F.sum(F.col("quantity").cast("long")).alias("total_quantity"))


def average_price(fact: DataFrame) -> DataFrame:
    """Integer mean of the non-NULL prices."""
    return fact.agg(int_mean("price").alias("avg_price"))


def order_line_count(fact: DataFrame) -> DataFrame:
    """Lines that carry an order number."""
    return fact.agg(F.count("order_number").alias("total_orders"))


def order_count(fact: DataFrame) -> DataFrame:
    """Distinct order numbers."""
    return fact.agg(F.count_distinct("order_number").alias("total_orders"))


def product_count(products: DataFrame) -> DataFrame:
    """Dimension rows with a product name (equal names count separately)."""
    return products.agg(F.count("product_name").alias("total_products"))


def customer_count(customers: DataFrame) -> DataFrame:
    """Customer dimension keys (the Unknown row included)."""
    return customers.agg(F.count("customer_key").alias("total_customers"))


def ordering_customer_count(fact: DataFrame) -> DataFrame:
    """Distinct customer keys on sales lines; all unmatched lines count as one customer."""
    return fact.agg(F.count_distinct("customer_key").alias("total_customers"))


def key_metrics(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Headline measures as ``measure_name, measure_value`` rows (one aggregate per table)."""
    fact_measures = fact.agg(
        F.sum(F.col("sales_amount").cast("long")).alias("Total Sales"),
        F.sum(F.col("quantity").cast("long")).alias("Total Quantity"),
        int_mean("price").alias("Average Price"),
        F.count_distinct("order_number").alias("Total Orders"),
    )
    product_measures = products.agg(F.count_distinct("product_name").alias("Total Products"))
    customer_measures = customers.agg(F.count("customer_key").alias("Total Customers"))

    def long_form(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f"`{c}`").cast("long").alias(c) for c in df.columns]).unpivot(
            [], df.columns, "measure_name", "measure_value"
        )

    return long_form(fact_measures).unionByName(long_form(product_measures)).unionByName(long_form(customer_measures))


# ------------------------------------------------------------------ magnitude

def _count_by(df: DataFrame, column: str, name: str) -> DataFrame:
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name)).orderBy(
        F.col(name).desc(), F.col(column).asc_nulls_first()
    )


def customers_by_country(customers: DataFrame) -> DataFrame:
    """Customers per country, largest first."""
    return _count_by(customers, "country", "total_customers")


def customers_by_gender(customers: DataFrame) -> DataFrame:
    """Customers per gender, largest first."""
    return _count_by(customers, "gender", "total_customers")


def products_by_category(products: DataFrame) -> DataFrame:
    """Current products per category, largest first."""
    return _count_by(products, "category", "total_products")


def avg_cost_by_category(products: DataFrame) -> DataFrame:
    """Exact decimal mean cost per category, highest first."""
    return (
        products.groupBy("category")
        .agg(F.avg("cost").cast("decimal(22,6)").alias("avg_cost"))
        .orderBy(F.col("avg_cost").desc_nulls_last(), F.col("category").asc_nulls_first())
    )


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Total sales per product category, highest first (dated and undated lines)."""
    per_product = by_key_then_dimension(
        fact, "product_key", {"revenue": F.sum(F.col("sales_amount").cast("long"))}, products, ["category"]
    )
    return (
        per_product.groupBy("category")
        .agg(F.sum("revenue").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_first())
    )


def revenue_by_customer(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Total sales per customer key present in the fact, with names, highest first."""
    per_customer = by_key_then_dimension(
        fact,
        "customer_key",
        {"total_revenue": F.sum(F.col("sales_amount").cast("long"))},
        customers,
        ["first_name", "last_name"],
    )
    return per_customer.select("customer_key", "first_name", "last_name", "total_revenue").orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("customer_key").asc()
    )


def items_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Units sold per customer country, highest first."""
    per_customer = by_key_then_dimension(
        fact, "customer_key", {"items": F.sum(F.col("quantity").cast("long"))}, customers, ["country"]
    )
    return (
        per_customer.groupBy("country")
        .agg(F.sum("items").alias("total_sold_items"))
        .orderBy(F.col("total_sold_items").desc_nulls_last(), F.col("country").asc_nulls_first())
    )


# ------------------------------------------------------------------- rankings

def revenue_by_product_name(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per product name (products sharing a name form one group)."""
    per_product = by_key_then_dimension(
        fact, "product_key", {"revenue": F.sum(F.col("sales_amount").cast("long"))}, products, ["product_name"]
    )
    return per_product.groupBy("product_name").agg(F.sum("revenue").alias("total_revenue"))


def top_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest revenue."""
    return first_n(
        revenue_by_product_name(fact, products),
        [F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first()],
        n,
    )


def ranked_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Product names ranked by revenue, keeping every name ranked ``n`` or better (ties included)."""
    ranked = rank_at_most(
        revenue_by_product_name(fact, products), [F.col("total_revenue").desc_nulls_last()], n, "rank_products"
    )
    return ranked.orderBy("rank_products", F.col("product_name").asc_nulls_first())


def bottom_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` sold product names with the lowest revenue (NULL revenue first)."""
    return first_n(
        revenue_by_product_name(fact, products),
        [F.col("total_revenue").asc_nulls_first(), F.col("product_name").asc_nulls_first()],
        n,
    )


def top_customers(fact: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue."""
    return first_n(
        revenue_by_customer(fact, customers),
        [F.col("total_revenue").desc_nulls_last(), F.col("customer_key").asc()],
        n,
    )


def fewest_order_customers(fact: DataFrame, customers: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` buying customers with the fewest distinct orders."""
    per_customer = by_key_then_dimension(
        fact, "customer_key", {"total_orders": F.count_distinct("order_number")}, customers, ["first_name", "last_name"]
    ).select("customer_key", "first_name", "last_name", "total_orders")
    return first_n(per_customer, [F.col("total_orders").asc(), F.col("customer_key").asc()], n)


# --------------------------------------------------------------- change over time

def _monthly(fact: DataFrame, keys: list[Column]) -> DataFrame:
    return dated(fact).groupBy(*keys).agg(
        F.sum(F.col("sales_amount").cast("long")).alias("total_sales"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
    )


def sales_by_year_month(fact: DataFrame) -> DataFrame:
    """Monthly sales, distinct customers and units keyed by year and month number."""
    keys = [F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")]
    return _monthly(fact, keys).orderBy("order_year", "order_month")


def sales_by_month_start(fact: DataFrame) -> DataFrame:
    """Monthly sales, distinct customers and units keyed by the month's first day."""
    return _monthly(fact, [month_start("order_date").alias("order_date")]).orderBy("order_date")


def sales_by_month_label(fact: DataFrame) -> DataFrame:
    """Monthly sales keyed by a ``yyyy-MMM`` label, sorted as text (Apr before Jan)."""
    return _monthly(fact, [F.date_format("order_date", "yyyy-MMM").alias("order_date")]).orderBy("order_date")


def cumulative_sales(fact: DataFrame, grain: str = "year") -> DataFrame:
    """Per period: sales, running total, and the expanding integer mean of period mean prices."""
    period = F.trunc("order_date", grain).alias("order_date")
    periods = dated(fact).groupBy(period).agg(
        F.sum(F.col("sales_amount").cast("long")).alias("total_sales"),
        int_mean("price").alias("period_price"),
    )
    so_far = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return periods.select(
        "order_date",
        "total_sales",
        F.sum("total_sales").over(so_far).alias("running_total_sales"),
        int_div(F.sum("period_price").over(so_far), F.count("period_price").over(so_far)).alias(
            "moving_average_price"
        ),
    ).orderBy("order_date")


def product_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly sales per product name against the name's own mean year and its previous year.

    Every year with lines counts for the mean, also one whose amounts are all unknown.
    """
    per_product_year = (
        dated(fact)
        .groupBy(F.year("order_date").alias("order_year"), "product_key")
        .agg(F.sum(F.col("sales_amount").cast("long")).alias("sales"))
        .join(products.select("product_key", "product_name"), "product_key", "left")
    )
    yearly = per_product_year.groupBy("order_year", "product_name").agg(F.sum("sales").alias("current_sales"))
    by_name = Window.partitionBy("product_name")
    by_name_year = by_name.orderBy("order_year")
    with_avg = yearly.withColumn(
        "avg_sales", int_div(F.sum("current_sales").over(by_name), F.count("*").over(by_name))
    ).withColumn("py_sales", F.lag("current_sales").over(by_name_year))
    diff_avg = F.col("current_sales") - F.col("avg_sales")
    diff_py = F.col("current_sales") - F.col("py_sales")
    return with_avg.select(
        F.col("order_year").cast("int").alias("order_year"),
        "product_name",
        "current_sales",
        "avg_sales",
        diff_avg.alias("diff_avg"),
        F.when(diff_avg > 0, "Above Avg").when(diff_avg < 0, "Below Avg").otherwise("Avg").alias("avg_change"),
        "py_sales",
        diff_py.alias("diff_py"),
        F.when(diff_py > 0, "Increase").when(diff_py < 0, "Decrease").otherwise("No Change").alias("py_change"),
    ).orderBy(F.col("product_name").asc_nulls_first(), "order_year")


# ------------------------------------------------------------ part to whole

def category_share(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's sales and its share of all sales (percent, 2 places)."""
    per_category = revenue_by_category(fact, products).withColumnRenamed("total_revenue", "total_sales")
    overall = Window.partitionBy()
    return per_category.select(
        "category",
        "total_sales",
        F.sum("total_sales").over(overall).alias("overall_sales"),
    ).select(
        "category",
        "total_sales",
        "overall_sales",
        percent_of("total_sales", "overall_sales", 2, "double").alias("percentage_of_total"),
    ).orderBy(F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_first())


# --------------------------------------------------------------- segmentation

def cost_band(cost: Column) -> Column:
    """Cost band label, first match wins."""
    expr = None
    for label, op, bound in COST_BANDS:
        test = cost < bound if op == "<" else cost <= bound
        expr = (F.when if expr is None else expr.when)(test, F.lit(label))
    return expr.otherwise(F.lit(COST_BAND_OTHER))


def cost_segments(products: DataFrame) -> DataFrame:
    """Current products per cost band, largest first."""
    return _count_by(products.select(cost_band(F.col("cost")).alias("cost_range")), "cost_range", "total_products")


def value_segment(lifespan: Column, spend: Column) -> Column:
    """VIP / Regular / New from purchase-history length (months) and spend; unknown spend is New."""
    long_history = lifespan >= SEGMENT_MIN_LIFESPAN
    return (
        F.when(long_history & (spend > SEGMENT_VIP_SPEND), "VIP")
        .when(long_history & (spend <= SEGMENT_VIP_SPEND), "Regular")
        .otherwise("New")
    )


def customer_segments(fact: DataFrame) -> DataFrame:
    """Customers per value segment, from all lines (dated or not)."""
    per_customer = fact.groupBy("customer_key").agg(
        F.sum(F.col("sales_amount").cast("long")).alias("spend"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    segmented = per_customer.select(
        value_segment(month_boundaries("first_order", F.col("last_order")), F.col("spend")).alias("customer_segment")
    )
    return _count_by(segmented, "customer_segment", "total_customers")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the analyses, written the direct way (join, then
# group), over the star-schema relations.

_STAR = SILVER_RELATIONS_SQL + GOLD_RELATIONS_SQL


def _over_star(body: str) -> str:
    return with_relations(body, _STAR)


DISTINCT_COUNTRIES_SQL = _over_star("SELECT DISTINCT country FROM dim_customers ORDER BY country NULLS FIRST")

PRODUCT_HIERARCHY_SQL = _over_star("""
SELECT DISTINCT category, subcategory, product_name FROM dim_products
ORDER BY category NULLS FIRST, subcategory NULLS FIRST, product_name NULLS FIRST
""")

ORDER_DATE_RANGE_SQL = _over_star("""
SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(date_diff('month', min(order_date), max(order_date)) AS INTEGER) AS order_range_months
FROM fact_sales
""")

CUSTOMER_AGE_RANGE_SQL = _over_star("""
SELECT min(birthdate) AS oldest_birthdate, CAST(2026 - year(min(birthdate)) AS INTEGER) AS oldest_age,
       max(birthdate) AS youngest_birthdate, CAST(2026 - year(max(birthdate)) AS INTEGER) AS youngest_age
FROM dim_customers
""")

TOTAL_SALES_SQL = _over_star("SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM fact_sales")
TOTAL_QUANTITY_SQL = _over_star("SELECT CAST(sum(quantity) AS BIGINT) AS total_quantity FROM fact_sales")
AVERAGE_PRICE_SQL = _over_star(
    "SELECT CAST(sum(price) // count(price) AS BIGINT) AS avg_price FROM fact_sales"
)
ORDER_LINE_COUNT_SQL = _over_star("SELECT count(order_number) AS total_orders FROM fact_sales")
ORDER_COUNT_SQL = _over_star("SELECT count(DISTINCT order_number) AS total_orders FROM fact_sales")
PRODUCT_COUNT_SQL = _over_star("SELECT count(product_name) AS total_products FROM dim_products")
CUSTOMER_COUNT_SQL = _over_star("SELECT count(customer_key) AS total_customers FROM dim_customers")
ORDERING_CUSTOMER_COUNT_SQL = _over_star(
    "SELECT count(DISTINCT customer_key) AS total_customers FROM fact_sales"
)

KEY_METRICS_SQL = _over_star("""
SELECT 'Total Sales' AS measure_name, CAST(sum(sales_amount) AS BIGINT) AS measure_value FROM fact_sales
UNION ALL SELECT 'Total Quantity', CAST(sum(quantity) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Average Price', CAST(sum(price) // count(price) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Total Orders', count(DISTINCT order_number) FROM fact_sales
UNION ALL SELECT 'Total Products', count(DISTINCT product_name) FROM dim_products
UNION ALL SELECT 'Total Customers', count(customer_key) FROM dim_customers
""")

CUSTOMERS_BY_COUNTRY_SQL = _over_star("""
SELECT country, count(*) AS total_customers FROM dim_customers GROUP BY country
ORDER BY total_customers DESC, country NULLS FIRST
""")

CUSTOMERS_BY_GENDER_SQL = _over_star("""
SELECT gender, count(*) AS total_customers FROM dim_customers GROUP BY gender
ORDER BY total_customers DESC, gender NULLS FIRST
""")

PRODUCTS_BY_CATEGORY_SQL = _over_star("""
SELECT category, count(*) AS total_products FROM dim_products GROUP BY category
ORDER BY total_products DESC, category NULLS FIRST
""")

# Exact decimal mean: cost has two decimals, so the mean is (sum of cents) /
# count / 100, rounded half up at six places with integer arithmetic.
AVG_COST_BY_CATEGORY_SQL = _over_star("""
SELECT category,
       CAST(CAST((sum(CAST(cost * 100 AS HUGEINT)) * 20000 + sign(sum(CAST(cost * 100 AS HUGEINT))) * count(cost))
                 // (2 * count(cost)) AS DECIMAL(38, 0)) / 1000000 AS DECIMAL(22, 6)) AS avg_cost
FROM dim_products GROUP BY category
ORDER BY avg_cost DESC NULLS LAST, category NULLS FIRST
""")

REVENUE_BY_CATEGORY_SQL = _over_star("""
SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY p.category
ORDER BY total_revenue DESC NULLS LAST, p.category NULLS FIRST
""")

REVENUE_BY_CUSTOMER_SQL = _over_star("""
SELECT f.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY f.customer_key, c.first_name, c.last_name
ORDER BY total_revenue DESC NULLS LAST, f.customer_key
""")

ITEMS_BY_COUNTRY_SQL = _over_star("""
SELECT c.country, CAST(sum(f.quantity) AS BIGINT) AS total_sold_items
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY c.country
ORDER BY total_sold_items DESC NULLS LAST, c.country NULLS FIRST
""")

_REVENUE_BY_NAME = """
SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY p.product_name
"""

TOP_PRODUCTS_SQL = _over_star(f"""
SELECT * FROM ({_REVENUE_BY_NAME}) ORDER BY total_revenue DESC NULLS LAST, product_name NULLS FIRST LIMIT 5
""")

RANKED_PRODUCTS_SQL = _over_star(f"""
SELECT * FROM (
  SELECT product_name, total_revenue,
         CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS rank_products
  FROM ({_REVENUE_BY_NAME}))
WHERE rank_products <= 5
ORDER BY rank_products, product_name NULLS FIRST
""")

BOTTOM_PRODUCTS_SQL = _over_star(f"""
SELECT * FROM ({_REVENUE_BY_NAME}) ORDER BY total_revenue ASC NULLS FIRST, product_name NULLS FIRST LIMIT 5
""")

TOP_CUSTOMERS_SQL = _over_star("""
SELECT f.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY f.customer_key, c.first_name, c.last_name
ORDER BY total_revenue DESC NULLS LAST, f.customer_key
LIMIT 10
""")

FEWEST_ORDER_CUSTOMERS_SQL = _over_star("""
SELECT f.customer_key, c.first_name, c.last_name, count(DISTINCT f.order_number) AS total_orders
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY f.customer_key, c.first_name, c.last_name
ORDER BY total_orders, f.customer_key
LIMIT 3
""")

_MONTHLY_MEASURES = """
CAST(sum(sales_amount) AS BIGINT) AS total_sales,
count(DISTINCT customer_key) AS total_customers,
CAST(sum(quantity) AS BIGINT) AS total_quantity
"""

SALES_BY_YEAR_MONTH_SQL = _over_star(f"""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       {_MONTHLY_MEASURES}
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
""")

SALES_BY_MONTH_START_SQL = _over_star(f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date, {_MONTHLY_MEASURES}
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
""")

SALES_BY_MONTH_LABEL_SQL = _over_star(f"""
SELECT strftime(order_date, '%Y-%b') AS order_date, {_MONTHLY_MEASURES}
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
""")


def _cumulative_sql(grain: str) -> str:
    return _over_star(f"""
SELECT order_date, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY order_date) AS BIGINT) AS running_total_sales,
       CAST(sum(period_price) OVER (ORDER BY order_date) // count(period_price) OVER (ORDER BY order_date)
            AS BIGINT) AS moving_average_price
FROM (
  SELECT CAST(date_trunc('{grain}', order_date) AS DATE) AS order_date,
         CAST(sum(sales_amount) AS BIGINT) AS total_sales,
         sum(price) // count(price) AS period_price
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
ORDER BY order_date
""")


CUMULATIVE_SALES_SQL = _cumulative_sql("year")
CUMULATIVE_SALES_MONTHLY_SQL = _cumulative_sql("month")

PRODUCT_PERFORMANCE_SQL = _over_star("""
SELECT order_year, product_name, current_sales, avg_sales,
       current_sales - avg_sales AS diff_avg,
       CASE WHEN current_sales - avg_sales > 0 THEN 'Above Avg'
            WHEN current_sales - avg_sales < 0 THEN 'Below Avg' ELSE 'Avg' END AS avg_change,
       py_sales, current_sales - py_sales AS diff_py,
       CASE WHEN current_sales - py_sales > 0 THEN 'Increase'
            WHEN current_sales - py_sales < 0 THEN 'Decrease' ELSE 'No Change' END AS py_change
FROM (
  SELECT order_year, product_name, current_sales,
         CAST(sum(current_sales) OVER (PARTITION BY product_name)
              // count(*) OVER (PARTITION BY product_name) AS BIGINT) AS avg_sales,
         lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS py_sales
  FROM (
    SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_name,
           CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
    FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2))
ORDER BY product_name NULLS FIRST, order_year
""")

# Share rounded half away from zero at two places from the exact ratio.
CATEGORY_SHARE_SQL = _over_star("""
SELECT category, total_sales, overall_sales,
       CASE WHEN overall_sales <> 0 THEN CAST(round(CAST(total_sales AS DECIMAL(38, 10)) * 100 / overall_sales, 2)
                                              AS DOUBLE) END AS percentage_of_total
FROM (
  SELECT category, total_sales, CAST(sum(total_sales) OVER () AS BIGINT) AS overall_sales
  FROM (SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
        FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
        GROUP BY p.category))
ORDER BY total_sales DESC NULLS LAST, category NULLS FIRST
""")

COST_SEGMENTS_SQL = _over_star("""
SELECT cost_range, count(*) AS total_products
FROM (SELECT CASE WHEN cost < 100 THEN 'Below 100' WHEN cost <= 500 THEN '100-500'
                  WHEN cost <= 1000 THEN '500-1000' ELSE 'Above 1000' END AS cost_range
      FROM dim_products)
GROUP BY cost_range ORDER BY total_products DESC, cost_range
""")

CUSTOMER_SEGMENTS_SQL = _over_star("""
SELECT customer_segment, count(*) AS total_customers
FROM (
  SELECT CASE WHEN lifespan >= 12 AND spend > 5000 THEN 'VIP'
              WHEN lifespan >= 12 AND spend <= 5000 THEN 'Regular' ELSE 'New' END AS customer_segment
  FROM (SELECT customer_key, sum(sales_amount) AS spend,
               date_diff('month', min(order_date), max(order_date)) AS lifespan
        FROM fact_sales GROUP BY customer_key))
GROUP BY customer_segment ORDER BY total_customers DESC, customer_segment
""")
