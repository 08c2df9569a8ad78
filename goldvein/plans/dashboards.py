"""Sales totals prepared for dashboards: a cube with every subtotal, months by country, and shipping times."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldvein.functions import month_start
from goldvein.plans.analytics import dated
from goldvein.session import cut_lineage

#: Where year, country and category stand in the number of a cube's cell, and the bits each of them takes.
CELL_PARTS = {"order_year": (48, 14), "country": (24, 24), "category": (0, 24)}


def numbered(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of ``column``, numbered from 2; 1 is kept for a missing value."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    return values.withColumn(f"{column}_number", (F.row_number().over(Window.orderBy(column)) + 1).cast("long"))


def cells_and_subtotals(cells: Column) -> Column:
    """An array of cell numbers with all subtotals that cover them, each once; 0 in a part means all its values."""
    parts = [((1 << bits) - 1) << shift for shift, bits in CELL_PARTS.values()]
    masks = [sum(kept) for n in range(len(parts) + 1) for kept in combinations(parts, n)]
    under = lambda mask: F.transform(cells, lambda cell: cell.bitwiseAND(F.lit(mask).cast("long")))
    return F.array_distinct(F.flatten(F.array(*[under(mask) for mask in masks])))


def sales_cube(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, units, orders and customers by year, country and category, with all subtotals.

    NULL in one of the three columns means all its values. Orders and
    customers are counted exactly on every level: a subtotal counts an order
    with two categories once.

    Each combination of year, country and category is a cell with a number.
    The dated lines are first reduced to one row per order, customer and cell
    and stored. For the distinct counts, the few cells of an order or customer
    are gathered and turned into the subtotals that it counts for, so no row
    is copied for each level and shuffled again.
    """
    countries, categories = numbered(customers, "country"), numbered(products, "category")
    country_of = customers.select("customer_key", "country").join(countries, "country", "left").drop("country")
    category_of = products.select("product_key", "category").join(categories, "category", "left").drop("category")
    placed = lambda part, number: F.shiftleft(F.coalesce(number, F.lit(1)).cast("long"), CELL_PARTS[part][0])
    per_order = cut_lineage(
        dated(fact)
        .join(category_of, "product_key", "left")
        .groupBy(
            (placed("order_year", F.year("order_date")) + placed("category", F.col("category_number"))).alias("cell"),
            "customer_key", "order_number",
        )
        .agg(F.sum(F.col("sales_amount").cast("long")).alias("sales"), F.sum(F.col("quantity").cast("long")).alias("quantity"))
        .join(country_of, "customer_key", "left")
        .withColumn("cell", F.col("cell") + placed("country", F.col("country_number")))
        .drop("country_number")
    )
    totals = (
        per_order.groupBy("cell")
        .agg(F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity"))
        .select(F.explode(cells_and_subtotals(F.array("cell"))).alias("cell"), "sales", "quantity")
        .groupBy("cell")
        .agg(F.sum("sales").alias("total_sales"), F.sum("quantity").alias("total_quantity"))
    )

    def distinct(column: str, name: str) -> DataFrame:
        held = per_order.where(F.col(column).isNotNull()).groupBy(column).agg(F.collect_set("cell").alias("cells"))
        counted = held.select(F.explode(cells_and_subtotals(F.col("cells"))).alias("cell"))
        return counted.groupBy("cell").agg(F.count(F.lit(1)).alias(name))

    cube = totals.join(distinct("order_number", "total_orders"), "cell", "left").join(
        distinct("customer_key", "total_customers"), "cell", "left"
    )
    number = lambda part: F.shiftright("cell", CELL_PARTS[part][0]).bitwiseAND(F.lit((1 << CELL_PARTS[part][1]) - 1).cast("long"))
    return (
        cube.withColumns({"country_number": number("country"), "category_number": number("category")})
        .join(countries, "country_number", "left")
        .join(categories, "category_number", "left")
        .select(
            F.nullif(number("order_year").cast("int"), F.lit(0)).alias("order_year"),
            "country", "category", "total_sales", "total_quantity",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total_orders", "total_customers")],
        )
    )


def sales_by_country_month(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly sales and distinct customers per country; unknown customers count as one, under ``n/a``."""
    per_customer = (
        dated(fact)
        .groupBy("customer_key", month_start("order_date").alias("order_month"))
        .agg(F.sum(F.col("sales_amount").cast("long")).alias("sales"))
        .join(customers.select("customer_key", "country"), "customer_key", "left")
    )
    return (
        per_customer.groupBy("country", "order_month")
        .agg(F.sum("sales").alias("total_sales"), F.count("customer_key").alias("total_customers"))
        .orderBy(F.col("country").asc_nulls_first(), "order_month")
    )


def shipping_times(fact: DataFrame) -> DataFrame:
    """Monthly days from order to complete shipment, with split shipments and orders without valid dates.

    An order is complete when each of its lines was shipped on or after the
    order's first date. The percentiles are exact: complete orders are counted
    per month and number of days first, so only those counts are sorted.
    """
    # Lines are reduced to one row per order and shipping date, so a line repeated any number of times adds nothing.
    shipments = (
        fact.where(F.col("order_number").isNotNull())
        .groupBy("order_number", "shipping_date")
        .agg(F.min("order_date").alias("order_date"))
    )
    orders = (
        shipments.groupBy("order_number")
        .agg(
            F.min("order_date").alias("ordered"),
            F.min("shipping_date").alias("first_shipped"),
            F.max("shipping_date").alias("last_shipped"),
            F.max(F.col("shipping_date").isNull()).alias("open"),
        )
        .where(F.col("ordered").isNotNull())
    )
    complete = ~F.col("open") & (F.col("first_shipped") >= F.col("ordered"))
    counted = orders.groupBy(
        month_start("ordered").alias("order_month"),
        F.when(complete, F.date_diff("last_shipped", "ordered")).alias("days"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(complete & (F.col("first_shipped") < F.col("last_shipped"))).alias("split"),
    )
    ready = F.when(F.col("days").isNotNull(), F.col("n"))
    month = Window.partitionBy("order_month")
    so_far = month.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    covered = counted.select(
        "*", ready.alias("ready"), F.sum(ready).over(so_far).alias("covered"), F.sum(ready).over(month).alias("all_ready")
    )
    within = lambda percent: F.min(F.when(F.col("covered") * 100 >= F.col("all_ready") * percent, F.col("days")))
    return (
        covered.groupBy("order_month")
        .agg(
            F.sum("n").alias("total_orders"),
            F.coalesce(F.sum("ready"), F.lit(0)).alias("complete_orders"),
            F.sum("split").alias("split_orders"),
            (F.sum(F.col("days") * F.col("ready")) / F.sum("ready")).alias("avg_days"),
            within(50).alias("median_days"),
            within(90).alias("p90_days"),
        )
        .orderBy("order_month")
    )
