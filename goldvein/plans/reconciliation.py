"""Comparing what the source systems say with each other and with the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldvein.functions import fold_key, parse_int_date, repair_sales
from goldvein.functions.text import NOT_AVAILABLE
from goldvein.operators.dimensional import lookup_key
from goldvein.plans.analytics import dated
from goldvein.plans.gold import UNKNOWN_KEY

SALES_LINE_COLUMNS = (
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
    "sls_sales", "sls_quantity", "sls_price",
)


def source_conflicts(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer numbers on which the CRM and ERP systems disagree: ``customer_number``, ``issue``, ``found``.

    Numbers match ignoring case and trailing spaces. A number is missing from
    a table when another table holds it. It is in conflict when all its rows
    together hold more than one known gender, birth date or country; ``found``
    then lists them. One grouped pass over the three tables decides all six
    issues, and only distinct values are gathered, so a number repeated any
    number of times stays small.
    """
    columns = ("gender", "birthdate", "country")

    def facts(df: DataFrame, number: str, source: str, **values: str) -> DataFrame:
        known = [F.nullif(F.col(values[c]).cast("string"), F.lit(NOT_AVAILABLE)) if c in values else F.lit(None).cast("string") for c in columns]
        return df.select(fold_key(number).alias("customer_number"), F.lit(source).alias("source"), *[k.alias(c) for k, c in zip(known, columns)])

    rows = reduce(DataFrame.union, [
        facts(customers, "cst_key", "crm", gender="cst_gndr"),
        facts(demographics, "cid", "demographics", gender="gen", birthdate="bdate"),
        facts(locations, "cid", "location", country="cntry"),
    ]).where(F.col("customer_number") != "")
    sources = ("crm", "demographics", "location")
    numbers = rows.groupBy("customer_number").agg(
        *[F.max(F.col("source") == s).alias(s) for s in sources],
        *[F.array_sort(F.collect_set(c)).alias(c) for c in columns],
    )
    nothing = F.lit(None).cast("string")
    issue = lambda holds, name, found: F.when(holds, F.struct(F.lit(name).alias("issue"), found.alias("found")))
    issues = F.array(
        *[issue(~F.col(s), f"missing_{s}", nothing) for s in sources],
        *[issue(F.size(c) > 1, f"{c}_conflict", F.array_join(c, ", ")) for c in columns],
    )
    return numbers.select("customer_number", F.explode(F.array_compact(issues)).alias("i")).select("customer_number", "i.*")


def check_repeated_sales_lines(sales: DataFrame) -> DataFrame:
    """Silver sales lines held more than once, with their number and the sales counted too often."""
    repeated = sales.groupBy(*SALES_LINE_COLUMNS).agg(F.count(F.lit(1)).alias("line_count")).where("line_count > 1")
    return repeated.withColumn("excess_sales", (F.col("line_count") - 1) * F.col("sls_sales"))


def repair_outcome(raw: Column, clean: Column) -> Column:
    """What cleansing did to a line's amount."""
    return (
        F.when(raw.isNull() & clean.isNull(), "missing")
        .when(raw.isNull(), "filled")
        .when(clean.isNull(), "lost")
        .when(raw == clean, "unchanged")
        .otherwise("corrected")
    )


def sales_reconciliation(raw_sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Turnover of the raw extract and of the fact, by what happened to the amount and what the line is linked to.

    Lines are summed by product number and customer id before the dimensions
    are looked up, so the lookups see a dominant customer once per product.
    """
    raw, clean = F.col("sls_sales"), repair_sales("sls_sales", "sls_quantity", "sls_price")
    lines = raw_sales.groupBy(
        repair_outcome(raw, clean).alias("repair"),
        parse_int_date("sls_order_dt").isNotNull().alias("dated"),
        fold_key("sls_prd_key").alias("number"),
        "sls_cust_id",
    ).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(raw.cast("long")).alias("raw"), F.sum(clean.cast("long")).alias("clean")
    )
    keyed = lookup_key(lines, F.col("number"), products, fold_key("product_number"), "product_key", "product_key", UNKNOWN_KEY)
    keyed = lookup_key(keyed, F.col("sls_cust_id"), customers, F.col("customer_id"), "customer_key", "customer_key", UNKNOWN_KEY)
    return keyed.groupBy(
        "repair",
        "dated",
        (F.col("customer_key") != UNKNOWN_KEY).alias("known_customer"),
        (F.col("product_key") != UNKNOWN_KEY).alias("known_product"),
    ).agg(
        F.sum("lines").alias("line_count"),
        F.coalesce(F.sum("raw"), F.lit(0)).alias("raw_sales"),
        F.coalesce(F.sum("clean"), F.lit(0)).alias("clean_sales"),
    )


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def median_of(values: Column, n: int) -> Column:
    """Median of an array of ``n`` numbers, ``n`` being even; NULL for a much shorter one."""
    at = lambda ordered, i: F.get(ordered, F.lit(i))
    return once(F.sort_array(values), lambda ordered: (at(ordered, n // 2 - 1) + at(ordered, n // 2)) / F.lit(2.0))


def sales_anomalies(fact: DataFrame, products: DataFrame, days: int = 28, factor: float = 5.0) -> DataFrame:
    """Days on which a category's sales leave the range of the ``days`` before.

    The expected amount is the median of those days and the spread the median
    distance from it; neither is moved much by earlier outliers. A day is
    reported when it lies more than ``factor`` spreads away. Days without
    sales count as 0, from the first to the last order date of the fact. All
    steps but the first sum run over one row per category and day.
    """
    daily = (
        dated(fact)
        .groupBy("product_key", "order_date")
        .agg(F.sum(F.col("sales_amount").cast("long")).alias("sales"))
        .join(products.select("product_key", "category"), "product_key", "left")
        .groupBy("category", "order_date")
        .agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"))
    )
    whole = Window.partitionBy()
    spans = (
        daily.select("category", F.min("order_date").over(whole).alias("first"), F.max("order_date").over(whole).alias("last"))
        .distinct()
        .select("category", F.explode(F.sequence("first", "last")).alias("order_date"))
    )
    filled = spans.join(daily, ["category", "order_date"], "left").select(
        "category", "order_date", F.coalesce("sales", F.lit(0)).alias("total_sales")
    )
    before = Window.partitionBy("category").orderBy("order_date").rowsBetween(-days, -1)
    usual = once(median_of(F.col("earlier"), days), lambda middle: F.struct(
        middle.alias("expected_sales"),
        median_of(F.transform("earlier", lambda x: F.abs(x - middle)), days).alias("spread"),
    ))
    known = (
        filled.withColumn("earlier", F.collect_list("total_sales").over(before))
        .where(F.size("earlier") == days)
        .select("category", "order_date", "total_sales", usual.alias("usual"))
        .select("category", "order_date", "total_sales", "usual.*")
    )
    off = F.col("total_sales") - F.col("expected_sales")
    return (
        known.where((F.col("spread") > 0) & (F.abs(off) > factor * F.col("spread")))
        .select("category", "order_date", "total_sales", "expected_sales", "spread", (off / F.col("spread")).alias("deviation"))
        .orderBy("category", "order_date")
    )
