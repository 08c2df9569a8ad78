"""Product history: every version with its validity dates, and margins at the cost valid on the order date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldvein.functions import fold_key
from goldvein.functions.text import NOT_AVAILABLE
from goldvein.operators.dimensional import add_unknown_member, collapse_to_key, lookup_key
from goldvein.operators.validity import derive_validity
from goldvein.plans.gold import UNKNOWN_KEY, UNKNOWN_PRODUCT
from goldvein.schemas import COST, DIM_PRODUCTS_COLUMNS

#: Start of versions whose start date is not recorded.
BEGINNING = "1900-01-01"
VERSION_COLUMNS = ("prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line")


def product_version_history(spark: SparkSession, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension with every version: the dates on which it is valid and whether it is the current one.

    Silver end dates follow the source key, which holds the category; a
    product that moves to another category starts a new chain there. Here all
    versions of a product number (ignoring case and trailing spaces) form one
    history, so no two of them are valid on one day. A version replaced on its
    own start date ends before it starts. Repeated rows count once, and
    versions without a usable id still end the ones before them but are not
    returned.
    """
    versions = products.select(*VERSION_COLUMNS, "prd_start_dt").distinct().select(
        *VERSION_COLUMNS,
        F.coalesce("prd_start_dt", F.lit(BEGINNING).cast("date")).alias("start_date"),
        # One text per number; the mark keeps a missing number apart from an empty one.
        F.coalesce(F.concat(F.lit("="), fold_key("prd_key")), F.lit("")).alias("__number"),
    )
    valid = derive_validity(versions, "__number", "start_date", list(VERSION_COLUMNS), "end_date")
    cats = collapse_to_key(categories, fold_key("id"), "__cat_key", text_columns=["cat", "subcat", "maintenance"])
    joined = valid.withColumn("__cat_key", fold_key("cat_id")).join(cats, "__cat_key", "left")
    history = joined.select(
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
        "start_date",
        "end_date",
        F.col("end_date").isNull().alias("is_current"),
    )
    unknown = UNKNOWN_PRODUCT | {"is_current": True}
    return add_unknown_member(spark, history, "product_key", unknown, UNKNOWN_KEY).select(
        *DIM_PRODUCTS_COLUMNS, "is_current"
    )


def category_margin(sales: DataFrame, products: DataFrame, history: DataFrame) -> DataFrame:
    """Yearly sales, cost and gross margin per category, each line at the product cost valid on its order date.

    ``sales`` are silver lines, ``products`` the dimension that gives their
    category and ``history`` the versions that give their cost. A line without
    a valid version, a cost above 0, an amount or a quantity counts for
    ``total_sales`` only.

    Lines are first summed by product number and day. A popular product is
    thereby spread over all tasks and reaches the join with its versions as
    one row per day. Versions of a number never overlap, so each day meets at
    most one.
    """
    known = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    daily = (
        sales.where(F.col("sls_order_dt").isNotNull())
        .groupBy(fold_key("sls_prd_key").alias("number"), F.col("sls_order_dt").alias("day"))
        .agg(
            F.sum(F.col("sls_sales").cast("long")).alias("sales"),
            F.sum(F.when(known, F.col("sls_sales").cast("long"))).alias("known_sales"),
            F.sum(F.when(known, F.col("sls_quantity").cast("long"))).alias("known_quantity"),
        )
    )
    costs = history.where("cost > 0 AND start_date IS NOT NULL").select(
        fold_key("product_number").alias("version_of"),
        "start_date",
        "end_date",
        F.col("cost").cast("long").alias("unit_cost"),
    )
    valid = (F.col("day") >= F.col("start_date")) & (F.col("end_date").isNull() | (F.col("day") <= F.col("end_date")))
    costed = daily.join(costs, (F.col("number") == F.col("version_of")) & valid, "left")
    keyed = lookup_key(
        costed, F.col("number"), products, fold_key("product_number"), "product_key", "product_key", UNKNOWN_KEY
    )
    has_cost = F.col("unit_cost").isNotNull()
    per_year = (
        keyed.join(products.select("product_key", "category"), "product_key", "left")
        .groupBy("category", F.year("day").cast("int").alias("order_year"))
        .agg(
            F.sum("sales").alias("total_sales"),
            F.coalesce(F.sum(F.when(has_cost, F.col("known_sales"))), F.lit(0)).alias("costed_sales"),
            F.coalesce(F.sum(F.col("known_quantity") * F.col("unit_cost")), F.lit(0)).alias("total_cost"),
        )
    )
    margin = F.col("costed_sales") - F.col("total_cost")
    return per_year.select(
        "*",
        margin.alias("gross_margin"),
        F.when(F.col("costed_sales") != 0, 100.0 * margin / F.col("costed_sales")).alias("margin_pct"),
    ).orderBy(F.col("category").asc_nulls_first(), "order_year")
