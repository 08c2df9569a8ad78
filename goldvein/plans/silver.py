"""Silver layer: one cleansing transform per bronze table.

Each function maps a bronze DataFrame (source schema) to its silver schema and
stamps every row with the load time.  Only customers change the row count;
products need one shuffle (validity windows); the other four are projections
that run without any exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldvein.functions import (
    blank_to_null,
    decode_codes,
    fill_default,
    fold_key,
    normalize_country,
    null_future_dates,
    parse_int_date,
    repair_price,
    repair_sales,
    split_product_key,
    strip_prefix,
    strip_separators,
)
from goldvein.functions.text import GENDER_CODES, MARITAL_STATUS_CODES, NOT_AVAILABLE, PRODUCT_LINE_CODES
from goldvein.operators.dedup import keep_best_per_key
from goldvein.operators.validity import derive_validity

DEFAULT_AS_OF = dt.date(2026, 1, 1)
# Load time used when a caller does not pass one explicitly and wants
# reproducible output; real loads stamp the wall-clock time.
DEFAULT_LOADED_AT = dt.datetime(2026, 1, 1, 0, 0, 0)

CUSTOMER_TEXT = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")


def load_time(loaded_at: dt.datetime | str | None) -> Column:
    """A ``timestamp_ntz`` literal for the load stamp."""
    value = loaded_at or DEFAULT_LOADED_AT
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def completeness_score(columns: tuple[str, ...]) -> Column:
    """Number of non-NULL values among ``columns``."""
    return sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))


def silver_customers(bronze: DataFrame, loaded_at=None) -> DataFrame:
    """One row per customer id: trimmed text, decoded codes, latest and most complete record.

    Rows with a NULL id are dropped.  Among an id's records the newest create
    date wins, then the higher completeness score, then the larger trimmed
    key, first name, last name and raw codes (NULL lowest).  The kept row's
    gaps are not filled from other records.
    """
    trimmed = bronze.where(F.col("cst_id").isNotNull()).select(
        "cst_id",
        *[blank_to_null(c).alias(c) for c in CUSTOMER_TEXT],
        "cst_create_date",
    )
    scored = trimmed.withColumn("__score", completeness_score(CUSTOMER_TEXT))
    order = [F.col("cst_create_date").desc_nulls_last(), F.col("__score").desc()] + [
        F.col(c).desc_nulls_last() for c in CUSTOMER_TEXT
    ]
    latest = keep_best_per_key(scored, ["cst_id"], order)
    return latest.select(
        "cst_id",
        "cst_key",
        "cst_firstname",
        "cst_lastname",
        decode_codes("cst_marital_status", MARITAL_STATUS_CODES).alias("cst_marital_status"),
        decode_codes("cst_gndr", GENDER_CODES).alias("cst_gndr"),
        "cst_create_date",
        load_time(loaded_at).alias("dwh_create_date"),
    )


def silver_products(bronze: DataFrame, loaded_at=None) -> DataFrame:
    """Product versions with split keys, filled cost, decoded line and rebuilt end dates.

    The recorded end date is discarded: a version ends the day before the next
    version of the same source key starts (keys compared ignoring case and
    trailing spaces; NULL and empty keys form one group).
    """
    category_id, number = split_product_key("prd_key")
    prepared = bronze.select(
        "prd_id",
        category_id.alias("cat_id"),
        number.alias("prd_key"),
        blank_to_null("prd_nm").alias("prd_nm"),
        fill_default("prd_cost", 0).cast("int").alias("prd_cost"),
        decode_codes("prd_line", PRODUCT_LINE_CODES).alias("prd_line"),
        F.to_date("prd_start_dt").alias("prd_start_dt"),
        F.coalesce(fold_key(F.trim("prd_key")), F.lit("")).alias("__version_group"),
    )
    # Start date then id order the versions; the remaining columns only make
    # the order total, so that repeated runs give the same end dates.
    versions = derive_validity(
        prepared, "__version_group", "prd_start_dt",
        ["prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line"], "prd_end_dt",
    )
    return versions.select(
        "prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt",
        load_time(loaded_at).alias("dwh_create_date"),
    )


def clean_sales_columns(bronze: DataFrame) -> DataFrame:
    """Sales cleansing as a pure projection (no load stamp), shared with the streaming jobs.

    Dates are parsed from ``yyyyMMdd`` integers.  The exact price is kept when
    positive, else derived from sales and quantity; sales are rebuilt from
    quantity x price when missing, non-positive or inconsistent.  Both end up
    truncated toward zero into integers.  Keys and quantity pass through.
    """
    return bronze.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        parse_int_date("sls_order_dt").alias("sls_order_dt"),
        parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_int_date("sls_due_dt").alias("sls_due_dt"),
        repair_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    )


def silver_sales(bronze: DataFrame, loaded_at=None) -> DataFrame:
    """Sales lines with parsed dates and repaired measures; one row per input line."""
    return clean_sales_columns(bronze).withColumn("dwh_create_date", load_time(loaded_at))


def silver_demographics(bronze: DataFrame, as_of=DEFAULT_AS_OF, loaded_at=None) -> DataFrame:
    """ERP demographics aligned with CRM keys: ``NAS`` prefix removed, future births cleared, gender decoded."""
    return bronze.select(
        strip_prefix(blank_to_null("cid"), "NAS").alias("cid"),
        null_future_dates("bdate", as_of).alias("bdate"),
        decode_codes("gen", GENDER_CODES).alias("gen"),
        load_time(loaded_at).alias("dwh_create_date"),
    )


def silver_locations(bronze: DataFrame, loaded_at=None) -> DataFrame:
    """ERP locations aligned with CRM keys (hyphens removed) and normalised country names."""
    return bronze.select(
        strip_separators(blank_to_null("cid"), "-").alias("cid"),
        normalize_country("cntry").alias("cntry"),
        load_time(loaded_at).alias("dwh_create_date"),
    )


def silver_categories(bronze: DataFrame, loaded_at=None) -> DataFrame:
    """ERP categories with trimmed text; missing descriptions become ``n/a``."""
    return bronze.select(
        blank_to_null("id").alias("id"),
        *[fill_default(blank_to_null(c), NOT_AVAILABLE).alias(c) for c in ("cat", "subcat", "maintenance")],
        load_time(loaded_at).alias("dwh_create_date"),
    )


def build_silver(bronze: dict[str, DataFrame], as_of=DEFAULT_AS_OF, loaded_at=None) -> dict[str, DataFrame]:
    """All six silver tables, keyed by the source table name."""
    return {
        "crm_cust_info": silver_customers(bronze["crm_cust_info"], loaded_at),
        "crm_prd_info": silver_products(bronze["crm_prd_info"], loaded_at),
        "crm_sales_details": silver_sales(bronze["crm_sales_details"], loaded_at),
        "erp_loc_a101": silver_locations(bronze["erp_loc_a101"], loaded_at),
        "erp_cust_az12": silver_demographics(bronze["erp_cust_az12"], as_of, loaded_at),
        "erp_px_cat_g1v2": silver_categories(bronze["erp_px_cat_g1v2"], loaded_at),
    }


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the extracts registered under their table
# names).  The tests run each statement and compare it with the DataFrame
# result.  The load stamp is the default load time.

_LOAD_STAMP = "TIMESTAMP '2026-01-01 00:00:00'"

SILVER_CUSTOMERS_SQL = f"""
SELECT cst_id, cst_key, cst_firstname, cst_lastname,
       CASE WHEN upper(cst_marital_status) IN ('S', 'SINGLE') THEN 'Single'
            WHEN upper(cst_marital_status) IN ('M', 'MARRIED') THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
       CASE WHEN upper(cst_gndr) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(cst_gndr) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS cst_gndr,
       cst_create_date, {_LOAD_STAMP} AS dwh_create_date
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY cst_id
           ORDER BY cst_create_date DESC NULLS LAST, score DESC, cst_key DESC NULLS LAST,
                    cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
                    cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) AS rn
  FROM (
    SELECT *, (cst_key IS NOT NULL)::INT + (cst_firstname IS NOT NULL)::INT + (cst_lastname IS NOT NULL)::INT
              + (cst_marital_status IS NOT NULL)::INT + (cst_gndr IS NOT NULL)::INT AS score
    FROM (
      SELECT CAST(cst_id AS BIGINT) AS cst_id,
             nullif(trim(cst_key, ' '), '') AS cst_key,
             nullif(trim(cst_firstname, ' '), '') AS cst_firstname,
             nullif(trim(cst_lastname, ' '), '') AS cst_lastname,
             nullif(trim(cst_marital_status, ' '), '') AS cst_marital_status,
             nullif(trim(cst_gndr, ' '), '') AS cst_gndr,
             cst_create_date
      FROM crm_cust_info WHERE cst_id IS NOT NULL)))
WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = f"""
SELECT prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt,
       lead(prd_start_dt) OVER (
         PARTITION BY grp
         ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, cat_id NULLS FIRST, prd_key NULLS FIRST,
                  prd_nm NULLS FIRST, prd_cost NULLS FIRST, prd_line NULLS FIRST) - 1 AS prd_end_dt,
       {_LOAD_STAMP} AS dwh_create_date
FROM (
  SELECT CAST(prd_id AS BIGINT) AS prd_id,
         replace(substr(k, 1, 5), '-', '_') AS cat_id,
         CASE WHEN length(k) >= 7 THEN substr(k, 7) ELSE k END AS prd_key,
         nullif(trim(prd_nm, ' '), '') AS prd_nm,
         CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
         CASE WHEN upper(trim(prd_line, ' ')) IN ('M', 'MOUNTAIN') THEN 'Mountain'
              WHEN upper(trim(prd_line, ' ')) IN ('R', 'ROAD') THEN 'Road'
              WHEN upper(trim(prd_line, ' ')) IN ('S', 'OTHER SALES') THEN 'Other Sales'
              WHEN upper(trim(prd_line, ' ')) IN ('T', 'TOURING') THEN 'Touring' ELSE 'n/a' END AS prd_line,
         CAST(prd_start_dt AS DATE) AS prd_start_dt,
         coalesce(upper(k), '') AS grp
  FROM (SELECT *, trim(prd_key, ' ') AS k FROM crm_prd_info))
"""


def _int_date_sql(column: str) -> str:
    text = f"CAST({column} AS VARCHAR)"
    return f"CASE WHEN length({text}) = 8 THEN CAST(try_strptime({text}, '%Y%m%d') AS DATE) END AS {column}"


# Integer form of the repair rules: a rebuilt sale only ever uses a positive
# recorded price, and a derived price is sales // quantity (both positive).
SILVER_SALES_COLUMNS_SQL = f"""
SELECT sls_ord_num, sls_prd_key, CAST(sls_cust_id AS BIGINT) AS sls_cust_id,
       {_int_date_sql('sls_order_dt')},
       {_int_date_sql('sls_ship_dt')},
       {_int_date_sql('sls_due_dt')},
       TRY_CAST(CASE WHEN sls_price > 0 AND sls_quantity > 0
                      AND (sls_sales IS NULL OR sls_sales <= 0
                           OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price)
                     THEN CAST(sls_quantity AS BIGINT) * sls_price
                     WHEN sls_sales > 0 THEN sls_sales END AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price > 0 THEN sls_price
                 WHEN sls_sales > 0 AND sls_quantity > 0 THEN sls_sales // sls_quantity END AS INTEGER) AS sls_price
FROM crm_sales_details
"""

SILVER_SALES_SQL = f"SELECT *, {_LOAD_STAMP} AS dwh_create_date FROM ({SILVER_SALES_COLUMNS_SQL})"

SILVER_DEMOGRAPHICS_SQL = f"""
SELECT CASE WHEN upper(substr(c, 1, 3)) = 'NAS' THEN substr(c, 4) ELSE c END AS cid,
       CASE WHEN bdate <= DATE '2026-01-01' THEN bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
       {_LOAD_STAMP} AS dwh_create_date
FROM (SELECT nullif(trim(cid, ' '), '') AS c, bdate, gen FROM erp_cust_az12)
"""

SILVER_LOCATIONS_SQL = f"""
SELECT replace(nullif(trim(cid, ' '), ''), '-', '') AS cid,
       CASE WHEN coalesce(trim(cntry, ' '), '') = '' THEN 'n/a'
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            ELSE trim(cntry, ' ') END AS cntry,
       {_LOAD_STAMP} AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = f"""
SELECT nullif(trim(id, ' '), '') AS id,
       coalesce(nullif(trim(cat, ' '), ''), 'n/a') AS cat,
       coalesce(nullif(trim(subcat, ' '), ''), 'n/a') AS subcat,
       coalesce(nullif(trim(maintenance, ' '), ''), 'n/a') AS maintenance,
       {_LOAD_STAMP} AS dwh_create_date
FROM erp_px_cat_g1v2
"""

SILVER_RELATIONS_SQL = (
    ("silver_customers", SILVER_CUSTOMERS_SQL),
    ("silver_products", SILVER_PRODUCTS_SQL),
    ("silver_sales", SILVER_SALES_SQL),
    ("silver_demographics", SILVER_DEMOGRAPHICS_SQL),
    ("silver_locations", SILVER_LOCATIONS_SQL),
    ("silver_categories", SILVER_CATEGORIES_SQL),
)
