"""Declared schemas of the six source extracts and of the silver and gold relations.

Source schemas are fixed, never inferred: extracts bind columns by position.
Integer ids are 64-bit; money, quantities and ``yyyyMMdd`` dates are 32-bit.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, TS = StringType(), IntegerType(), LongType(), DateType(), TimestampNTZType()

CRM_CUST_INFO = _schema(
    ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
    ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D),
)
CRM_PRD_INFO = _schema(
    ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", I), ("prd_line", S),
    ("prd_start_dt", TS), ("prd_end_dt", TS),
)
CRM_SALES_DETAILS = _schema(
    ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", I),
    ("sls_ship_dt", I), ("sls_due_dt", I), ("sls_sales", I), ("sls_quantity", I), ("sls_price", I),
)
ERP_LOC_A101 = _schema(("cid", S), ("cntry", S))
ERP_CUST_AZ12 = _schema(("cid", S), ("bdate", D), ("gen", S))
ERP_PX_CAT_G1V2 = _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S))

# Load order of the extracts: CRM customers, products, sales, then ERP
# locations, demographics and categories.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "crm_cust_info": CRM_CUST_INFO,
    "crm_prd_info": CRM_PRD_INFO,
    "crm_sales_details": CRM_SALES_DETAILS,
    "erp_loc_a101": ERP_LOC_A101,
    "erp_cust_az12": ERP_CUST_AZ12,
    "erp_px_cat_g1v2": ERP_PX_CAT_G1V2,
}
SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

COST = DecimalType(18, 2)

DIM_CUSTOMERS_COLUMNS = (
    "customer_key", "customer_id", "customer_number", "first_name", "last_name", "customer_name",
    "country", "marital_status", "gender", "birthdate", "create_date",
)
DIM_PRODUCTS_COLUMNS = (
    "product_key", "product_id", "product_number", "product_name", "category_id", "category",
    "subcategory", "maintenance", "cost", "product_line", "start_date", "end_date",
)
FACT_SALES_COLUMNS = (
    "order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
    "sales_amount", "quantity", "price",
)
