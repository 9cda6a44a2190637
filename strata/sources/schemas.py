"""Declared schemas of the three warehouse layers.

Schemas are fixed and explicit; nothing is inferred. Every field is
nullable: the sources declare no constraints, and keys are conventions that
the quality checks test afterwards.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
INT = T.IntegerType()
BIGINT = T.LongType()
DATE = T.DateType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw (bronze) layer: the column order is also the field order of the source files.
BRONZE = {
    "crm_cust_info": _struct(
        ("cst_id", BIGINT), ("cst_key", STRING), ("cst_firstname", STRING), ("cst_lastname", STRING),
        ("cst_marital_status", STRING), ("cst_gndr", STRING), ("cst_create_date", DATE),
    ),
    "crm_prd_info": _struct(
        ("prd_id", BIGINT), ("prd_key", STRING), ("prd_nm", STRING), ("prd_cost", INT),
        ("prd_line", STRING), ("prd_start_dt", TS), ("prd_end_dt", TS),
    ),
    "crm_sales_details": _struct(
        ("sls_ord_num", STRING), ("sls_prd_key", STRING), ("sls_cust_id", BIGINT),
        ("sls_order_dt", INT), ("sls_ship_dt", INT), ("sls_due_dt", INT),
        ("sls_sales", INT), ("sls_quantity", INT), ("sls_price", INT),
    ),
    "erp_cust_az12": _struct(("cid", STRING), ("bdate", DATE), ("gen", STRING)),
    "erp_loc_a101": _struct(("cid", STRING), ("cntry", STRING)),
    "erp_px_cat_g1v2": _struct(("id", STRING), ("cat", STRING), ("subcat", STRING), ("maintenance", STRING)),
}

# The order in which the raw layer is loaded: customers, products, sales, then the ERP tables.
SOURCE_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)

LOAD_STAMP = T.StructField("dwh_create_date", TS, True)

# Cleansed (silver) layer; every table ends with the load stamp.
SILVER = {
    "crm_cust_info": _struct(*[(f.name, f.dataType) for f in BRONZE["crm_cust_info"].fields], ("dwh_create_date", TS)),
    "crm_prd_info": _struct(
        ("prd_id", BIGINT), ("cat_id", STRING), ("prd_key", STRING), ("prd_nm", STRING), ("prd_cost", INT),
        ("prd_line", STRING), ("prd_start_dt", DATE), ("prd_end_dt", DATE), ("dwh_create_date", TS),
    ),
    "crm_sales_details": _struct(
        ("sls_ord_num", STRING), ("sls_prd_key", STRING), ("sls_cust_id", BIGINT),
        ("sls_order_dt", DATE), ("sls_ship_dt", DATE), ("sls_due_dt", DATE),
        ("sls_sales", INT), ("sls_quantity", INT), ("sls_price", INT), ("dwh_create_date", TS),
    ),
    "erp_cust_az12": _struct(("cid", STRING), ("bdate", DATE), ("gen", STRING), ("dwh_create_date", TS)),
    "erp_loc_a101": _struct(("cid", STRING), ("cntry", STRING), ("dwh_create_date", TS)),
    "erp_px_cat_g1v2": _struct(
        ("id", STRING), ("cat", STRING), ("subcat", STRING), ("maintenance", STRING), ("dwh_create_date", TS),
    ),
}

# Gold star schema.
GOLD = {
    "dim_customers": _struct(
        ("customer_key", BIGINT), ("customer_id", BIGINT), ("customer_number", STRING),
        ("first_name", STRING), ("last_name", STRING), ("country", STRING), ("marital_status", STRING),
        ("gender", STRING), ("birthdate", DATE), ("create_date", DATE),
    ),
    "dim_products": _struct(
        ("product_key", BIGINT), ("product_id", BIGINT), ("product_number", STRING), ("product_name", STRING),
        ("category_id", STRING), ("category", STRING), ("subcategory", STRING), ("maintenance", STRING),
        ("cost", INT), ("product_line", STRING), ("start_date", DATE),
    ),
    "fact_sales": _struct(
        ("order_number", STRING), ("product_key", BIGINT), ("customer_key", BIGINT),
        ("order_date", DATE), ("shipping_date", DATE), ("due_date", DATE),
        ("sales_amount", INT), ("quantity", INT), ("price", INT),
    ),
}

# Landing log of daily sales files: one row per raw line.
EXTRACT_LINES = _struct(("file_name", STRING), ("line_no", INT), ("line", STRING), ("received_at", TS))

# Raw sales rows parsed from extract files, keyed by file and line.
EXTRACT_SALES = _struct(
    ("file_name", STRING), ("line_no", INT),
    *[(f.name, f.dataType) for f in BRONZE["crm_sales_details"].fields],
)

EXTRACT_QUARANTINE = _struct(("file_name", STRING), ("line_no", INT), ("line", STRING), ("reason", STRING))

SILVER_EXTRACT_SALES = _struct(
    ("file_name", STRING), ("line_no", INT),
    *[(f.name, f.dataType) for f in SILVER["crm_sales_details"].fields if f.name != "dwh_create_date"],
)
