"""Silver builds: one cleansed table per raw table.

Only customers shuffle (one row per id); products shuffle once to order
versions within a product. Sales and the three ERP tables are single
projections, pipelined into the scan with no shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.functions.dates import as_date, datetime_to_date, parse_int_date
from strata.functions.text import match_key
from strata.operators.dedup import drop_null_keys, latest_per_key
from strata.operators.versions import sequence_versions


def load_stamp(as_of: _dt.datetime) -> F.Column:
    """The run's ``dwh_create_date``: one literal for every row of a load."""
    return F.lit(as_of).cast("timestamp_ntz").alias("dwh_create_date")


def load_timestamp(df: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Stamp every row of a load with the run's ``dwh_create_date``."""
    return df.withColumn("dwh_create_date", F.lit(as_of).cast("timestamp_ntz"))


def silver_customers(bronze: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Drop rows without id, keep the newest row per id, trim names, decode codes.

    The newest row has the latest creation date (NULL dates last); ties go to
    the smallest row by key, names and codes (binary order, NULLs first), so
    repeated rows collapse to one.
    """
    newest_first = [
        F.col("cst_create_date").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")],
    ]
    latest = latest_per_key(drop_null_keys(bronze, "cst_id"), "cst_id", newest_first)
    return latest.select(
        "cst_id",
        "cst_key",
        C.trim_names("cst_firstname").alias("cst_firstname"),
        C.trim_names("cst_lastname").alias("cst_lastname"),
        C.decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        C.decode_crm_gender("cst_gndr").alias("cst_gndr"),
        "cst_create_date",
        load_stamp(as_of),
    )


PRODUCT_VERSION_ORDER = ("prd_start_dt", "prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")


def product_versions(bronze: DataFrame) -> DataFrame:
    """Raw product rows with their version position and neighbouring starts and costs.

    Versions share the source ``prd_key`` compared upper-cased without
    trailing spaces (the category prefix included), ordered by start
    timestamp, then ``prd_id``, then the remaining columns.
    """
    return sequence_versions(
        bronze,
        group_key=match_key("prd_key"),
        order_by=PRODUCT_VERSION_ORDER,
        carry=("prd_start_dt", "prd_cost"),
    )


def derive_end_date(bronze: DataFrame) -> DataFrame:
    """Raw product rows with ``derived_end_dt``: one day before the next version starts, NULL for the last."""
    versions = product_versions(bronze)
    end = F.date_sub(F.col("next_prd_start_dt").cast("date"), 1).alias("derived_end_dt")
    return versions.select(*bronze.columns, end)


def cleansed_product_columns() -> list[Column]:
    """The cleansed columns of rows that ``product_versions`` has ordered."""
    return [
        F.col("prd_id"),
        C.derive_category_id("prd_key").alias("cat_id"),
        C.derive_product_number("prd_key").alias("prd_key"),
        F.col("prd_nm"),
        C.default_null_cost("prd_cost").alias("prd_cost"),
        C.decode_product_line("prd_line").alias("prd_line"),
        datetime_to_date("prd_start_dt").alias("prd_start_dt"),
        F.date_sub(datetime_to_date("next_prd_start_dt"), 1).alias("prd_end_dt"),
    ]


def silver_products(bronze: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Split category code from product number, decode lines, derive end dates.

    A version ends one day before the next version of the same product starts;
    the last version is open. The source end date is not used.
    """
    return product_versions(bronze).select(*cleansed_product_columns(), load_stamp(as_of))


def silver_sales(bronze: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Integer dates to dates; repair amounts and prices from the raw values in one projection."""
    return bronze.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        parse_int_date("sls_order_dt").alias("sls_order_dt"),
        parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_int_date("sls_due_dt").alias("sls_due_dt"),
        C.repair_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        C.repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        load_stamp(as_of),
    )


def silver_demographics(bronze: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Align customer numbers with CRM, null future birthdates, standardise gender. No deduplication."""
    return bronze.select(
        C.strip_id_prefix("cid").alias("cid"),
        C.null_future_date("bdate", as_date(as_of)).alias("bdate"),
        C.normalize_erp_gender("gen").alias("gen"),
        load_stamp(as_of),
    )


def silver_locations(bronze: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Remove separators from customer numbers and standardise countries. No deduplication."""
    return bronze.select(
        C.strip_id_separators("cid").alias("cid"),
        C.normalize_country("cntry").alias("cntry"),
        load_stamp(as_of),
    )


def silver_categories(bronze: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """The category list unchanged, with the load stamp."""
    return bronze.select("id", "cat", "subcat", "maintenance", load_stamp(as_of))


BUILDERS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}
