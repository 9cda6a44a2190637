"""Data-quality checks over the raw, cleansed and gold layers.

Each check returns its offending rows (or, for a ``profile_*``, the
distinct values) as a DataFrame: zero rows means the check passes. The
general families live in ``strata.operators.checks``; these are their uses
on the warehouse tables, plus audits that explain where rows go between
layers.

Space checks look for leading spaces only: the warehouse compares strings
ignoring trailing spaces, so a value that differs from its trimmed form
only at the end is not flagged.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import NOT_AVAILABLE, repair_price, repair_sales, sales_inconsistent
from strata.functions.dates import as_date, int_date_fails
from strata.functions.text import match_key
from strata.operators.checks import distinct_values, key_counts, later_than, leading_spaces, outside_range
from strata.operators.joins import Lookup, fits_broadcast, lookups
from strata.operators.keys import Keyed, checkpointed
from strata.plans.gold import CUSTOMER_COLUMNS, PRODUCT_COLUMNS

EARLIEST_BIRTHDATE = _dt.date(1924, 1, 1)
DUE_DATE_RANGE = (19000101, 20500101)
SALES_TRIPLE = ("sls_sales", "sls_quantity", "sls_price")
RAW_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


# Cleansed layer ---------------------------------------------------------------------------------


def check_customer_pk(customers: DataFrame) -> DataFrame:
    """Customer ids that are NULL or repeated, with row counts (meaningful on the raw table)."""
    return key_counts(customers, "cst_id", "row_count")


def check_customer_spaces(customers: DataFrame, trailing: bool = False) -> DataFrame:
    return leading_spaces(customers, ["cst_key"], trailing).select("cst_key")


def profile_marital_status(customers: DataFrame) -> DataFrame:
    return distinct_values(customers, "cst_marital_status")


def check_product_pk(products: DataFrame) -> DataFrame:
    return key_counts(products, "prd_id", "row_count")


def check_product_spaces(products: DataFrame, trailing: bool = False) -> DataFrame:
    return leading_spaces(products, ["prd_nm"], trailing).select("prd_nm")


def check_product_cost(products: DataFrame) -> DataFrame:
    return products.filter((F.col("prd_cost") < 0) | F.col("prd_cost").isNull()).select("prd_cost")


def profile_product_line(products: DataFrame) -> DataFrame:
    return distinct_values(products, "prd_line")


def check_product_date_order(products: DataFrame) -> DataFrame:
    return products.filter(F.col("prd_end_dt") < F.col("prd_start_dt"))


def check_raw_due_dates(raw_sales: DataFrame) -> DataFrame:
    """Raw due dates that are not positive, not eight characters, or outside 1900-01-01..2050-01-01.

    Zero is shown as NULL. Impossible dates inside the range pass.
    """
    c = F.col("sls_due_dt")
    low, high = DUE_DATE_RANGE
    bad = (c <= 0) | (F.length(c.cast("string")) != 8) | (c > high) | (c < low)
    return raw_sales.filter(bad).select(F.nullif(c, F.lit(0)).alias("sls_due_dt"))


def check_sales_date_order(sales: DataFrame) -> DataFrame:
    return later_than(sales, "sls_order_dt", "sls_ship_dt", "sls_due_dt")


def check_sales_consistency(sales: DataFrame) -> DataFrame:
    """Distinct (sales, quantity, price) that are missing, not positive or inconsistent, sorted."""
    flagged = sales.filter(sales_inconsistent(*SALES_TRIPLE)).select(*SALES_TRIPLE).distinct()
    return flagged.orderBy(*[F.col(c).asc_nulls_first() for c in SALES_TRIPLE])


def check_birthdate_range(demographics: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Distinct birthdates before 1924-01-01 or after the run time."""
    return outside_range(demographics, "bdate", EARLIEST_BIRTHDATE, as_date(as_of)).select("bdate").distinct()


def profile_gender(demographics: DataFrame) -> DataFrame:
    return distinct_values(demographics, "gen")


def profile_country(locations: DataFrame) -> DataFrame:
    return distinct_values(locations, "cntry", sort=True)


def check_category_spaces(categories: DataFrame, trailing: bool = False) -> DataFrame:
    return leading_spaces(categories, ["cat", "subcat", "maintenance"], trailing)


def profile_maintenance(categories: DataFrame) -> DataFrame:
    return distinct_values(categories, "maintenance")


# Gold layer -------------------------------------------------------------------------------------


def check_customer_key_unique(customers: DataFrame) -> DataFrame:
    return key_counts(customers, "customer_key", "duplicate_count", flag_null=False)


def check_product_key_unique(products: DataFrame) -> DataFrame:
    return key_counts(products, "product_key", "duplicate_count", flag_null=False)


def check_fact_orphans(fact: DataFrame, customers: Keyed | DataFrame, products: Keyed | DataFrame) -> DataFrame:
    """Fact rows whose customer or product key finds no dimension row, with all columns of the three.

    The keys without a row are found first, each once, so that only the rows
    returned are moved to fetch attributes.
    """
    cust = customers.df if isinstance(customers, Keyed) else customers
    prod = products.df if isinstance(products, Keyed) else products
    cust_rows = customers.row_count if isinstance(customers, Keyed) else None
    prod_rows = products.row_count if isinstance(products, Keyed) else None
    dim_c = cust.select(F.col("customer_key").alias("dim_customer_key"), *CUSTOMER_COLUMNS)
    dim_p = prod.select(F.col("product_key").alias("dim_product_key"), *PRODUCT_COLUMNS)
    pairs = (F.struct(F.lit(key == "customer_key").alias("_customer"), F.col(key).alias("_key")) for key in ("customer_key", "product_key"))
    used = fact.select(F.inline(F.array(*pairs))).filter(F.col("_key").isNotNull()).distinct()
    known = cust.select(F.lit(True).alias("_customer"), F.col("customer_key").alias("_key")).unionByName(
        prod.select(F.lit(False).alias("_customer"), F.col("product_key").alias("_key"))
    )
    unknown = checkpointed(used.join(known, ["_customer", "_key"], "left_anti"))
    lost_c = unknown.filter("_customer").select(F.col("_key").alias("_lost_customer"))
    lost_p = unknown.filter("NOT _customer").select(F.col("_key").alias("_lost_product"))
    marked = lookups(fact, [Lookup(lost_c, "customer_key", "_lost_customer"), Lookup(lost_p, "product_key", "_lost_product")])
    orphan = F.expr("customer_key IS NULL OR product_key IS NULL OR _lost_customer IS NOT NULL OR _lost_product IS NOT NULL")
    orphans = checkpointed(marked.filter(orphan).select(*fact.columns))
    joined = lookups(orphans, [
        Lookup(dim_c, "customer_key", "dim_customer_key", cust_rows), Lookup(dim_p, "product_key", "dim_product_key", prod_rows)
    ])
    return joined.select(
        *fact.columns, "dim_customer_key", *CUSTOMER_COLUMNS, "dim_product_key", *PRODUCT_COLUMNS
    )


def check_dim_customer_duplicates(customers: DataFrame) -> DataFrame:
    """Customers with several dimension rows because ERP rows matched more than once."""
    return key_counts(customers, "customer_id", "row_count", flag_null=False)


def check_dim_product_duplicates(products: DataFrame) -> DataFrame:
    """Product numbers (as sales look them up) with more than one current dimension row."""
    numbers = products.select(match_key("product_number").alias("product_number"))
    return key_counts(numbers, "product_number", "row_count", flag_null=False)


# Audits between layers --------------------------------------------------------------------------


def check_products_without_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current products whose category code matches no category."""
    current = products.filter(F.col("prd_end_dt").isNull()).withColumn("_code", match_key("cat_id"))
    codes = categories.select(match_key("id").alias("_code")).distinct()
    missing = current.join(F.broadcast(codes) if fits_broadcast(codes) else codes, "_code", "left_anti")
    return missing.select(
        F.col("prd_id").alias("product_id"), F.col("prd_key").alias("product_number"), F.col("cat_id").alias("category_id")
    )


def check_ignored_end_dates(versions: DataFrame) -> DataFrame:
    """Source rows with an end date that are nevertheless the last (current) version.

    ``versions`` is ``strata.plans.silver.product_versions`` of the raw table,
    which keeps every source column beside its next version's start.
    """
    return versions.filter(F.col("prd_end_dt").isNotNull() & F.col("next_prd_start_dt").isNull()).select(
        "prd_id",
        "prd_key",
        F.col("prd_start_dt").cast("date").alias("start_date"),
        F.col("prd_end_dt").cast("date").alias("source_end_date"),
    )


def check_raw_sales_dates(raw_sales: DataFrame) -> DataFrame:
    """Per raw date column and failing value, the rows that cleansing cannot turn into a date."""
    cells = raw_sales.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in RAW_DATE_COLUMNS])
        ).alias("cell")
    ).select("cell.column_name", "cell.raw_value")
    failing = cells.filter(int_date_fails("raw_value"))
    return failing.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("row_count"))


def gender_source_conflicts(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Customers whose known CRM and ERP genders disagree, one row per matching ERP row."""
    crm = customers.filter(F.col("cst_gndr") != NOT_AVAILABLE).select(
        "cst_id", "cst_key", F.col("cst_gndr").alias("crm_gender"), match_key("cst_key").alias("_k")
    )
    erp = demographics.filter(F.col("gen") != NOT_AVAILABLE).select(
        F.col("gen").alias("erp_gender"), match_key("cid").alias("_k")
    )
    pairs = crm.join(erp, "_k", "inner")
    return pairs.filter(F.col("crm_gender") != F.col("erp_gender")).select("cst_id", "cst_key", "crm_gender", "erp_gender")


def unmatched_erp_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """ERP rows whose customer number matches no cleansed customer; they never reach the dimension."""
    keys = customers.select(match_key("cst_key").alias("_k")).distinct()

    def orphans(df: DataFrame, source: str) -> DataFrame:
        tagged = df.select(F.lit(source).alias("source"), "cid", match_key("cid").alias("_k"))
        return tagged.join(keys, "_k", "left_anti").select("source", "cid")

    return orphans(demographics, "demographics").unionByName(orphans(locations, "location"))


def customer_source_coverage(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Cleansed customers counted by whether ERP demographics and locations match them."""
    demo = demographics.select(match_key("cid").alias("_k")).distinct().withColumn("has_demographics", F.lit(True))
    loc = locations.select(match_key("cid").alias("_k")).distinct().withColumn("has_location", F.lit(True))
    cust = customers.select(match_key("cst_key").alias("_k"))
    flagged = cust.join(demo, "_k", "left").join(loc, "_k", "left").select(
        F.coalesce("has_demographics", F.lit(False)).alias("has_demographics"),
        F.coalesce("has_location", F.lit(False)).alias("has_location"),
    )
    return flagged.groupBy("has_demographics", "has_location").agg(F.count(F.lit(1)).alias("customers"))


def unknown_product_numbers(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales product numbers matching no current product, with their lines and sales.

    Lines are summed per number first (partial aggregation), so the anti join
    runs on distinct numbers only.
    """
    per_number = sales.groupBy(match_key("sls_prd_key").alias("product_number")).agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("long").alias("sales")
    )
    known = products.select(match_key("product_number").alias("product_number")).distinct()
    return per_number.join(known, "product_number", "left_anti")


def reconcile_sales_to_fact(sales: DataFrame, fact: DataFrame) -> DataFrame:
    """One row comparing cleansed sales with the fact: counts, multiplied rows, missing keys, totals.

    Both inputs are reduced in one aggregation over their union, so each is
    scanned once and nothing is joined.
    """
    tagged = sales.select(
        F.lit(True).alias("_silver"), F.col("sls_sales").cast("long").alias("_amount"),
        F.lit(None).cast("long").alias("product_key"), F.lit(None).cast("long").alias("customer_key"),
    ).unionByName(
        fact.select(
            F.lit(False).alias("_silver"), F.col("sales_amount").cast("long").alias("_amount"),
            "product_key", "customer_key",
        )
    )
    is_fact = ~F.col("_silver")
    totals = tagged.agg(
        F.count(F.when(F.col("_silver"), 1)).alias("silver_rows"),
        F.count(F.when(is_fact, 1)).alias("fact_rows"),
        F.count(F.when(is_fact & F.col("product_key").isNull(), 1)).alias("missing_product"),
        F.count(F.when(is_fact & F.col("customer_key").isNull(), 1)).alias("missing_customer"),
        F.sum(F.when(F.col("_silver"), F.col("_amount"))).alias("silver_sales_total"),
        F.sum(F.when(is_fact, F.col("_amount"))).alias("fact_sales_total"),
    )
    return totals.select(
        "silver_rows", "fact_rows", (F.col("fact_rows") - F.col("silver_rows")).alias("extra_rows"),
        "missing_product", "missing_customer", "silver_sales_total", "fact_sales_total",
    )


def sales_repair_summary(raw_sales: DataFrame) -> DataFrame:
    """Lines whose amount or price cleansing changed, and those still inconsistent afterwards.

    The cleansed values are computed beside the raw ones in the same
    projection, so raw and cleansed rows pair up without a join.
    """
    s, p = F.col("sls_sales"), F.col("sls_price")
    paired = raw_sales.select(
        s.alias("raw_sales"), p.alias("raw_price"), "sls_quantity",
        repair_sales("sls_sales", "sls_quantity", "sls_price").alias("new_sales"),
        repair_price("sls_sales", "sls_quantity", "sls_price").alias("new_price"),
    )
    sales_changed = ~F.col("raw_sales").eqNullSafe(F.col("new_sales"))
    price_changed = ~F.col("raw_price").eqNullSafe(F.col("new_price"))
    flagged = sales_inconsistent("new_sales", "sls_quantity", "new_price")
    return paired.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(sales_changed, 1)).alias("sales_changed"),
        F.count(F.when(price_changed, 1)).alias("price_changed"),
        F.count(F.when(sales_changed & price_changed, 1)).alias("both_changed"),
        F.count(F.when(flagged, 1)).alias("still_flagged"),
    )
