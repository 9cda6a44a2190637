"""Gold builds: the customer and product dimensions and the sales fact.

Natural keys are compared upper-cased without trailing spaces. Every join is
a left outer equi-join: unmatched rows survive and duplicate partners
multiply rows, as the dimension and fact definitions require.

Scale notes:

- Customer enrichment joins three large tables on the same normalised key;
  the key is materialised once so the second join reuses the first join's
  partitioning.
- The category list is broadcast only after proving it is small.
- Surrogate keys come from ``with_dense_key`` (range sort, one write to the checkpoint folder,
  per-partition offsets), never from a single-partition window.
- The fact probes the dimensions through two-column key projections. Their
  exact row counts are known from key assignment, so they are broadcast only
  when that size fits; otherwise ``salted_lookup`` shuffles the fact with
  its hot keys (the reseller account) spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import resolve_gender
from strata.functions.text import match_key
from strata.operators.joins import Lookup, checked_join, lookups
from strata.operators.keys import Keyed, asc_nulls_first, with_dense_key

_JOIN_KEY = "_strata_join_key"

CUSTOMER_COLUMNS = (
    "customer_id", "customer_number", "first_name", "last_name", "country",
    "marital_status", "gender", "birthdate", "create_date",
)
PRODUCT_COLUMNS = (
    "product_id", "product_number", "product_name", "category_id", "category",
    "subcategory", "maintenance", "cost", "product_line", "start_date",
)
#: Stored columns that tell order lines apart.
LINE_COLUMNS = ("sls_ord_num", "sls_prd_key")
PRODUCT_KEY_ORDER = (
    "start_date", "product_number", "product_id", "product_name", "category_id",
    "category", "subcategory", "maintenance", "cost", "product_line",
)


def _with_match_key(df: DataFrame, column: str) -> DataFrame:
    return df if _JOIN_KEY in df.columns else df.withColumn(_JOIN_KEY, match_key(column))


def join_demographics(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Add ERP birthdate and gender (``bdate``, ``gen``) on customer number; every match is kept."""
    demo = demographics.select(match_key("cid").alias(_JOIN_KEY), "bdate", "gen")
    return _with_match_key(customers, "cst_key").join(demo, _JOIN_KEY, "left")


def join_location(customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ERP country (``cntry``) on customer number; a miss gives NULL. Reuses the first join's key."""
    loc = locations.select(match_key("cid").alias(_JOIN_KEY), "cntry")
    return _with_match_key(customers, "cst_key").join(loc, _JOIN_KEY, "left")


def join_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add category, subcategory and maintenance on the derived category code (size-checked broadcast)."""
    cats = categories.select(match_key("id").alias(_JOIN_KEY), "cat", "subcat", "maintenance")
    return checked_join(_with_match_key(products, "cat_id"), cats, _JOIN_KEY, "left")


def current_rows(df: DataFrame, end_col: str = "prd_end_dt") -> DataFrame:
    """Versions whose derived end date is open."""
    return df.filter(F.col(end_col).isNull())


def enriched_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Cleansed customers with ERP country, birthdate and gender, before key assignment."""
    joined = join_location(join_demographics(customers, demographics), locations)
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        resolve_gender("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def customer_surrogate_key(rows: DataFrame) -> Keyed:
    """``customer_key`` = 1..N by customer id, ties by the other columns (ascending, NULLs first)."""
    return with_dense_key(rows, "customer_key", asc_nulls_first(CUSTOMER_COLUMNS))


def product_surrogate_key(rows: DataFrame) -> Keyed:
    """``product_key`` = 1..N by start date, product number, product id, then the other columns."""
    return with_dense_key(rows, "product_key", asc_nulls_first(PRODUCT_KEY_ORDER))


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> Keyed:
    """Customer dimension with a dense surrogate key."""
    return customer_surrogate_key(enriched_customers(customers, demographics, locations))


def current_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their categories, before key assignment."""
    joined = join_category(current_rows(products), categories)
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> Keyed:
    """Product dimension with a dense surrogate key."""
    return product_surrogate_key(current_products(products, categories))


def _product_keys(products: Keyed, attributes: Sequence[str] = ()) -> Lookup:
    """The keys of the current versions, and the ``attributes`` wanted, matched by product number."""
    keys = products.df.select(match_key("product_number").alias("_prd_number"), "product_key", *attributes)
    return Lookup(keys, "_prd_match", "_prd_number", products.row_count)


def _customer_keys(customers: Keyed, attributes: Sequence[str] = ()) -> Lookup:
    keys = customers.df.select(F.col("customer_id").alias("_cust_match"), "customer_key", *attributes)
    return Lookup(keys, "sls_cust_id", "_cust_match", customers.row_count)


def lookup_product_key(sales: DataFrame, products: Keyed) -> DataFrame:
    """Add ``product_key`` of the current product version(s) with the sale's product number.

    Not an as-of lookup: the current version is used whatever the order date.
    """
    lines = sales.withColumn("_prd_match", match_key("sls_prd_key"))
    return lookups(lines, [_product_keys(products)], spread_by=LINE_COLUMNS).drop("_prd_match", "_prd_number")


def lookup_customer_key(sales: DataFrame, customers: Keyed) -> DataFrame:
    """Add ``customer_key`` of the dimension row(s) with the sale's customer id."""
    return lookups(sales, [_customer_keys(customers)], spread_by=LINE_COLUMNS).drop("_cust_match")


def fact_sales(
    sales: DataFrame, products: Keyed, customers: Keyed, keep: Sequence[str] = (),
    customer_attributes: Sequence[str] = (), product_attributes: Sequence[str] = (),
) -> DataFrame:
    """Order lines with product and customer natural keys swapped for surrogate keys.

    Every match is kept; a line without a match keeps one row with a NULL key.
    The current product version is used whatever the order date. ``keep`` names
    columns of ``sales`` to put in front. The attributes named come from the same
    dimension rows as the keys, behind the other columns.
    """
    lines = sales.withColumn("_prd_match", match_key("sls_prd_key"))
    wanted = [_product_keys(products, product_attributes), _customer_keys(customers, customer_attributes)]
    if product_attributes:
        # Customers are the larger table: lines move to them before they carry the products' attributes.
        wanted.reverse()
    keyed = lookups(lines, wanted, spread_by=LINE_COLUMNS)
    return keyed.select(
        *keep,
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *customer_attributes,
        *product_attributes,
    )


def flat_sales(sales: DataFrame, products: Keyed, customers: Keyed) -> DataFrame:
    """Every fact row with all attributes of its customer and product; a NULL key gives NULL attributes.

    The attributes are fetched with the keys, so lines are moved once for both.
    """
    return fact_sales(sales, products, customers, customer_attributes=CUSTOMER_COLUMNS, product_attributes=PRODUCT_COLUMNS)
