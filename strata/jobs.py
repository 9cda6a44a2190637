"""Job entry points: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` holds the extracts as ``<name>.parquet``. The run time
(``as_of``) comes from the session setting ``spark.strata.asOf`` when it is set,
else from the clock; it stamps cleansed rows and anchors ages, recency and
the birthdate checks. Jobs that store tables write under the warehouse
folder (``spark.strata.warehouseDir``, else inside ``spark.sql.warehouse.dir``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.profile import profile_columns
from strata.plans import analytics, catalog, duplicate_customers, forecast, gold, ingest, near_numbers, next_buyers, pipeline, quality, recommend, reports
from strata.plans import segments, silver
from strata.plans.product_history import ProductHistory
from strata.plans.warehouse import Warehouse, prediction_start, resolve_as_of
from strata.sources.schemas import SOURCE_TABLES
from strata.sources.storage import TableStore, warehouse_dir
from strata.streaming.extracts import ExtractStreams, stream_base


# Cleansed layer -------------------------------------------------------------------------------


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM customers: one row per id (the newest), names trimmed, codes decoded."""
    return Warehouse(spark, source_dir).silver("crm_cust_info")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM product versions: category code split off, lines decoded, end dates derived."""
    return Warehouse(spark, source_dir).silver("crm_prd_info")


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM order lines: integer dates parsed, amounts and prices repaired."""
    return Warehouse(spark, source_dir).silver("crm_sales_details")


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP birthdates and genders aligned with CRM numbers."""
    return Warehouse(spark, source_dir).silver("erp_cust_az12")


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP countries with standardised codes."""
    return Warehouse(spark, source_dir).silver("erp_loc_a101")


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP category list, unchanged, with the load stamp."""
    return Warehouse(spark, source_dir).silver("erp_px_cat_g1v2")


# Gold star -------------------------------------------------------------------------------------


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with a dense surrogate key."""
    return Warehouse(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension (current versions with categories) with a dense surrogate key."""
    return Warehouse(spark, source_dir).dim_products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact: cleansed order lines keyed by the two dimensions."""
    return Warehouse(spark, source_dir).fact_sales


# Quality checks ---------------------------------------------------------------------------------


def check_customer_pk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids that are NULL or repeated in the raw customer table."""
    return quality.check_customer_pk(Warehouse(spark, source_dir).bronze("crm_cust_info"))


def check_customer_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed customer numbers with leading spaces."""
    return quality.check_customer_spaces(Warehouse(spark, source_dir).silver("crm_cust_info"))


def profile_marital_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.profile_marital_status(Warehouse(spark, source_dir).silver("crm_cust_info"))


def check_product_pk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product version ids that are NULL or repeated."""
    return quality.check_product_pk(Warehouse(spark, source_dir).silver("crm_prd_info"))


def check_product_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_product_spaces(Warehouse(spark, source_dir).silver("crm_prd_info"))


def check_product_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_product_cost(Warehouse(spark, source_dir).silver("crm_prd_info"))


def profile_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.profile_product_line(Warehouse(spark, source_dir).silver("crm_prd_info"))


def check_product_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_product_date_order(Warehouse(spark, source_dir).silver("crm_prd_info"))


def check_raw_due_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_raw_due_dates(Warehouse(spark, source_dir).bronze("crm_sales_details"))


def check_sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_sales_date_order(Warehouse(spark, source_dir).silver("crm_sales_details"))


def check_sales_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_sales_consistency(Warehouse(spark, source_dir).silver("crm_sales_details"))


def check_birthdate_range(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return quality.check_birthdate_range(wh.silver("erp_cust_az12"), wh.as_of)


def profile_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.profile_gender(Warehouse(spark, source_dir).silver("erp_cust_az12"))


def profile_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.profile_country(Warehouse(spark, source_dir).silver("erp_loc_a101"))


def check_category_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_category_spaces(Warehouse(spark, source_dir).silver("erp_px_cat_g1v2"))


def profile_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.profile_maintenance(Warehouse(spark, source_dir).silver("erp_px_cat_g1v2"))


def check_customer_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_customer_key_unique(Warehouse(spark, source_dir).dim_customers)


def check_product_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_product_key_unique(Warehouse(spark, source_dir).dim_products)


def check_fact_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows missing from either dimension, with all columns of the three tables."""
    wh = Warehouse(spark, source_dir)
    return quality.check_fact_orphans(wh.fact_sales, wh.customers, wh.products)


def check_dim_customer_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_dim_customer_duplicates(Warehouse(spark, source_dir).dim_customers)


def check_dim_product_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_dim_product_duplicates(Warehouse(spark, source_dir).dim_products)


def check_products_without_category(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return quality.check_products_without_category(wh.silver("crm_prd_info"), wh.silver("erp_px_cat_g1v2"))


def check_ignored_end_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions treated as current although the source gives them an end date."""
    return quality.check_ignored_end_dates(silver.product_versions(Warehouse(spark, source_dir).bronze("crm_prd_info")))


def check_raw_sales_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_raw_sales_dates(Warehouse(spark, source_dir).bronze("crm_sales_details"))


def gender_source_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return quality.gender_source_conflicts(wh.silver("crm_cust_info"), wh.silver("erp_cust_az12"))


def unmatched_erp_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return quality.unmatched_erp_customers(wh.silver("crm_cust_info"), wh.silver("erp_cust_az12"), wh.silver("erp_loc_a101"))


def nearest_customer_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customers meant by ERP rows whose customer number is one character off."""
    wh = Warehouse(spark, source_dir)
    return near_numbers.nearest_customer_numbers(wh.silver("crm_cust_info"), wh.silver("erp_cust_az12"), wh.silver("erp_loc_a101"))


def customer_source_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return quality.customer_source_coverage(wh.silver("crm_cust_info"), wh.silver("erp_cust_az12"), wh.silver("erp_loc_a101"))


def unknown_product_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return quality.unknown_product_numbers(wh.silver("crm_sales_details"), wh.dim_products)


def reconcile_sales_to_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return quality.reconcile_sales_to_fact(wh.silver("crm_sales_details"), wh.fact_sales)


def sales_repair_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sales_repair_summary(Warehouse(spark, source_dir).bronze("crm_sales_details"))


# Analytics --------------------------------------------------------------------------------------


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, quantity, customers, orders and lines per month of order date."""
    return analytics.sales_by_month(Warehouse(spark, source_dir).fact_sales)


def sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_by_year(Warehouse(spark, source_dir).fact_sales)


def running_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.running_sales_by_month(Warehouse(spark, source_dir).fact_sales)


def product_yearly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return analytics.product_yearly_performance(wh.fact_sales, wh.products)


def category_share_of_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return analytics.category_share_of_sales(wh.fact_sales, wh.products)


def customer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return analytics.customer_report(wh.fact_sales, wh.customers, wh.as_of)


def product_report(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return analytics.product_report(wh.fact_sales, wh.products, wh.as_of)


def top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return analytics.top_products_by_category(wh.fact_sales, wh.products)


def top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return analytics.top_customers_by_revenue(wh.fact_sales, wh.customers)


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customers_by_country(Warehouse(spark, source_dir).dim_customers)


def sales_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return analytics.sales_by_country_year(wh.fact_sales_with("country"), wh.customers)


def new_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.new_customers_by_month(Warehouse(spark, source_dir).fact_sales)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.cohort_retention(Warehouse(spark, source_dir).fact_sales)


def shipping_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.shipping_lead_times(Warehouse(spark, source_dir).silver("crm_sales_details"))


def order_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.order_size_distribution(Warehouse(spark, source_dir).silver("crm_sales_details"))


def product_pairs_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_pairs_bought_together(Warehouse(spark, source_dir).silver("crm_sales_details"))


def customer_order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_order_gaps(Warehouse(spark, source_dir).silver("crm_sales_details"))


def product_cost_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_cost_history(silver.product_versions(Warehouse(spark, source_dir).bronze("crm_prd_info")))


def sales_by_age_band_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return analytics.sales_by_age_band_gender(wh.fact_sales, wh.customers, wh.as_of)


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.repeat_purchase_rate(Warehouse(spark, source_dir).fact_sales)


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return analytics.rfm_scores(wh.fact_sales, wh.as_of)


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_distinct_customers_by_month(Warehouse(spark, source_dir).fact_sales)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_order_value_quantiles(Warehouse(spark, source_dir).silver("crm_sales_details"))


def approx_frequent_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.frequent_products(Warehouse(spark, source_dir).silver("crm_sales_details"))


# Layer loads ------------------------------------------------------------------------------------


def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark, warehouse_dir(spark))


def _star(spark: SparkSession, source_dir: str, any_source: bool = False) -> pipeline.Star:
    """The stored star, built first if there is none or, unless ``any_source``, if it comes from another folder."""
    store = _store(spark)
    source = pipeline.built_from(store, pipeline.GOLD)
    if not source or not (any_source or source.startswith(f"{source_dir}#")):
        pipeline.ensure_gold(spark, source_dir, store, resolve_as_of(spark))
    return pipeline.stored_star(store)


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the six raw tables from the extracts; one row per table with its row count."""
    return pipeline.load_bronze(spark, source_dir, _store(spark))


def load_csv_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the six raw tables from CSV files; one row per column with its rows, filled rows and distinct values."""
    store = _store(spark)
    pipeline.load_bronze(spark, source_dir, store, "csv")
    profiles = [
        profile_columns(store.read(pipeline.BRONZE, name)).select(
            F.lit(name).alias("table_name"), "column_name", "row_count", "filled", "distinct_values"
        )
        for name in SOURCE_TABLES
    ]
    return reduce(DataFrame.unionByName, profiles)


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the six cleansed tables from the stored raw layer, which is loaded first if the extracts have changed."""
    store = _store(spark)
    pipeline.ensure_bronze(spark, source_dir, store)
    return pipeline.load_silver(spark, store, resolve_as_of(spark))


def build_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and publish the star from the stored cleansed layer (built first if out of date); one row per gold object."""
    store = _store(spark)
    pipeline.ensure_silver(spark, source_dir, store, resolve_as_of(spark))
    return pipeline.build_gold(spark, store)


def run_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the nineteen checks on the stored warehouse (built first if out of date), write their rows, report the counts."""
    store, as_of = _store(spark), resolve_as_of(spark)
    pipeline.ensure_gold(spark, source_dir, store, as_of)
    return pipeline.run_quality_checks(spark, store, as_of)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole load end to end with one run time; one row per layer and table."""
    wh = Warehouse(spark, source_dir)
    return pipeline.refresh_warehouse(spark, source_dir, _store(spark), wh.as_of)


def merge_product_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the product versions delivered in ``source_dir``, which names the delivery, into ``silver.product_history``."""
    versions = Warehouse(spark, source_dir).bronze("crm_prd_info")
    return ProductHistory(_store(spark)).merge(source_dir, versions)


# Landing log of daily sales files -----------------------------------------------------------------


def ingest_sales_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add each landed file's first delivery to the raw sales rows and the quarantine; returns this log's good rows.

    Lines that earlier runs loaded stay stored, also when the log no longer
    holds their files.
    """
    return ingest.load_landed_files(Warehouse(spark, source_dir).extract_lines(), _store(spark))


def append_daily_sales_to_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the landed files and add their lines to the stored sales fact, under the stored dimensions' keys.

    Returns the fact's rows that come from landed files. The star is built first
    only if none is stored.
    """
    store = _store(spark)
    ingest_sales_extracts(spark, source_dir)
    return ingest.append_to_fact(store, _star(spark, source_dir, any_source=True))


def extract_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed file: business day, arrival, deliveries, good and bad lines, days late."""
    return ingest.extract_file_audit(Warehouse(spark, source_dir).extract_lines())


# Streaming --------------------------------------------------------------------------------------


def _streams(spark: SparkSession, source_dir: str) -> ExtractStreams:
    landing = f"{source_dir.rstrip('/')}/sales_extract_lines.parquet"
    return ExtractStreams(spark, landing, stream_base(warehouse_dir(spark), landing))


def stream_sales_extracts_to_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream landed lines into raw sales rows (each file's earliest delivery, once); return all rows so far."""
    streams = _streams(spark, source_dir)
    streams.run_raw()
    streams.publish_raw(f"{pipeline.BRONZE}.sales_stream_{streams.base.rpartition('/')[2]}")
    return streams.raw_rows()


def stream_sales_extracts_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream landed lines into cleansed sales rows; return all rows so far."""
    streams = _streams(spark, source_dir)
    streams.run_raw()
    streams.run_cleansed()
    return streams.cleansed_rows()


def stream_daily_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain per-order-date totals of the streamed cleansed lines; return the current totals."""
    streams = _streams(spark, source_dir)
    streams.run_raw()
    streams.run_cleansed()
    streams.run_daily()
    return streams.current_daily_totals()


# Wide gold tables -------------------------------------------------------------------------------


def flat_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and publish ``gold.flat_sales``: every sales line with its customer's and product's attributes."""
    wh = Warehouse(spark, source_dir)
    flat = gold.flat_sales(wh.silver("crm_sales_details"), wh.products, wh.customers)
    return _store(spark).replace(flat, pipeline.GOLD, "flat_sales")


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and publish ``gold.sales_cube``: sales by year, country and category with every subtotal."""
    wh = Warehouse(spark, source_dir)
    cube = analytics.sales_cube(wh.fact_sales, wh.customers, wh.products)
    return _store(spark).replace(cube, pipeline.GOLD, "sales_cube")


# Work on the stored star ------------------------------------------------------------------------


def refresh_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build sixteen reports from the stored star and store each as ``gold.<name>``; one row per report."""
    return reports.refresh_reports(_store(spark), _star(spark, source_dir), resolve_as_of(spark))


def gold_data_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of the stored star: type, meaning, NULLs, distinct values and range."""
    star = _star(spark, source_dir)
    return catalog.gold_data_catalog({"dim_customers": star.customers.df, "dim_products": star.products.df, "fact_sales": star.fact})


# Models -----------------------------------------------------------------------------------------


def forecast_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twelve months of forecast sales from the monthly history (trend plus calendar-month seasonality)."""
    return forecast.forecast_monthly_sales(Warehouse(spark, source_dir).fact_sales)


def recommend_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products for every buying customer, learned from what all customers buy."""
    return recommend.recommend_products(Warehouse(spark, source_dir).fact_sales)


def predict_quarter_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chance that each customer orders in the three months from the run date, or from ``spark.strata.predictFrom``."""
    return next_buyers.predict_buyers(Warehouse(spark, source_dir).fact_sales, prediction_start(spark))


def customer_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buying customers grouped into four k-means segments on recency, frequency and spending."""
    wh = Warehouse(spark, source_dir)
    return segments.customer_clusters(wh.fact_sales, wh.as_of)


def product_margin_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product and year: revenue, cost of goods at the current unit cost, and margin."""
    wh = Warehouse(spark, source_dir)
    return analytics.product_margin_by_year(wh.fact_sales, wh.products)


def sales_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year and category: how volume, prices, new and lost products changed sales since the year before."""
    wh = Warehouse(spark, source_dir)
    return analytics.sales_change_drivers(wh.fact_sales, wh.products)


def find_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who are probably registered more than once, with the group each belongs to."""
    return duplicate_customers.find_duplicate_customers(Warehouse(spark, source_dir).dim_customers)


def sales_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales, quantity and orders per product category and subcategory."""
    wh = Warehouse(spark, source_dir)
    return analytics.sales_by_category_month(wh.fact_sales, wh.products)


def extract_line_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per business day of the landed files: late files and lines dated before the file's day."""
    return ingest.extract_line_lateness(Warehouse(spark, source_dir).extract_lines())


def margin_at_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product number and year: revenue and cost of goods at the version cost valid on each order date."""
    wh = Warehouse(spark, source_dir)
    return analytics.margin_at_order_date(wh.silver("crm_sales_details"), wh.silver("crm_prd_info"))
