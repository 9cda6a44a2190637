"""Layer loads: raw, cleansed and gold tables stored in the catalog, then the quality checks.

Every table is replaced through ``TableStore.replace``: the new contents are
written to a fresh folder and the catalog table is pointed at it only after
the write commits, so a failed load keeps the previous table and raises.
Each load is a pure function of its inputs and the run time, so rerunning
a stopped refresh from the start reproduces an uninterrupted run.

The cleansed layer is built from the stored raw layer, and the fact from the
stored dimensions, so every later reader (and every quality check) sees the
same rows and the same surrogate keys. Each layer notes which extracts and run
time it was built from; a job that starts higher up uses the stored layers below
it and only builds those that are missing or no longer match.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.keys import Keyed
from strata.plans import gold, quality, silver
from strata.sources.readers import read_source, sources_version
from strata.sources.schemas import SOURCE_TABLES
from strata.sources.storage import TableStore

BRONZE, SILVER, GOLD, QUALITY = "bronze", "silver", "gold", "quality"
LARGEST_KEY = "largest_key"
GOLD_OBJECTS = ("dim_customers", "dim_products", "fact_sales")
# The cleansed tables that each dimension is built from.
DIMENSION_SOURCES = {
    "dim_customers": ("crm_cust_info", "erp_cust_az12", "erp_loc_a101"),
    "dim_products": ("crm_prd_info", "erp_px_cat_g1v2"),
}
# The table of each layer that carries the note of what the layer was built from.
NOTED = {BRONZE: "crm_sales_details", SILVER: "crm_sales_details", GOLD: "fact_sales"}


def run_concurrently[Result](tasks: dict[str, Callable[[], Result]], workers: int = 4) -> list[tuple[str, Result]]:
    """Run independent table loads as concurrent Spark jobs; results in the order given.

    Each task submits its own jobs; the first failure is raised after the
    others finish, and tables already switched stay consistent on their own.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return [(name, futures[name].result()) for name in tasks]


def built_from(store: TableStore, layer: str) -> str:
    return store.tagged(layer, NOTED[layer], "built_from")


def note(store: TableStore, layer: str, source: str) -> None:
    """Note what a layer was built from; an empty note while it is being replaced."""
    if store.exists(layer, NOTED[layer]):
        store.tag(layer, NOTED[layer], "built_from", source)


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small run report (one row per table or check) built from counts."""
    return spark.createDataFrame(rows, schema)


def load_bronze(spark: SparkSession, source_dir: str, store: TableStore, fmt: str | None = None) -> DataFrame:
    """Copy the six extracts, checked against their declared schemas, into ``bronze.<name>``."""
    sources = {name: read_source(spark, source_dir, name, fmt) for name in SOURCE_TABLES}

    def load(name: str) -> Callable[[], int]:
        return lambda: store.replace(sources[name], BRONZE, name).count()

    version = sources_version(spark, source_dir, fmt)
    note(store, BRONZE, "")
    rows = run_concurrently({name: load(name) for name in SOURCE_TABLES})
    note(store, BRONZE, version)
    return _report(spark, rows, "table_name string, row_count bigint")


def load_silver(spark: SparkSession, store: TableStore, as_of: _dt.datetime) -> DataFrame:
    """Cleanse the stored raw tables into ``silver.<name>``, all stamped with ``as_of``."""

    def load(name: str) -> Callable[[], int]:
        return lambda: store.replace(silver.BUILDERS[name](store.read(BRONZE, name), as_of), SILVER, name).count()

    note(store, SILVER, "")
    rows = run_concurrently({name: load(name) for name in SOURCE_TABLES})
    note(store, SILVER, f"{built_from(store, BRONZE)} {as_of}")
    return _report(spark, rows, "table_name string, row_count bigint")


def stored_dimension(store: TableStore, table: str) -> Keyed:
    stored = store.read(GOLD, table)
    return Keyed(stored, stored.count())


def replace_fact(store: TableStore) -> None:
    """Build the stored fact from the cleansed sales and the stored dimensions."""
    products, customers = stored_dimension(store, "dim_products"), stored_dimension(store, "dim_customers")
    store.replace(gold.fact_sales(store.read(SILVER, "crm_sales_details"), products, customers), GOLD, "fact_sales")
    note(store, GOLD, built_from(store, SILVER))


def build_gold(spark: SparkSession, store: TableStore, dimensions: Iterable[str] = tuple(DIMENSION_SOURCES)) -> DataFrame:
    """Build, store and publish ``gold.dim_customers``, ``gold.dim_products`` and ``gold.fact_sales``.

    Dimensions not named in ``dimensions`` stay as stored.
    """
    note(store, GOLD, "")
    builders = {"dim_customers": gold.dim_customers, "dim_products": gold.dim_products}
    for table in dimensions:
        built = builders[table](*(store.read(SILVER, source) for source in DIMENSION_SOURCES[table]))
        if store.exists(GOLD, table):
            store.tag(GOLD, table, LARGEST_KEY, "")
        store.replace(built.df, GOLD, table)
    replace_fact(store)
    rows = [(name, store.read(GOLD, name).count()) for name in GOLD_OBJECTS]
    return _report(spark, rows, "object_name string, row_count bigint")


def load_source(spark: SparkSession, source_dir: str, source: str, store: TableStore, as_of: _dt.datetime) -> set[str]:
    """Load one extract and cleanse it, leaving the other tables of both layers; returns the cleansed tables replaced.

    If an earlier load stopped halfway, the whole cleansed layer is built again
    from the stored raw tables.
    """
    raw, cleansed = built_from(store, BRONZE), built_from(store, SILVER)
    for layer in (GOLD, SILVER, BRONZE):
        note(store, layer, "")
    version = sources_version(spark, source_dir, names=[source], others=raw)
    store.replace(read_source(spark, source_dir, source), BRONZE, source)
    note(store, BRONZE, version)
    if not cleansed:
        load_silver(spark, store, as_of)
        return set(SOURCE_TABLES)
    store.replace(silver.BUILDERS[source](store.read(BRONZE, source), as_of), SILVER, source)
    # Tables of different run times match no run time, so the next full load builds them all.
    note(store, SILVER, f"{version} {as_of}" if cleansed.endswith(f" {as_of}") else f"{version} mixed")
    return {source}


def refresh_changed_source(
    spark: SparkSession, source_dir: str, source: str, store: TableStore, as_of: _dt.datetime
) -> DataFrame:
    """Load one changed extract into a stored warehouse and rebuild only what depends on it.

    Returns one row per layer and table: whether this run replaced it, and its rows.
    """
    if source not in SOURCE_TABLES:
        raise ValueError(f"{source} is none of the extracts {', '.join(SOURCE_TABLES)}")
    complete = built_from(store, GOLD)
    cleansed = load_source(spark, source_dir, source, store, as_of)
    dimensions = [table for table, sources in DIMENSION_SOURCES.items() if not complete or cleansed & set(sources)]
    build_gold(spark, store, dimensions)
    rebuilt = {BRONZE: {source}, SILVER: cleansed, GOLD: {*dimensions, "fact_sales"}}
    tables = [(BRONZE, name) for name in SOURCE_TABLES] + [(SILVER, name) for name in SOURCE_TABLES] + [(GOLD, name) for name in GOLD_OBJECTS]
    rows = [(layer, name, name in rebuilt[layer], store.read(layer, name).count()) for layer, name in tables]
    return _report(spark, rows, "layer string, table_name string, rebuilt boolean, row_count bigint")


def ensure_bronze(spark: SparkSession, source_dir: str, store: TableStore) -> None:
    """Load the raw layer unless it holds the present extracts."""
    if built_from(store, BRONZE) != sources_version(spark, source_dir):
        load_bronze(spark, source_dir, store)


def ensure_silver(spark: SparkSession, source_dir: str, store: TableStore, as_of: _dt.datetime) -> None:
    """Build the cleansed layer unless it holds the present extracts as of ``as_of``."""
    ensure_bronze(spark, source_dir, store)
    if built_from(store, SILVER) != f"{built_from(store, BRONZE)} {as_of}":
        load_silver(spark, store, as_of)


def ensure_gold(spark: SparkSession, source_dir: str, store: TableStore, as_of: _dt.datetime) -> None:
    """Build the star unless it holds the present extracts as of ``as_of``."""
    ensure_silver(spark, source_dir, store, as_of)
    if built_from(store, GOLD) != built_from(store, SILVER):
        build_gold(spark, store)


class Star(NamedTuple):
    """The stored dimensions, with their row counts, and the stored fact."""

    customers: Keyed
    products: Keyed
    fact: DataFrame


def stored_star(store: TableStore) -> Star | None:
    """The star as last stored; None if there is none, or if a build of it stopped halfway."""
    if not built_from(store, GOLD):
        return None
    return Star(stored_dimension(store, "dim_customers"), stored_dimension(store, "dim_products"), store.read(GOLD, "fact_sales"))


def quality_checks(store: TableStore, as_of: _dt.datetime) -> dict[str, DataFrame]:
    """The nineteen checks over the stored layers, by name."""

    def b(table: str) -> DataFrame:
        return store.read(BRONZE, table)

    def s(table: str) -> DataFrame:
        return store.read(SILVER, table)

    dim_c, dim_p, fact = (store.read(GOLD, t) for t in GOLD_OBJECTS)
    return {
        "check_customer_pk": quality.check_customer_pk(b("crm_cust_info")),
        "check_customer_spaces": quality.check_customer_spaces(s("crm_cust_info")),
        "profile_marital_status": quality.profile_marital_status(s("crm_cust_info")),
        "check_product_pk": quality.check_product_pk(s("crm_prd_info")),
        "check_product_spaces": quality.check_product_spaces(s("crm_prd_info")),
        "check_product_cost": quality.check_product_cost(s("crm_prd_info")),
        "profile_product_line": quality.profile_product_line(s("crm_prd_info")),
        "check_product_date_order": quality.check_product_date_order(s("crm_prd_info")),
        "check_raw_due_dates": quality.check_raw_due_dates(b("crm_sales_details")),
        "check_sales_date_order": quality.check_sales_date_order(s("crm_sales_details")),
        "check_sales_consistency": quality.check_sales_consistency(s("crm_sales_details")),
        "check_birthdate_range": quality.check_birthdate_range(s("erp_cust_az12"), as_of),
        "profile_gender": quality.profile_gender(s("erp_cust_az12")),
        "profile_country": quality.profile_country(s("erp_loc_a101")),
        "check_category_spaces": quality.check_category_spaces(s("erp_px_cat_g1v2")),
        "profile_maintenance": quality.profile_maintenance(s("erp_px_cat_g1v2")),
        "check_customer_key_unique": quality.check_customer_key_unique(dim_c),
        "check_product_key_unique": quality.check_product_key_unique(dim_p),
        "check_fact_orphans": quality.check_fact_orphans(fact, dim_c, dim_p),
    }


def run_quality_checks(spark: SparkSession, store: TableStore, as_of: _dt.datetime) -> DataFrame:
    """Run the checks, write each one's rows under ``<warehouse>/quality/<check>/`` and report row counts.

    The report is stored as ``quality.check_report``.
    """
    def run(name: str, result: DataFrame) -> Callable[[], int]:
        return lambda: spark.read.parquet(store.write_report(result, QUALITY, name)).count()

    rows = run_concurrently({name: run(name, result) for name, result in quality_checks(store, as_of).items()})
    return store.replace(_report(spark, rows, "check_name string, rows_returned bigint"), QUALITY, "check_report")


def refresh_warehouse(spark: SparkSession, source_dir: str, store: TableStore, as_of: _dt.datetime) -> DataFrame:
    """Raw, cleansed and gold layers in dependency order with one ``as_of``, then the checks.

    Returns one row per layer and table with its stored row count.
    """
    bronze_report = load_bronze(spark, source_dir, store)
    silver_report = load_silver(spark, store, as_of)
    gold_report = build_gold(spark, store)
    run_quality_checks(spark, store, as_of)
    layered = (
        bronze_report.select(F.lit(BRONZE).alias("layer"), "table_name", "row_count")
        .unionByName(silver_report.select(F.lit(SILVER).alias("layer"), "table_name", "row_count"))
        .unionByName(
            gold_report.select(F.lit(GOLD).alias("layer"), F.col("object_name").alias("table_name"), "row_count")
        )
    )
    return layered
