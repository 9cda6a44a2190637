"""Batch ingestion of the landing log of daily sales files, its audit, and the landed lines' way into the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.cleanse import repair_price, repair_sales
from strata.functions.dates import parse_int_date
from strata.operators.keys import checkpointed
from strata.plans import gold
from strata.plans.pipeline import BRONZE, GOLD, Star
from strata.sources.extracts import (
    STATUS_BAD,
    STATUS_GOOD,
    business_day,
    classify_lines,
    good_rows,
    quarantine_rows,
    select_earliest_delivery,
)
from strata.sources.schemas import EXTRACT_SALES
from strata.sources.schemas import GOLD as GOLD_SCHEMAS
from strata.sources.storage import TableStore

LANDED_FILES, LANDED_ROWS, QUARANTINE = "sales_extract_files", "sales_extract_rows", "sales_extract_quarantine"
LINE_KEY = ["file_name", "line_no"]


def parsed_extract_lines(lines: DataFrame) -> DataFrame:
    """Every line of each file's earliest delivery, classified and typed."""
    return classify_lines(select_earliest_delivery(lines))


def ingest_sales_extracts(lines: DataFrame) -> DataFrame:
    """Raw sales rows from the good lines of each file's earliest delivery."""
    return good_rows(parsed_extract_lines(lines))


def cleanse_extract_rows(good: DataFrame) -> DataFrame:
    """Silver sales rules on parsed extract rows (dates parsed, amount and price repaired)."""
    return good.select(
        "file_name",
        "line_no",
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


def load_landed_files(lines: DataFrame, store: TableStore) -> DataFrame:
    """Add the landed files to the raw sales rows and the quarantine, each file once.

    Which delivery of a file counts is stored before its lines are, so later
    deliveries add nothing, also when the landing log no longer holds the first
    one, and a stopped run is completed by the next. Returns the good lines of
    this log.
    """
    # Parsed once and written once; both tables are then cut from the parsed lines.
    parsed = checkpointed(parsed_extract_lines(lines))
    deliveries = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    store.append_new(deliveries, BRONZE, LANDED_FILES, ["file_name"])
    counted = parsed.join(store.read(BRONZE, LANDED_FILES), ["file_name", "received_at"], "left_semi")
    store.append_new(quarantine_rows(counted), BRONZE, QUARANTINE, LINE_KEY)
    store.append_new(good_rows(counted), BRONZE, LANDED_ROWS, LINE_KEY)
    return good_rows(parsed)


def _with_landed_lines(store: TableStore) -> DataFrame:
    """The stored fact with the file and line of rows that come from landed files.

    These two columns are in the added files only; the catalog table leaves them out.
    """
    columns = [f for f in EXTRACT_SALES.fields if f.name in LINE_KEY] + GOLD_SCHEMAS["fact_sales"].fields
    return store.spark.read.schema(StructType(columns)).parquet(store.location(GOLD, "fact_sales"))


def append_to_fact(store: TableStore, star: Star) -> DataFrame:
    """Add the raw rows of landed files that the stored fact doesn't hold yet; returns all of them in the fact.

    The rows lie in the folder of the stored fact. When the star is built anew
    that folder is replaced, and the next run adds all landed lines again with
    the new keys. All rows of a line are written to one file, which appears as a
    whole, so a run after a stop adds exactly what is missing.
    """
    landed = _with_landed_lines(store).filter(F.col("file_name").isNotNull())
    new = store.read(BRONZE, LANDED_ROWS).join(landed, LINE_KEY, "left_anti")
    rows = gold.fact_sales(cleanse_extract_rows(new), star.products, star.customers, keep=LINE_KEY)
    rows.repartition(*LINE_KEY).write.mode("append").parquet(store.location(GOLD, "fact_sales"))
    store.spark.catalog.refreshTable(store.table_name(GOLD, "fact_sales"))
    return _with_landed_lines(store).filter(F.col("file_name").isNotNull())


def extract_file_audit(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Per landed file: business day, first arrival, deliveries, line counts and days late.

    ``parsed`` is ``parsed_extract_lines(lines)`` when the caller already has it.
    """
    deliveries = (
        lines.select("file_name", "received_at")
        .distinct()
        .groupBy("file_name")
        .agg(F.min("received_at").alias("first_received_at"), F.count(F.lit(1)).alias("deliveries"))
    )
    classified = parsed if parsed is not None else parsed_extract_lines(lines)
    counts = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("status") == STATUS_GOOD, 1)).alias("good_lines"),
        F.count(F.when(F.col("status") == STATUS_BAD, 1)).alias("bad_lines"),
    )
    audit = deliveries.join(counts, "file_name", "left")
    day = business_day(F.col("file_name"))
    return audit.select(
        "file_name",
        day.alias("business_day"),
        "first_received_at",
        "deliveries",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("good_lines", F.lit(0)).cast("long").alias("good_lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("long").alias("bad_lines"),
        F.datediff(F.to_date("first_received_at"), day).cast("int").alias("days_late"),
    )


def extract_line_lateness(lines: DataFrame) -> DataFrame:
    """Per business day: files, late files, good lines, and lines dated before the file's day.

    A file is late when it first landed more than one day after its business
    day. A line is back-dated when its order date (parsed like the cleansed
    layer) is before the business day of its file; ``max_backdate_days`` is
    the largest such gap.
    """
    # Parsed once into the checkpoint folder; the file audit and the line counts both read it.
    parsed = checkpointed(parsed_extract_lines(lines))
    rows = good_rows(parsed).select(
        business_day(F.col("file_name")).alias("business_day"), parse_int_date("sls_order_dt").alias("order_date")
    )
    backdate = F.datediff("business_day", "order_date")
    per_day = rows.groupBy(F.col("business_day").alias("_line_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("order_date").alias("dated_lines"),
        F.count(F.when(backdate > 0, 1)).alias("backdated_lines"),
        F.max(F.when(backdate > 0, backdate)).cast("int").alias("max_backdate_days"),
    )
    files = extract_file_audit(lines, parsed).groupBy("business_day").agg(
        F.count(F.lit(1)).alias("files"), F.count(F.when(F.col("days_late") > 1, 1)).alias("late_files")
    )
    # Both sides derive from the same landing log, so the day columns get distinct names before joining.
    joined = files.join(per_day, F.col("business_day").eqNullSafe(F.col("_line_day")), "left")
    return joined.select(
        "business_day",
        "files",
        "late_files",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("dated_lines", F.lit(0)).cast("long").alias("dated_lines"),
        F.coalesce("backdated_lines", F.lit(0)).cast("long").alias("backdated_lines"),
        "max_backdate_days",
    )
