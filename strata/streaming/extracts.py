"""Continuous ingestion of the landing log of daily sales files.

Three chained streaming queries, each with a durable checkpoint, so that a
restart resumes where the last run stopped and repeats no line:

1. ``raw`` reads landed lines, keeps those of each file's earliest delivery
   and classifies every line (good, bad, header, empty). Good lines are the
   raw sales rows; bad lines are the quarantine.
2. ``cleansed`` applies the silver sales rules to the good lines.
3. ``daily_lines`` and ``daily_orders`` read the cleansed sink as streams and
   keep per-order-date totals in Spark's state store: a streaming
   aggregation of lines, quantity and sales, and a streaming de-duplication
   of (date, order) followed by a count. Late lines update their date's
   totals whenever they arrive. Each micro-batch writes the complete (small,
   one row per date) result under its batch id.

Nothing is dropped for lateness. Every micro-batch looks up the earliest
receipt of its files in the whole landing log, so the choice of a delivery
depends neither on the order of the landed parts nor on how they are batched.
It adds only lines that the output doesn't hold yet, so a delivery listed
twice, a repeated micro-batch and a landing file that was rewritten with more
lines each add every line once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans.ingest import cleanse_extract_rows
from strata.sources.extracts import (
    FIELD_NAMES,
    STATUS_GOOD,
    classify_lines,
    good_rows,
    quarantine_rows,
    select_earliest_delivery,
)
from strata.sources.schemas import EXTRACT_LINES, EXTRACT_SALES, SILVER_EXTRACT_SALES

CLASSIFIED_COLUMNS = ("file_name", "line_no", "line", "received_at", "status", "reason", *FIELD_NAMES)
CLASSIFIED = T.StructType(
    EXTRACT_LINES.fields
    + [T.StructField("status", T.StringType()), T.StructField("reason", T.StringType())]
    + [f for f in EXTRACT_SALES.fields if f.name in FIELD_NAMES]
)
DAILY_LINES = T.StructType(
    [T.StructField("order_date", T.DateType())]
    + [T.StructField(name, T.LongType()) for name in ("lines", "quantity", "sales", "batch_id")]
)
DAILY_ORDERS = T.StructType(
    [T.StructField("order_date", T.DateType()), T.StructField("orders", T.LongType()), T.StructField("batch_id", T.LongType())]
)


def landing_glob(path: str) -> str:
    """A glob that matches exactly ``path``; streams accept a single landed file only as a glob."""
    head, dot, tail = path.rpartition(".")
    return f"{head}[{dot}]{tail}" if dot else path


def log_version(spark: SparkSession, path: str) -> str:
    """Names the contents of a landing log kept as one file; empty for a folder of landed files.

    A stream never reads a file name twice. A single file that is rewritten
    with more lines therefore needs a new checkpoint.
    """
    files = spark.read.format("binaryFile").load(path)
    single = files.filter(F.substring_index("path", "/", -1) == path.rstrip("/").rpartition("/")[2])
    found = single.select(F.unix_micros("modificationTime").alias("modified"), "length").first()
    return f"-{found.modified}-{found.length}" if found else ""


def read_landing(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(EXTRACT_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_glob(path))


def daily_line_totals(cleansed: DataFrame) -> DataFrame:
    """Streaming aggregation of lines, quantity and sales per order date (state: one row per date)."""
    return cleansed.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("sls_quantity").cast("long")).alias("quantity"),
        F.sum(F.col("sls_sales").cast("long")).alias("sales"),
    )


def daily_order_counts(cleansed: DataFrame) -> DataFrame:
    """Distinct orders per order date: a streaming de-duplication of (date, order), then a count."""
    orders = cleansed.filter(F.col("sls_ord_num").isNotNull()).dropDuplicates(["sls_order_dt", "sls_ord_num"])
    return orders.groupBy(F.col("sls_order_dt").alias("order_date")).agg(F.count(F.lit(1)).alias("orders"))


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Rows of the highest committed micro-batch snapshot (snapshots hold one row per order date).

    The newest batch id is a distributed aggregate over the partition column;
    filtering on it prunes every older snapshot folder from the scan.
    """
    newest = snapshots.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return snapshots.drop("batch_id").limit(0)
    return snapshots.filter(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def combine_daily(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Totals per order date from the line totals and the distinct-order counts."""
    joined = lines.join(orders, lines["order_date"].eqNullSafe(orders["order_date"]), "left")
    return joined.select(
        lines["order_date"], "lines", F.coalesce(orders["orders"], F.lit(0)).alias("orders"), "quantity", "sales"
    )


DEFAULT_FILES_PER_TRIGGER = 100


class ExtractStreams:
    """The three streams over one landing path, with their checkpoints and sinks under ``base``.

    Micro-batches read at most ``max_files_per_trigger`` landed files, which
    bounds the work that a stopped run repeats. Results don't depend on it.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_path: str,
        base: str,
        max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
    ):
        self.spark = spark
        self.landing_path = landing_path
        self.base = base.rstrip("/")
        self.max_files_per_trigger = max_files_per_trigger

    def _paths(self, name: str) -> tuple[str, str]:
        return f"{self.base}/{name}/output", f"{self.base}/{name}/checkpoint"

    def _run(self, df: DataFrame, name: str) -> None:
        output, checkpoint = self._paths(name)
        query = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start(output)
        )
        query.awaitTermination()

    def _append_classified(self, df: DataFrame) -> None:
        df.write.mode("append").partitionBy("status").parquet(self._paths("raw")[0])

    def run_raw(self) -> None:
        _, checkpoint = self._paths("raw")
        self._append_classified(self.spark.createDataFrame([], CLASSIFIED))  # so that the first batch finds a folder

        def write(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            log = spark.read.schema(EXTRACT_LINES).parquet(self.landing_path)
            same_files = log.join(batch.select("file_name").distinct(), "file_name", "left_semi")
            key = ["file_name", "line_no"]
            stored = spark.read.schema(CLASSIFIED).parquet(self._paths("raw")[0]).select(*key)
            new = select_earliest_delivery(batch, same_files).join(stored, key, "left_anti")
            self._append_classified(classify_lines(new).select(*CLASSIFIED_COLUMNS))

        query = (
            read_landing(self.spark, self.landing_path, self.max_files_per_trigger)
            .writeStream.option("checkpointLocation", checkpoint + log_version(self.spark, self.landing_path))
            .foreachBatch(write)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def run_cleansed(self) -> None:
        raw_output, _ = self._paths("raw")
        raw = self.spark.readStream.schema(CLASSIFIED).parquet(raw_output)
        good = raw.filter(F.col("status") == STATUS_GOOD).select("file_name", "line_no", *FIELD_NAMES)
        self._run(cleanse_extract_rows(good), "cleansed")

    def _run_snapshots(self, df: DataFrame, name: str) -> None:
        """Run a complete-mode aggregation, writing each micro-batch's full result under its batch id.

        A replayed batch rewrites the same folder, so the snapshots are
        exactly-once; readers take the highest batch id that has files.
        """
        output, checkpoint = self._paths(name)

        def write(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

        query = (
            df.writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(write)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def run_daily(self) -> None:
        cleansed_output, _ = self._paths("cleansed")
        cleansed = self.spark.readStream.schema(SILVER_EXTRACT_SALES).parquet(cleansed_output)
        self._run_snapshots(daily_line_totals(cleansed), "daily_lines")
        cleansed = self.spark.readStream.schema(SILVER_EXTRACT_SALES).parquet(cleansed_output)
        self._run_snapshots(daily_order_counts(cleansed), "daily_orders")

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._paths(name)[0])

    def classified(self) -> DataFrame:
        return self._read("raw", CLASSIFIED)

    def raw_rows(self) -> DataFrame:
        """Raw sales rows of every good line ingested so far."""
        return good_rows(self.classified())

    def quarantine(self) -> DataFrame:
        return quarantine_rows(self.classified())

    def publish_raw(self, table: str) -> None:
        """Make the good lines readable as the catalog table ``table``; a later run adds to it."""
        layer, _, name = table.rpartition(".")
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.raw_rows().schema)
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{layer}`")
        location = f"{self._paths('raw')[0]}/status={STATUS_GOOD}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS `{layer}`.`{name}` ({columns}) USING parquet LOCATION '{location}'")
        self.spark.catalog.refreshTable(table)

    def cleansed_rows(self) -> DataFrame:
        return self._read("cleansed", SILVER_EXTRACT_SALES)

    def current_daily_totals(self) -> DataFrame:
        """Totals per order date over every line ingested so far."""
        lines = latest_snapshot(self._read("daily_lines", DAILY_LINES))
        orders = latest_snapshot(self._read("daily_orders", DAILY_ORDERS))
        return combine_daily(lines, orders)


def stream_base(warehouse: str, landing_path: str) -> str:
    """A stable folder for one landing path, as given, so a restart from any working directory resumes."""
    digest = hashlib.sha1(landing_path.encode()).hexdigest()[:16]
    return f"{warehouse.rstrip('/')}/sales_streams/{digest}"
