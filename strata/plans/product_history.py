"""The history of product versions, kept by merging deliveries into it.

The history lies in buckets by product key. A merge reads and rewrites only
the buckets of the products it brings, derives all end dates there anew, and
leaves the files of the other buckets alone. The published view is then
pointed at the new list of bucket folders in one step, so a merge that fails
or stops leaves the history as it was.

Every row keeps its source row and the name of its delivery. A delivery whose
name is there already is not merged again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import match_key
from strata.plans.pipeline import SILVER
from strata.plans.silver import cleansed_product_columns, product_versions
from strata.sources.schemas import BRONZE
from strata.sources.storage import TableStore, new_version

BUCKETS = 64
SOURCE_COLUMNS = BRONZE["crm_prd_info"].names


class ProductHistory:
    """The history published as the view ``silver.<table>``."""

    def __init__(self, store: TableStore, table: str = "product_history"):
        self.store, self.table = store, table
        self.folder = f"{store.root}/{SILVER}/{table}"

    def read(self) -> DataFrame:
        return self.store.read(SILVER, self.table)

    def bucket_folders(self) -> dict[int, str]:
        """The folder of every bucket in the published history, relative to the history's own."""
        version = self.store.tagged(SILVER, self.table, "version")
        if not version:
            return {}
        return dict(self.store.spark.read.parquet(f"{self.folder}/{version}/folders").collect())

    def _rows(self, folders: list[str]) -> DataFrame:
        return self.store.spark.read.parquet(*(f"{self.folder}/{folder}" for folder in folders))

    def merge(self, delivery: str, versions: DataFrame) -> DataFrame:
        """Merge raw product versions delivered under the name ``delivery``; returns the history after it."""
        folders = self.bucket_folders()
        if folders and self._rows(list(folders.values())).filter(F.col("delivery") == delivery).limit(1).count():
            return self.read()
        rows = versions.select(*SOURCE_COLUMNS, F.lit(delivery).alias("delivery"))
        bucket = F.pmod(F.xxhash64(F.coalesce(match_key("prd_key"), F.lit(""))), BUCKETS).cast("int")
        touched = {row[0] for row in rows.select(bucket).distinct().collect()}
        if folders and not touched:
            return self.read()
        stored = [folders[b] for b in touched if b in folders]
        if stored:
            rows = self._rows(stored).select("source.*", "delivery").unionByName(rows)
        merged = product_versions(rows).select(
            *cleansed_product_columns(), "delivery", F.struct(*SOURCE_COLUMNS).alias("source"), bucket.alias("bucket")
        )
        version = new_version()
        merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.folder}/{version}")
        self._publish(version, folders | {b: f"{version}/bucket={b}" for b in touched}, merged)
        return self.read()

    def _publish(self, version: str, folders: dict[int, str], merged: DataFrame) -> None:
        spark = self.store.spark
        # An empty first delivery has no buckets; an empty file stands for the history then.
        if not folders:
            merged.drop("bucket").limit(0).write.parquet(f"{self.folder}/{version}/empty")
        spark.createDataFrame(list(folders.items()), "bucket int, folder string").coalesce(1).write.parquet(
            f"{self.folder}/{version}/folders"
        )
        listed = ",".join(folders.values()) or f"{version}/empty"
        columns = ", ".join(merged.columns[: merged.columns.index("delivery")])
        self.store.ensure_namespace(SILVER)
        spark.sql(
            f"CREATE OR REPLACE VIEW `{SILVER}`.`{self.table}` TBLPROPERTIES ('strata.version' = '{version}') "
            f"AS SELECT {columns} FROM parquet.`{self.folder}/{{{listed}}}`"
        )
