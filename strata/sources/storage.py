"""Versioned table storage for the warehouse layers.

A full refresh never overwrites the data a table currently points at. Each
write goes to a fresh version folder under
``<warehouse>/<layer>/<table>/<version>``; only after the write has
committed is the catalog table ``<layer>.<table>`` pointed at the new folder.
A failed write therefore leaves the previous contents in place and raises,
and a rerun replaces the contents, so loading twice gives the same table as
loading once.

Older version folders are left for the storage's retention policy: this
module deletes nothing.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.strata.warehouseDir"


def warehouse_dir(spark: SparkSession, explicit: str | None = None) -> str:
    """Root folder of the stored layers.

    Taken from ``explicit``, else the session setting ``spark.strata.warehouseDir``,
    else a ``strata`` folder inside ``spark.sql.warehouse.dir``. On a cluster
    both settings name shared storage.
    """
    if explicit:
        return explicit
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/strata"


def new_version() -> str:
    """A sortable, unique version name."""
    return _dt.datetime.now(_dt.UTC).strftime("v%Y%m%dT%H%M%S%f") + "_" + uuid.uuid4().hex[:8]


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


class TableStore:
    """Catalog tables backed by versioned Parquet folders under one root.

    ``prefix`` goes before the layers' names in the catalog, so that several
    warehouses can share one.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    def table_name(self, layer: str, table: str) -> str:
        return f"{self.prefix}{layer}.{table}"

    def ensure_namespace(self, layer: str) -> None:
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{self.prefix}{layer}`")

    def replace(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Full refresh of ``layer.table`` with ``df``; returns the stored table."""
        self.ensure_namespace(layer)
        path = os.path.join(self.root, layer, table, new_version())
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self._point(layer, table, path)
        return self.read(layer, table)

    def append_new(self, df: DataFrame, layer: str, table: str, key: list[str]) -> None:
        """Add the rows of ``df`` whose ``key`` the table doesn't hold yet; creates the table if needed.

        Running it again, also after a stop halfway, adds only what is missing.
        """
        if not self.exists(layer, table):
            self.replace(df, layer, table)
            return
        new = df.join(self.read(layer, table).select(*key), key, "left_anti").select(*df.columns)
        new.write.mode("append").parquet(self.location(layer, table))
        self.spark.catalog.refreshTable(self.table_name(layer, table))

    def _point(self, layer: str, table: str, path: str) -> None:
        name = _quote(self.table_name(layer, table))
        if self.spark.catalog.tableExists(self.table_name(layer, table)):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {name}")
        else:
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.table_name(layer, table))

    def tag(self, layer: str, table: str, name: str, value: str) -> None:
        """Note something about a stored table, such as what it was built from."""
        self.spark.sql(
            f"ALTER TABLE {_quote(self.table_name(layer, table))} SET TBLPROPERTIES ('strata.{name}' = :value)", {"value": value}
        )

    def tagged(self, layer: str, table: str, name: str) -> str:
        """What ``tag`` noted, or an empty string."""
        if not self.exists(layer, table):
            return ""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {_quote(self.table_name(layer, table))}").collect()
        return next((row.value for row in rows if row.key == f"strata.{name}"), "")

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.table_name(layer, table))

    def location(self, layer: str, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(self.table_name(layer, table))}").collect()
        for row in rows:
            if row.col_name == "Location":
                return row.data_type
        raise KeyError(f"{layer}.{table} has no location")

    def write_report(self, df: DataFrame, *parts: str) -> str:
        """Write an inspection output (such as a check's offending rows) to a fresh folder."""
        path = os.path.join(self.root, *parts, new_version())
        df.write.mode("errorifexists").parquet(path)
        return path


def publish_views(spark: SparkSession, objects: dict[str, DataFrame]) -> None:
    """Make DataFrames queryable by name in SQL (session views), replacing earlier ones."""
    for name, df in objects.items():
        df.createOrReplaceTempView(name)
