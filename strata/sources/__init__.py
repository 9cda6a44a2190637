"""Schemas, source readers, extract parsing and layer storage."""

from strata.sources.readers import SchemaMismatch, conform, csv_bulk_load, read_extract_lines, read_source, read_table
from strata.sources.schemas import BRONZE, GOLD, SILVER, SOURCE_TABLES
from strata.sources.storage import TableStore, publish_views, warehouse_dir

__all__ = [
    "BRONZE",
    "GOLD",
    "SILVER",
    "SOURCE_TABLES",
    "SchemaMismatch",
    "TableStore",
    "conform",
    "csv_bulk_load",
    "publish_views",
    "read_extract_lines",
    "read_source",
    "read_table",
    "warehouse_dir",
]
