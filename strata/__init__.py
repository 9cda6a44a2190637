"""strata: a sales data warehouse built on Spark DataFrames.

CRM and ERP extracts are loaded into a raw (bronze) layer, cleansed into a
silver layer, modelled as a gold star schema (customer and product
dimensions around a sales fact) and checked by data-quality queries.
Analytics reports, extract-file ingestion and streaming ingestion sit on
top of the same building blocks.

Layout:

- ``functions``: column expressions (code decoding, key normalisation,
  integer-date parsing, sales repair).
- ``operators``: DataFrame operators (deduplication, version end dates,
  dense surrogate keys, size-checked joins, top-k, check families).
- ``sources``: schemas, source readers, CSV bulk load, extract-line parsing,
  versioned table storage.
- ``plans``: the table builds, quality checks, reports and layer loads.
- ``streaming``: Structured Streaming ingestion of landed sales files.
- ``jobs``: one entry point per job, taking ``(spark, source_dir)``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
