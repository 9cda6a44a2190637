"""Source readers: declared-schema scans of the CRM and ERP extracts.

Sources bind to their declared schema by position and are never inferred.
A source whose column count or types differ from the declaration is
rejected before any table is touched.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.schemas import BRONZE, EXTRACT_LINES


SOURCE_FORMAT_CONF = "spark.strata.sourceFormat"


class SchemaMismatch(ValueError):
    """A source does not have its declared columns and types."""


def source_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(source_dir, f"{name}.{fmt}")


def conform(df: DataFrame, schema: T.StructType, name: str = "source") -> DataFrame:
    """Bind ``df`` to ``schema`` by position after checking count and types."""
    actual = df.schema.fields
    if len(actual) != len(schema.fields):
        raise SchemaMismatch(
            f"{name}: expected {len(schema.fields)} columns {schema.simpleString()}, got {df.schema.simpleString()}"
        )
    for i, (got, want) in enumerate(zip(actual, schema.fields, strict=True)):
        if got.dataType != want.dataType:
            raise SchemaMismatch(
                f"{name}: column {i + 1} ({want.name}) should be {want.dataType.simpleString()}, "
                f"found {got.name} {got.dataType.simpleString()}"
            )
    renamed = [df[f.name].alias(w.name) for f, w in zip(actual, schema.fields, strict=True)]
    return df.select(*renamed)


def read_table(spark: SparkSession, path: str, schema: T.StructType, name: str | None = None) -> DataFrame:
    """Read a Parquet table and bind it to ``schema`` (the file's own types, checked, never inferred)."""
    return conform(spark.read.parquet(path), schema, name or path)


def read_source(spark: SparkSession, source_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """One of the six CRM/ERP extracts, as ``<source_dir>/<name>.parquet``, or ``.csv`` if ``fmt`` or the session says so."""
    if (fmt or spark.conf.get(SOURCE_FORMAT_CONF, "parquet")) == "csv":
        return csv_bulk_load(spark, source_path(source_dir, name, "csv"), BRONZE[name])
    return read_table(spark, source_path(source_dir, name), BRONZE[name], name)


def sources_version(
    spark: SparkSession, source_dir: str, fmt: str | None = None, names: Iterable[str] = tuple(BRONZE), others: str = ""
) -> str:
    """Names the present contents of the extracts: the folder, and per extract a digest of file names, sizes and times.

    Only the files of ``names`` are looked at; the digests of the rest are taken from the version ``others``.
    """
    fmt = fmt or spark.conf.get(SOURCE_FORMAT_CONF, "parquet")
    digests = dict(zip(BRONZE, others.rpartition("#")[2].split(","), strict=False))
    files = spark.read.format("binaryFile").load([source_path(source_dir, name, fmt) for name in names])
    source = F.regexp_extract("path", rf".*/({'|'.join(BRONZE)})\.{fmt}", 1)
    found = files.groupBy(source).agg(F.bit_xor(F.xxhash64("path", "length", F.unix_micros("modificationTime"))))
    digests |= {name: str(digest) for name, digest in found.collect()}
    return f"{source_dir}#{','.join(digests.get(name, '') for name in BRONZE)}"


def read_extract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landing log of daily sales files, one row per raw line."""
    return read_table(spark, source_path(source_dir, "sales_extract_lines"), EXTRACT_LINES, "sales_extract_lines")


# What a field of each type looks like. Times may have a T or a space before the time of day, which may be short of
# seconds or carry fractions; an offset is read over, as the warehouse keeps local times.
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_FIELD_FORMS = {
    T.IntegerType: r"[+-]?[0-9]+",
    T.LongType: r"[+-]?[0-9]+",
    T.DateType: _DATE,
    T.TimestampNTZType: _DATE + r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?",
}


def _typed(field: T.StructField) -> Column:
    """A text field as its declared type; a value that doesn't fit fails the query."""
    text = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return text
    plain = text
    if isinstance(field.dataType, T.TimestampNTZType):
        plain = F.regexp_extract(text, rf"^({_DATE}[^Z+-]*)", 1)
    value = F.when(text.rlike(rf"\A(?:{_FIELD_FORMS[type(field.dataType)]})\z"), plain.try_cast(field.dataType))
    problem = F.concat(F.lit(f"malformed {field.dataType.simpleString()} in {field.name}: "), text)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(problem)).otherwise(value).alias(field.name)


def csv_bulk_load(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read comma-delimited files by position into ``schema``, skipping the header.

    Empty fields become NULL, spaces are kept and quotes are ordinary
    characters. Dates and times are in any ISO form. A row with another number of
    fields, or a value that doesn't fit its type, fails the load. ``multiLine``
    stays off so large files split across tasks.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    rows = (
        spark.read.schema(texts)
        .options(
            header=True,
            sep=",",
            quote="\u0000",
            escape="\u0000",
            mode="FAILFAST",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            enforceSchema=True,
            maxColumns=len(texts) + 1,
        )
        .csv(path)
    )
    return rows.select(*map(_typed, schema.fields))
