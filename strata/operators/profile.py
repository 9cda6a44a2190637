"""Figures on every column of a table in two scans, whatever the number of columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE = "column_name string, position int, row_count long, filled long, distinct_values long, min_value string, max_value string"


def _text(field: T.StructField) -> Column:
    """A value as text, different for different values."""
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.BinaryType):
        return F.hex(column)
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.when(column.isNotNull(), F.to_json(F.struct(column)))
    return column.cast("string")


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: rows, filled (non-NULL) rows, distinct values, and the smallest and largest value as text.

    Distinct values are exact: every row is turned into one (column, value) pair
    per column, and the pairs are counted by a partial aggregation before they
    are shuffled. Nested columns have no smallest or largest value.
    """
    fields = df.schema.fields
    figures = [F.count(F.lit(1))]
    for field in fields:
        column = F.col(f"`{field.name}`")
        ordered = not isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType))
        ends = [F.min(column).cast("string"), F.max(column).cast("string")] if ordered else [F.lit(None), F.lit(None)]
        figures += [F.count(column), *ends]
    rows, *found = df.agg(*(figure.alias(f"_{i}") for i, figure in enumerate(figures))).first()

    cells = F.array(*(F.struct(F.lit(i).alias("position"), _text(f).alias("value")) for i, f in enumerate(fields)))
    values = df.select(F.inline(cells)).filter(F.col("value").isNotNull()).distinct()
    distinct = dict(values.groupBy("position").count().collect())
    profile = [
        (f.name, i + 1, rows, found[3 * i], distinct.get(i, 0), found[3 * i + 1], found[3 * i + 2]) for i, f in enumerate(fields)
    ]
    return df.sparkSession.createDataFrame(profile, PROFILE)
