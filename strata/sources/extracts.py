"""Parsing daily sales CSV files from the landing log.

The landing log holds one row per raw line: ``file_name``, ``line_no``,
``line`` and ``received_at``. A file can land more than once; only its
earliest delivery is read, and a delivery listed twice with the same
receipt time counts once.

In the selected delivery, line 1 is the header and is skipped; one
trailing CR is removed; lines then empty are ignored. A line is good when
splitting on every comma (quotes are ordinary characters) gives exactly nine
fields and fields 3 to 9 are each empty or an optional ``-`` followed by
ASCII digits, within BIGINT range for field 3 and INT range for the rest.
An empty field is NULL. Every other non-empty line is bad and is kept, with
a reason, for quarantine.

All rules are built-in column expressions, so parsing runs inside
whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import checked_join

FIELD_NAMES = (
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
    "sls_due_dt", "sls_sales", "sls_quantity", "sls_price",
)
FIELD_TYPES = ("string", "string", "bigint", "int", "int", "int", "int", "int", "int")
_INTEGER = r"^-?[0-9]+\z"

STATUS_GOOD, STATUS_BAD, STATUS_EMPTY, STATUS_HEADER = "good", "bad", "empty", "header"


def select_earliest_delivery(lines: DataFrame, log: DataFrame | None = None) -> DataFrame:
    """Lines of each file's earliest delivery, one row per (file, line number).

    ``log`` holds all deliveries of these files if ``lines`` are only a part of them.

    The earliest receipt per file is a partial aggregation (one row per file
    per task), and the lines are then semi-joined to it, so a very large file
    is never gathered into one task.
    """
    firsts = (lines if log is None else log).groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    chosen = checked_join(lines, firsts, ["file_name", "received_at"], "left_semi")
    return chosen.dropDuplicates(["file_name", "line_no"])


def _content(line: Column) -> Column:
    """The line without one trailing CR."""
    return F.regexp_replace(line, r"\r\z", "")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` (good, bad, empty, header), ``reason`` and the nine typed fields.

    Built in stages so that each field is split, matched and cast once per
    line: every stage only refers to columns of the one before, and Spark
    keeps stages apart rather than repeating an expensive expression.
    """
    numeric = range(2, len(FIELD_NAMES))
    split = lines.select("*", F.split(_content(F.col("line")), ",", -1).alias("_fields")).select(
        "*",
        _content(F.col("line")).alias("_content"),
        F.size("_fields").alias("_n"),
        *[F.get(F.col("_fields"), i).alias(f"_raw{i}") for i in range(len(FIELD_NAMES))],
    )
    cast = split.select(
        "*",
        *[F.col(f"_raw{i}").try_cast(FIELD_TYPES[i]).alias(f"_val{i}") for i in numeric],
        *[F.col(f"_raw{i}").rlike(_INTEGER).alias(f"_digits{i}") for i in numeric],
    )
    first_bad = None
    for i in reversed(numeric):
        raw = F.col(f"_raw{i}")
        bad_here = ~((raw == "") | (F.col(f"_digits{i}") & F.col(f"_val{i}").isNotNull()))
        message = F.lit(f"bad number in {FIELD_NAMES[i]}")
        first_bad = F.when(bad_here, message) if first_bad is None else F.when(bad_here, message).otherwise(first_bad)
    reason = (
        F.when(F.col("line_no") == 1, F.lit(None))
        .when(F.col("_content") == "", F.lit(None))
        .when(F.col("_n") != len(FIELD_NAMES), F.concat(F.lit("expected 9 fields, found "), F.col("_n").cast("string")))
        .otherwise(first_bad)
    )
    with_reason = cast.select("*", reason.alias("reason"))
    status = (
        F.when(F.col("line_no") == 1, F.lit(STATUS_HEADER))
        .when(F.col("_content") == "", F.lit(STATUS_EMPTY))
        .when(F.col("reason").isNull(), F.lit(STATUS_GOOD))
        .otherwise(F.lit(STATUS_BAD))
    )
    classified = with_reason.select("*", status.alias("status"))
    typed = []
    for i, name in enumerate(FIELD_NAMES):
        value = F.nullif(F.col(f"_raw{i}"), F.lit("")) if FIELD_TYPES[i] == "string" else F.col(f"_val{i}")
        typed.append(F.when(F.col("status") == STATUS_GOOD, value).alias(name))
    return classified.select(*lines.columns, "status", "reason", *typed)


def good_rows(classified: DataFrame) -> DataFrame:
    """Raw sales rows of good lines, keyed by file and line number."""
    return classified.filter(F.col("status") == STATUS_GOOD).select("file_name", "line_no", *FIELD_NAMES)


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Bad lines with file, line number, the raw line and the reason."""
    return classified.filter(F.col("status") == STATUS_BAD).select("file_name", "line_no", "line", "reason")


def business_day(file_name: Column) -> Column:
    """The date written as the eight digits after ``sales_`` in a file name."""
    return F.try_to_date(F.regexp_extract(file_name, r"^sales_([0-9]{8})", 1), "yyyyMMdd")
