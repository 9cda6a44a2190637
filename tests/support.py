"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = (
    "crm_cust_info", "crm_prd_info", "crm_sales_details",
    "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2", "sales_extract_lines",
)


def duck(source_dir):
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, sql_rows, ordered=False):
    if ordered:
        assert spark_rows == sql_rows
        return
    a, b = Counter(spark_rows), Counter(sql_rows)
    only_spark = list((a - b).elements())
    only_sql = list((b - a).elements())
    assert not only_spark and not only_sql, (
        f"{len(only_spark)} rows only in Spark, e.g. {sorted(only_spark, key=_key)[:5]}; "
        f"{len(only_sql)} only in SQL, e.g. {sorted(only_sql, key=_key)[:5]}"
    )
