"""Cases with expected values worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from strata.functions.cleanse import repair_sales, sales_inconsistent
from strata.operators.joins import Lookup, lookups, salted_lookup
from strata.operators.keys import Keyed
from strata.plans.analytics import margin_at_order_date, sales_by_country_year
from strata.plans.quality import check_customer_key_unique, check_product_key_unique
from strata.sources.storage import TableStore


def test_amount_beyond_int_is_null_and_listed(spark):
    rows = spark.createDataFrame([(1, 50_000, 50_000), (None, 3, -7)], "s int, q int, p int")
    repaired = rows.withColumn("s", repair_sales("s", "q", "p"))
    assert [r["s"] for r in repaired.collect()] == [None, 21]
    assert repaired.filter(sales_inconsistent("s", "q", "p")).count() == 2


def test_duplicate_surrogate_keys_are_found(spark):
    keys = spark.createDataFrame([(1,), (2,), (2,)], "key bigint")
    for check, name in ((check_customer_key_unique, "customer_key"), (check_product_key_unique, "product_key")):
        assert [tuple(r) for r in check(keys.withColumnRenamed("key", name)).collect()] == [(2, 2)]


def test_null_keys_spread_over_tasks(spark):
    left = spark.range(5_000).select("id", F.lit(None).cast("bigint").alias("key"))
    right = spark.createDataFrame([(1, "a")], "right_key bigint, name string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        for k, v in zip(before, ("false", "-1"), strict=True):
            spark.conf.set(k, v)
        joined = salted_lookup(left, right, "key", "right_key")
        assert joined.count() == 5_000
        assert joined.groupBy(F.spark_partition_id()).count().count() > 1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_lookup_of_known_size_sorts_no_lines(spark):
    left = spark.range(5_000).selectExpr("id", "id % 700 AS key")
    right = spark.range(600).selectExpr("id AS right_key", "id * 2 AS twice")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.strata.broadcastMaxBytes": "10000"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = lookups(left, [Lookup(right, "key", "right_key", 600)])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
        assert joined.count() == 5_000
        assert joined.filter("twice = key * 2").count() == left.filter("key < 600").count()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_countries_that_come_with_the_lines_need_no_lookup(spark):
    day = dt.date(2024, 1, 5)
    lines = spark.createDataFrame(
        [("O1", 1, day, 10, "France"), ("O1", 1, day, 5, "France"), ("O2", None, day, 7, None)],
        "order_number string, customer_key bigint, order_date date, sales_amount int, country string",
    )
    customers = Keyed(spark.createDataFrame([(1,)], "customer_key bigint"), 1)
    found = sales_by_country_year(lines, customers).select("country", "year", "total_sales", "customers", "orders").collect()
    assert {tuple(r) for r in found} == {("France", 2024, 15, 1, 1), (None, 2024, 7, 0, 1)}


def test_margin_leaves_out_revenue_without_cost(spark):
    day = dt.date
    sales = spark.createDataFrame(
        [("A", day(2024, 1, 5), 100, 2), ("A", day(2023, 1, 5), 70, 1), ("A", day(2024, 2, 5), 50, 1)],
        "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int",
    )
    products = spark.createDataFrame(
        [("A", 1, 30, day(2024, 1, 1), day(2024, 1, 31))],
        "prd_key string, prd_id bigint, prd_cost int, prd_start_dt date, prd_end_dt date",
    )
    found = {r["year"]: (r["revenue"], r["uncosted_revenue"], r["margin"]) for r in margin_at_order_date(sales, products).collect()}
    assert found == {2024: (150, 50, 40), 2023: (70, 70, 0)}


def test_appending_twice_adds_rows_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first, second = (spark.createDataFrame([(day, 1), (day, 2)], "file_name string, line_no int") for day in ("one", "two"))
    for rows in (first, second, second):
        store.append_new(rows, "bronze", "appended_lines", ["file_name", "line_no"])
    assert store.read("bronze", "appended_lines").count() == 4
