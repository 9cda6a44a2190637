"""Landed sales files reach the raw tables and the stored fact once, whatever the runs and deliveries."""

import datetime as dt
import os
import shutil
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from strata import jobs
from strata.plans import pipeline
from strata.plans.ingest import LANDED_FILES, LANDED_ROWS, QUARANTINE
from strata.sources.schemas import SOURCE_TABLES
from strata.sources.storage import WAREHOUSE_CONF

DAY = dt.datetime(2024, 3, 1)


def delivery(name, received, *orders):
    """Made-up lines of one delivered file."""
    lines = ["header", *orders]
    return [(name, i, line, received) for i, line in enumerate(lines, 1)]


def order(number, product, customer, amount=10):
    return f"{number},{product},{customer},20240229,20240307,20240312,{amount},1,{amount}"


@pytest.fixture
def source(spark, sf_dir, tmp_path):
    """A folder of extracts whose landing log the test writes, and an empty warehouse."""
    folder = tmp_path / "extracts"
    folder.mkdir()
    for name in SOURCE_TABLES:
        shutil.copy(os.path.join(sf_dir, f"{name}.parquet"), folder)
    for table in (f"bronze.{LANDED_FILES}", f"bronze.{LANDED_ROWS}", f"bronze.{QUARANTINE}", "gold.fact_sales"):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    saved = spark.conf.get(WAREHOUSE_CONF)
    spark.conf.set(WAREHOUSE_CONF, str(tmp_path / "warehouse"))
    yield folder
    spark.conf.set(WAREHOUSE_CONF, saved)


def land(folder, rows):
    frame = pd.DataFrame(rows, columns=["file_name", "line_no", "line", "received_at"]).astype({"line_no": "int32"})
    frame.to_parquet(folder / "sales_extract_lines.parquet", index=False, coerce_timestamps="us")


def stored(spark, table, *columns):
    return sorted(tuple(r) for r in spark.table(f"bronze.{table}").select(*columns).collect())


def test_a_later_delivery_adds_nothing_even_when_the_first_is_gone(spark, source):
    land(source, delivery("a.csv", DAY, order("SO1", "P", 1), "spoiled"))
    jobs.ingest_sales_extracts(spark, str(source))
    corrected = delivery("a.csv", DAY + dt.timedelta(days=2), order("SO1", "P", 1), order("SO2", "P", 1), order("SO3", "P", 1))
    land(source, corrected + delivery("b.csv", DAY, order("SO4", "P", 1)))
    jobs.ingest_sales_extracts(spark, str(source))
    assert stored(spark, LANDED_ROWS, "file_name", "sls_ord_num") == [("a.csv", "SO1"), ("b.csv", "SO4")]
    assert stored(spark, QUARANTINE, "file_name", "line") == [("a.csv", "spoiled")]


def test_landed_lines_join_the_stored_fact_once(spark, source):
    jobs.build_gold(spark, str(source))
    fact, products, customers = (spark.table(f"gold.{t}") for t in ("fact_sales", "dim_products", "dim_customers"))
    before, columns = fact.count(), fact.columns
    version = pipeline.built_from(jobs._store(spark), pipeline.GOLD)
    twice = products.groupBy("product_number").count().filter("count = 2").first().product_number
    customer = customers.orderBy("customer_key").first()

    first = delivery("a.csv", DAY, order("SO1", twice.lower() + " ", customer.customer_id), order("SO2", "none", -5, ""))
    land(source, first)
    rows = jobs.append_daily_sales_to_fact(spark, str(source)).collect()
    assert {(r.line_no, r.order_number, r.customer_key, r.sales_amount) for r in rows} == {
        (2, "SO1", customer.customer_key, 10), (3, "SO2", None, None)
    }
    keys = {r.product_key for r in products.filter(products.product_number == twice).collect()}
    assert {r.product_key for r in rows if r.line_no == 2} == keys and len(rows) == 3
    assert rows[0].order_date == dt.date(2024, 2, 29)

    # The next run adds the second file only.
    land(source, delivery("b.csv", DAY, order("SO1", "none", customer.customer_id)))
    assert len(jobs.append_daily_sales_to_fact(spark, str(source)).collect()) == 4
    assert len(jobs.append_daily_sales_to_fact(spark, str(source)).collect()) == 4
    assert spark.table("gold.fact_sales").columns == columns
    assert spark.table("gold.fact_sales").count() == before + 4
    assert pipeline.built_from(jobs._store(spark), pipeline.GOLD) == version, "the star is not rebuilt"

    # A run that stopped before all lines were written: one of the added files is missing.
    folder = Path(jobs._store(spark).location("gold", "fact_sales").removeprefix("file:"))
    added = [path for path in folder.glob("*.parquet") if "file_name" in pq.read_schema(path).names and pq.read_metadata(path).num_rows]
    added[0].unlink()
    spark.catalog.refreshTable("gold.fact_sales")
    assert spark.table("gold.fact_sales").count() < before + 4
    assert len(jobs.append_daily_sales_to_fact(spark, str(source)).collect()) == 4

    # A new star has no landed lines until the next run.
    jobs.build_gold(spark, str(source))
    assert spark.table("gold.fact_sales").count() == before
    assert len(jobs.append_daily_sales_to_fact(spark, str(source)).collect()) == 4
