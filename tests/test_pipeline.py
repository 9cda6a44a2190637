"""The stored warehouse: idempotent refresh, dense stored keys, published gold tables, written check rows."""

import datetime as dt
import tempfile

from strata.plans import pipeline
from strata.sources.storage import TableStore

AS_OF = dt.datetime(2025, 1, 1)


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_refresh_twice_gives_the_same_tables(spark, sf_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="warehouse-"))
    first_report = sorted(pipeline.refresh_warehouse(spark, sf_dir, store, AS_OF).collect())
    first = {t: _rows(store.read("gold", t)) for t in pipeline.GOLD_OBJECTS}
    first_silver = _rows(store.read("silver", "crm_cust_info"))
    second_report = sorted(pipeline.refresh_warehouse(spark, sf_dir, store, AS_OF).collect())
    assert first_report == second_report and len(first_report) == 15
    assert {t: _rows(store.read("gold", t)) for t in pipeline.GOLD_OBJECTS} == first
    assert _rows(store.read("silver", "crm_cust_info")) == first_silver

    for table, key in (("dim_customers", "customer_key"), ("dim_products", "product_key")):
        keys = sorted(r[0] for r in store.read("gold", table).select(key).collect())
        assert keys == list(range(1, len(keys) + 1))
    joined = spark.sql(
        "SELECT count(*) AS n FROM gold.fact_sales f JOIN gold.dim_customers c ON f.customer_key = c.customer_key"
    ).first().n
    assert joined > 0


def test_quality_run_writes_each_checks_rows(spark, sf_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="warehouse-"))
    pipeline.load_bronze(spark, sf_dir, store)
    pipeline.load_silver(spark, store, AS_OF)
    pipeline.build_gold(spark, store)
    report = {r.check_name: r.rows_returned for r in pipeline.run_quality_checks(spark, store, AS_OF).collect()}
    assert len(report) == 19
    assert report["check_customer_key_unique"] == 0 and report["check_product_key_unique"] == 0
    assert report["check_customer_pk"] > 0 and report["check_fact_orphans"] > 0
    written = spark.read.parquet(f"{store.root}/quality/check_fact_orphans/*")
    assert written.count() == report["check_fact_orphans"]
    assert "dim_customer_key" in written.columns


def test_publish_views_and_cli_job_list(spark):
    from strata.cli import job_names
    from strata.sources.storage import publish_views

    publish_views(spark, {"made_up_sales": spark.createDataFrame([(1, 10), (2, 5)], "id int, amount int")})
    assert spark.sql("SELECT sum(amount) AS s FROM made_up_sales").first().s == 15
    names = job_names()
    assert "refresh_warehouse" in names and "fact_sales" in names and "stream_daily_sales_totals" in names
