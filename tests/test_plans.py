"""Plan shape: filters and column pruning reach the scan, no Python in the core builds, no global single-task sort."""

from strata import jobs
from strata.plans.warehouse import Warehouse


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_scan_is_pruned(spark, sf_dir):
    plan = _plan(jobs.shipping_lead_times(spark, sf_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "crm_sales_details" in line][0]
    assert "ReadSchema: struct<sls_order_dt:int,sls_ship_dt:int,sls_due_dt:int>" in scan


def test_filters_are_pushed_to_the_scan(spark, sf_dir):
    plan = _plan(jobs.check_products_without_category(spark, sf_dir))
    plan += _plan(Warehouse(spark, sf_dir).bronze("crm_cust_info").filter("cst_id IS NOT NULL"))
    assert "PushedFilters: [IsNotNull(cst_id)]" in plan


def test_core_builds_have_no_python_and_no_single_partition_sort(spark, sf_dir):
    wh = Warehouse(spark, sf_dir)
    for df in (wh.silver("crm_cust_info"), wh.silver("crm_sales_details"), wh.dim_customers, wh.dim_products, wh.fact_sales):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEvalPython" not in plan
        assert "Exchange SinglePartition" not in plan


def test_latest_row_per_customer_is_limited_before_the_shuffle(spark, sf_dir):
    df = Warehouse(spark, sf_dir).silver("crm_cust_info")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2


def test_fact_lookups_without_broadcast_use_salted_shuffle_and_match(spark, sf_dir):
    from strata.plans.reference import reference_sql

    from conftest import AS_OF
    from support import assert_same_rows, duck, rows_of_spark, rows_of_sql

    settings = {
        "spark.strata.broadcastMaxBytes": "1",
        "spark.strata.hotKeyRows": "1000",
        "spark.strata.hotKeySalts": "16",
        "spark.strata.hotKeySample": "0.2",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for name in ("fact_sales", "check_fact_orphans", "sales_by_category_month"):
            df = getattr(jobs, name)(spark, sf_dir)
            assert "xxhash64" in _plan(df), name
            expected = rows_of_sql(duck(sf_dir), reference_sql(name, AS_OF))
            assert_same_rows(rows_of_spark(df), expected)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_large_lookups_read_only_the_columns_wanted(spark, sf_dir, monkeypatch):
    monkeypatch.setattr("strata.operators.joins.DEFAULT_MAX_BROADCAST_BYTES", 1)
    plan = _plan(Warehouse(spark, sf_dir).fact_sales.select("customer_key"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "sls_cust_id" in line]
    assert scans and not any("sls_order_dt" in line or "sls_price" in line for line in scans)


def test_flat_sales_fetches_attributes_with_the_keys(spark, sf_dir, monkeypatch):
    from strata.plans import gold

    monkeypatch.setattr("strata.operators.joins.DEFAULT_MAX_BROADCAST_BYTES", 1)
    wh = Warehouse(spark, sf_dir)
    flat = gold.flat_sales(wh.silver("crm_sales_details"), wh.products, wh.customers)
    expected = wh.fact_sales.join(wh.dim_customers, "customer_key", "left").join(wh.dim_products, "product_key", "left")
    assert _plan(flat).count("Join") == _plan(wh.fact_sales).count("Join")
    assert flat.exceptAll(expected.select(flat.columns)).isEmpty() and flat.count() == expected.count()


def test_only_orphans_fetch_dimension_attributes(spark, sf_dir):
    assert "sls_ord_num" not in _plan(jobs.check_fact_orphans(spark, sf_dir))
