"""Approximate statistics stay within their stated error bounds of the exact answers."""

import math

from strata import jobs
from strata.plans.reference import reference_sql

from conftest import AS_OF
from support import duck


def test_distinct_customers_within_five_percent(spark, sf_dir):
    exact = {
        m: n for m, n in duck(sf_dir).execute(
            f"SELECT month, total_customers FROM ({reference_sql('sales_by_month', AS_OF)})"
        ).fetchall()
    }
    got = {r.month: r.approx_customers for r in jobs.approx_distinct_customers_by_month(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def test_order_value_quantiles_within_rank_error(spark, sf_dir):
    con = duck(sf_dir)
    sql = f"""
        SELECT year(first_date) AS year, list(value ORDER BY value) AS vals
        FROM (SELECT sls_ord_num, coalesce(sum(sls_sales), 0) AS value, min(sls_order_dt) AS first_date
              FROM ({reference_sql('silver_sales', AS_OF)}) GROUP BY sls_ord_num)
        WHERE first_date IS NOT NULL GROUP BY 1
    """
    exact = {y: v for y, v in con.execute(sql).fetchall()}
    got = {r.year: r for r in jobs.approx_order_value_quantiles(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for year, vals in exact.items():
        n = len(vals)
        assert got[year].orders == n
        for q, value in ((0.5, got[year].median_value), (0.9, got[year].p90_value)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == value]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n, (year, q)


def test_frequent_products_bounds(spark, sf_dir):
    con = duck(sf_dir)
    counts = dict(con.execute(
        f"SELECT upper(rtrim(sls_prd_key, ' ')), count(*) FROM ({reference_sql('silver_sales', AS_OF)}) GROUP BY 1"
    ).fetchall())
    n = sum(counts.values())
    got = {r.product: r.approx_lines for r in jobs.approx_frequent_products(spark, sf_dir).collect()}
    for product, c in counts.items():
        if c >= 0.01 * n:
            assert product in got
        if c < 0.9 * 0.01 * n:
            assert product not in got
    for product, est in got.items():
        assert abs(est - counts[product]) <= 0.001 * n
