"""Forecast and segmentation, checked against brute-force computations."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from strata import jobs
from strata.plans import forecast, segments

from conftest import AS_OF
from support import duck
from strata.plans.reference import reference_sql


def test_forecast_matches_least_squares(spark, sf_dir):
    con = duck(sf_dir)
    monthly = con.execute(f"SELECT month, total_sales FROM ({reference_sql('sales_by_month', AS_OF)}) ORDER BY month").fetchall()
    months = [m for m, _ in monthly]
    y = np.array([float(v) for _, v in monthly])
    t = np.array([(m.year - months[0].year) * 12 + m.month - months[0].month for m in months], dtype=float)
    slope, intercept = np.polyfit(t, y, 1)
    trend = intercept + slope * t
    seasonal = {}
    for m, r in zip(months, y - trend):
        seasonal.setdefault(m.month, []).append(r)
    seasonal = {k: float(np.mean(v)) for k, v in seasonal.items()}

    got = jobs.forecast_monthly_sales(spark, sf_dir).orderBy("horizon").collect()
    assert [r.horizon for r in got] == list(range(1, 13))
    last = months[-1]
    for r in got:
        expected_month = dt.date(last.year + (last.month - 1 + r.horizon) // 12, (last.month - 1 + r.horizon) % 12 + 1, 1)
        assert r.month == expected_month
        expected = intercept + slope * (t[-1] + r.horizon) + seasonal.get(expected_month.month, 0.0)
        assert abs(r.forecast_sales - expected) <= 1e-6 * max(1.0, abs(expected))


def test_forecast_with_one_month_is_flat(spark):
    # Made-up fact rows for the test: a single month of sales.
    fact = spark.createDataFrame(
        [(dt.date(2024, 3, 5), 10), (dt.date(2024, 3, 9), 30), (None, 99)], "order_date date, sales_amount int"
    )
    rows = forecast.forecast_monthly_sales(fact, horizon=2).orderBy("horizon").collect()
    assert [r.forecast_sales for r in rows] == [40.0, 40.0]
    assert rows[0].month == dt.date(2024, 4, 1)


def test_clusters_recover_separated_groups(spark):
    # Made-up measures for the test: three well separated groups of customers.
    rng = np.random.default_rng(3)
    rows, truth = [], {}
    centres = [(5, 40, 200000), (200, 8, 20000), (900, 1, 300)]
    key = 0
    for g, (r, f, m) in enumerate(centres):
        for _ in range(60):
            key += 1
            rows.append((key, int(r * rng.uniform(0.9, 1.1)), int(f * rng.uniform(0.9, 1.1)) + 1, int(m * rng.uniform(0.9, 1.1))))
            truth[key] = g
    df = spark.createDataFrame(rows, "customer_key long, recency_days int, frequency long, monetary long")
    out = segments.cluster_rows(df, segments.MEASURES, k=3, rank_by="monetary").collect()
    assert len(out) == len(rows)
    by_segment = {}
    for r in out:
        by_segment.setdefault(r.segment, set()).add(truth[r.customer_key])
    # Each segment holds exactly one true group, and segment 0 is the highest-spending group.
    assert sorted(len(v) for v in by_segment.values()) == [1, 1, 1]
    assert by_segment[0] == {0}


def test_customer_clusters_cover_every_buying_customer(spark, sf_dir):
    out = jobs.customer_clusters(spark, sf_dir)
    rfm = jobs.rfm_scores(spark, sf_dir)
    assert out.count() == rfm.count()
    assert out.join(rfm, "customer_key", "left_anti").count() == 0
    segs = {r.segment for r in out.select("segment").distinct().collect()}
    assert segs <= {0, 1, 2, 3} and len(segs) >= 2
    means = out.groupBy("segment").agg(F.avg("monetary").alias("m")).orderBy("segment").collect()
    assert [r.m for r in means] == sorted((r.m for r in means), reverse=True)
