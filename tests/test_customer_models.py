"""Recommendations and buyer predictions on made-up sales with tastes and rhythms to find."""

import datetime as dt
import random

import pytest

from strata import jobs
from strata.plans import next_buyers
from strata.plans.warehouse import PREDICT_FROM_CONF, Warehouse


def tastes(customers=600, products=60, groups=4, seed=2):
    """Each customer buys mostly from one group of products; returns bought and later purchases."""
    rng = random.Random(seed)
    bought, later = set(), set()
    for customer in range(customers):
        own = [p for p in range(products) if p % groups == customer % groups]
        chosen = [rng.choice(own) if rng.random() < 0.8 else min(int(rng.expovariate(0.05)), products - 1) for _ in range(12)]
        bought.update((customer, p) for p in chosen[:8])
        later.update((customer, p) for p in chosen[8:])
    bought.update((customers, p) for p in range(products))          # bought everything
    bought.update((customers + 1, p) for p in range(products - 3))  # three are left
    return bought, later - bought


AS_OF = dt.date(2024, 10, 1)


@pytest.fixture(scope="module")
def sales():
    """Customers order every 20 to 800 days."""
    rng = random.Random(4)
    rows = []
    for customer in range(2000):
        gap, day = rng.choice([20, 60, 200, 800]), dt.date(2022, 1, 1) + dt.timedelta(days=rng.randint(0, 300))
        while day < dt.date(2025, 1, 1):
            rows.append((customer, day))
            day += dt.timedelta(days=max(1, int(rng.expovariate(1 / gap))))
    return [*rows, (None, AS_OF), (5, None), (9999, AS_OF)]


def predicted(spark, rows, partitions):
    fact = spark.createDataFrame(rows, "customer_key long, order_date date").repartition(partitions)
    return {r.customer_key: (r.probability, r.ordered) for r in next_buyers.predict_buyers(fact, AS_OF).collect()}


def test_buyers_score_higher_and_later_orders_change_nothing(spark, sales):
    found = predicted(spark, sales, 3)
    end = dt.date(2025, 1, 1)
    assert set(found) == {c for c, day in sales if c is not None and day and day < AS_OF}
    came = {c for c, day in sales if day and AS_OF <= day < end}
    assert all(ordered == (customer in came) for customer, (_, ordered) in found.items())
    mean = {flag: [p for p, ordered in found.values() if ordered == flag] for flag in (True, False)}
    mean = {flag: sum(ps) / len(ps) for flag, ps in mean.items()}
    assert mean[True] > mean[False] + 0.2
    share = sum(ordered for _, ordered in found.values()) / len(found)
    assert abs(sum(p for p, _ in found.values()) / len(found) - share) < 0.1

    changed = [row for row in sales if row[1] is None or row[1] < AS_OF] + [(c, AS_OF) for c in range(0, 2000, 7)]
    again = predicted(spark, changed, 5)
    assert {c: p for c, (p, _) in again.items()} == {c: p for c, (p, _) in found.items()}


@pytest.mark.parametrize("rows", [[], [(1, AS_OF)], [(1, dt.date(2024, 9, 1))], [(1, dt.date(2020, 9, 1)), (2, dt.date(2024, 9, 1))]])
def test_too_little_history_gives_everybody_the_same_chance(spark, rows):
    found = predicted(spark, rows, 1)
    assert set(found) == {c for c, day in rows if day < AS_OF}
    assert len({p for p, _ in found.values()}) <= 1 and all(0 <= p <= 1 for p, _ in found.values())


def test_jobs_cover_every_buying_customer(spark, sf_dir):
    spark.conf.set(PREDICT_FROM_CONF, "2024-10-01")
    fact = Warehouse(spark, sf_dir).fact_sales
    buyers = {r.customer_key for r in fact.filter("customer_key IS NOT NULL AND order_date < '2024-10-01'").select("customer_key").collect()}
    rows = jobs.predict_quarter_buyers(spark, sf_dir).collect()
    spark.conf.unset(PREDICT_FROM_CONF)
    assert {r.customer_key for r in rows} == buyers and len(rows) == len(buyers)
    ordered, others = ([r.probability for r in rows if r.ordered == flag] for flag in (True, False))
    assert sum(ordered) / len(ordered) > sum(others) / len(others)
    assert jobs.recommend_products(spark, sf_dir).select("customer_key").distinct().count() > len(buyers) * 0.95
