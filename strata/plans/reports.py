"""All sales, customer and product reports over the stored star, built in one run.

Most reports need less than the lines of the fact: what each order of a
customer adds up to, or what each product sold on each day. Both sums are
stored once and stand in for the fact, as totals of totals, distinct counts
and date ranges come out the same. Only reports that count lines, average
prices or follow a customer's products read the fact itself.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.keys import checkpointed
from strata.plans import analytics
from strata.plans.pipeline import GOLD, Star, run_concurrently
from strata.sources.storage import TableStore


def _summed(fact: DataFrame, *by: str) -> DataFrame:
    return checkpointed(fact.groupBy(*by).agg(*(F.sum(F.col(c).cast("long")).alias(c) for c in ("sales_amount", "quantity"))))


def report_builders(star: Star, as_of: _dt.datetime) -> dict[str, Callable[[], DataFrame]]:
    """The sixteen reports by name. Each is planned when called, as some count rows first."""
    customers, products, lines = star
    orders = _summed(lines, "customer_key", "order_number", "order_date")
    days = _summed(lines, "product_key", "order_date")
    return {
        "sales_by_month": lambda: analytics.sales_by_month(lines),
        "sales_by_year": lambda: analytics.sales_by_year(lines),
        "running_sales_by_month": lambda: analytics.running_sales_by_month(lines),
        "sales_by_country_year": lambda: analytics.sales_by_country_year(orders, customers),
        "sales_by_age_band_gender": lambda: analytics.sales_by_age_band_gender(orders, customers, as_of),
        "category_share_of_sales": lambda: analytics.category_share_of_sales(days, products),
        "product_report": lambda: analytics.product_report(lines, products, as_of),
        "product_yearly_performance": lambda: analytics.product_yearly_performance(days, products),
        "top_products_by_category": lambda: analytics.top_products_by_category(days, products),
        "customer_report": lambda: analytics.customer_report(lines, customers, as_of),
        "top_customers_by_revenue": lambda: analytics.top_customers_by_revenue(orders, customers),
        "customers_by_country": lambda: analytics.customers_by_country(customers.df),
        "new_customers_by_month": lambda: analytics.new_customers_by_month(orders),
        "cohort_retention": lambda: analytics.cohort_retention(orders),
        "repeat_purchase_rate": lambda: analytics.repeat_purchase_rate(orders),
        "rfm_scores": lambda: analytics.rfm_scores(orders, as_of),
    }


def refresh_reports(store: TableStore, star: Star, as_of: _dt.datetime) -> DataFrame:
    """Store every report as ``gold.<name>``; one row per report with its rows and total sales."""

    def build(name: str, report: Callable[[], DataFrame]) -> Callable[[], tuple]:
        def run() -> tuple:
            stored = store.replace(report(), GOLD, name)
            total = F.sum("total_sales") if "total_sales" in stored.columns else F.lit(None)
            return tuple(stored.agg(F.count(F.lit(1)), total.cast("long")).first())

        return run

    built = run_concurrently({name: build(name, report) for name, report in report_builders(star, as_of).items()})
    rows = [(name, *figures) for name, figures in built]
    return store.spark.createDataFrame(rows, "report_name string, row_count long, total_sales long")
