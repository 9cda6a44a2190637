"""Monthly sales forecast: linear trend plus calendar-month seasonality.

The model is fitted on monthly totals of the fact (one row per calendar
month, so every window here runs over at most twelve rows per year of
history):

- trend: least-squares line of monthly sales on the month index, with slope
  ``covar_samp(t, y) / var_samp(t)``;
- seasonality: the mean residual of each calendar month;
- forecast for month ``t``: trend at ``t`` plus that month's seasonal term
  (zero for a calendar month never seen).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import month_diff, month_start


def monthly_sales(fact: DataFrame) -> DataFrame:
    return (
        fact.filter(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.coalesce(F.sum(F.col("sales_amount").cast("long")), F.lit(0)).cast("double").alias("sales"))
    )


def fitted_history(monthly: DataFrame) -> DataFrame:
    """Monthly sales with month index ``t``, the fitted trend and the model coefficients."""
    history = Window.partitionBy()
    indexed = monthly.withColumn("t", month_diff(F.min("month").over(history), F.col("month")))
    slope = F.coalesce(F.covar_samp("t", "sales").over(history) / F.var_samp("t").over(history), F.lit(0.0))
    fitted = indexed.withColumn("slope", slope)
    fitted = fitted.withColumn(
        "intercept", F.avg("sales").over(history) - F.col("slope") * F.avg("t").over(history)
    )
    return fitted.withColumn("trend", F.col("intercept") + F.col("slope") * F.col("t"))


def forecast_monthly_sales(fact: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast total sales for the ``horizon`` months after the last month with sales."""
    fitted = fitted_history(monthly_sales(fact))
    seasonal = fitted.groupBy(F.month("month").alias("calendar_month")).agg(
        F.avg(F.col("sales") - F.col("trend")).alias("seasonal")
    )
    last = fitted.agg(
        F.max("month").alias("last_month"),
        F.max("t").alias("last_t"),
        F.first("slope").alias("slope"),
        F.first("intercept").alias("intercept"),
    )
    future = last.select(
        "last_month", "last_t", "slope", "intercept", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    ).filter(F.col("last_month").isNotNull())
    future = future.select(
        F.add_months("last_month", F.col("horizon")).alias("month"),
        "horizon",
        (F.col("intercept") + F.col("slope") * (F.col("last_t") + F.col("horizon"))).alias("trend"),
    ).withColumn("calendar_month", F.month("month"))
    joined = future.join(F.broadcast(seasonal), "calendar_month", "left")
    seasonal_term = F.coalesce(F.col("seasonal"), F.lit(0.0))
    return joined.select(
        "month",
        F.col("horizon").cast("int").alias("horizon"),
        "trend",
        seasonal_term.alias("seasonal"),
        (F.col("trend") + seasonal_term).alias("forecast_sales"),
    )
