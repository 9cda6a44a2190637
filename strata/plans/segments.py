"""Behavioural customer segments learned from recency, frequency and spending.

Each buying customer is described by recency in days, number of orders and
total sales (``analytics.customer_measures``). The three measures are
log-scaled (they are long-tailed) and standardised, then grouped with
MLlib's k-means. Segments are numbered by descending mean spending, so
segment 0 is always the most valuable group whatever order k-means found
them in.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.keys import checkpointed
from strata.plans.analytics import customer_measures

MEASURES = ("recency_days", "frequency", "monetary")


def cluster_rows(df: DataFrame, features: tuple[str, ...], k: int, seed: int = 7, rank_by: str | None = None) -> DataFrame:
    """Add ``segment`` (0..k-1) from k-means over log-scaled, standardised ``features``.

    Segments are numbered by descending mean of ``rank_by`` (default: the last feature).
    """
    logged = df.select("*", *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"_log_{c}") for c in features])
    assembled = VectorAssembler(inputCols=[f"_log_{c}" for c in features], outputCol="_raw").transform(logged)
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(assembled)
    scaled = checkpointed(scaler.transform(assembled))
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="_cluster", maxIter=50).fit(scaled)
    clustered = model.transform(scaled)
    rank_col = rank_by or features[-1]
    order = clustered.groupBy("_cluster").agg(F.avg(rank_col).alias("_mean"))
    numbered = order.select(
        "_cluster", (F.row_number().over(Window.orderBy(F.col("_mean").desc(), "_cluster")) - 1).cast("int").alias("segment")
    )
    out = clustered.join(F.broadcast(numbered), "_cluster", "inner")
    return out.select(*df.columns, "segment")


def customer_clusters(fact: DataFrame, as_of: _dt.datetime, k: int = 4, seed: int = 7) -> DataFrame:
    """Per buying customer: recency, frequency, monetary and its segment (0 = highest spending)."""
    # Materialised once: scaling and clustering both read the measures.
    measures = checkpointed(customer_measures(fact, as_of).select(
        "customer_key", F.col("recency_days").cast("int").alias("recency_days"), "frequency", "monetary"
    ))
    return cluster_rows(measures, MEASURES, k, seed, rank_by="monetary")
