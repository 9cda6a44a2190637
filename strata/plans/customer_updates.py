"""New and changed customers in the stored star, under the keys that known customers already have."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join
from strata.operators.keys import Keyed, asc_nulls_first, with_dense_key
from strata.plans import gold, pipeline
from strata.plans.pipeline import DIMENSION_SOURCES, GOLD, LARGEST_KEY, SILVER
from strata.sources.readers import sources_version
from strata.sources.storage import TableStore


def _numbered_per_customer(rows: DataFrame, place: str) -> DataFrame:
    """Add ``nth``, counting a customer's rows from 0; ``place`` counts all rows, with those of a customer in a row."""
    first = rows.groupBy(F.col("customer_id").alias("_id")).agg(F.min(place).alias("_first"))
    return lookup_join(rows, first, "customer_id", "_id").withColumn("nth", F.col(place) - F.col("_first")).drop("_id", "_first")


def keep_keys(present: Keyed, stored: DataFrame, largest: int) -> DataFrame:
    """The rows of ``present`` under the keys of ``stored``: a customer's rows take over its keys, smallest first.

    Rows left without a key get the numbers after ``largest``, in the order of ``present``.
    """
    rows = _numbered_per_customer(present.df.withColumnRenamed("customer_key", "place"), "place")
    keys = with_dense_key(stored.select("customer_id", "customer_key"), "key_place", asc_nulls_first(["customer_id", "customer_key"]))
    keys = _numbered_per_customer(keys.df, "key_place").select("customer_id", "nth", "customer_key")
    matched = rows.join(keys, ["customer_id", "nth"], "left")
    columns = ["customer_key", *gold.CUSTOMER_COLUMNS]
    new = with_dense_key(matched.filter("customer_key IS NULL").drop("customer_key"), "number", [F.col("place")]).df
    return matched.filter("customer_key IS NOT NULL").select(*columns).unionByName(
        new.withColumn("customer_key", F.col("number") + F.lit(largest)).select(*columns)
    )


def update_customers(spark: SparkSession, source_dir: str, store: TableStore, as_of: _dt.datetime) -> DataFrame:
    """Load the customer extracts that have changed and bring them into the stored star; returns the stored dimension.

    The product dimension stays as it is. The fact is built again from the stored
    cleansed sales, so earlier sales of new customers get their keys. The star
    counts as complete only when both are stored: after a stop, the next run
    builds the fact anew.
    """
    for source in DIMENSION_SOURCES["dim_customers"]:
        loaded = pipeline.built_from(store, pipeline.BRONZE)
        if sources_version(spark, source_dir, names=[source], others=loaded) != loaded:
            pipeline.load_source(spark, source_dir, source, store, as_of)
    if pipeline.built_from(store, GOLD) != pipeline.built_from(store, SILVER):
        stored = store.read(GOLD, "dim_customers")
        largest = max(int(store.tagged(GOLD, "dim_customers", LARGEST_KEY) or 0), stored.agg(F.max("customer_key")).first()[0] or 0)
        # Noted first: the customer with the largest key may go, and its key must not be given again.
        store.tag(GOLD, "dim_customers", LARGEST_KEY, str(largest))
        pipeline.note(store, GOLD, "")
        present = gold.dim_customers(*(store.read(SILVER, source) for source in DIMENSION_SOURCES["dim_customers"]))
        store.replace(keep_keys(present, stored, largest), GOLD, "dim_customers")
        pipeline.replace_fact(store)
    return store.read(GOLD, "dim_customers")
