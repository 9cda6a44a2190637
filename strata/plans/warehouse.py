"""One warehouse build: sources, cleansed tables and the star, for one run time.

``Warehouse`` reads the six extracts from a source folder and exposes each
layer lazily. Silver tables and the fact are plain DataFrame plans; the two
dimensions are materialised once per build (their keys are assigned through
a checkpoint), so the fact and every check of the same build see the same
surrogate keys.
"""

from __future__ import annotations

import datetime as _dt
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.operators.keys import Keyed
from strata.plans import gold, silver
from strata.sources.readers import read_extract_lines, read_source

AS_OF_CONF = "spark.strata.asOf"
AS_OF_ENV = "STRATA_AS_OF"
PREDICT_FROM_CONF = "spark.strata.predictFrom"
PREDICT_FROM_ENV = "STRATA_PREDICT_FROM"


def resolve_as_of(spark: SparkSession, as_of: _dt.datetime | str | None = None) -> _dt.datetime:
    """The run time: the argument, else the session setting ``spark.strata.asOf``, else the
    environment variable ``STRATA_AS_OF``, else now (UTC, whole seconds)."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or os.environ.get(AS_OF_ENV) or None
    if as_of is None:
        return _dt.datetime.now(_dt.UTC).replace(tzinfo=None, microsecond=0)
    if isinstance(as_of, str):
        return _dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, _dt.date) and not isinstance(as_of, _dt.datetime):
        return _dt.datetime.combine(as_of, _dt.time())
    return as_of


def prediction_start(spark: SparkSession) -> _dt.date:
    """First day of a prediction: the session setting ``spark.strata.predictFrom``, else the environment variable
    ``STRATA_PREDICT_FROM``, else the run date. An earlier day lets a prediction be judged by what came after."""
    day = spark.conf.get(PREDICT_FROM_CONF, None) or os.environ.get(PREDICT_FROM_ENV)
    return _dt.date.fromisoformat(day) if day else resolve_as_of(spark).date()


class Warehouse:
    def __init__(self, spark: SparkSession, source_dir: str, as_of: _dt.datetime | str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = resolve_as_of(spark, as_of)
        self._silver: dict[str, DataFrame] = {}

    @property
    def as_of_date(self) -> _dt.date:
        return self.as_of.date()

    def bronze(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    def extract_lines(self) -> DataFrame:
        return read_extract_lines(self.spark, self.source_dir)

    def silver(self, name: str) -> DataFrame:
        if name not in self._silver:
            self._silver[name] = silver.BUILDERS[name](self.bronze(name), self.as_of)
        return self._silver[name]

    @cached_property
    def customers(self) -> Keyed:
        return gold.dim_customers(
            self.silver("crm_cust_info"), self.silver("erp_cust_az12"), self.silver("erp_loc_a101")
        )

    @cached_property
    def products(self) -> Keyed:
        return gold.dim_products(self.silver("crm_prd_info"), self.silver("erp_px_cat_g1v2"))

    @property
    def dim_customers(self) -> DataFrame:
        return self.customers.df

    @property
    def dim_products(self) -> DataFrame:
        return self.products.df

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(self.silver("crm_sales_details"), self.products, self.customers)

    def fact_sales_with(self, *customer_attributes: str) -> DataFrame:
        """The fact with attributes of each line's customer, fetched together with the key."""
        return gold.fact_sales(
            self.silver("crm_sales_details"), self.products, self.customers, customer_attributes=customer_attributes
        )
