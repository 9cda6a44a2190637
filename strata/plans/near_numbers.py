"""The customers meant by ERP rows whose customer number has a typing error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import match_key
from strata.plans.quality import unmatched_erp_customers


def _shortened(form: str) -> Column:
    """The text itself, and every text it becomes by deleting one character.

    Two texts that differ in one inserted, deleted or replaced character have
    one of these in common.
    """
    size = F.length(form)
    without = F.transform(
        F.sequence(F.lit(1), size), lambda i: F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, size))
    )
    return F.when(size > 0, F.array_distinct(F.concat(F.array(form), without))).otherwise(F.array(F.col(form)))


def _form(number: str) -> Column:
    return F.upper(F.replace(F.col(number), F.lit(" "), F.lit(""))).alias("form")


def nearest_customer_numbers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """For every ERP customer number that matches no customer, those customers without ERP row whose number is nearest.

    Numbers are compared upper-cased without spaces and may differ by one
    character. Per source and number the customers with the fewest differences
    are returned, all ties included.
    """
    unmatched = unmatched_erp_customers(customers, demographics, locations).distinct().select("source", "cid", _form("cid"))
    free = None
    for source, erp in (("demographics", demographics), ("location", locations)):
        known = erp.select(match_key("cid").alias("_key")).distinct()
        left = customers.withColumn("_key", match_key("cst_key")).join(known, "_key", "left_anti").select(
            F.lit(source).alias("source"), F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"), _form("cst_key")
        )
        free = left if free is None else free.unionByName(left)

    # Distinct forms only, so that a number in many rows is compared once.
    meant = unmatched.select("source", F.col("form").alias("erp_form")).distinct()
    offered = free.select("source", F.col("form").alias("crm_form")).distinct()
    pairs = (
        meant.select("source", "erp_form", F.explode(_shortened("erp_form")).alias("key"))
        .join(offered.select("source", "crm_form", F.explode(_shortened("crm_form")).alias("key")), ["source", "key"])
        .select("source", "erp_form", "crm_form").distinct()
        .withColumn("differences", F.levenshtein("erp_form", "crm_form"))
        .filter(F.col("differences") <= 1)
    )
    fewest = pairs.groupBy("source", "erp_form").agg(F.min("differences").alias("differences"))
    nearest = pairs.join(fewest, ["source", "erp_form", "differences"])
    return (
        unmatched.withColumnRenamed("form", "erp_form").join(nearest, ["source", "erp_form"])
        .join(free.withColumnRenamed("form", "crm_form"), ["source", "crm_form"])
        .select("source", "cid", "customer_id", "customer_number", "differences")
    )
