"""People registered more than once in the CRM, found by birthdate and a nearly equal name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.components import connected_components
from strata.operators.joins import lookup_join


def _tidy(name: str) -> Column:
    """Lower-cased, without white space at the ends, and with single spaces inside."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def _gaps(name: str) -> Column:
    """The name without each of its characters in turn, and the place of the missing one."""
    size = F.length(name)
    return F.transform(
        F.sequence(F.lit(1), size),
        lambda i: F.struct(i.alias("gap"), F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, size)).alias("rest")),
    )


def find_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customers in groups of two or more that are probably one person; a group is named by its smallest customer id.

    Two customers are linked if they share a birthdate and their names differ in
    at most one character. Customers without a birthdate, first name or last name
    are left out. Each birthdate and name is compared once, for its smallest
    customer id, and no pairs are listed: names that are equal but for the
    character at one place all link to the smallest id among them, and a name
    with one character more links to the name without it.
    """
    people = customers.select(
        "customer_id", F.col("birthdate").cast("string").alias("born"), _tidy("first_name").alias("first"), _tidy("last_name").alias("last")
    ).filter("born IS NOT NULL AND first <> '' AND last <> ''")
    people = people.select("customer_id", F.concat_ws(" ", "born", "first", "last").alias("person"), "born", F.concat_ws(" ", "first", "last").alias("name"))
    names = people.groupBy("person", "born", "name").agg(F.min("customer_id").alias("id"))
    same_name = lookup_join(people.select("customer_id", "person"), names.select(F.col("person").alias("_person"), "id"), "person", "_person")

    gaps = names.select("born", "id", F.inline(_gaps("name")))
    # As many names as there are characters for the gap at most.
    replaced = gaps.select("id", F.min("id").over(Window.partitionBy("born", "rest", "gap")).alias("other"))
    shorter = names.select("born", F.col("name").alias("rest"), F.col("id").alias("other"))
    inserted = gaps.join(shorter, ["born", "rest"]).select("id", "other")

    links = same_name.select("customer_id", "id").union(replaced).union(inserted).toDF("a", "b").filter("a <> b")
    return connected_components(links).select(F.col("node").alias("customer_id"), F.col("component").alias("group_id"))
