"""Merged deliveries of product versions equal one full build, and touch only the buckets of their products."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata.plans import silver
from strata.plans.product_history import ProductHistory
from strata.sources.readers import read_source
from strata.sources.storage import TableStore

from support import assert_same_rows, rows_of_spark


def expected(versions):
    return rows_of_spark(silver.silver_products(versions, dt.datetime(2025, 1, 1)).drop("dwh_create_date"))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_any_split_and_order_gives_the_full_history(spark, odd_dir, tmp_path, order):
    versions = read_source(spark, odd_dir, "crm_prd_info")
    history = ProductHistory(TableStore(spark, str(tmp_path)), f"history_{order[0]}")
    part = F.pmod(F.xxhash64("prd_id", "prd_start_dt"), 3)
    for i in order:
        history.merge(f"part {i}", versions.filter(part == i))
    assert_same_rows(rows_of_spark(history.read()), expected(versions))
    history.merge("part 1", versions.filter(part == 1))
    assert history.read().count() == versions.count()


def test_only_touched_buckets_are_rewritten_and_a_failure_changes_nothing(spark, odd_dir, tmp_path):
    versions = read_source(spark, odd_dir, "crm_prd_info")
    history = ProductHistory(TableStore(spark, str(tmp_path)), "history_touched")
    history.merge("nothing", versions.limit(0))
    assert history.read().count() == 0
    history.merge("all", versions)
    before, rows = history.bucket_folders(), rows_of_spark(history.read())
    late = versions.limit(1).withColumn("prd_start_dt", F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz"))

    with pytest.raises(Exception, match="made up"):
        history.merge("late", late.withColumn("prd_cost", F.raise_error(F.lit("made up")).cast("int")))
    assert history.bucket_folders() == before and rows_of_spark(history.read()) == rows

    history.merge("late", late)
    after = history.bucket_folders()
    assert len(before.items() - after.items()) == 1 and before.keys() == after.keys()
    assert all(os.path.isdir(f"{history.folder}/{folder}") for folder in after.values())
    assert_same_rows(rows_of_spark(history.read()), expected(versions.unionByName(late)))
