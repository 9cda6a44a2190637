"""Dense keys under any partitioning, top-k ties, versioned storage and CSV bulk load."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.operators.keys import asc_nulls_first, with_dense_key
from strata.operators.ranking import strictly_worse_counts
from strata.operators.topk import top_k_global, top_k_per_group
from strata.sources.readers import SchemaMismatch, conform, csv_bulk_load
from strata.sources.schemas import BRONZE
from strata.sources.storage import TableStore


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_dense_key_is_one_to_n_in_order(spark, partitions):
    # Skewed made-up rows: one value holds a third of the rows, plus NULLs.
    rows = [(i % 7 if i % 3 else 0, None if i % 11 == 0 else f"v{i % 5}") for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(partitions)
    keyed = with_dense_key(df, "k", asc_nulls_first(["a", "b"]))
    got = keyed.df.collect()
    assert keyed.row_count == 3000
    assert sorted(r.k for r in got) == list(range(1, 3001))
    ordered = sorted(got, key=lambda r: r.k)
    as_keys = [(r.a, (r.b is not None, r.b or "")) for r in ordered]
    assert as_keys == sorted(as_keys)


def test_dense_key_plan_has_no_single_partition_exchange(spark):
    df = spark.range(0, 1000).withColumn("a", F.col("id") % 13)
    keyed = with_dense_key(df, "k", asc_nulls_first(["a", "id"]))
    plan = keyed.df._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([(1, 10), (2, 10), (3, 9), (4, 8), (5, 8), (6, 1)], "k int, v int")
    got = sorted((r.k, r.rank) for r in top_k_global(df, "v", 3).collect())
    assert got == [(1, 1), (2, 1), (3, 3)]
    got = sorted((r.k, r.rank) for r in top_k_global(df, "v", 4).collect())
    assert got == [(1, 1), (2, 1), (3, 3), (4, 4), (5, 4)]
    grouped = df.withColumn("g", F.when(F.col("k") <= 3, "x"))
    got = sorted((r.g or "", r.k, r.rank) for r in top_k_per_group(grouped, "g", "v", 1).collect())
    assert got == [("", 4, 1), ("", 5, 1), ("x", 1, 1), ("x", 2, 1)]


def test_strictly_worse_counts(spark):
    df = spark.createDataFrame([(v,) for v in [5, 5, 3, 9, 1, 5]], "v int").repartition(4)
    smaller, n = strictly_worse_counts(df, "v", "w", worse_is_larger=False)
    assert n == 6
    assert dict((r.v, r.w) for r in smaller.collect()) == {1: 0, 3: 1, 5: 2, 9: 5}
    larger, _ = strictly_worse_counts(df, "v", "w", worse_is_larger=True)
    assert dict((r.v, r.w) for r in larger.collect()) == {9: 0, 5: 1, 3: 4, 1: 5}


def test_failed_refresh_keeps_previous_table(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    store.replace(first, "scratch_layer", "t")
    store.replace(first, "scratch_layer", "t")
    assert store.read("scratch_layer", "t").count() == 2
    # Made-up failing input: the division raises under ANSI mode while the new version is written.
    failing = spark.range(0, 10).select((F.lit(1) / (F.col("id") - F.col("id"))).cast("int").alias("id"), F.lit("x").alias("v"))
    with pytest.raises(Exception):
        spark.conf.set("spark.sql.ansi.enabled", "true")
        store.replace(failing, "scratch_layer", "t")
    assert sorted(r.id for r in store.read("scratch_layer", "t").collect()) == [1, 2]


def test_conform_rejects_mismatched_schema(spark):
    df = spark.createDataFrame([("x", "y")], "cid string, cntry string")
    assert conform(df, BRONZE["erp_loc_a101"]).columns == ["cid", "cntry"]
    with pytest.raises(SchemaMismatch):
        conform(df, BRONZE["erp_cust_az12"])
    with pytest.raises(SchemaMismatch):
        conform(spark.createDataFrame([(1, "y")], "cid int, cntry string"), BRONZE["erp_loc_a101"])


def test_csv_bulk_load_keeps_spaces_quotes_and_nulls(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "prd_info.csv")
    # Made-up product rows in the source file layout: upper-case header, CRLF endings, no final newline.
    text = (
        "PRD_ID,PRD_KEY,PRD_NM,PRD_COST,PRD_LINE,PRD_START_DT,PRD_END_DT\r\n"
        "210,CO-RF-FR-R92B-58,HL Road Frame - Black- 58,,R ,2003-07-01,\r\n"
        "211, CO-RF,\"Quoted\",12,, 2011-07-01 ,2012-06-30"
    )
    with open(path, "w", newline="") as fh:
        fh.write(text)
    with pytest.raises(Exception):
        csv_bulk_load(spark, path, BRONZE["crm_prd_info"]).collect()
    good = text.replace(" 2011-07-01 ", "2011-07-01")
    with open(path, "w", newline="") as fh:
        fh.write(good)
    rows = csv_bulk_load(spark, path, BRONZE["crm_prd_info"]).collect()
    assert [(r.prd_id, r.prd_key, r.prd_nm, r.prd_cost, r.prd_line) for r in rows] == [
        (210, "CO-RF-FR-R92B-58", "HL Road Frame - Black- 58", None, "R "),
        (211, " CO-RF", '"Quoted"', 12, None),
    ]
    assert rows[0].prd_start_dt == dt.datetime(2003, 7, 1) and rows[0].prd_end_dt is None


def test_salted_lookup_equals_plain_join(spark):
    from strata.operators.joins import salted_lookup

    # Made-up skewed rows: key 7 holds most of the left side; key 9 has two lookup rows; key 5 has none.
    left = spark.createDataFrame(
        [(7, i) for i in range(500)] + [(9, 1), (9, 1), (5, 2), (None, 3), (1, 4)], "k int, v int"
    )
    right = spark.createDataFrame([(7, "a"), (9, "b"), (9, "c"), (1, "d")], "rk int, label string")
    got = salted_lookup(left, right, "k", "rk", "left", hot_rows=100, salts=8, sample=1.0)
    sampled = salted_lookup(left, right, "k", "rk", "left", hot_rows=100, salts=8, sample=0.5)
    plain = left.join(right, left["k"] == right["rk"], "left")
    rows = lambda df: sorted(tuple("" if x is None else str(x) for x in r) for r in df.select("k", "v", "rk", "label").collect())
    assert rows(got) == rows(plain) == rows(sampled)
    assert got.count() == 507


def test_basket_pairs_blocked_equal_brute_force(spark):
    from itertools import combinations

    from strata.plans.analytics import product_pairs_bought_together

    # Made-up order lines: one large order, repeated lines, a product in a single order.
    rows = [("BIG", f"P{i:02d}") for i in range(40)] + [("O1", "P01"), ("O1", "P02"), ("O1", "P02 "), ("O2", "p01"),
            ("O2", "P02"), ("O2", "P03"), ("O3", "P05"), ("O3", "ONLY")]
    df = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string")
    baskets = {}
    for order, product in rows:
        baskets.setdefault(order, set()).add(product.upper().rstrip(" "))
    counts = {}
    for products in baskets.values():
        for pair in combinations(sorted(products), 2):
            counts[pair] = counts.get(pair, 0) + 1
    expected = sorted((a, b, n) for (a, b), n in counts.items() if n >= 2)
    for block_items in (256, 7, 1):
        got = sorted(tuple(r) for r in product_pairs_bought_together(df, block_items=block_items).collect())
        assert got == expected, block_items
