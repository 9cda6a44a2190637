"""Row-level cleansing and check rules on small hand-built rows with known answers."""

import datetime as dt

from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.functions.dates import parse_int_date, whole_years
from strata.plans import gold, quality, silver
from strata.sources.schemas import BRONZE

AS_OF = dt.datetime(2025, 1, 1)

# (raw sales, quantity, raw price) -> (silver sales, silver price, still flagged)
REPAIR_CASES = [
    ((20, 2, 10), (20, 10, False)),
    ((None, 2, 10), (20, 10, False)),
    ((0, 2, 10), (20, 10, False)),
    ((-20, 2, 10), (20, 10, False)),
    ((25, 2, 10), (20, 10, False)),
    ((20, 2, -10), (20, 10, False)),
    ((20, 2, None), (20, 10, False)),
    ((25, 2, None), (25, 12, True)),
    ((50, 2, -10), (20, 25, True)),
    ((20, 2, 0), (0, 10, True)),
    ((-25, 2, None), (None, -12, True)),
    ((None, 2, None), (None, None, True)),
    ((20, 0, None), (20, None, True)),
    ((20, None, 10), (20, 10, True)),
]


def test_sales_repair_cases(spark):
    rows = [("SO1", "P", 1, 20130105, 20130110, 20130115, s, q, p) for (s, q, p), _ in REPAIR_CASES]
    raw = spark.createDataFrame(rows, BRONZE["crm_sales_details"])
    out = silver.silver_sales(raw, AS_OF).withColumn(
        "flag", C.sales_inconsistent("sls_sales", "sls_quantity", "sls_price")
    )
    got = [(r.sls_sales, r.sls_price, r.flag) for r in out.collect()]
    assert got == [expected for _, expected in REPAIR_CASES]


def test_integer_dates(spark):
    df = spark.createDataFrame([(20130105,), (0,), (5489,), (None,), (20130231,), (-1234567,)], "d int")
    got = [r.x for r in df.select(parse_int_date("d").alias("x")).collect()]
    assert got == [dt.date(2013, 1, 5), None, None, None, None, None]


def test_customer_dedup_and_codes(spark):
    rows = [
        (1, "CU1", " Ann ", "Lee\t", " s ", " f", dt.date(2020, 1, 1)),
        (1, "CU1", "Ann", "Lee", "M", "Male", dt.date(2020, 2, 1)),
        (1, "CU1", "Ann", "Lee", "M", "M", None),
        (None, "CU9", "X", "Y", "S", "M", dt.date(2021, 1, 1)),
        (2, "CU2", " Bo ", None, "X", None, dt.date(2020, 5, 5)),
        (2, "CU2", " Bo ", None, "X", None, dt.date(2020, 5, 5)),
    ]
    raw = spark.createDataFrame(rows, BRONZE["crm_cust_info"])
    out = {r.cst_id: r for r in silver.silver_customers(raw, AS_OF).collect()}
    assert set(out) == {1, 2}
    assert out[1].cst_create_date == dt.date(2020, 2, 1)
    assert (out[1].cst_marital_status, out[1].cst_gndr) == ("Married", "n/a")
    assert (out[2].cst_firstname, out[2].cst_marital_status, out[2].cst_gndr) == ("Bo", "n/a", "n/a")
    assert out[1].dwh_create_date == AS_OF


def test_product_versions_and_codes(spark):
    ts = dt.datetime
    rows = [
        (1, "AB-CD-EF-1", "Bike", None, "R ", ts(2011, 7, 1), None),
        (2, "AB-CD-EF-1", "Bike", 5, "t", ts(2012, 7, 1), ts(2010, 1, 1)),
        (3, "ab-cd-EF-1 ", "Bike", -1, "Z", ts(2013, 7, 1, 9, 30), ts(2014, 1, 1)),
        (4, "AA-01-X", "X1", 1, None, ts(2015, 1, 1), None),
        (5, "BB-02-X", "X2", 1, None, ts(2015, 1, 1), None),
        (6, "CC-01-Y", "Y", 1, "M", ts(2016, 1, 1), None),
        (7, "CC-01-Y", "Y", 1, "M", ts(2016, 1, 1), None),
        (8, "AB", "Short", 1, "S", ts(2017, 1, 1), None),
    ]
    raw = spark.createDataFrame(rows, BRONZE["crm_prd_info"])
    out = {r.prd_id: r for r in silver.silver_products(raw, AS_OF).collect()}
    assert (out[1].cat_id, out[1].prd_key, out[1].prd_cost, out[1].prd_line) == ("AB_CD", "EF-1", 0, "Road")
    assert [out[i].prd_end_dt for i in (1, 2, 3)] == [dt.date(2012, 6, 30), dt.date(2013, 6, 30), None]
    assert out[2].prd_line == "Touring" and out[3].prd_line == "n/a" and out[3].prd_cost == -1
    assert out[3].prd_start_dt == dt.date(2013, 7, 1)
    assert out[4].prd_end_dt is None and out[5].prd_end_dt is None
    # Two equal starts: the earlier id ends the day before it starts, and the date-order check flags it.
    assert out[6].prd_end_dt == dt.date(2015, 12, 31) and out[7].prd_end_dt is None
    assert (out[8].cat_id, out[8].prd_key) == ("AB", "")
    flagged = quality.check_product_date_order(silver.silver_products(raw, AS_OF)).collect()
    assert [r.prd_id for r in flagged] == [6]


def test_repeated_product_rows_keep_one_row_each(spark):
    ts = dt.datetime
    rows = [(1, "AA-01-P", "P", 1, "R", ts(2011, 1, 1), None)] * 5 + [(2, "AA-01-P", "P", 2, "R", ts(2012, 1, 1), None)]
    raw = spark.createDataFrame(rows, BRONZE["crm_prd_info"]).repartition(3)
    out = silver.silver_products(raw, AS_OF).collect()
    ends = sorted((r.prd_id, r.prd_end_dt) for r in out)
    assert ends == [(1, dt.date(2010, 12, 31))] * 4 + [(1, dt.date(2011, 12, 31)), (2, None)]


def test_erp_rules(spark):
    demo = spark.createDataFrame(
        [("NASCU1", dt.date(2025, 1, 2), "Male"), ("nasCU1", dt.date(2025, 1, 1), "m"), ("CU1", dt.date(1910, 1, 1), " female "),
         ("NASNAS1", None, " "), ("CU2", None, None)],
        BRONZE["erp_cust_az12"],
    )
    got = [(r.cid, r.bdate, r.gen) for r in silver.silver_demographics(demo, AS_OF).collect()]
    assert got == [
        ("CU1", None, "Male"), ("CU1", dt.date(2025, 1, 1), "Male"), ("CU1", dt.date(1910, 1, 1), "Female"),
        ("NAS1", None, "n/a"), ("CU2", None, "n/a"),
    ]
    flagged = quality.check_birthdate_range(silver.silver_demographics(demo, AS_OF), AS_OF).collect()
    assert [r.bdate for r in flagged] == [dt.date(1910, 1, 1)]
    loc = spark.createDataFrame(
        [("CU-0-1", " us "), ("CU2", "DE"), ("CU3", " France "), ("CU4", " "), ("CU5", None), ("CU6", "france")],
        BRONZE["erp_loc_a101"],
    )
    got = [(r.cid, r.cntry) for r in silver.silver_locations(loc, AS_OF).collect()]
    assert got == [("CU01", "United States"), ("CU2", "Germany"), ("CU3", "France"), ("CU4", "n/a"), ("CU5", "n/a"), ("CU6", "france")]


def test_gender_precedence_and_location_fanout(spark):
    cust = silver.silver_customers(
        spark.createDataFrame(
            [(1, "CU1", "A", "B", "S", "M", dt.date(2020, 1, 1)), (2, "CU2", "C", "D", "M", None, dt.date(2020, 1, 1)),
             (3, " CU3", "E", "F", "M", None, dt.date(2020, 1, 1))],
            BRONZE["crm_cust_info"],
        ),
        AS_OF,
    )
    demo = silver.silver_demographics(
        spark.createDataFrame([("CU1", None, "F"), ("cu2 ", None, "Female"), ("CU3", None, "M")], BRONZE["erp_cust_az12"]), AS_OF
    )
    loc = silver.silver_locations(
        spark.createDataFrame([("CU-2", "DE"), ("CU-2", "US")], BRONZE["erp_loc_a101"]), AS_OF
    )
    dim = gold.dim_customers(cust, demo, loc)
    rows = sorted((r.customer_id, r.gender, r.country, r.customer_key) for r in dim.df.collect())
    assert rows == [(1, "Male", None, 1), (2, "Female", "Germany", 2), (2, "Female", "United States", 3), (3, "n/a", None, 4)]
    assert dim.row_count == 4


def test_leading_space_check(spark):
    df = spark.createDataFrame([(" a",), ("a ",), (None,), ("   ",), ("\ta",)], "cst_key string")
    assert [r.cst_key for r in quality.check_customer_spaces(df).collect()] == [" a"]
    assert sorted(r.cst_key for r in quality.check_customer_spaces(df, trailing=True).collect()) == ["   ", " a", "a "]


def test_raw_due_date_check(spark):
    df = spark.createDataFrame([(0,), (5489,), (20600101,), (None,), (20500101,), (20130231,)], "sls_due_dt int")
    assert [r.sls_due_dt for r in quality.check_raw_due_dates(df).collect()] == [None, 5489, 20600101]


def test_whole_years(spark):
    df = spark.createDataFrame([(dt.date(1987, 1, 2),), (dt.date(1987, 1, 1),), (dt.date(2000, 2, 29),)], "b date")
    got = [r.a for r in df.select(whole_years("b", F.lit(dt.date(2025, 1, 1))).alias("a")).collect()]
    assert got == [37, 38, 24]


def test_extract_line_classification(spark):
    from strata.sources.extracts import classify_lines, select_earliest_delivery

    t0, t1 = dt.datetime(2024, 1, 2, 8), dt.datetime(2024, 1, 9, 8)
    # Made-up landing lines for the test, including malformed ones.
    lines = [
        ("f1", 1, "﻿SLS_ORD_NUM,sls_prd_key,a,b,c,d,e,f,g\r", t0),
        ("f1", 2, "SO1,PN-1 ,11000,20240101,20240108,20240113,-5,0,007\r", t0),
        ("f1", 3, "SO2,,,,,,,,\r", t0),
        ("f1", 4, "\r", t0),
        ("f1", 5, "SO3,PN,1,2,3,4,1.5,1,1\r", t0),
        ("f1", 6, 'SO4,"PN,2",1,2,3,4,5,6,7\r', t0),
        ("f1", 7, "SO5,PN,9223372036854775807,2,3,4,5,6,2147483648", t0),
        ("f1", 8, "SO6,PN,1,2,3,4,5,6", t0),
        ("f1", 9, "SO7,PN,-0,two,3,4,5,6,1O", t0),
        ("f1", 2, "SO1,PN-1 ,11000,20240101,20240108,20240113,-5,0,007\r", t0),
        ("f1", 2, "SO9,LATER,1,1,1,1,1,1,1", t1),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string, received_at timestamp_ntz")
    out = {r.line_no: r for r in classify_lines(select_earliest_delivery(df)).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 6, 7, 8, 9]
    assert [out[i].status for i in range(1, 10)] == ["header", "good", "good", "empty", "bad", "bad", "bad", "bad", "bad"]
    good = out[2]
    assert (good.sls_ord_num, good.sls_prd_key, good.sls_cust_id, good.sls_sales, good.sls_quantity, good.sls_price) == (
        "SO1", "PN-1 ", 11000, -5, 0, 7
    )
    assert out[3].sls_ord_num == "SO2" and out[3].sls_prd_key is None and out[3].sls_cust_id is None
    assert out[5].reason == "bad number in sls_sales"
    assert out[6].reason == "expected 9 fields, found 10"
    assert out[7].reason == "bad number in sls_price"
    assert out[8].reason == "expected 9 fields, found 8"
    assert out[9].reason == "bad number in sls_order_dt"
    assert out[5].sls_ord_num is None
