"""The raw layer loaded from a folder of CSV files."""

import datetime as dt

import pytest

from strata import jobs
from strata.sources.readers import SOURCE_FORMAT_CONF

# Made-up extracts: a header, then one line per row.
FILES = {
    "crm_cust_info": "id,key,first,last,ms,gender,created\n1, KC1,Ann,,M,F,2024-01-02\n1, KC1,Ann,,M,F,2024-01-02\n",
    "crm_prd_info": 'a,b,c,d,e,f,g\n7,AA-BB-P1,12" wheel,5,R,2024-01-02 10:30:00,\n',
    "crm_sales_details": "a,b,c,d,e,f,g,h,i\nSO1,P1,1,20240102,20240109,20240114,10,2,5\n",
    "erp_cust_az12": "a,b,c\nNASKC1,1980-05-06,Female\n",
    "erp_loc_a101": "a,b\nKC-1,DE\n",
    "erp_px_cat_g1v2": "a,b,c,d\nAA_BB,Bikes,Road,Yes\n",
}


@pytest.fixture
def csv_dir(spark, tmp_path):
    for name, text in FILES.items():
        (tmp_path / f"{name}.csv").write_text(text)
    spark.conf.set(SOURCE_FORMAT_CONF, "csv")
    yield tmp_path
    spark.conf.unset(SOURCE_FORMAT_CONF)


def test_raw_layer_loads_from_csv_and_a_bad_value_keeps_the_table(spark, csv_dir):
    counts = {r.table_name: r.row_count for r in jobs.load_bronze(spark, str(csv_dir)).collect()}
    assert counts == {name: text.count("\n") - 1 for name, text in FILES.items()}
    assert tuple(spark.table("bronze.crm_cust_info").first()) == (1, " KC1", "Ann", None, "M", "F", dt.date(2024, 1, 2))
    product = spark.table("bronze.crm_prd_info").first()
    assert (product.prd_nm, product.prd_start_dt, product.prd_end_dt) == ('12" wheel', dt.datetime(2024, 1, 2, 10, 30), None)

    (csv_dir / "erp_cust_az12.csv").write_text("a,b,c\nKC2,not a date,Male\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        jobs.load_bronze(spark, str(csv_dir))
    assert spark.table("bronze.erp_cust_az12").first().cid == "NASKC1"


def test_column_figures_and_iso_times(spark, csv_dir):
    times = {
        "2011-07-01": dt.datetime(2011, 7, 1), "2011-07-01T00:00:00": dt.datetime(2011, 7, 1),
        "2011-07-01 10:00:00.123456": dt.datetime(2011, 7, 1, 10, 0, 0, 123456), "2011-07-01T10:05": dt.datetime(2011, 7, 1, 10, 5),
        "2011-07-01T10:00:00Z": dt.datetime(2011, 7, 1, 10),
        "2011-07-01T10:00:00.25+02:00": dt.datetime(2011, 7, 1, 10, 0, 0, 250000), "": None,
    }
    lines = [f"{i},K, N\\\"a ,,r,{time},\n" for i, time in enumerate(times)]
    (csv_dir / "crm_prd_info.csv").write_text("any,header\n" + "".join(lines))
    figures = {(r.table_name, r.column_name): tuple(r)[2:] for r in jobs.load_csv_extracts(spark, str(csv_dir)).collect()}
    found = {r.prd_id: r for r in spark.table("bronze.crm_prd_info").collect()}
    assert [found[i].prd_start_dt for i in range(len(times))] == list(times.values())
    assert {r.prd_nm for r in found.values()} == {' N\\"a '}
    assert figures["crm_prd_info", "prd_start_dt"] == (7, 6, 5)
    assert figures["crm_prd_info", "prd_end_dt"] == (7, 0, 0)
    assert figures["crm_cust_info", "cst_id"] == (2, 2, 1)


@pytest.mark.parametrize("bad", ["1,K,N,1.5,R,,", "1,K,N,5,R,2011-13-01,", "1,K,N,5,R,soon,", "1,K,N,5,R,", "99999999999999999999,K,N,5,R,,"])
def test_a_value_or_row_that_does_not_fit_fails_the_load(spark, csv_dir, bad):
    jobs.load_csv_extracts(spark, str(csv_dir))
    (csv_dir / "crm_prd_info.csv").write_text(f"a,b,c,d,e,f,g\n2,K,N,5,R,,\n{bad}\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        jobs.load_csv_extracts(spark, str(csv_dir))
    assert spark.table("bronze.crm_prd_info").first().prd_id == 7
