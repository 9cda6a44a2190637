"""Property tests: column rules against plain-Python versions on generated values."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.functions.cleanse import repair_price, repair_sales
from strata.functions.dates import parse_int_date


def python_int_date(v):
    if v is None or v == 0 or len(str(v)) != 8:
        return None
    try:
        return dt.datetime.strptime(str(v), "%Y%m%d").date()
    except ValueError:
        return None


dates = st.one_of(
    st.none(),
    st.integers(min_value=-(2**31), max_value=2**31 - 1),
    st.integers(min_value=10000000, max_value=99999999),
    st.builds(lambda y, m, d: y * 10000 + m * 100 + d, st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32)),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(dates, min_size=1, max_size=300))
def test_parse_int_date_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d int")
    got = [r.x for r in df.select(parse_int_date("d").alias("x")).collect()]
    assert got == [python_int_date(v) for v in values]


def python_repair(s, q, p):
    expected = None if q is None or p is None else q * abs(p)
    sales = expected if (s is None or s <= 0 or (expected is not None and s != expected)) else s
    if p is None or p <= 0:
        price = None if (s is None or not q) else int(s / q)
    else:
        price = p
    return sales, price


small = st.one_of(st.none(), st.integers(-50, 50))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(small, small, small), min_size=1, max_size=300))
def test_sales_repair_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "s int, q int, p int")
    got = [(r.s2, r.p2) for r in df.select(repair_sales("s", "q", "p").alias("s2"), repair_price("s", "q", "p").alias("p2")).collect()]
    assert got == [python_repair(*r) for r in rows]
