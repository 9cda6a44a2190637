"""The sales cube against Spark's own CUBE, on made-up lines."""

import datetime as dt

from strata.operators.keys import Keyed
from strata.plans import analytics

from support import assert_same_rows, rows_of_spark


def test_cube_equals_plain_sql_without_copying_lines(spark):
    days = [dt.date(2023, 5, 1), dt.date(2024, 5, 1), None]
    rows = [
        (f"SO{i % 23}" if i % 19 else None, i % 5 or None, i % 7 or None, days[i % 3], i if i % 4 else None, i % 6)
        for i in range(120)
    ]
    fact = spark.createDataFrame(
        rows + rows[:9], "order_number string, product_key long, customer_key long, order_date date, sales_amount int, quantity int"
    )
    countries = [(1, "France"), (2, "france"), (3, None), (4, "France"), (5, "Japan"), (6, "")]
    customers = spark.createDataFrame(countries, "customer_key long, country string")
    products = spark.createDataFrame([(1, "Bikes"), (2, "Bikes"), (3, None), (4, "Gear")], "product_key long, category string")
    cube = analytics.sales_cube(fact, Keyed(customers, 6), Keyed(products, 4))

    expected = spark.sql(
        """SELECT year, country, category, grouping(year) = 1, grouping(country) = 1, grouping(category) = 1,
                  coalesce(sum(sales_amount), 0), coalesce(sum(quantity), 0), count(DISTINCT order_number), count(DISTINCT customer_key)
           FROM (SELECT *, year(order_date) AS year FROM {fact} LEFT JOIN {customers} USING (customer_key) LEFT JOIN {products} USING (product_key))
           GROUP BY CUBE (year, country, category)""",
        fact=fact, customers=customers, products=products,
    )
    assert_same_rows(rows_of_spark(cube), rows_of_spark(expected))
    assert "Expand" not in cube._jdf.queryExecution().optimizedPlan().toString()
