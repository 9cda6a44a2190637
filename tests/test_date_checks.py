"""The check of order dates stays small enough for the JVM to compile."""

import re

from strata.plans import quality, silver

from conftest import AS_OF


def test_date_order_check_is_compiled(spark, capsys):
    rows = [("SO1", "P", 1, 20240302, 20240301, 20240310, 1, 1, 1), ("SO2", "P", 1, 20240229, 20240301, 20230229, 1, 1, 1)]
    schema = (
        "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, sls_due_dt int, "
        "sls_sales int, sls_quantity int, sls_price int"
    )
    late = quality.check_sales_date_order(silver.silver_sales(spark.createDataFrame(rows, schema), AS_OF))
    assert [r.sls_ord_num for r in late.collect()] == ["SO1"]
    late.explain(mode="codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # bytes; HotSpot only interprets longer methods
