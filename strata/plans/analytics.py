"""Analytics over the star: sales trends, customer behaviour and product performance.

Reports aggregate the fact first (partial aggregation inside each task,
then one shuffle on the report's grouping) and join dimension attributes
only onto the aggregated rows, so the large fact never waits on a
dimension join it does not need. Dimension joins go through
``checked_join`` with the dimension's exact row count.
"""

from __future__ import annotations

import datetime as _dt
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import as_date, month_diff, month_start, whole_years
from strata.functions.text import match_key
from strata.operators.joins import Lookup, checked_join, lookup_join, lookups
from strata.operators.keys import Keyed, checkpointed
from strata.operators.ranking import strictly_worse_counts
from strata.operators.topk import top_k_global, top_k_per_group


def _sum0(c: str) -> F.Column:
    """Sum ignoring NULLs, 0 when nothing is summed, as BIGINT."""
    return F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0)).cast("long")


def _dated(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("order_date").isNotNull())


def _buying(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())


def _trend(fact: DataFrame, period: F.Column, name: str) -> DataFrame:
    return _dated(fact).groupBy(period.alias(name)).agg(
        _sum0("sales_amount").alias("total_sales"),
        _sum0("quantity").alias("total_quantity"),
        F.countDistinct("customer_key").alias("total_customers"),
        F.countDistinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("order_lines"),
    )


def sales_by_month(fact: DataFrame) -> DataFrame:
    return _trend(fact, month_start("order_date"), "month")


def sales_by_year(fact: DataFrame) -> DataFrame:
    return _trend(fact, F.year("order_date"), "year")


def running_sales_by_month(fact: DataFrame) -> DataFrame:
    """Monthly sales with running totals; the window runs over one row per month only."""
    monthly = _dated(fact).groupBy(month_start("order_date").alias("month")).agg(
        _sum0("sales_amount").alias("total_sales"), F.avg("price").alias("avg_price")
    )
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "month",
        "total_sales",
        "avg_price",
        F.sum("total_sales").over(upto).cast("long").alias("running_total_sales"),
        F.avg("avg_price").over(upto).alias("running_avg_price"),
    )


def product_yearly_performance(fact: DataFrame, products: Keyed) -> DataFrame:
    """Each product's yearly sales against its average year and against the year before."""
    yearly = (
        fact.filter(F.col("order_date").isNotNull() & F.col("product_key").isNotNull())
        .groupBy("product_key", F.year("order_date").alias("year"))
        .agg(_sum0("sales_amount").alias("sales"))
    )
    per_product = Window.partitionBy("product_key")
    year_before = Window.partitionBy("product_key").orderBy("year").rangeBetween(-1, -1)
    scored = yearly.select(
        "year",
        "product_key",
        "sales",
        F.avg("sales").over(per_product).alias("avg_sales"),
        F.max("sales").over(year_before).alias("prev_year_sales"),
    )
    names = products.df.select("product_key", "product_name")
    named = checked_join(scored, names, "product_key", "left", products.row_count)
    return named.select(
        "year",
        "product_key",
        "product_name",
        "sales",
        "avg_sales",
        (F.col("sales") - F.col("avg_sales")).alias("diff_avg"),
        "prev_year_sales",
        (F.col("sales") - F.col("prev_year_sales")).alias("diff_prev"),
    )


def category_share_of_sales(fact: DataFrame, products: Keyed) -> DataFrame:
    """Each category's sales and share of all sales; unknown products and uncategorised ones share the NULL row."""
    per_product = fact.groupBy("product_key").agg(_sum0("sales_amount").alias("sales"))
    cats = products.df.select("product_key", "category")
    with_cat = checked_join(per_product, cats, "product_key", "left", products.row_count)
    per_cat = with_cat.groupBy("category").agg(_sum0("sales").alias("total_sales"))
    everything = Window.partitionBy()
    grand = F.sum("total_sales").over(everything)
    return per_cat.select(
        "category",
        "total_sales",
        F.when(grand != 0, F.col("total_sales") * 100.0 / grand).alias("share_pct"),
    )


def customer_report(fact: DataFrame, customers: Keyed, as_of: _dt.datetime) -> DataFrame:
    """Per buying customer: orders, spending, products, span, recency, age and averages."""
    today = F.lit(as_date(as_of))
    per_customer = _buying(fact).groupBy("customer_key").agg(
        F.countDistinct("order_number").alias("orders"),
        _sum0("sales_amount").alias("total_sales"),
        _sum0("quantity").alias("total_quantity"),
        F.countDistinct("product_key").alias("products"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    attrs = customers.df.select("customer_key", "customer_number", "first_name", "last_name", "birthdate")
    joined = checked_join(per_customer, attrs, "customer_key", "left", customers.row_count)
    lifespan = month_diff("first_order_date", "last_order_date").cast("int")
    return joined.select(
        "customer_key",
        "customer_number",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        whole_years("birthdate", today).alias("age"),
        "orders",
        "total_sales",
        "total_quantity",
        "products",
        "first_order_date",
        "last_order_date",
        lifespan.alias("lifespan_months"),
        month_diff("last_order_date", today).cast("int").alias("recency_months"),
        (F.col("total_sales") / F.col("orders")).alias("avg_order_value"),
        F.when(lifespan == 0, F.col("total_sales").cast("double"))
        .otherwise(F.col("total_sales") / lifespan)
        .alias("avg_monthly_spend"),
    )


def product_report(fact: DataFrame, products: Keyed, as_of: _dt.datetime) -> DataFrame:
    """Per sold product: orders, customers, revenue, quantity, span, recency and average prices."""
    today = F.lit(as_date(as_of))
    sold = fact.filter(F.col("order_date").isNotNull() & F.col("product_key").isNotNull())
    unit = F.when(
        F.col("sales_amount").isNotNull() & (F.col("quantity") > 0), F.col("sales_amount") / F.col("quantity")
    )
    per_product = sold.groupBy("product_key").agg(
        F.countDistinct("order_number").alias("orders"),
        F.countDistinct("customer_key").alias("customers"),
        _sum0("sales_amount").alias("total_sales"),
        _sum0("quantity").alias("total_quantity"),
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
        F.avg(unit).alias("avg_selling_price"),
    )
    attrs = products.df.select("product_key", "product_name", "category", "subcategory", "cost")
    joined = checked_join(per_product, attrs, "product_key", "left", products.row_count)
    return joined.select(
        "product_key",
        "product_name",
        "category",
        "subcategory",
        "cost",
        "orders",
        "customers",
        "total_sales",
        "total_quantity",
        "first_sale_date",
        "last_sale_date",
        month_diff("first_sale_date", "last_sale_date").cast("int").alias("lifespan_months"),
        month_diff("last_sale_date", today).cast("int").alias("recency_months"),
        "avg_selling_price",
        (F.col("total_sales") / F.col("orders")).alias("avg_order_revenue"),
    )


def top_products_by_category(fact: DataFrame, products: Keyed, k: int = 5) -> DataFrame:
    """The k best-selling products of each category by revenue, ties included."""
    per_product = fact.filter(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        _sum0("sales_amount").alias("total_sales")
    )
    attrs = products.df.select("product_key", "product_name", "category")
    named = checked_join(per_product, attrs, "product_key", "left", products.row_count)
    top = top_k_per_group(named, "category", "total_sales", k, rank_col="sales_rank")
    return top.select("category", "product_key", "product_name", "total_sales", "sales_rank")


def top_customers_by_revenue(fact: DataFrame, customers: Keyed, k: int = 10) -> DataFrame:
    """The k customers with the highest revenue, ties included."""
    # Materialised once: finding the k-th value and selecting the rows both read the sums.
    per_customer = checkpointed(fact.filter(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        _sum0("sales_amount").alias("total_sales")
    ))
    top = top_k_global(per_customer, "total_sales", k, rank_col="sales_rank")
    attrs = customers.df.select("customer_key", "customer_number", "first_name", "last_name", "country")
    wanted = checked_join(attrs, top.select("customer_key"), "customer_key", "left_semi")
    named = checked_join(top, wanted, "customer_key", "left")
    return named.select(
        "customer_key", "customer_number", "first_name", "last_name", "country", "total_sales", "sales_rank"
    )


def customers_by_country(customers: DataFrame) -> DataFrame:
    return customers.groupBy("country").agg(F.countDistinct("customer_id").alias("customers"))


def sales_by_country_year(fact: DataFrame, customers: Keyed) -> DataFrame:
    """Sales, customers and orders per customer country and order year.

    The fact is first reduced to one row per (customer, year, order). Countries
    are looked up for these rows, unless the fact brings them along.
    """
    known = [c for c in fact.columns if c == "country"]
    located = _dated(fact).groupBy("customer_key", F.year("order_date").alias("year"), "order_number", *known).agg(
        _sum0("sales_amount").alias("sales")
    )
    if not known:
        countries = customers.df.select(F.col("customer_key").alias("_dim_customer_key"), "country")
        located = lookup_join(located, countries, "customer_key", "_dim_customer_key", "left", customers.row_count)
    return located.groupBy("country", "year").agg(
        _sum0("sales").alias("total_sales"),
        F.countDistinct("customer_key").alias("customers"),
        F.countDistinct("order_number").alias("orders"),
    )


def new_customers_by_month(fact: DataFrame) -> DataFrame:
    firsts = _buying(fact).groupBy("customer_key").agg(F.min("order_date").alias("first_order"))
    return firsts.groupBy(month_start("first_order").alias("month")).agg(F.count(F.lit(1)).alias("new_customers"))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Per first-order cohort and months since, the active customers and the cohort's retention."""
    active = _buying(fact).select("customer_key", month_start("order_date").alias("month")).distinct()
    with_cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_key")))
    per_cell = with_cohort.groupBy("cohort_month", month_diff("cohort_month", "month").cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = per_cell.filter(F.col("months_since") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    joined = per_cell.join(sizes, "cohort_month", "inner")
    return joined.select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def shipping_lead_times(sales: DataFrame) -> DataFrame:
    """Per order year: lines, shipped lines, order-to-ship days and lines shipped after their due date."""
    days = F.datediff("sls_ship_dt", "sls_order_dt")
    late = F.col("sls_ship_dt") > F.col("sls_due_dt")
    return (
        sales.filter(F.col("sls_order_dt").isNotNull())
        .groupBy(F.year("sls_order_dt").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("sls_ship_dt").alias("shipped_lines"),
            F.avg(days).alias("avg_ship_days"),
            F.min(days).cast("int").alias("min_ship_days"),
            F.max(days).cast("int").alias("max_ship_days"),
            F.count(F.when(late, 1)).alias("late_lines"),
        )
    )


def order_size_distribution(sales: DataFrame) -> DataFrame:
    per_order = sales.groupBy("sls_ord_num").agg(
        F.count(F.lit(1)).alias("lines_per_order"), _sum0("sls_sales").alias("order_sales")
    )
    return per_order.groupBy("lines_per_order").agg(
        F.count(F.lit(1)).alias("orders"), _sum0("order_sales").alias("total_sales")
    )


PAIR_BLOCK_ITEMS = 256


def product_pairs_bought_together(sales: DataFrame, min_orders: int = 2, block_items: int = PAIR_BLOCK_ITEMS) -> DataFrame:
    """Pairs of distinct products in the same order, with the number of orders containing both.

    Exact pruning first: a product in fewer than ``min_orders`` orders can be
    in no qualifying pair, and an order left with one product has no pair.
    The products of an order are then hashed into ``ceil(items / block_items)``
    blocks, and the self-join runs per (order, block i, block j) with i <= j:
    a huge order's pairs are produced by many tasks of about
    ``block_items**2`` pairs each, while a normal order is one block. A pair
    inside one block is taken as (smaller, larger); across blocks the two
    products differ by construction, so every unordered pair is counted once.
    """
    items = sales.select("sls_ord_num", match_key("sls_prd_key").alias("product")).distinct()
    frequent = items.groupBy("product").agg(F.count(F.lit(1)).alias("_orders")).filter(
        F.col("_orders") >= min_orders
    )
    kept = items.join(frequent.select("product"), "product", "left_semi")
    sizes = kept.groupBy("sls_ord_num").agg(F.count(F.lit(1)).alias("_items")).filter(F.col("_items") >= 2)
    blocks = sizes.select("sls_ord_num", F.ceil(F.col("_items") / F.lit(block_items)).cast("int").alias("_blocks"))
    basket = kept.join(blocks, "sls_ord_num", "inner").withColumn(
        "_block", F.pmod(F.xxhash64("product"), F.col("_blocks")).cast("int")
    )
    others = F.sequence(F.lit(0), F.col("_blocks") - 1)
    a = basket.select(
        "sls_ord_num", F.col("product").alias("product_a"), F.col("_block").alias("_i"),
        F.explode(F.filter(others, lambda j: j >= F.col("_block"))).alias("_j"),
    )
    b = basket.select(
        "sls_ord_num", F.col("product").alias("product_b"), F.col("_block").alias("_j"),
        F.explode(F.filter(others, lambda i: i <= F.col("_block"))).alias("_i"),
    )
    joined = a.join(b, ["sls_ord_num", "_i", "_j"], "inner")
    distinct_pair = ((F.col("_i") < F.col("_j")) | (F.col("product_a") < F.col("product_b")))
    pairs = joined.filter(distinct_pair).select(
        F.least("product_a", "product_b").alias("product_a"), F.greatest("product_a", "product_b").alias("product_b")
    )
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")).filter(
        F.col("orders") >= min_orders
    )


def customer_order_gaps(sales: DataFrame) -> DataFrame:
    """Per customer id with two or more order dates: date count, mean and longest gap in days."""
    dates = sales.filter(F.col("sls_order_dt").isNotNull()).select("sls_cust_id", "sls_order_dt").distinct()
    w = Window.partitionBy("sls_cust_id").orderBy("sls_order_dt")
    gaps = dates.withColumn("gap", F.datediff("sls_order_dt", F.lag("sls_order_dt").over(w)))
    per = gaps.groupBy("sls_cust_id").agg(
        F.count(F.lit(1)).alias("order_dates"),
        F.max("gap").cast("int").alias("max_gap_days"),
        F.datediff(F.max("sls_order_dt"), F.min("sls_order_dt")).alias("_span"),
    )
    return per.filter(F.col("order_dates") >= 2).select(
        "sls_cust_id",
        "order_dates",
        (F.col("_span") / (F.col("order_dates") - 1)).alias("avg_gap_days"),
        "max_gap_days",
    )


def product_cost_history(versions: DataFrame) -> DataFrame:
    """Each product version's cost beside the previous version's (NULL costs count as 0)."""
    cost = F.coalesce(F.col("prd_cost"), F.lit(0))
    prev = F.when(F.col("version") > 1, F.coalesce(F.col("prev_prd_cost"), F.lit(0)))
    return versions.select(
        "prd_id",
        F.substring("prd_key", 7, 2147483647).alias("product_number"),
        F.col("prd_start_dt").cast("date").alias("start_date"),
        cost.alias("cost"),
        F.col("version").cast("int").alias("version"),
        prev.cast("int").alias("prev_cost"),
        (cost - prev).cast("int").alias("cost_change"),
    )


def sales_by_age_band_gender(fact: DataFrame, customers: Keyed, as_of: _dt.datetime) -> DataFrame:
    """Sales and customers by ten-year age band (at the run date) and gender."""
    per_customer = fact.filter(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        _sum0("sales_amount").alias("sales")
    )
    attrs = customers.df.select("customer_key", "birthdate", "gender")
    joined = checked_join(per_customer, attrs, "customer_key", "inner", customers.row_count)
    age = whole_years("birthdate", F.lit(as_date(as_of)))
    band = (F.floor(age / 10) * 10).cast("int")
    return joined.groupBy(band.alias("age_band"), "gender").agg(
        F.countDistinct("customer_key").alias("customers"), _sum0("sales").alias("total_sales")
    )


def repeat_purchase_rate(fact: DataFrame) -> DataFrame:
    per = _buying(fact).groupBy(F.year("order_date").alias("year"), "customer_key").agg(
        F.countDistinct("order_number").alias("_orders")
    )
    return per.groupBy("year").agg(
        F.count(F.lit(1)).alias("customers"), F.count(F.when(F.col("_orders") >= 2, 1)).alias("repeat_customers")
    ).withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def customer_measures(fact: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Recency in days, frequency in orders and monetary value per buying customer."""
    return _buying(fact).groupBy("customer_key").agg(
        F.datediff(F.lit(as_date(as_of)), F.max("order_date")).alias("recency_days"),
        F.countDistinct("order_number").alias("frequency"),
        _sum0("sales_amount").alias("monetary"),
    )


def rfm_scores(fact: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Recency, frequency and monetary scores 1..5: 1 + floor(5 * customers strictly worse / customers)."""
    # Materialised once: each score ranks the same measures.
    measures = checkpointed(customer_measures(fact, as_of))
    scored = measures
    for value, score, worse_is_larger in (
        ("recency_days", "r_score", True),
        ("frequency", "f_score", False),
        ("monetary", "m_score", False),
    ):
        worse, total = strictly_worse_counts(measures, value, "_worse", worse_is_larger)
        bucket = (F.lit(1) + F.floor(F.col("_worse") * 5 / F.lit(max(total, 1)))).cast("int")
        # Many customers share a frequency or an amount, so the value is a hot key.
        scores = worse.select(F.col(value).alias(f"_{value}"), bucket.alias(score))
        scored = lookup_join(scored, scores, value, f"_{value}", "left").drop(f"_{value}")
    return scored.select(
        "customer_key", F.col("recency_days").cast("int").alias("recency_days"), "frequency", "monetary",
        "r_score", "f_score", "m_score",
    )


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per month (relative standard deviation ``rsd``)."""
    return _buying(fact).groupBy(month_start("order_date").alias("month")).agg(
        F.approx_count_distinct("customer_key", rsd).alias("approx_customers")
    )


def approx_order_value_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of order values per order year (rank error 1/accuracy)."""
    orders = sales.groupBy("sls_ord_num").agg(
        _sum0("sls_sales").alias("value"), F.min("sls_order_dt").alias("first_date")
    )
    dated = orders.filter(F.col("first_date").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    per_year = dated.groupBy(F.year("first_date").alias("year")).agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return per_year.select(
        "year", "orders", F.col("_q")[0].cast("long").alias("median_value"), F.col("_q")[1].cast("long").alias("p90_value")
    )


def frequent_products(sales: DataFrame, support: float = 0.01) -> DataFrame:
    """Products on at least ``support`` of all order lines, with their line counts.

    Counts are exact: a per-product count is a partial aggregation whose
    shuffle carries one row per product per task, which is cheaper than a
    sketch and meets any error bound.
    """
    per_product = checkpointed(sales.groupBy(match_key("sls_prd_key").alias("product")).agg(
        F.count(F.lit(1)).alias("approx_lines")
    ))
    total = per_product.agg(F.coalesce(F.sum("approx_lines"), F.lit(0))).first()[0]
    return per_product.filter(F.col("approx_lines") >= F.lit(support * total))


def product_margin_by_year(fact: DataFrame, products: Keyed) -> DataFrame:
    """Per product and order year: revenue, quantity, cost of goods at the product's unit cost, and margin.

    The unit cost is the dimension's (current version's) cost; lines without
    a product or an order date are left out.
    """
    yearly = (
        fact.filter(F.col("order_date").isNotNull() & F.col("product_key").isNotNull())
        .groupBy("product_key", F.year("order_date").alias("year"))
        .agg(_sum0("sales_amount").alias("revenue"), _sum0("quantity").alias("quantity"))
    )
    costs = products.df.select("product_key", "product_name", "cost")
    joined = checked_join(yearly, costs, "product_key", "left", products.row_count)
    cogs = (F.col("quantity") * F.col("cost")).cast("long")
    margin = F.col("revenue") - cogs
    return joined.select(
        "year",
        "product_key",
        "product_name",
        "revenue",
        "quantity",
        F.col("cost").alias("unit_cost"),
        cogs.alias("cost_of_goods"),
        margin.alias("margin"),
        F.when(F.col("revenue") != 0, margin * 100.0 / F.col("revenue")).alias("margin_pct"),
    )


def sales_by_category_month(fact: DataFrame, products: Keyed) -> DataFrame:
    """Monthly sales, quantity and orders per product category and subcategory.

    Lines of unknown or uncategorised products fall under NULL category and
    subcategory. Each line looks up its category through the dimension's
    key projection (size-checked), then one aggregation gives all three
    measures.
    """
    cats = products.df.select("product_key", "category", "subcategory")
    lines = _dated(fact).select(month_start("order_date").alias("month"), "product_key", "order_number", "sales_amount", "quantity")
    cats = cats.withColumnRenamed("product_key", "_dim_product_key")
    joined = lookup_join(lines, cats, "product_key", "_dim_product_key", "left", products.row_count)
    return joined.groupBy("month", "category", "subcategory").agg(
        _sum0("sales_amount").alias("total_sales"),
        _sum0("quantity").alias("total_quantity"),
        F.countDistinct("order_number").alias("orders"),
    )


def margin_at_order_date(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per product number and order year: revenue and cost of goods at the cost valid on each order date.

    A version is valid from its start date to its derived end date (open
    when current). Sales are first reduced to one row per (product number,
    order date), so the range lookup joins versions to distinct days, not
    lines; each number has only a few versions, so the equi-join on the
    number followed by the date-range filter stays small. When several
    versions are valid on a day (a number under two category codes), the
    latest start wins, then the smallest version id. Quantity sold on days
    without a valid version and its revenue are reported as ``uncosted_quantity``
    and ``uncosted_revenue`` and don't count towards the margin; lines without an order date are left out.
    """
    daily = checkpointed(
        sales.filter(F.col("sls_order_dt").isNotNull())
        .groupBy(match_key("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("order_date"))
        .agg(_sum0("sls_sales").alias("revenue"), _sum0("sls_quantity").alias("quantity"))
    )
    versions = products.select(
        match_key("prd_key").alias("product_number"), "prd_id", "prd_cost", "prd_start_dt", "prd_end_dt"
    )
    valid = (F.col("order_date") >= F.col("prd_start_dt")) & (
        F.col("prd_end_dt").isNull() | (F.col("order_date") <= F.col("prd_end_dt"))
    )
    latest_first = F.struct(F.datediff(F.lit(_dt.date(9999, 12, 31)), F.col("prd_start_dt")), F.col("prd_id"))
    costs = (
        daily.select("product_number", "order_date")
        .join(versions, "product_number", "inner")
        .filter(valid)
        .groupBy("product_number", "order_date")
        .agg(F.min_by("prd_cost", latest_first).alias("unit_cost"))
    )
    costed = daily.join(costs, ["product_number", "order_date"], "left")
    per_year = costed.groupBy("product_number", F.year("order_date").alias("year")).agg(
        _sum0("revenue").alias("revenue"),
        _sum0("quantity").alias("quantity"),
        F.coalesce(F.sum(F.when(F.col("unit_cost").isNull(), F.col("quantity"))), F.lit(0)).cast("long").alias("uncosted_quantity"),
        F.coalesce(F.sum(F.when(F.col("unit_cost").isNull(), F.col("revenue"))), F.lit(0)).cast("long").alias("uncosted_revenue"),
        F.coalesce(F.sum(F.col("quantity") * F.col("unit_cost")), F.lit(0)).cast("long").alias("cost_of_goods"),
    )
    return per_year.withColumn("margin", F.col("revenue") - F.col("uncosted_revenue") - F.col("cost_of_goods"))


def _cube_cells(groups: F.Column) -> F.Column:
    """The distinct cells, totals included, that any of ``groups`` of year, country and category counts in."""
    columns = (("year", "all_years"), ("country", "all_countries"), ("category", "all_categories"))

    def cells(totals: tuple[bool, ...]) -> F.Column:
        return F.array_distinct(F.transform(groups, lambda group: F.struct(
            *(F.when(F.lit(not total), group[name]).alias(name) for (name, _), total in zip(columns, totals, strict=True)),
            *(F.lit(total).alias(flag) for (_, flag), total in zip(columns, totals, strict=True)),
        )))

    return F.concat(*map(cells, product((False, True), repeat=3)))


def _distinct_per_cell(lines: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct ``key`` per cube cell. Keys found in the same groups are counted together before they meet the totals."""
    groups = F.sort_array(F.collect_set(F.struct("year", "country", "category")))
    found = lines.filter(F.col(key).isNotNull()).groupBy(key).agg(groups.alias("groups"))
    alike = found.groupBy("groups").agg(F.count(F.lit(1)).alias(name))
    return alike.select(F.inline(_cube_cells(F.col("groups"))), name)


def sales_cube(fact: DataFrame, customers: Keyed, products: Keyed) -> DataFrame:
    """Sales by order year, customer country and product category, with every subtotal and the grand total.

    An unknown year, country or category is a group of its own; the ``all_``
    columns tell it from a total over the column. Only sums per group and counts
    of orders and customers with equal groups are added up to totals, so no line
    is copied for them.
    """
    countries = customers.df.select(F.col("customer_key").alias("_customer_key"), "country")
    categories = products.df.select(F.col("product_key").alias("_product_key"), "category")
    sold = fact.select("order_number", "customer_key", "product_key", F.year("order_date").alias("year"), "sales_amount", "quantity")
    # Materialised once: the sums and both counts read the same lines.
    lines = checkpointed(lookups(sold, [
        Lookup(countries, "customer_key", "_customer_key", customers.row_count),
        Lookup(categories, "product_key", "_product_key", products.row_count),
    ]).drop("_customer_key", "_product_key", "product_key"))
    sums = lines.groupBy("year", "country", "category").agg(
        _sum0("sales_amount").alias("total_sales"), _sum0("quantity").alias("total_quantity")
    ).select(F.inline(_cube_cells(F.array(F.struct("year", "country", "category")))), "total_sales", "total_quantity")
    orders = _distinct_per_cell(lines, "order_number", "orders")
    buyers = _distinct_per_cell(lines, "customer_key", "customers")
    measures = sums.unionByName(orders, allowMissingColumns=True).unionByName(buyers, allowMissingColumns=True)
    return measures.groupBy("year", "country", "category", "all_years", "all_countries", "all_categories").agg(
        *(_sum0(measure).alias(measure) for measure in ("total_sales", "total_quantity", "orders", "customers"))
    )


def sales_change_drivers(fact: DataFrame, products: Keyed) -> DataFrame:
    """Why each category's sales differ from the year before: volume, prices, new products and lost ones.

    Only years whose previous year also has sales are compared. For a product
    sold in both years, the change in quantity counts at the old price, and the
    rest is the price effect; without an old quantity there is no old price, and
    the whole change is. Lines are summed per product and year first; each sum
    then stands in two comparisons, as a year and as the year before.
    """
    yearly = _dated(fact).filter("product_key IS NOT NULL").groupBy("product_key", F.year("order_date").alias("in_year")).agg(
        _sum0("sales_amount").alias("amount"), _sum0("quantity").alias("units")
    )
    nothing = F.lit(None).cast("long")
    sides = F.array(
        F.struct(F.col("in_year").alias("year"), F.col("amount").alias("s"), F.col("units").alias("q"), nothing.alias("s0"), nothing.alias("q0")),
        F.struct((F.col("in_year") + 1).alias("year"), nothing.alias("s"), nothing.alias("q"), F.col("amount").alias("s0"), F.col("units").alias("q0")),
    )
    compared = yearly.select("product_key", F.inline(sides)).groupBy("product_key", "year").agg(
        *(F.max(c).alias(c) for c in ("s", "q", "s0", "q0"))
    )
    categories = products.df.select(F.col("product_key").alias("_product_key"), "category")
    filed = lookup_join(compared, categories, "product_key", "_product_key", right_rows=products.row_count)
    sold, sold_before = F.col("s").isNotNull(), F.col("s0").isNotNull()
    both = sold & sold_before
    at_old_price = F.col("s0").cast("double") / F.when(F.col("q0") > 0, F.col("q0"))
    volume = F.coalesce((F.col("q") - F.col("q0")) * at_old_price, F.lit(0.0))
    price = F.coalesce(F.col("s") - F.col("q") * at_old_price, (F.col("s") - F.col("s0")).cast("double"))

    def total(value: F.Column, where: F.Column, zero: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(where, value)), zero)

    none = F.lit(0).cast("long")
    changes = filed.groupBy("year", "category").agg(
        total(F.col("s"), sold, none).alias("sales"),
        total(F.col("s0"), sold_before, none).alias("prev_sales"),
        total(F.col("s"), ~sold_before, none).alias("new_products"),
        total(-F.col("s0"), ~sold, none).alias("lost_products"),
        total(volume, both, F.lit(0.0)).alias("volume_effect"),
        total(price, both, F.lit(0.0)).alias("price_effect"),
        F.max(sold).alias("_sold"), F.max(sold_before).alias("_sold_before"),
    )
    # One row per category and year is left; a window over a year's categories tells whether both years have sales.
    year = Window.partitionBy("year")
    return (
        changes.withColumn("_both", F.max("_sold").over(year) & F.max("_sold_before").over(year))
        .filter("_both").drop("_sold", "_sold_before", "_both")
    )
