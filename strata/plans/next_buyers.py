"""Which customers will order in the coming three months.

A customer's rhythm up to a day is described by a few numbers on a
logarithmic grid: days since the last order and since the first, and ordering
days ever, in the last year and in the last three months. The classifier learns
from the four quarters before the day of the prediction: the rhythm at the start
of each, and whether an order followed.

Customers with the same grid values form one training row with their number as
weight. That table has a fixed bound however many customers there are, and the
same sales give the same probabilities whatever the files they come in.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.keys import checkpointed

MONTHS = 3
LEARNED_QUARTERS = 4
FEATURES = ("since_last", "since_first", "days", "days_in_year", "days_in_quarter")


def ordering_rhythm(days: DataFrame, as_of: _dt.date, quarters: int) -> DataFrame:
    """Per customer and quarter back (0: the one from ``as_of``), the features at its start and whether an order followed."""
    starts = F.sequence(F.lit(0), F.lit(quarters))
    seen = days.select("customer_key", "order_date", F.explode(starts).alias("back")).withColumn(
        "start", F.add_months(F.lit(as_of), -MONTHS * F.col("back"))
    )
    before = F.col("order_date") < F.col("start")
    age = F.when(before, F.datediff("start", "order_date"))
    follows = ~before & (F.col("order_date") < F.add_months("start", MONTHS))
    measures = {
        "since_last": F.min(age), "since_first": F.max(age), "days": F.count(age),
        "days_in_year": F.count(F.when(age <= 365, 1)), "days_in_quarter": F.count(F.when(age <= 91, 1)),
    }
    rhythm = seen.groupBy("customer_key", "back").agg(
        F.coalesce(F.max(follows), F.lit(False)).alias("ordered"), *(m.alias(name) for name, m in measures.items())
    ).filter(F.col("days") > 0)
    grid = [F.round(2 * F.log2(F.col(name) + 1)).cast("int").alias(name) for name in FEATURES]
    return rhythm.select("customer_key", "back", "ordered", *grid)


def predict_buyers(fact: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per customer with an order before ``as_of``: the chance of an order in the three months from then, and whether one came.

    Orders from ``as_of`` on only decide ``ordered``.
    """
    bought = fact.filter(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    days = checkpointed(bought.select("customer_key", "order_date").distinct())
    rhythm = checkpointed(ordering_rhythm(days, as_of, LEARNED_QUARTERS))
    groups = rhythm.filter(F.col("back") > 0).groupBy(*FEATURES, "ordered").agg(F.count(F.lit(1)).cast("double").alias("customers"))
    # Sorted into one partition: sums in a fixed order give the same model every time. The table is bounded by the grid.
    groups = checkpointed(groups.coalesce(1).sortWithinPartitions(*FEATURES, "ordered"))
    outcomes = {row.ordered: row.customers for row in groups.groupBy("ordered").agg(F.sum("customers").alias("customers")).collect()}
    current = rhythm.filter(F.col("back") == 0)
    if len(outcomes) < 2:
        # Nothing to tell apart: everybody gets the overall chance.
        chance = (outcomes.get(True, 0.0) + 1) / (sum(outcomes.values()) + 2)
        return current.select("customer_key", F.lit(chance).alias("probability"), "ordered")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    training = assembler.transform(groups.withColumn("label", F.col("ordered").cast("double")))
    model = LogisticRegression(weightCol="customers", regParam=1e-4, maxIter=200).fit(training)
    scored = model.transform(assembler.transform(current))
    return scored.select("customer_key", vector_to_array("probability")[1].alias("probability"), "ordered")
