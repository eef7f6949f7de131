"""Who orders next month: a logistic model over past customer features.

For every month T of a training span, a customer's features before T are the
input and an order in T is the answer. The month to score comes after all of
them, so nothing dated in or after it can reach a score.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Calendar months before a snapshot whose orders are a feature each.
RECENT_MONTHS = 6
LONG_TERM_MONTHS = 12
TRAINING_MONTHS = 6

#: Customer features that enter the model by their logarithm, and those that enter as they are.
LOGGED = ["order_density", "ltv", "last_month_sessions", "avg_ordering_days", "activity_index", "order_score",
          "unique_drop_cluster_count"]
PLAIN = ["quality_months_prop", "wallet_orders_prop", "is_gold"]


def model_inputs(snapshots: DataFrame, months: DataFrame) -> DataFrame:
    """The customer features that the model uses, with the orders in each of the months before every snapshot month.

    ``months`` has customer_id, month and orders, one row per customer and month.
    ``active`` counts the active months among the last ``LONG_TERM_MONTHS``, ``idle``
    tells how many months ago the latest of them was, and ``ordered`` whether the
    snapshot month itself has an order.
    """
    by_month = months.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "orders"))).alias("by_month"))
    before = [F.try_element_at("by_month", F.add_months("month_start_date", -i)) for i in range(LONG_TERM_MONTHS + 1)]
    past = list(enumerate(before))[1:]
    return snapshots.join(by_month, "customer_id", "left").select(
        "customer_id", "month_start_date", *LOGGED, *PLAIN,
        *[orders.alias(f"before_{i}") for i, orders in past[:RECENT_MONTHS]],
        sum(orders.isNotNull().cast("int") for _, orders in past).alias("active"),
        F.coalesce(*[F.when(orders.isNotNull(), i) for i, orders in past]).alias("idle"),
        before[0].isNotNull().alias("ordered"))


def _inputs() -> dict[str, Column]:
    """Model inputs; counts and sums enter by their logarithm, and a missing feature is 0."""
    def log(name: str) -> Column:
        return F.log1p(F.greatest(F.coalesce(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0)))

    recent = range(1, RECENT_MONTHS + 1)
    streak = reduce(lambda longer, i: F.when(F.col(f"before_{i}") > 0, 1 + longer).otherwise(0),
                    reversed(recent), F.lit(0))
    return {
        **{f"orders_{i}": log(f"before_{i}") for i in recent},
        **{f"active_{i}": F.coalesce(F.col(f"before_{i}") > 0, F.lit(False)) for i in recent},
        "active": F.col("active"), "streak": streak, "idle": F.log(F.coalesce("idle", F.lit(2 * LONG_TERM_MONTHS))),
        **{name: log(name) for name in LOGGED},
        **{name: F.col(name) for name in PLAIN},
    }


def order_propensity(inputs: DataFrame, month: Column) -> DataFrame:
    """(customer_id, month_start_date, score): the chance of an order in ``month`` for every customer with a snapshot then.

    ``inputs`` holds the ``model_inputs`` of the training months and of ``month``; it
    is read several times, so pass a stored table. If no earlier month has a snapshot, there is nothing to learn from, and every score is
    0.5. A span in which all customers or none ordered gives all 1 or all 0.
    """
    keys = ["customer_id", "month_start_date"]
    rows = inputs.select(
        *keys, F.col("ordered").cast("double").alias("label"),
        *[F.coalesce(value.cast("double"), F.lit(0.0)).alias(name) for name, value in _inputs().items()])
    rows = VectorAssembler(inputCols=list(_inputs()), outputCol="features").transform(rows).select(
        *keys, "label", "features")
    known, asked = rows.where(F.col("month_start_date") < month), rows.where(F.col("month_start_date") == month)
    if known.isEmpty():
        return asked.select(*keys, F.lit(0.5).alias("score"))
    model = LogisticRegression(maxIter=60, regParam=1e-4).fit(known)
    return model.transform(asked).select(*keys, vector_to_array("probability")[1].alias("score"))
