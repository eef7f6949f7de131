"""Feature snapshots of many months from one pass over the orders.

A customer's features change only in months in which the customer orders. So the
orders are first summed up by customer and month; windows then carry each
customer's state from one active month to the next, and every state serves all
snapshots up to the next active month. The work hardly depends on the number of
snapshots, while taking each by itself would read all earlier orders again.

Every piece of the state has a bounded size, however many orders a customer has:
running sums, the latest orders of a month, and counts by distinct value. A
running mode needs no more than the largest running count seen so far, since
these counts never fall.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, LifecycleConfig
from cohortlens.functions.dates import tenure_periods
from cohortlens.operators.relational import one_row_per_key
from cohortlens.plans.features import CLUSTER_COLUMNS, FEATURE_ORDER, VEHICLE_COLUMNS

PROFILES = {**CLUSTER_COLUMNS, **VEHICLE_COLUMNS}
GAP = "days_gap_betw_orders"
VALUES = [*PROFILES, GAP]


def _month(day: str) -> Column:
    return F.trunc(day, "month").alias("month")


def orders_by_month(orders: DataFrame) -> DataFrame:
    """Distinct orders with their month, dealt out by customer and month.

    Copies of an order share both, so one shuffle serves to drop them and to sum up
    months. Even a very large account is spread over as many tasks as it has months.
    """
    dealt = orders.withColumn("month", F.trunc("order_date", "month")).repartition("customer_id", "month")
    return one_row_per_key(dealt, ["customer_id", "month", "order_id"])


def _month_totals(orders: DataFrame, config: LifecycleConfig) -> DataFrame:
    """Per customer and month: totals, and the last orders, as many as the recency features look at."""
    last = Window.partitionBy("customer_id", "month").orderBy(F.desc("order_date"), F.desc("order_id"))
    wallet = F.coalesce(F.col("payment_type") == config.wallet_payment_type, F.lit(False))
    recent = F.struct("order_date", "order_id", "driver_rating", "discount")
    return orders.withColumn("rank", F.row_number().over(last)).groupBy("customer_id", "month").agg(
        F.count("*").alias("orders"), F.sum("travel_fare").alias("fare"), F.count_if(wallet).alias("wallet"),
        F.collect_list(F.when(F.col("rank") <= config.recent_orders, recent)).alias("latest"))


def _value_counts(orders: DataFrame) -> DataFrame:
    """Per customer and month: how often each value of the profile columns and day gaps occurs; ``feature`` is the column's place."""
    return orders.select("customer_id", "month", F.explode(F.array(*[
        F.struct(F.lit(i).alias("feature"), F.col(c).cast("int").alias("value")) for i, c in enumerate(VALUES)
    ])).alias("kv")).select("customer_id", "month", "kv.*").where(F.col("value").isNotNull()).groupBy(
        "customer_id", "month", "feature", "value").agg(F.count("*").alias("n"))


def _months(orders: DataFrame, config: LifecycleConfig) -> DataFrame:
    """Per customer and month: totals, last orders, new values and leading value of each profile column, and day gaps.

    Totals and counts of values go through one shuffle by customer, which all later steps share.
    """
    rows = _month_totals(orders, config).unionByName(_value_counts(orders), allowMissingColumns=True).repartition("customer_id")
    seen = Window.partitionBy("customer_id", "feature", "value").orderBy("month")
    rows = rows.withColumns({"so_far": F.sum("n").over(seen), "is_new": F.row_number().over(seen) == 1})
    of = {c: F.col("feature") == i for i, c in enumerate(VALUES)}
    return rows.groupBy("customer_id", "month").agg(
        *[F.any_value(c, True).alias(c) for c in ("orders", "fare", "wallet", "latest")],
        *[F.count_if(of[c] & F.col("is_new")).alias(f"new_{c}") for c in PROFILES],
        *[F.max(F.when(of[c], F.struct("so_far", (-F.col("value").cast("long")).alias("value")))).alias(f"top_{c}") for c in PROFILES],
        F.collect_list(F.when(of[GAP], F.struct(F.col("value").cast("long").alias("value"), "n"))).alias("gaps"))


def _median(counts: Column) -> Column:
    """The interpolated median of an array of (value, n); null if it is empty."""
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda n, x: n + x["n"])

    def value_at(rank: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("value"))
        return F.aggregate(F.array_sort(counts), start, lambda s, x: F.struct(
            (s["n"] + x["n"]).alias("n"), F.when(s["n"] <= rank, x["value"]).otherwise(s["value"]).alias("value")))["value"]

    low, high = value_at(F.floor((total - 1) / 2)), value_at(F.floor(total / 2))
    return F.when(total > 0, low + (high - low) * 0.5)


def order_states(orders: DataFrame, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per customer and active month: the order features as they stand after it, and the next active month.

    ``orders`` comes from ``orders_by_month``; it is read twice, so pass a stored table.
    """
    keys = ["customer_id", "month"]
    months = _months(orders, config)
    each = Window.partitionBy("customer_id").orderBy("month")
    past = each.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    few = each.rowsBetween(1 - config.recent_orders, Window.currentRow)  # an active month has an order at least
    state = months.select(
        *keys, F.lead("month").over(each).alias("next_month"),
        F.coalesce(F.sum("fare").over(past), F.lit(0.0)).alias("ltv"),
        F.sum("orders").over(past).alias("all_orders"),
        F.count("*").over(past).alias("active_months"),
        F.sum("wallet").over(past).alias("wallet"),
        F.sum((F.col("orders") >= config.heavy_min_orders).cast("long")).over(past).alias("heavy"),
        sum(F.lag("orders", i, 0).over(each) * weight for i, weight in enumerate(config.order_score_weights)
            ).cast("long").alias("order_score"),
        *[F.coalesce(F.sum(f"new_{c}").over(past), F.lit(0)).alias(count) for c, (count, _) in PROFILES.items()],
        *[(-F.max(f"top_{c}").over(past)["value"]).cast("int").alias(mode) for c, (_, mode) in PROFILES.items()],
        F.flatten(F.collect_list("gaps").over(past)).alias("gaps"),
        F.slice(F.sort_array(F.flatten(F.collect_list("latest").over(few)), False), 1, config.recent_orders).alias("latest"),
    )
    given = F.filter("latest", lambda x: x["discount"].isNotNull())
    discounts = F.aggregate(given, F.lit(0.0), lambda s, x: s + x["discount"])
    bad = F.filter("latest", lambda x: x["driver_rating"].between(config.bad_rating_min, config.bad_rating_max))
    return state.withColumns({
        "wallet_orders_prop": F.col("wallet") / F.col("all_orders"),
        "order_density": F.col("all_orders") / F.col("active_months"),
        "quality_months_prop": F.col("heavy") / F.col("active_months"),
        "avg_ordering_days": _median(F.col("gaps")),
        "bad_rated_orders": F.size(bad).cast("long"),
        "avg_discount_amount": F.try_divide(discounts, F.size(given)),
    }).drop("gaps", "latest", "wallet", "all_orders", "heavy")


def _held_until_next(df: DataFrame, first: Column, last: Column) -> DataFrame:
    """Repeat each state for every snapshot month after its own month, up to its ``next_month``."""
    begin = F.greatest(F.add_months("month", 1), first)
    end = F.least(F.coalesce("next_month", last), last)
    months = F.sequence(begin, end, F.expr("interval 1 month"))
    return df.where(begin <= end).withColumn("month_start_date", F.explode(months)).drop("month", "next_month")


def _by_month(df: DataFrame, value: str, first: Column, last: Column) -> DataFrame:
    """One row per customer: a map from snapshot months to ``value``, of which ``df`` has one for a customer and month."""
    return df.where(F.col("month_start_date").between(first, last)).groupBy("customer_id").agg(
        F.map_from_entries(F.collect_list(F.struct("month_start_date", value))).alias(value))


def snapshot_series(orders: DataFrame, first_orders: DataFrame, ledger: DataFrame, subscriptions: DataFrame,
                    sessions: DataFrame, first_month: date, last_month: date,
                    config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """The rows of ``customer_features`` for every month from ``first_month`` to ``last_month``."""
    first, last = (F.lit(m).cast("date") for m in (first_month, last_month))
    keys = ["customer_id", "month_start_date"]
    each = Window.partitionBy("customer_id").orderBy("month")
    before = F.col("entry_date") < last
    owed = ledger.where(before).groupBy("customer_id", _month("entry_date")).agg(F.sum("amount").alias("amount")).select(
        "customer_id", "month", F.lead("month").over(each).alias("next_month"),
        F.sum("amount").over(each).cast("decimal(28,2)").alias("amount_outstanding"))
    lookback = F.sequence(F.lit(1), F.lit(config.subscription_lookback_months))
    subscribed = subscriptions.groupBy("customer_id", _month("start_date")).agg(F.count("*").alias("n")).select(
        "customer_id", "n", F.explode(F.transform(lookback, lambda i: F.add_months("month", i))).alias("month_start_date")
    ).groupBy(*keys).agg(F.sum("n").alias("gold_subscriptions"))
    after = F.transform(F.sequence(F.lit(1), F.lit(config.session_lookback_months)),
                        lambda i: F.add_months(F.trunc("started_at", "month"), i))
    used = sessions.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "session_id", F.explode(after).alias("month_start_date")
    ).distinct().groupBy(*keys).agg(F.count("*").alias("last_month_sessions"))
    lookups = {"amount_outstanding": _held_until_next(owed, first, last), "gold_subscriptions": subscribed,
               "last_month_sessions": used}
    # States are joined by customer before they are repeated, so no shuffle carries the repeated rows.
    states = order_states(orders, config).join(first_orders.select("customer_id", "first_order_date"), "customer_id", "left")
    for name, values in lookups.items():
        states = states.join(_by_month(values, name, first, last), "customer_id", "left")
    snapshots = _held_until_next(states, first, last).withColumns({
        name: F.try_element_at(name, "month_start_date") for name in lookups
    }).fillna(0, ["gold_subscriptions", "last_month_sessions"])
    tenure = tenure_periods(F.col("month_start_date"), F.col("first_order_date"), config.tenure_period_days)
    return snapshots.withColumns({
        "is_gold": F.col("gold_subscriptions") > 0,
        "activity_index": F.try_divide(F.col("active_months").cast("double"), tenure.cast("double")),
    }).select(*keys, *FEATURE_ORDER)
