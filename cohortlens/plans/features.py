"""Per-customer feature snapshot for a month.

Every feature reads only orders dated before the snapshot month ``M`` (so a
snapshot never sees its own future), with repeated order rows collapsed. The
result of each feature function has ``customer_id, month_start_date`` plus its
columns; :func:`customer_features` joins them into one wide table.

Scale notes (a single account may hold a third of all orders):

* plain aggregates (sums, counts) are combined map-side before the shuffle;
* distinct counts and modes first count ``(customer, value)`` pairs - again
  map-side combined - so a hot customer contributes one row per distinct value;
* medians use :func:`cohortlens.operators.percentiles.exact_median`, which
  ranks only a bounded slice of a group's distinct values per task;
* "last five orders" is one window whose rank limit also applies before the
  shuffle, so no task receives a whole hot customer;
* month-level features work on the customer-month table, at most one row per
  customer and month.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, LifecycleConfig
from cohortlens.functions.dates import tenure_periods
from cohortlens.operators.activity import distinct_orders, monthly_activity
from cohortlens.operators.percentiles import exact_median
from cohortlens.operators.relational import group_impute


def _month_col(month: date | str | Column) -> Column:
    return month if isinstance(month, Column) else F.to_date(F.lit(str(month)))


def snapshot_orders(orders: DataFrame, month: date | str | Column) -> DataFrame:
    """Distinct orders dated before the snapshot month."""
    return distinct_orders(orders.where(F.col("order_date") < _month_col(month)))


def _stamp(df: DataFrame, month) -> DataFrame:
    cols = [c for c in df.columns if c != "customer_id"]
    return df.select("customer_id", _month_col(month).alias("month_start_date"), *cols)


def ordering_customers(snap: DataFrame) -> DataFrame:
    return snap.select("customer_id").distinct()


# --- order-level aggregates ---------------------------------------------------------------

def order_aggregates(snap: DataFrame, month, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """One pass over the orders: fare value and wallet share per customer."""
    wallet = F.coalesce(F.col("payment_type") == config.wallet_payment_type, F.lit(False))
    return _stamp(snap.groupBy("customer_id").agg(
        F.coalesce(F.sum("travel_fare"), F.lit(0.0)).alias("ltv"),
        (F.count_if(wallet) / F.count(F.lit(1))).alias("wallet_orders_prop"),
    ), month)


def customer_ltv(snap: DataFrame, month) -> DataFrame:
    """Sum of fares; 0 when every fare is NULL."""
    return order_aggregates(snap, month).select("customer_id", "month_start_date", "ltv")


def wallet_share(snap: DataFrame, month, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of orders paid exactly with the wallet payment type."""
    return order_aggregates(snap, month, config).select("customer_id", "month_start_date", "wallet_orders_prop")


def value_profile(snap: DataFrame, month, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Distinct non-NULL count and most frequent value (smallest on a tie) of several columns.

    ``columns`` maps source column -> (count column name, mode column name). The
    columns are stacked into one (customer, feature, value) frame so all of them
    share the same two shuffles.
    """
    stacked = snap.select(
        "customer_id",
        F.explode(F.array(*[
            F.struct(F.lit(src).alias("feature"), F.col(src).cast("long").alias("value")) for src in columns
        ])).alias("kv"),
    ).select("customer_id", "kv.feature", "kv.value").where(F.col("value").isNotNull())
    counts = stacked.groupBy("customer_id", "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    per = counts.groupBy("customer_id", "feature").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.max_by("value", F.struct(F.col("n"), -F.col("value"))).alias("mode_value"),
    )
    wide = per.groupBy("customer_id").pivot("feature", list(columns)).agg(
        F.first("distinct_values").alias("d"), F.first("mode_value").alias("m")
    )
    base = ordering_customers(snap).join(wide, "customer_id", "left")
    out = [F.col("customer_id")]
    for src, (count_name, mode_name) in columns.items():
        out.append(F.coalesce(F.col(f"{src}_d"), F.lit(0)).cast("long").alias(count_name))
        out.append(F.col(f"{src}_m").cast("int").alias(mode_name))
    return _stamp(base.select(*out), month)


CLUSTER_COLUMNS = {
    "business_types_id": ("unique_business_count", "freq_business_id"),
    "pickup_cluster_id": ("unique_pickup_cluster_count", "freq_pickup_cluster_id"),
    "drop_cluster_id": ("unique_drop_cluster_count", "freq_drop_cluster_id"),
}
VEHICLE_COLUMNS = {"vehicle_id": ("unique_vehicles_count", "freq_vehicle_id")}


def cluster_profile(snap: DataFrame, month) -> DataFrame:
    return value_profile(snap, month, CLUSTER_COLUMNS)


def vehicle_profile(snap: DataFrame, month) -> DataFrame:
    return value_profile(snap, month, VEHICLE_COLUMNS)


def ordering_cadence(snap: DataFrame, month) -> DataFrame:
    """Median of the stored day gaps (interpolated for an even count)."""
    gaps = exact_median(snap, ["customer_id"], "days_gap_betw_orders").withColumnRenamed("median", "avg_ordering_days")
    return _stamp(ordering_customers(snap).join(gaps, "customer_id", "left"), month)


def recent_orders(snap: DataFrame, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each customer's last ``recent_orders`` orders by (order_date, order_id).

    Spark applies the rank limit before the shuffle as well, so a map task sends
    at most that many rows of a customer, whatever the customer's size.
    """
    w = Window.partitionBy("customer_id").orderBy(F.col("order_date").desc(), F.col("order_id").desc())
    return snap.select("customer_id", "order_id", "order_date", "driver_rating", "discount").withColumn(
        "recency_rank", F.row_number().over(w)).where(F.col("recency_rank") <= config.recent_orders)


def recent_aggregates(snap: DataFrame, month, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Poorly rated orders and mean discount over each customer's last orders."""
    bad = F.col("driver_rating").between(config.bad_rating_min, config.bad_rating_max)
    return _stamp(recent_orders(snap, config).groupBy("customer_id").agg(
        F.count_if(F.coalesce(bad, F.lit(False))).alias("bad_rated_orders"),
        F.avg("discount").alias("avg_discount_amount"),
    ), month)


def bad_rated_orders(snap: DataFrame, month, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    return recent_aggregates(snap, month, config).select("customer_id", "month_start_date", "bad_rated_orders")


def recent_discount(snap: DataFrame, month, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    return recent_aggregates(snap, month, config).select("customer_id", "month_start_date", "avg_discount_amount")


# --- month-level aggregates -----------------------------------------------------------------

def _months(snap: DataFrame) -> DataFrame:
    return monthly_activity(snap)


def month_aggregates(snap: DataFrame, first_orders: DataFrame | None, month,
                     config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """One pass over the customer-month table: density, heavy share, recency score, activity index.

    The recency rank comes from a window per customer over at most one row per
    month, and all four features come out of the same grouped aggregate.
    """
    w = Window.partitionBy("customer_id").orderBy(F.col("month").desc())
    weight = F.lit(0)
    for i, wt in reversed(list(enumerate(config.order_score_weights, start=1))):
        weight = F.when(F.col("rk") == i, F.lit(wt)).otherwise(weight)
    heavy = F.col("orders") >= config.heavy_min_orders
    agg = _months(snap).withColumn("rk", F.row_number().over(w)).groupBy("customer_id").agg(
        (F.sum("orders") / F.count(F.lit(1))).alias("order_density"),
        (F.count_if(heavy) / F.count(F.lit(1))).alias("quality_months_prop"),
        F.sum(F.col("orders") * weight).cast("long").alias("order_score"),
        F.count(F.lit(1)).alias("active_months"),
    )
    if first_orders is not None:
        tenure = tenure_periods(_month_col(month), F.col("first_order_date"), config.tenure_period_days)
        agg = agg.join(first_orders.select("customer_id", "first_order_date"), "customer_id", "left").withColumn(
            "activity_index", F.try_divide(F.col("active_months").cast("double"), tenure.cast("double"))
        ).drop("first_order_date")
    return _stamp(agg.drop("active_months"), month)


def order_density(snap: DataFrame, month) -> DataFrame:
    return month_aggregates(snap, None, month).select("customer_id", "month_start_date", "order_density")


def quality_months(snap: DataFrame, month, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    return month_aggregates(snap, None, month, config).select("customer_id", "month_start_date", "quality_months_prop")


def order_score(snap: DataFrame, month, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weighted order counts of the latest active months (weights from newest)."""
    return month_aggregates(snap, None, month, config).select("customer_id", "month_start_date", "order_score")


def activity_index(snap: DataFrame, first_orders: DataFrame, month,
                   config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Active months per 30-day period of tenure since the recorded first order."""
    return month_aggregates(snap, first_orders, month, config).select(
        "customer_id", "month_start_date", "activity_index")


# --- lookups for the ordering customers -----------------------------------------------------

def amount_outstanding(snap: DataFrame, ledger: DataFrame, month) -> DataFrame:
    """Ledger balance before the snapshot month of each ordering customer that has entries."""
    # Aggregate first (map-side combined, so a customer with a huge ledger is one
    # row per task), then keep the ordering customers.
    bal = (
        ledger.where(F.col("entry_date") < _month_col(month))
        .groupBy("customer_id").agg(F.sum("amount").cast("decimal(28,2)").alias("amount_outstanding"))
        .join(ordering_customers(snap), "customer_id", "left_semi")
    )
    return _stamp(bal, month)


def subscription_status(snap: DataFrame, subscriptions: DataFrame, month,
                        config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    m = _month_col(month)
    subs = subscriptions.where(
        (F.col("start_date") >= F.add_months(m, -config.subscription_lookback_months)) & (F.col("start_date") < m)
    ).groupBy("customer_id").agg(F.count(F.lit(1)).alias("gold_subscriptions"))
    x = ordering_customers(snap).join(subs, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("gold_subscriptions"), F.lit(0)).cast("long").alias("gold_subscriptions"),
    ).withColumn("is_gold", F.col("gold_subscriptions") > 0)
    return _stamp(x, month)


def last_month_sessions(snap: DataFrame, sessions: DataFrame, month,
                        config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    m = _month_col(month)
    ts_m = F.to_timestamp_ntz(F.date_format(m, "yyyy-MM-dd"))
    ts_start = F.to_timestamp_ntz(F.date_format(F.add_months(m, -config.session_lookback_months), "yyyy-MM-dd"))
    sess = (
        sessions.where(F.col("customer_id").isNotNull() & (F.col("started_at") >= ts_start) & (F.col("started_at") < ts_m))
        .select("customer_id", "session_id").distinct()
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("last_month_sessions"))
    )
    x = ordering_customers(snap).join(sess, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("last_month_sessions"), F.lit(0)).cast("long").alias("last_month_sessions")
    )
    return _stamp(x, month)


# --- imputation -------------------------------------------------------------------------------

IMPUTED = {"travel_fare": "median", "driver_rating": "median",
           "business_types_id": "mode", "pickup_cluster_id": "mode", "drop_cluster_id": "mode"}


def impute_orders(orders: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda table: table) -> DataFrame:
    """Fill missing order attributes from the same customer's other orders, and missing discounts with 0.

    ``keep`` may store the tables that several steps read.
    """
    # Order ids hardly repeat, so they are shuffled as they are: to combine them first would hold every row of a scan.
    rows = orders.select("order_id", "customer_id", *IMPUTED, "discount").repartition("order_id")
    base = distinct_orders(rows)
    return group_impute(base, ["customer_id"], IMPUTED, keep).fillna(0.0, ["discount"])


# --- the wide snapshot ----------------------------------------------------------------------------

FEATURE_ORDER = [
    "ltv", "unique_business_count", "freq_business_id", "unique_pickup_cluster_count", "freq_pickup_cluster_id",
    "unique_drop_cluster_count", "freq_drop_cluster_id", "unique_vehicles_count", "freq_vehicle_id",
    "avg_ordering_days", "amount_outstanding", "bad_rated_orders", "avg_discount_amount", "gold_subscriptions",
    "is_gold", "wallet_orders_prop", "activity_index", "order_density", "quality_months_prop", "order_score",
    "last_month_sessions",
]


SNAPSHOT_COLUMNS = [
    "order_id", "customer_id", "order_date", "travel_fare", "discount", "driver_rating", "payment_type",
    "days_gap_betw_orders", *CLUSTER_COLUMNS, *VEHICLE_COLUMNS,
]


def customer_features(snap: DataFrame, first_orders: DataFrame, ledger: DataFrame, subscriptions: DataFrame,
                      sessions: DataFrame, month, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """All feature groups for one snapshot month, one row per ordering customer.

    ``snap`` holds the distinct orders before the month with ``SNAPSHOT_COLUMNS``. Eight
    groups read it, so pass a stored table: repeated orders are then removed once.
    """
    parts = [
        order_aggregates(snap, month, config),
        value_profile(snap, month, {**CLUSTER_COLUMNS, **VEHICLE_COLUMNS}),
        ordering_cadence(snap, month),
        amount_outstanding(snap, ledger, month),
        recent_aggregates(snap, month, config),
        subscription_status(snap, subscriptions, month, config),
        month_aggregates(snap, first_orders, month, config),
        last_month_sessions(snap, sessions, month, config),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p.drop("month_start_date"), "customer_id", "left")
    return out.select("customer_id", "month_start_date", *FEATURE_ORDER)


# --- receivables ------------------------------------------------------------------------------------

AGE_BANDS = {"due_30": (0, 30), "due_60": (31, 60), "due_90": (61, 90), "due_older": (91, None)}


def receivables_aging(ledger: DataFrame, month) -> DataFrame:
    """What each customer owes at a snapshot month, by the age of the charges; credits settle the oldest first.

    Charges are summed up by day before they are ordered, so a customer's window holds no
    more rows than there are days. ``unused_credit`` is left when all charges are settled.
    """
    money = "decimal(28,2)"
    zero = F.lit(0).cast(money)
    each, before = Window.partitionBy("customer_id"), F.col("entry_date") < _month_col(month)
    days = ledger.where(before & F.col("amount").isNotNull()).groupBy("customer_id", "entry_date").agg(
        F.sum(F.greatest("amount", zero)).cast(money).alias("charged"),
        F.sum(F.greatest(-F.col("amount"), zero)).cast(money).alias("credited"))
    credits = F.sum("credited").over(each)
    so_far = F.sum("charged").over(each.orderBy("entry_date"))
    days = days.withColumns({
        "due": F.greatest(zero, F.least("charged", so_far - credits)),
        "age": F.datediff(_month_col(month), "entry_date"),
    })

    def due(low: int, high: int | None) -> Column:
        old = (F.col("age") >= low) & (F.lit(True) if high is None else F.col("age") <= high)
        return F.sum(F.when(old, F.col("due")).otherwise(zero)).cast(money)

    return _stamp(days.groupBy("customer_id").agg(
        *[due(*ages).alias(name) for name, ages in AGE_BANDS.items()],
        F.greatest(zero, F.sum("credited") - F.sum("charged")).cast(money).alias("unused_credit")), month)
