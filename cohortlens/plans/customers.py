"""Per-customer lifecycle views built on the activity table, plus the calendar helpers.

* ``reactivation_flags`` - gap since the previous active month and the reactivation flag.
* ``customer_lifecycle_status`` - new / retained / reactivated / unmatched per active month.
* ``active_customer_decomposition`` - the statuses rolled up per month and region.
* ``cohort_retention_curve`` - cohort activity by age in months.
* ``cohort_ltv_curve`` - cohort fare value by age in months, with a running total.
* ``dormant_customer_roster`` - customers dormant at the start of a month.
* ``customer_segments`` - the customer dimension as segmented metrics read it.
* ``late_order_restatement`` - months whose published order count changed after publication.
* ``reporting_calendar`` / ``next_load_dates`` - date windows of a run and where loads resume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, LifecycleConfig
from cohortlens.functions.dates import month_gap, month_start
from cohortlens.functions.labels import dormancy_band, segment_label
from cohortlens.operators.activity import monthly_activity, with_neighbours
from cohortlens.operators.relational import one_row_per_key, small_dimension


def reactivation_flags(orders: DataFrame, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    act = with_neighbours(monthly_activity(orders))
    gap = (F.col("mi") - F.col("prev1_mi")).cast("int")
    return act.select(
        "customer_id", "month", "orders", "prev_month",
        gap.alias("gap_months"),
        F.coalesce(gap >= 2, F.lit(False)).alias("reactivated"),
        dormancy_band(gap, config).alias("band"),
    )


def customer_lifecycle_status(orders: DataFrame, first_orders: DataFrame) -> DataFrame:
    """Status of each active customer-month; the precedence is new, retained, reactivated, unmatched."""
    act = with_neighbours(monthly_activity(orders))
    fo = first_orders.select("customer_id", month_start("first_order_date").alias("first_month"))
    x = act.join(fo, "customer_id", "left")
    status = (
        F.when(F.col("first_month") == F.col("month"), F.lit("new"))
        .when(F.col("prev1_mi") == F.col("mi") - 1, F.lit("retained"))
        .when(F.col("prev1_mi").isNotNull(), F.lit("reactivated"))
        .otherwise(F.lit("unmatched"))
    )
    return x.select("customer_id", "month", "orders", status.alias("status"))


STATUSES = ("new", "retained", "reactivated", "unmatched")


def active_customer_decomposition(status: DataFrame, customers: DataFrame) -> DataFrame:
    """Active customers and orders per month and region split by lifecycle status."""
    x = status.join(customers.select(F.col("id").alias("customer_id"), "geo_region_id"), "customer_id", "left")
    aggs: list[Column] = [F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("active_orders")]
    for s in STATUSES:
        hit = F.col("status") == s
        aggs += [F.count_if(hit).alias(f"{s}_customers"),
                 F.sum(F.when(hit, F.col("orders")).otherwise(0)).cast("long").alias(f"{s}_orders")]
    return x.groupBy("month", "geo_region_id").agg(*aggs).withColumn(
        "active_orders", F.col("active_orders").cast("long")
    )


def cohort_retention_curve(orders: DataFrame, first_orders: DataFrame) -> DataFrame:
    """Per cohort month, region and age: cohort size, active members and their orders."""
    fo = first_orders.where(F.col("geo_region_id").isNotNull()).select(
        "customer_id", "geo_region_id", month_start("first_order_date").alias("cohort_month")
    )
    sizes = fo.groupBy("cohort_month", "geo_region_id").agg(F.count(F.lit(1)).alias("cohort_size"))
    act = monthly_activity(orders).join(fo, "customer_id")
    age = month_gap(F.col("month"), F.col("cohort_month")).cast("int")
    curve = (
        act.withColumn("age", age)
        .where(F.col("age") >= 0)
        .groupBy("cohort_month", "geo_region_id", "age")
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("orders").cast("long").alias("orders"))
    )
    return curve.join(sizes, ["cohort_month", "geo_region_id"]).select(
        "cohort_month", "geo_region_id", "age", "cohort_size", "active_customers", "orders"
    )


def dormant_customer_roster(orders: DataFrame, customers: DataFrame, month: date | str | Column,
                            config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customers whose latest order month before ``month`` is two or more months back."""
    m = month if isinstance(month, Column) else F.to_date(F.lit(str(month)))
    act = monthly_activity(orders.where(F.col("order_date") < F.add_months(m, 1)))
    per = act.groupBy("customer_id").agg(
        F.max(F.when(F.col("month") < m, F.col("month"))).alias("last_month"),
        F.max(F.when(F.col("month") < m, F.col("last_order_date"))).alias("last_order_date"),
        F.max(F.col("month") == m).alias("returned"),
    )
    dormant = month_gap(m, F.col("last_month")).cast("int")
    per = per.withColumn("months_dormant", dormant).where(F.col("months_dormant") >= 2)
    dim = customers.select(F.col("id").alias("customer_id"), "geo_region_id")
    return per.join(dim, "customer_id", "left").select(
        "customer_id", "geo_region_id", "last_order_date", "months_dormant",
        dormancy_band(F.col("months_dormant"), config).alias("band"),
        F.coalesce(F.col("returned"), F.lit(False)).alias("returned"),
    )


def customer_segments(customers: DataFrame, regions: DataFrame, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    names = small_dimension(regions.select(F.col("id").alias("geo_region_id"), F.col("name").alias("region_name")))
    valid = F.coalesce(
        F.col("geo_region_id").between(config.valid_region_min, config.valid_region_max), F.lit(False)
    )
    return customers.join(names, "geo_region_id", "left").select(
        "id", "geo_region_id", segment_label(F.col("frequency"), config).alias("segment"),
        valid.alias("region_valid"), "region_name",
    )


def late_order_restatement(orders: DataFrame, customers: DataFrame,
                           config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Month-region cells whose order count grew after the month was published."""
    month = month_start("order_date")
    per_order = (
        orders.select("customer_id", "order_id", "loaded_at", month.alias("month"))
        .groupBy("customer_id", "month", "order_id")
        .agg(F.min("loaded_at").alias("loaded_at"))
    )
    nxt = F.add_months(F.col("month"), 1)
    publish_at = F.make_timestamp_ntz(
        F.year(nxt), F.month(nxt), F.lit(config.publish_day_of_next_month), F.lit(0), F.lit(0), F.lit(0),
    )
    per_cm = per_order.groupBy("customer_id", "month").agg(
        F.count_if(F.col("loaded_at") < publish_at).alias("published"), F.count(F.lit(1)).alias("final")
    )
    dim = customers.select(F.col("id").alias("customer_id"), "geo_region_id")
    cells = per_cm.join(dim, "customer_id", "left").groupBy("month", "geo_region_id").agg(
        F.sum("published").cast("long").alias("published_orders"),
        F.sum("final").cast("long").alias("final_orders"),
    )
    return cells.where(F.col("final_orders") > F.col("published_orders")).withColumn(
        "late_orders", F.col("final_orders") - F.col("published_orders")
    )


def reporting_calendar(run_dates: DataFrame, run_date_col: str = "run_date") -> DataFrame:
    """For each run date: the reporting month and the windows each metric family reads."""
    m = F.add_months(F.trunc(F.col(run_date_col), "month"), -1)
    return run_dates.select(F.col(run_date_col).alias("run_date")).distinct().select(
        "run_date",
        m.alias("report_month"),
        F.add_months(m, -3).alias("acq_start"),
        F.add_months(m, -4).alias("ret_start"),
        F.last_day(m).alias("window_end"),
        m.alias("lead_start"),
        F.add_months(m, 1).alias("lead_end"),
    )


def next_load_dates(orders: DataFrame, leads: DataFrame) -> DataFrame:
    """Where incremental loads resume, one row per source."""

    def one(df: DataFrame, source: str, col: Column) -> DataFrame:
        mx = df.agg(F.max(col).alias("max_date"))
        return mx.select(
            F.lit(source).alias("source"), "max_date",
            F.date_add("max_date", 1).alias("next_day"),
            F.add_months(F.trunc("max_date", "month"), 1).alias("next_month"),
        )

    return one(orders, "spot_orders", F.col("order_date")).unionByName(
        one(leads, "leads", F.to_date(F.col("sf_created_at")))
    )


def cohort_ltv_curve(orders: DataFrame, first_orders: DataFrame) -> DataFrame:
    """Fare value of each acquisition cohort by age in months, and its running total.

    Cohorts as in ``cohort_retention_curve``. ``fare`` sums the fares (NULL fares
    skipped, 0 if all NULL) of the cohort's distinct orders placed at that age;
    ``cumulative_fare`` adds up the ages so far, and ``cumulative_fare_per_member``
    divides it by the cohort size. The running total is a window over one
    cohort's ages, bounded by the months of history.
    """
    fo = first_orders.where(F.col("geo_region_id").isNotNull()).select(
        "customer_id", "geo_region_id", month_start("first_order_date").alias("cohort_month")
    )
    sizes = fo.groupBy("cohort_month", "geo_region_id").agg(F.count(F.lit(1)).alias("cohort_size"))
    o = one_row_per_key(orders.select("order_id", "customer_id", "order_date", "travel_fare"), ["order_id"])
    x = o.join(fo, "customer_id").withColumn("age", month_gap(F.col("order_date"), F.col("cohort_month")).cast("int"))
    per_age = x.where(F.col("age") >= 0).groupBy("cohort_month", "geo_region_id", "age").agg(
        F.coalesce(F.sum("travel_fare"), F.lit(0.0)).alias("fare")
    )
    w = Window.partitionBy("cohort_month", "geo_region_id").orderBy("age").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (
        per_age.withColumn("cumulative_fare", F.sum("fare").over(w))
        .join(sizes, ["cohort_month", "geo_region_id"])
        .select("cohort_month", "geo_region_id", "age", "cohort_size", "fare", "cumulative_fare",
                (F.col("cumulative_fare") / F.col("cohort_size")).alias("cumulative_fare_per_member"))
    )


def refreshed_first_orders(orders: DataFrame, first_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The first-order table brought in line with the orders, with what changed per customer.

    A customer without a stored row is added, with the region of the customer master;
    a stored date later than the earliest order is corrected. Earlier stored dates
    stay, since orders need not reach back to a customer's start.
    """
    stored = first_orders.select("customer_id", F.col("geo_region_id").alias("stored_region"),
                                 F.col("first_order_date").alias("stored_date"))
    seen = orders.groupBy("customer_id").agg(F.min("order_date").alias("seen_date"))
    region = customers.select(F.col("id").alias("customer_id"), "geo_region_id")
    new = F.col("stored_date").isNull()
    first = F.least("stored_date", "seen_date")
    return seen.join(stored, "customer_id", "full").join(region, "customer_id", "left").select(
        "customer_id",
        F.when(new, F.col("geo_region_id")).otherwise(F.col("stored_region")).alias("geo_region_id"),
        first.alias("first_order_date"),
        "stored_date",
        F.when(new, "new").when(first < F.col("stored_date"), "earlier").otherwise("same").alias("change"),
    )
