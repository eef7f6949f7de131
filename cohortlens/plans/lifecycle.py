"""The lifecycle metric families: acquisition, retention and reactivation.

All three read the customer-month activity table with its neighbour columns
(:func:`cohortlens.operators.activity.with_neighbours`). Each family is a single
grouped aggregate over that table:

* every activity row is fanned out to the (few) report months it contributes to
  - its own month, and the following months where it counts as "ordered last
  month" or as part of a dormant base - with one ``explode`` of a short literal
  array, and
* one ``groupBy(segment, month, region)`` with conditional counts and sums does the
  rest. Partial aggregation runs before the shuffle, so the exchange carries at
  most one row per (segment, month, region) and map task.

This replaces the self-joins and inequality joins of a set-based formulation: no
customer is ever paired with a range of months, and the only window over the
small aggregated table is a cumulative sum for the open-ended dormancy band.

Row-existence and NULL rules (empty follow-up blocks are NULL, empty retention
buckets are NULL, empty acquisition buckets are 0) are applied to the aggregated
counts of every segment, the ``all`` level included (each activity row is also
counted under ``all``), so all levels follow the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, LifecycleConfig
from cohortlens.functions.dates import lit_date, month_index, month_start
from cohortlens.functions.labels import dormancy_band, is_heavy, is_light
from cohortlens.operators.activity import customer_dimension, monthly_activity, with_neighbours

KEYS = ["month", "geo_region_id"]

ACQUISITION_COLUMNS = [
    "customers", "customer_less_2", "customer_greater_3", "orders", "orders_less_2", "orders_greater_3",
    "customers_m_1", "customer_less_2_m_1", "customer_greater_3_m_1", "orders_m_1", "orders_less_2_m_1",
    "orders_greater_3_m_1", "customers_m_2",
]

RETENTION_COLUMNS = [
    "customers_who_ordered_in_previous_month", "customers_retained", "less_than_two_order_customers",
    "greater_than_two_order_customers", "total_orders", "orders_less_than_2", "orders_greater_than_2",
    "m_1_customers_who_ordered_in_last_to_last_month", "m1_customers_retained",
    "m1_less_than_two_order_customers", "m1_greater_than_two_order_customers", "m1_total_orders",
    "m1_orders_less_than_2", "m1_orders_greater_than_2", "m1_retention_history",
]

_REACT_BLOCK = [
    "reactivated_customers", "reactivated_l2", "reactivated_g3", "reactivated_g30_l60",
    "reactivated_g60_l90", "reactivated_g90_l120", "reactivated_g120", "orders", "orders_l2", "orders_g3",
]
REACTIVATION_COLUMNS = (
    ["acc_customers", "acc_g30_l60", "acc_g60_l90", "acc_g90_l120", "acc_g120"]
    + _REACT_BLOCK
    + [f"{c}_m1" for c in _REACT_BLOCK]
    + [f"{c}_m2" for c in _REACT_BLOCK]
)


def _flag(c: Column) -> Column:
    """A comparison with a NULL neighbour is false, not NULL."""
    return F.coalesce(c, F.lit(False))


def launch_gate(df: DataFrame, config: LifecycleConfig = DEFAULT_CONFIG,
                region_col: str = "geo_region_id", month_col: str = "month") -> DataFrame:
    """Drop NULL regions and the months before a region's launch."""
    cond = F.col(region_col).isNotNull()
    for region, first_month in config.region_launch_gate.items():
        cond = cond & ~((F.col(region_col) == region) & (F.col(month_col) < lit_date(first_month)))
    return df.where(cond)


def _segmented(activity: DataFrame, customers: DataFrame | None, config: LifecycleConfig,
               region_from_customers: bool, by_segment: bool) -> DataFrame:
    """Attach segment (and, if asked, region) from the customer master.

    Split by segment, each row is counted twice - in its own segment and in
    ``all`` - by a two-element ``explode`` that the partial aggregation collapses
    in the same task; that is one pass over the activity rows instead of a second
    copy of the plan for the roll-up. Without a split every row is ``all``.
    """
    if customers is None:
        return activity.withColumn("segment", F.lit("all"))
    dim = customer_dimension(customers, config)
    if not region_from_customers:
        dim = dim.drop("geo_region_id")
    x = activity.join(dim, "customer_id", "left")
    if not by_segment:
        return x.withColumn("segment", F.lit("all"))
    own = F.coalesce(F.col("segment"), F.lit("others"))
    return x.withColumn("segment", F.explode(F.array(own, F.lit("all"))))


def _finish_segments(counts: DataFrame, by_segment: bool, keep: tuple[str, ...]) -> DataFrame:
    return counts.where(F.col("segment").isin(*keep)) if by_segment else counts


# --- acquisition ----------------------------------------------------------------------

def customer_activity(orders: DataFrame) -> DataFrame:
    """Customer-month activity with neighbour months: the shared input of all three families.

    Jobs that compute several families from the same orders build this once and
    pass it as ``activity=`` (persisted), so orders are scanned and windowed once.
    """
    return with_neighbours(monthly_activity(orders))


def acquisition_metrics(orders: DataFrame | None, first_orders: DataFrame, customers: DataFrame | None = None,
                        config: LifecycleConfig = DEFAULT_CONFIG, activity: DataFrame | None = None) -> DataFrame:
    """Monthly new customers per region and how the two previous cohorts ordered in that month.

    Region and acquisition month come from ``first_orders``. With ``customers``
    given, the result is split into 'business', 'personal' and 'all' (every
    customer, including those missing from the master) with a leading ``segment``
    column; otherwise it is the all-customer table without that column.
    """
    by_segment = customers is not None
    act = activity if activity is not None else customer_activity(orders)
    fo = first_orders.where(F.col("geo_region_id").isNotNull()).select(
        "customer_id", "geo_region_id", month_index("first_order_date").alias("cohort_mi")
    )
    x = act.join(fo, "customer_id")
    x = _segmented(x, customers, config, region_from_customers=False, by_segment=by_segment)
    age = F.col("mi") - F.col("cohort_mi")
    n = F.col("orders")
    light, heavy = is_light(n, config), is_heavy(n, config)
    a0 = age == 0
    a1 = age == 1
    a2 = (age == 2) & _flag(F.col("prev1_mi") == F.col("mi") - 1)

    def block(c: Column, sfx: str) -> list[Column]:
        return [
            F.count_if(c).alias(f"customers{sfx}"),
            F.count_if(c & light).alias(f"customer_less_2{sfx}"),
            F.count_if(c & heavy).alias(f"customer_greater_3{sfx}"),
            F.sum(F.when(c, n).otherwise(0)).alias(f"orders{sfx}"),
            F.sum(F.when(c & light, n).otherwise(0)).alias(f"orders_less_2{sfx}"),
            F.sum(F.when(c & heavy, n).otherwise(0)).alias(f"orders_greater_3{sfx}"),
        ]

    counts = (
        x.where(age.between(0, 2))
        .groupBy("segment", *KEYS)
        .agg(*block(a0, ""), *block(a1, "_m_1"), F.count_if(a2).alias("customers_m_2"))
    )
    counts = _finish_segments(counts, by_segment, ("business", "personal", "all"))
    has_m1 = F.col("customers_m_1") > 0
    out = counts.where(F.col("customers") > 0).withColumns(
        {c: F.when(has_m1, F.col(c)) for c in ACQUISITION_COLUMNS[6:12]}
        | {"customers_m_2": F.when(F.col("customers_m_2") > 0, F.col("customers_m_2"))}
    )
    out = launch_gate(out, config)
    lead = ["segment"] if by_segment else []
    return out.select(*lead, *KEYS, *[F.col(c).cast("long") for c in ACQUISITION_COLUMNS])


# --- retention ------------------------------------------------------------------------

def retention_metrics(orders: DataFrame | None, customers: DataFrame, by_segment: bool = False,
                      config: LifecycleConfig = DEFAULT_CONFIG, activity: DataFrame | None = None) -> DataFrame:
    """Monthly retained customers per region (region from the customer master).

    For month t and Ak = customers active in t-k: |A1|, six measures of A1∩A0,
    |A2|, six measures of A2∩A1∩A0 and |A3∩A2∩A1∩A0|. A row needs A1, A2 and A3
    non-empty and t no later than the latest order month.
    """
    act = activity if activity is not None else customer_activity(orders)
    # Latest order month: from the (small, shared) activity table when given, else one column of orders.
    latest = (act if activity is not None else orders.select(month_start("order_date").alias("month"))).select(
        F.max("month")).scalar()
    x = _segmented(act, customers, config, region_from_customers=True, by_segment=by_segment)
    x = x.where(F.col("geo_region_id").isNotNull())
    mi = F.col("mi")
    r1 = _flag(F.col("prev1_mi") == mi - 1)
    r2 = r1 & _flag(F.col("prev2_mi") == mi - 2)
    r3 = r2 & _flag(F.col("prev3_mi") == mi - 3)
    x = x.withColumns({"r1": r1, "r2": r2, "r3": r3}).withColumn(
        "k", F.explode(F.array(*[F.lit(k) for k in range(4)]))
    ).withColumn("month", F.add_months("month", F.col("k")))
    k = F.col("k")
    n = F.col("orders")
    light, heavy = is_light(n, config), is_heavy(n, config)

    def block(c: Column, prefix: str) -> list[Column]:
        return [
            F.count_if(c).alias(f"{prefix}customers_retained"),
            F.count_if(c & light).alias(f"{prefix}less_than_two_order_customers"),
            F.count_if(c & heavy).alias(f"{prefix}greater_than_two_order_customers"),
            F.sum(F.when(c, n)).alias(f"{prefix}total_orders"),
            F.sum(F.when(c & light, n)).alias(f"{prefix}orders_less_than_2"),
            F.sum(F.when(c & heavy, n)).alias(f"{prefix}orders_greater_than_2"),
        ]

    counts = x.groupBy("segment", *KEYS).agg(
        F.count_if(k == 1).alias("customers_who_ordered_in_previous_month"),
        F.count_if(k == 2).alias("m_1_customers_who_ordered_in_last_to_last_month"),
        F.count_if(k == 3).alias("a3"),
        F.count_if((k == 1) & F.col("r1")).alias("chain"),
        *block((k == 0) & F.col("r1"), ""),
        *block((k == 0) & F.col("r2"), "m1_"),
        F.count_if((k == 0) & F.col("r3")).alias("m1_retention_history"),
    )
    counts = _finish_segments(counts, by_segment, ("business", "personal", "others", "all"))
    out = counts.where(
        (F.col("customers_who_ordered_in_previous_month") > 0)
        & (F.col("m_1_customers_who_ordered_in_last_to_last_month") > 0)
        & (F.col("a3") > 0)
        & (F.col("month") <= latest)
    ).withColumns(
        {
            "total_orders": F.coalesce(F.col("total_orders"), F.lit(0)),
            "m1_total_orders": F.when(F.col("chain") > 0, F.coalesce(F.col("m1_total_orders"), F.lit(0))),
        }
    )
    out = launch_gate(out, config)
    lead = ["segment"] if by_segment else []
    return out.select(*lead, *KEYS, *[F.col(c).cast("long") for c in RETENTION_COLUMNS])


# --- reactivation ---------------------------------------------------------------------

def reactivation_metrics(orders: DataFrame | None, customers: DataFrame, by_segment: bool = False,
                         config: LifecycleConfig = DEFAULT_CONFIG, activity: DataFrame | None = None,
                         followup_orders: str = "reactivation_month") -> DataFrame:
    """Monthly dormant base and reactivated customers per region, over all order history.

    An active month with a calendar-month gap of 2 or more since the customer's
    previous active month is a reactivation. The dormant base of month t counts
    customers whose last active month before t is 2 or more months back, banded
    by that distance. The follow-up blocks ``_m1``/``_m2`` count customers
    reactivated one or two months earlier who kept ordering every month since,
    with the order counts of their reactivation month. ``followup_orders=
    "followup_month"`` buckets and sums the follow-up blocks by the orders of the
    month they are reported in instead.
    """
    if followup_orders not in ("reactivation_month", "followup_month"):
        raise ValueError("followup_orders must be 'reactivation_month' or 'followup_month'")
    act = activity if activity is not None else customer_activity(orders)
    x = _segmented(act, customers, config, region_from_customers=True, by_segment=by_segment)
    x = x.where(F.col("geo_region_id").between(config.valid_region_min, config.valid_region_max))
    mi = F.col("mi")
    gap = mi - F.col("prev1_mi")
    to_next = F.col("next1_mi") - mi
    re = _flag(gap >= 2)
    f1 = re & _flag(F.col("next1_mi") == mi + 1)
    f2 = f1 & _flag(F.col("next2_mi") == mi + 2)
    dormant_at = {d: F.col("next1_mi").isNull() | (to_next >= d) for d in (2, 3, 4, 5)}
    events = [F.struct(F.lit(k).alias("k"), F.lit(False).alias("end")) for k in range(6)]
    events.append(F.struct(F.when(to_next >= 5, to_next + 1).alias("k"), F.lit(True).alias("end")))
    x = (
        x.withColumns({"band": dormancy_band(gap, config), "re": re, "f1": f1, "f2": f2,
                       "d2": dormant_at[2], "d3": dormant_at[3], "d4": dormant_at[4], "d5": dormant_at[5],
                       "to_next": to_next})
        .withColumn("ev", F.explode(F.array(*events)))
        .withColumns({"k": F.col("ev.k"), "end": F.col("ev.end")})
    )
    k, end = F.col("k"), F.col("end")
    start = ~end
    cur = start & (k == 0) & F.col("re")
    m1 = start & (k == 1) & F.col("f1")
    m2 = start & (k == 2) & F.col("f2")
    acc2 = start & (k == 2) & F.col("d2")
    acc3 = start & (k == 3) & F.col("d3")
    acc4 = start & (k == 4) & F.col("d4")
    g120_in = start & (k == 5) & F.col("d5")
    g120_out = end & k.isNotNull()
    x = x.where(cur | m1 | m2 | acc2 | acc3 | acc4 | g120_in | g120_out).withColumn(
        "month", F.add_months("month", k)
    )
    b2, b3, b4, b5 = config.dormancy_bands
    later = followup_orders == "followup_month"
    counts_of = {"": F.col("orders"), "_m1": F.col("next1_orders") if later else F.col("orders"),
                 "_m2": F.col("next2_orders") if later else F.col("orders")}

    def block(c: Column, sfx: str) -> list[Column]:
        n = counts_of[sfx]
        light, heavy = is_light(n, config), is_heavy(n, config)
        return [
            F.count_if(c).alias(f"reactivated_customers{sfx}"),
            F.count_if(c & light).alias(f"reactivated_l2{sfx}"),
            F.count_if(c & heavy).alias(f"reactivated_g3{sfx}"),
            *[F.count_if(c & (F.col("band") == b)).alias(f"reactivated_{b}{sfx}") for b in (b2, b3, b4, b5)],
            F.sum(F.when(c, n).otherwise(0)).alias(f"orders{sfx}"),
            F.sum(F.when(c & light, n).otherwise(0)).alias(f"orders_l2{sfx}"),
            F.sum(F.when(c & heavy, n).otherwise(0)).alias(f"orders_g3{sfx}"),
        ]

    counts = x.groupBy("segment", *KEYS).agg(
        F.count_if(acc2).alias(f"acc_{b2}"),
        F.count_if(acc3).alias(f"acc_{b3}"),
        F.count_if(acc4).alias(f"acc_{b4}"),
        F.sum(F.when(g120_in, 1).when(g120_out, -1).otherwise(0)).alias("g120_delta"),
        *block(cur, ""), *block(m1, "_m1"), *block(m2, "_m2"),
    )
    counts = _finish_segments(counts, by_segment, ("business", "personal", "others", "all"))
    w = Window.partitionBy("segment", "geo_region_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counts = counts.withColumn(f"acc_{b5}", F.sum("g120_delta").over(w)).withColumn(
        "acc_customers", F.col(f"acc_{b2}") + F.col(f"acc_{b3}") + F.col(f"acc_{b4}") + F.col(f"acc_{b5}")
    )
    out = counts.where(F.col("reactivated_customers") > 0).withColumns(
        {f"{c}_m1": F.when(F.col("reactivated_customers_m1") > 0, F.col(f"{c}_m1")) for c in _REACT_BLOCK}
        | {f"{c}_m2": F.when(F.col("reactivated_customers_m2") > 0, F.col(f"{c}_m2")) for c in _REACT_BLOCK}
    )
    out = launch_gate(out, config)
    lead = ["segment"] if by_segment else []
    return out.select(*lead, *KEYS, *[F.col(c).cast("long") for c in REACTIVATION_COLUMNS])


def segment_reconciliation(retention_by_segment: DataFrame, reactivation_by_segment: DataFrame) -> DataFrame:
    """Month-region cells where business + personal + others differ from the all-customer count.

    Checks the headline count of each family (``customers_retained`` for
    retention, ``reactivated_customers`` for reactivation); a missing segment row
    counts 0. Cells without an ``all`` row are not checked.
    """
    def one(df: DataFrame, family: str, col: str) -> DataFrame:
        is_all = F.col("segment") == "all"
        return (
            df.groupBy(*KEYS)
            .agg(
                F.coalesce(F.sum(F.when(~is_all, F.col(col))), F.lit(0)).cast("long").alias("seg_sum"),
                F.max(F.when(is_all, F.col(col))).cast("long").alias("all_value"),
                F.count_if(is_all).alias("has_all"),
            )
            .where((F.col("has_all") > 0) & (F.col("seg_sum") != F.col("all_value")))
            .select(F.lit(family).alias("family"), *KEYS, "seg_sum", "all_value")
        )

    return one(retention_by_segment, "retention", "customers_retained").unionByName(
        one(reactivation_by_segment, "reactivation", "reactivated_customers")
    )
