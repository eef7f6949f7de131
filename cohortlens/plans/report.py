"""The monthly demand report built from the metric tables.

Order of operations (national ratios are therefore ratios of sums):
national rows -> lead join -> lags over each region's previous existing row ->
rounded ratios -> launch trim -> long form with section/metric layout.

The report stays a long DataFrame ``(segment, geo_region_id, region_label,
section_no, section, metric_no, metric, label, month, value)`` until the very
end; ``metric_month_matrix`` pivots months into columns and
``write_report_folders`` writes one dataset per segment and region.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, LifecycleConfig
from cohortlens.functions.dates import lit_date
from cohortlens.functions.numbers import rounded_ratio
from cohortlens.operators.relational import lag_metrics, national_rollup, small_dimension
from cohortlens.plans.lifecycle import ACQUISITION_COLUMNS, REACTIVATION_COLUMNS, RETENTION_COLUMNS

# Report layout: (section number, section title, [(metric column, display label), ...]).
REPORT_LAYOUT = [
    (1, "Acquisition Customers & Orders", [
        ("conversion_pct", "Conversion %"), ("leads", "New_Leads"), ("customers", "Customer"),
        ("customer_less_2", "Customers <=2"), ("customer_greater_3", "Customers >=3"), ("orders", "Order"),
        ("orders_less_2", "Order <=2"), ("orders_greater_3", "Order >=3"),
        ("order_per_customer", "order_per_customer"), ("order_per_customer_heavy", "Order/Customer (>=3)"),
    ]),
    (2, "Retention for Acquisition Base", [
        ("customers_m_1", "Customer"), ("customer_less_2_m_1", "Customer <=2"),
        ("customer_greater_3_m_1", "Customers >=3"), ("customers_m_2", "Customer Retained"),
        ("zero_order_customers", "Zero order cust"), ("orders_m_1", "Orders_m1"),
        ("orders_less_2_m_1", "Order <=2_m1"), ("orders_greater_3_m_1", "Order >=3_m1"),
        ("orders_per_customer_m1", "Orders/Customer_m1"),
    ]),
    (3, "Retention % for Acquisition Base", [
        ("retention_pct", "% Retention"), ("heavy_active_pct", "% Customer>=3/Active"),
    ]),
    (4, "Retained Customer Base", [
        ("customers_retained", "Retained Customers"), ("less_than_two_order_customers", "Customers <=2 Orders"),
        ("greater_than_two_order_customers", "Customers >=3 Orders"),
    ]),
    (5, "Retained Customers Orders", [
        ("total_orders", "Orders by Retained Customers"), ("orders_less_than_2", "Order <=2"),
        ("orders_greater_than_2", "Order >=3"), ("order_per_customer", "order_per_customer"),
    ]),
    (6, "M-1 Retention", [
        ("m1_customers_retained", "Retained Customers Next Month"),
        ("m1_less_than_two_order_customers", "Retained Customers Order <=2"),
        ("m1_greater_than_two_order_customers", "Retained Customers Order >=3"),
        ("m1_retention_history", "Customer Retained"), ("zero_order_customer", "0 Order Customer"),
        ("m1_order_per_customer", "M-1_order_per_customer"), ("retention_pct", "%_Retention"),
    ]),
    (7, "Accumulated Base", [
        ("acc_customers", "Accumulated_Base"), ("acc_g30_l60", "30-60_Day_Base"), ("acc_g60_l90", "60-90_Day Base"),
        ("acc_g90_l120", "90-120_Day_Base"), ("acc_g120", "120+_Day_Base"),
    ]),
    (8, "Reactivated Customers", [
        ("reactivated_customers", "Customer "), ("reactivated_l2", "Customer <=2"),
        ("reactivated_g3", "Customer >=3"), ("orders", "Orders"), ("orders_l2", "Order <=2"),
        ("orders_g3", "Order >=3"), ("orders_per_customer", "Orders/Customer"),
    ]),
    (9, "Reactivation Base", [
        ("reactivation_pct", "percentage reactivation"), ("heavy_pct", "%Customer>=3/Total Reactivated"),
        ("retention_pct", "% Retention"), ("reactivated_g30_l60", "30-60 Day Reactivation"),
        ("reactivated_g60_l90", "60-90 Day Reactivation"), ("reactivated_g90_l120", "90-120 Day Reactivation"),
        ("reactivated_g120", "120+ Day Reactivation"),
    ]),
    (10, "Retention for Reactivation Base", [
        ("reactivated_customers_m1", "Reactivated Customers Next Month"),
        ("reactivated_l2_m1", "Reactivated Customer <=2"), ("reactivated_g3_m1", "Reactivated Customer >=3"),
        ("reactivated_customers_m2", "Customer Retained"), ("zero_order_customer", "zero_order_customer"),
    ]),
    (11, "NextMonth Retention for Reactivation Base", [
        ("orders_m1", "Reactivated Customers Next Month_Order"),
        ("orders_l2_m1", "Reactivated Customer Next Month_Order <=2"),
        ("orders_g3_m1", "Reactivated Customer Next Month_Order >=3"),
        ("reactivated_g30_l60_m1", "Customer Reactivated 30-60 Days"),
        ("reactivated_g60_l90_m1", "Customer Reactivated 60-90 Days"),
        ("reactivated_g90_l120_m1", "Customer Reactivated 90-120 Days"),
    ]),
    (12, "Grand Totals", [("total_customers", "Total Customers"), ("total_orders_all", "Total Orders")]),
]

SECTION_FAMILY = {1: "acquisition", 2: "acquisition", 3: "acquisition", 4: "retention", 5: "retention",
                  6: "retention", 7: "reactivation", 8: "reactivation", 9: "reactivation", 10: "reactivation",
                  11: "reactivation", 12: "totals"}

KPI_ACQUISITION = ["conversion_pct", "order_per_customer", "order_per_customer_heavy", "zero_order_customers",
                   "orders_per_customer_m1", "retention_pct", "heavy_active_pct"]
KPI_RETENTION = ["customers_retained", "m1_customers_retained", "order_per_customer", "zero_order_customer",
                 "m1_order_per_customer", "retention_pct"]
KPI_REACTIVATION = ["orders_per_customer", "heavy_pct", "reactivation_pct", "zero_order_customer",
                    "retention_pct", "orders_per_customer_m1"]


def layout_table(spark: SparkSession) -> DataFrame:
    rows = [
        (SECTION_FAMILY[no], no, title, i, metric, label)
        for no, title, metrics in REPORT_LAYOUT
        for i, (metric, label) in enumerate(metrics, start=1)
    ]
    return spark.createDataFrame(
        rows, "family string, section_no int, section string, metric_no int, metric string, label string"
    )


def layout_metrics(family: str) -> list[str]:
    """The metrics that the report shows of a family."""
    return sorted({m for no, _, ms in REPORT_LAYOUT if SECTION_FAMILY[no] == family for m, _ in ms})


def _lagged(df: DataFrame, keys: Sequence[str], cols: Sequence[str], calendar: bool = False) -> DataFrame:
    return lag_metrics(df, [*keys, "geo_region_id"], "month", cols, calendar=calendar)


# --- family frames with national rows and KPIs ---------------------------------------------

def acquisition_funnel(acquisition: DataFrame, leads_total: DataFrame, keys: Sequence[str] = (),
                       config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Acquisition rows plus national rows, joined to lead totals of the same month and region."""
    with_nat = national_rollup(acquisition, [*keys, "month"], "geo_region_id", ACQUISITION_COLUMNS,
                               config.national_region_id)
    lt = leads_total.select(*keys, "month", "geo_region_id", "leads")
    return with_nat.join(lt, [*keys, "month", "geo_region_id"], "left").select(
        *keys, "month", "geo_region_id", *ACQUISITION_COLUMNS, "leads"
    )


def acquisition_kpis(funnel: DataFrame, keys: Sequence[str] = (), keep_measures: bool = False,
                     calendar_lag: bool = False) -> DataFrame:
    """Acquisition ratios; ``calendar_lag`` compares with the previous calendar month, not the previous row."""
    x = _lagged(funnel, keys, ["customers"], calendar_lag)
    lag = F.col("customers_lag")
    kpis = {
        "conversion_pct": rounded_ratio(F.col("customers"), F.col("leads"), 100.0),
        "order_per_customer": rounded_ratio(F.col("orders"), F.col("customers")),
        "order_per_customer_heavy": rounded_ratio(F.col("orders_greater_3"), F.col("customer_greater_3")),
        "zero_order_customers": (lag - F.col("customers_m_1")).cast("long"),
        "orders_per_customer_m1": rounded_ratio(F.col("orders_m_1"), F.col("customers_m_1")),
        "retention_pct": rounded_ratio(F.col("customers_m_1"), lag, 100.0),
        "heavy_active_pct": rounded_ratio(F.col("customer_greater_3_m_1"), F.col("customers_m_1"), 100.0),
    }
    x = x.withColumns(kpis)
    extra = [*ACQUISITION_COLUMNS, "leads"] if keep_measures else []
    return x.select(*keys, "month", "geo_region_id", *extra, *KPI_ACQUISITION)


def with_national(df: DataFrame, measures: Sequence[str], keys: Sequence[str] = (),
                  config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    return national_rollup(df, [*keys, "month"], "geo_region_id", measures, config.national_region_id)


def retention_kpis(retention: DataFrame, keys: Sequence[str] = (), keep_measures: bool = False,
                   config: LifecycleConfig = DEFAULT_CONFIG, calendar_lag: bool = False) -> DataFrame:
    x = _lagged(with_national(retention, RETENTION_COLUMNS, keys, config), keys, ["customers_retained"], calendar_lag)
    lag = F.col("customers_retained_lag")
    x = x.withColumns({
        "order_per_customer": rounded_ratio(F.col("total_orders"), F.col("customers_retained")),
        "zero_order_customer": (lag - F.col("m1_customers_retained")).cast("long"),
        "m1_order_per_customer": rounded_ratio(F.col("m1_total_orders"), F.col("m1_customers_retained")),
        "retention_pct": rounded_ratio(F.col("m1_customers_retained"), lag, 100.0),
    })
    cols = [*RETENTION_COLUMNS, *[c for c in KPI_RETENTION if c not in RETENTION_COLUMNS]] if keep_measures else KPI_RETENTION
    return x.select(*keys, "month", "geo_region_id", *cols)


def reactivation_kpis(reactivation: DataFrame, keys: Sequence[str] = (), keep_measures: bool = False,
                      config: LifecycleConfig = DEFAULT_CONFIG, calendar_lag: bool = False) -> DataFrame:
    x = _lagged(with_national(reactivation, REACTIVATION_COLUMNS, keys, config), keys, ["reactivated_customers"],
                calendar_lag)
    lag = F.col("reactivated_customers_lag")
    x = x.withColumns({
        "orders_per_customer": rounded_ratio(F.col("orders"), F.col("reactivated_customers")),
        "heavy_pct": rounded_ratio(F.col("reactivated_g3"), F.col("reactivated_customers"), 100.0),
        "reactivation_pct": rounded_ratio(F.col("reactivated_customers"), F.col("acc_customers"), 100.0),
        "zero_order_customer": (lag - F.col("reactivated_customers_m1")).cast("long"),
        "retention_pct": rounded_ratio(F.col("reactivated_customers_m1"), lag, 100.0),
        "orders_per_customer_m1": rounded_ratio(F.col("orders_m1"), F.col("reactivated_customers_m1")),
    })
    extra = list(REACTIVATION_COLUMNS) if keep_measures else []
    return x.select(*keys, "month", "geo_region_id", *extra, *KPI_REACTIVATION)


def launch_trim(df: DataFrame, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Drop rows of late-launch regions dated before their launch month (after lags are computed).

    Rows of the business and personal segments are also trimmed for the regions
    that only those reports trim.
    """
    early = F.lit(False)
    for region, first in config.report_launch_months.items():
        early = early | ((F.col("geo_region_id") == region) & (F.col("month") < lit_date(first)))
    if "segment" in df.columns:
        own = F.col("segment").isin("business", "personal")
        for region, first in config.segment_launch_months.items():
            early = early | (own & (F.col("geo_region_id") == region) & (F.col("month") < lit_date(first)))
    return df.where(~F.coalesce(early, F.lit(False)))


def late_launch(config: LifecycleConfig = DEFAULT_CONFIG) -> Column:
    """Whether a row's segment trims its region before launch."""
    own = F.col("segment").isin("business", "personal") & F.col("geo_region_id").isin(*config.segment_launch_months)
    return F.coalesce(F.col("geo_region_id").isin(*config.report_launch_months) | own, F.lit(False))


def grand_totals(acquisition: DataFrame, retention: DataFrame, reactivation: DataFrame,
                 keys: Sequence[str] = (), config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customers and orders as acquired + retained + reactivated per month and region (national included)."""
    parts = [
        (acquisition, "customers", "orders", ACQUISITION_COLUMNS),
        (retention, "customers_retained", "total_orders", RETENTION_COLUMNS),
        (reactivation, "reactivated_customers", "orders", REACTIVATION_COLUMNS),
    ]
    frames = []
    for df, c, o, _ in parts:
        slim = df.select(*keys, "month", "geo_region_id", F.col(c).alias("c"), F.col(o).alias("o"))
        frames.append(with_national(slim, ["c", "o"], keys, config))
    u = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return u.groupBy(*keys, "month", "geo_region_id").agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("total_customers"),
        F.coalesce(F.sum("o"), F.lit(0)).cast("long").alias("total_orders"),
    )


def report_regions(reactivation: DataFrame, regions: DataFrame, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """National first, then every region with reactivation history, with display labels.

    The input is reduced to distinct region ids (bounded by the number of
    regions) before positions are numbered.
    """
    ids = reactivation.select("geo_region_id").where(F.col("geo_region_id").isNotNull()).distinct()
    names = small_dimension(regions.select(F.col("id").alias("geo_region_id"), F.col("name")))
    label = F.coalesce(F.col("name"), F.concat(F.lit("geo_region_id_"), F.col("geo_region_id").cast("string")))
    regional = ids.where(F.col("geo_region_id") != config.national_region_id).join(names, "geo_region_id", "left").select(
        "geo_region_id", label.alias("label"),
        F.row_number().over(Window.orderBy("geo_region_id")).cast("int").alias("position"),
    )
    national = regions.sparkSession.createDataFrame(
        [(config.national_region_id, "national", 0)], "geo_region_id int, label string, position int"
    )
    return national.unionByName(regional)


# --- long form ------------------------------------------------------------------------------------

def metrics_long(df: DataFrame, family: str, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    return df.select(
        *keys, "month", "geo_region_id", *[F.col(m).cast("double").alias(m) for m in metrics]
    ).unpivot([*keys, "month", "geo_region_id"], list(metrics), "metric", "value").withColumn(
        "family", F.lit(family)
    )


def demand_report(spark: SparkSession, acq_kpis: DataFrame, ret_kpis: DataFrame, react_kpis: DataFrame,
                  totals: DataFrame, regions_list: DataFrame, keys: Sequence[str] = ("segment",)) -> DataFrame:
    """Long-form report: one row per segment, region, section, metric and month.

    ``*_kpis`` carry both measures and ratios (``keep_measures=True``). Only
    regions of ``regions_list`` are reported, labelled from it.
    """
    layout = layout_table(spark)
    totals = totals.withColumnRenamed("total_orders", "total_orders_all")
    long = (
        metrics_long(acq_kpis, "acquisition", keys, layout_metrics("acquisition"))
        .unionByName(metrics_long(ret_kpis, "retention", keys, layout_metrics("retention")))
        .unionByName(metrics_long(react_kpis, "reactivation", keys, layout_metrics("reactivation")))
        .unionByName(metrics_long(totals, "totals", keys, ["total_customers", "total_orders_all"]))
    )
    rl = F.broadcast(regions_list.select("geo_region_id", F.col("label").alias("region_label")))
    return (
        long.join(F.broadcast(layout), ["family", "metric"])
        .join(rl, "geo_region_id")
        .select(*keys, "geo_region_id", "region_label", "section_no", "section", "metric_no", "metric",
                "label", "month", "value")
    )


def metric_month_matrix(report: DataFrame, months: Sequence) -> DataFrame:
    """One row per segment, region and metric; one column per month (``months`` fixes the columns)."""
    keys = [c for c in report.columns if c not in ("month", "value")]
    return report.groupBy(*keys).pivot("month", list(months)).agg(F.first("value"))


def write_report_folders(report: DataFrame, path: str, keys: Sequence[str] = ("segment",)) -> None:
    """One dataset folder per segment and region, rows in section, metric and month order.

    The whole report is replaced, so a region that is gone leaves no folder.
    """
    (
        report.repartition(*keys, "geo_region_id")
        .sortWithinPartitions(*keys, "geo_region_id", "section_no", "metric_no", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*keys, "geo_region_id")
        .parquet(path)
    )
