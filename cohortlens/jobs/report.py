"""Demand report jobs: KPIs with national rows, grand totals and the long-form report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, LifecycleConfig
from cohortlens.jobs.leads import lead_facts
from cohortlens.plans import leads as lead_plans
from cohortlens.plans import report as rp
from cohortlens.plans.lifecycle import acquisition_metrics, reactivation_metrics, retention_metrics
from cohortlens.jobs.shared import family_tables, shared_table
from cohortlens.session import job_output
from cohortlens.sources.tables import ORDER_KEYS, read_table

REPORT_SEGMENTS = ("all", "business", "personal")
NATIONAL_RETENTION_MEASURES = [
    "customers_who_ordered_in_previous_month", "customers_retained", "total_orders", "m1_customers_retained",
    "m1_total_orders", "m1_retention_history",
]


def _orders(spark, data_dir):
    return read_table(spark, data_dir, "spot_orders", validate=True, required=ORDER_KEYS)


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name, validate=True)


def _funnel(spark, data_dir, config):
    acq = acquisition_metrics(_orders(spark, data_dir), _t(spark, data_dir, "first_orders"), config=config)
    regions = _t(spark, data_dir, "geo_regions")
    totals = lead_plans.lead_totals(lead_plans.lead_attribution(lead_facts(spark, data_dir, config=config), regions), config)
    return rp.acquisition_funnel(acq, totals, (), config)


def acquisition_funnel_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Acquisition metrics with national rows joined to lead totals."""
    return _funnel(spark, data_dir, config)


def acquisition_kpis_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Derived acquisition ratios per region and month, national rows included."""
    return rp.acquisition_kpis(_funnel(spark, data_dir, config))


def launch_trimmed_acquisition_job(spark: SparkSession, data_dir: str,
                                   config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Acquisition KPIs with late-launch regions trimmed to months from their launch."""
    return rp.launch_trim(rp.acquisition_kpis(_funnel(spark, data_dir, config)), config)


def retention_kpis_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Derived retention ratios per region and month, national rows included."""
    ret = retention_metrics(_orders(spark, data_dir), _t(spark, data_dir, "customers"), config=config)
    return rp.retention_kpis(ret, config=config)


def reactivation_kpis_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Derived reactivation ratios per region and month, national rows included."""
    react = reactivation_metrics(_orders(spark, data_dir), _t(spark, data_dir, "customers"), config=config)
    return rp.reactivation_kpis(react, config=config)


def grand_totals_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Total customers and orders (acquired + retained + reactivated) per region and month."""
    fam = family_tables(spark, data_dir, by_segment=False, config=config)
    return rp.grand_totals(fam.acquisition, fam.retention, fam.reactivation, (), config)


def report_regions_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """National plus every region with reactivation history, with labels and positions."""
    react = reactivation_metrics(_orders(spark, data_dir), _t(spark, data_dir, "customers"), config=config)
    return rp.report_regions(react, _t(spark, data_dir, "geo_regions"), config)


def national_retention_totals_job(spark: SparkSession, data_dir: str,
                                  config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per month, retention measures summed over every region row (junk ids included)."""
    ret = retention_metrics(_orders(spark, data_dir), _t(spark, data_dir, "customers"), config=config)
    return ret.groupBy("month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in NATIONAL_RETENTION_MEASURES]
    ).select("month", F.lit(config.national_region_id).cast("int").alias("geo_region_id"), *NATIONAL_RETENTION_MEASURES)


def demand_report_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """The long-form demand report for all, business and personal customers."""
    regions = _t(spark, data_dir, "geo_regions")
    keys = ("segment",)
    seg = F.col("segment").isin(*REPORT_SEGMENTS)
    fam = family_tables(spark, data_dir, by_segment=True, config=config)
    acq = fam.acquisition
    ret = fam.retention.where(seg)
    react = fam.reactivation.where(seg)
    leads = lead_plans.leads_by_segment(lead_facts(spark, data_dir, config=config), regions)
    totals = lead_plans.lead_totals(leads, config, keys)
    acq_k = rp.launch_trim(rp.acquisition_kpis(rp.acquisition_funnel(acq, totals, keys, config), keys, True), config)
    ret_k = rp.launch_trim(rp.retention_kpis(ret, keys, True, config), config)
    react_k = rp.launch_trim(rp.reactivation_kpis(react, keys, True, config), config)
    grand = rp.launch_trim(rp.grand_totals(acq, ret, react, keys, config), config)
    regions_list = rp.report_regions(react.where(F.col("segment") == "all"), regions, config)
    return rp.demand_report(spark, acq_k, ret_k, react_k, grand, regions_list, keys)


def metric_month_matrix_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """The report with one row per metric and one column per month."""
    report = shared_table(demand_report_job(spark, data_dir, config))  # for its months and for its values
    months = [r[0] for r in report.select("month").distinct().orderBy("month").collect()]
    return rp.metric_month_matrix(report, months)


def regional_report_folders_job(spark: SparkSession, data_dir: str, output_path: str | None = None,
                                config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the report as one dataset per segment and region; return it as read back."""
    path = output_path or job_output(spark, data_dir, "report_folders")
    rp.write_report_folders(demand_report_job(spark, data_dir, config), path)
    return spark.read.parquet(path)

