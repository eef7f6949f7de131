"""Partner tier jobs over the monthly partner report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.config import DEFAULT_CONFIG, LifecycleConfig
from cohortlens.plans import tiers as tp
from cohortlens.sources.tables import read_table


def _earnings(spark, data_dir, config):
    return tp.partner_month_earnings(tp.clean_partner_months(read_table(spark, data_dir, "partner_months", True)), config)


def partner_month_earnings_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Normalised partner id, rejection eligibility and net earnings per partner-month."""
    return _earnings(spark, data_dir, config).drop("total_travel_fare")


def partner_tier_cutoffs_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exact percentile cutoffs of net earnings and revenue per month and region."""
    return tp.partner_tier_cutoffs(_earnings(spark, data_dir, config))


def approx_tier_cutoffs_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate percentile cutoffs for very large partner groups."""
    return tp.partner_tier_cutoffs(_earnings(spark, data_dir, config), approximate=True)


def partner_tiers_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Earnings and revenue deciles and revenue quartile of every partner-month."""
    e = _earnings(spark, data_dir, config)
    return tp.partner_tiers(e, tp.partner_tier_cutoffs(e))


def eligible_partner_deciles_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Partners per earnings decile and eligibility, per month and region."""
    return tp.eligible_partner_deciles(partner_tiers_job(spark, data_dir, config))


def partner_tier_migration_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Moves of partners between earnings deciles from one month to the next, per region."""
    return tp.partner_tier_migration(partner_tiers_job(spark, data_dir, config))
