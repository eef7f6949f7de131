"""Each job against a brute-force statement of the same result in DuckDB, at sf0.01."""

import pytest

from cohortlens.jobs import demand, features, ingest, leads, lifecycle, report, streams, tiers
from cohortlens.plans.reference_sql import load
from oracle import assert_matches

CASES = {
    "acquisition_metrics": lifecycle.acquisition_metrics_job,
    "retention_metrics": lifecycle.retention_metrics_job,
    "reactivation_metrics": lifecycle.reactivation_metrics_job,
    "customer_month_activity": lifecycle.customer_month_activity_job,
    "reactivation_flags": lifecycle.reactivation_flags_job,
    "customer_lifecycle_status": lifecycle.customer_lifecycle_status_job,
    "active_customer_decomposition": lifecycle.active_customer_decomposition_job,
    "cohort_retention_curve": lifecycle.cohort_retention_curve_job,
    "cohort_ltv_curve": lifecycle.cohort_ltv_curve_job,
    "dormant_customer_roster": lifecycle.dormant_customer_roster_job,
    "customer_segments": lifecycle.customer_segments_job,
    "reporting_calendar": lifecycle.reporting_calendar_job,
    "next_load_dates": lifecycle.next_load_dates_job,
    "late_order_restatement": lifecycle.late_order_restatement_job,
    "lead_attribution": leads.lead_attribution_job,
    "leads_by_segment": leads.leads_by_segment_job,
    "lead_totals": leads.lead_totals_job,
    "lead_subtotals": leads.lead_subtotals_job,
    "dormancy_survival": lifecycle.dormancy_survival_job,
    "live_dormancy_alerts": streams.live_dormancy_alerts_job,
    "lead_conversion_by_cohort": leads.lead_conversion_by_cohort_job,
    "channel_customer_value": leads.channel_customer_value_job,
    "customer_identity": demand.customer_identity_job,
    "first_orders_refresh": ingest.first_orders_refresh_job,
    "customer_ltv": features.customer_ltv_job,
    "cluster_profile": features.cluster_profile_job,
    "vehicle_profile": features.vehicle_profile_job,
    "ordering_cadence": features.ordering_cadence_job,
    "amount_outstanding": features.amount_outstanding_job,
    "receivables_aging": features.receivables_aging_job,
    "bad_rated_orders": features.bad_rated_orders_job,
    "recent_discount": features.recent_discount_job,
    "subscription_status": features.subscription_status_job,
    "wallet_share": features.wallet_share_job,
    "activity_index": features.activity_index_job,
    "order_density": features.order_density_job,
    "quality_months": features.quality_months_job,
    "order_score": features.order_score_job,
    "last_month_sessions": features.last_month_sessions_job,
    "impute_orders": features.impute_orders_job,
    "partner_month_earnings": tiers.partner_month_earnings_job,
    "partner_tier_cutoffs": tiers.partner_tier_cutoffs_job,
    "partner_tiers": tiers.partner_tiers_job,
    "partner_tier_migration": tiers.partner_tier_migration_job,
    "eligible_partner_deciles": tiers.eligible_partner_deciles_job,
    "acquisition_funnel": report.acquisition_funnel_job,
    "acquisition_kpis": report.acquisition_kpis_job,
    "launch_trimmed_acquisition": report.launch_trimmed_acquisition_job,
    "retention_kpis": report.retention_kpis_job,
    "reactivation_kpis": report.reactivation_kpis_job,
    "grand_totals": report.grand_totals_job,
    "national_retention_totals": report.national_retention_totals_job,
    "report_regions": report.report_regions_job,
}


def test_distinct_lead_option(spark, sf001):
    from cohortlens.jobs.leads import lead_facts
    from cohortlens.plans.leads import lead_attribution
    from cohortlens.sources.tables import read_table
    got = lead_attribution(lead_facts(spark, sf001), read_table(spark, sf001, "geo_regions"), distinct_leads=True)
    sql = load("lead_attribution").replace("count(*)::BIGINT AS leads", "count(DISTINCT j.lead_id)::BIGINT AS leads")
    sql = sql.replace("SELECT date_trunc('month', l.sf_created_at)::DATE AS month,",
                      "SELECT l.id AS lead_id, date_trunc('month', l.sf_created_at)::DATE AS month,")
    assert_matches(got, sf001, sql)
