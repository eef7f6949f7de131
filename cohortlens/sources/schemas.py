"""Declared schemas of the input tables.

Each table is read with its declared schema (Spark DDL) instead of an inferred one,
so a type change upstream fails the read instead of silently changing a metric.
``REQUIRED`` names the columns that must never be NULL; rows breaking that are
rejected by :func:`cohortlens.sources.tables.conform`.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

DDL: dict[str, str] = {
    "spot_orders": (
        "order_id BIGINT, customer_id BIGINT, order_ts TIMESTAMP_NTZ, order_date DATE, "
        "month_start_date DATE, travel_fare DOUBLE, discount DOUBLE, driver_rating DOUBLE, "
        "payment_type STRING, vehicle_id INT, business_types_id INT, pickup_cluster_id INT, "
        "drop_cluster_id INT, days_gap_betw_orders INT, loaded_at TIMESTAMP_NTZ"
    ),
    "customers": "id BIGINT, geo_region_id INT, frequency INT, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ",
    "first_orders": "customer_id BIGINT, geo_region_id INT, first_order_date DATE",
    "geo_regions": "id INT, name STRING",
    "leads": (
        "id BIGINT, sf_created_at TIMESTAMP_NTZ, type STRING, object_type INT, status STRING, "
        "max_customer_created_at TIMESTAMP_NTZ"
    ),
    "lead_details": (
        "id BIGINT, lead_spot_id BIGINT, geo_region_curated STRING, lead_source STRING, "
        "frequency STRING, converted BOOLEAN, first_form_source STRING, cluster_id INT"
    ),
    "lead_phones": "detail_id BIGINT, customer_id BIGINT, number STRING",
    "lead_attributions": "lead_id BIGINT, attribution INT, platform STRING, source STRING",
    "partner_months": (
        "driver_id DOUBLE, month_start DATE, geo_region_id INT, total_travel_fare DOUBLE, "
        "total_commission DOUBLE, incentives DOUBLE, percent_rejection DOUBLE"
    ),
    "ledger_entries": "entry_id BIGINT, customer_id BIGINT, entry_date DATE, entry_type STRING, amount DECIMAL(18,2)",
    "subscriptions": (
        "subscription_id BIGINT, customer_id BIGINT, plan STRING, start_date DATE, end_date DATE, cancelled BOOLEAN"
    ),
    "app_sessions": "session_id BIGINT, customer_id BIGINT, started_at TIMESTAMP_NTZ, platform STRING",
    "customer_phones": "phone_id BIGINT, customer_id BIGINT, number STRING",
}


def schema_of(name: str) -> StructType:
    """The declared ``StructType`` of a table (parsed by the active Spark session)."""
    return StructType.fromDDL(DDL[name])


# Columns that are never NULL in a well-formed row.
REQUIRED: dict[str, tuple[str, ...]] = {
    "spot_orders": ("order_id", "customer_id", "order_ts", "order_date", "month_start_date", "loaded_at"),
    "customers": ("id",),
    "first_orders": ("customer_id", "first_order_date"),
    "geo_regions": ("id", "name"),
    "leads": ("id", "sf_created_at", "type"),
    "lead_details": ("id", "lead_spot_id"),
    "lead_phones": ("detail_id",),
    "lead_attributions": ("lead_id",),
    "partner_months": ("month_start", "geo_region_id"),
    "ledger_entries": ("entry_id", "customer_id", "entry_date"),
    "subscriptions": ("subscription_id", "customer_id", "start_date"),
    "app_sessions": ("session_id", "started_at"),
    "customer_phones": ("phone_id", "customer_id"),
}
