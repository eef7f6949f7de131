"""Categorical labels used across the metrics: segments, channels, dormancy bands, tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, LifecycleConfig


def segment_label(frequency: Column, config: LifecycleConfig = DEFAULT_CONFIG) -> Column:
    """customers.frequency -> 'business' | 'personal' | 'others' (NULL or a missing customer is 'others')."""
    return (
        F.when(frequency == config.business_frequency, F.lit("business"))
        .when(frequency == config.personal_frequency, F.lit("personal"))
        .otherwise(F.lit("others"))
    )


def lead_segment(frequency_text: Column) -> Column:
    """Free-text CRM frequency -> 'business' | 'personal' | NULL; case-insensitive, spaces matter."""
    low = F.lower(frequency_text)
    return F.when(low == "business", F.lit("business")).when(low == "personal", F.lit("personal"))


def attribution_channel(code: Column, config: LifecycleConfig = DEFAULT_CONFIG) -> Column:
    """Marketing attribution code -> channel; anything unmapped, NULL included, is organic."""
    expr = F.lit(config.organic_channel)
    for k, name in reversed(list(config.attribution_channels.items())):
        expr = F.when(code == k, F.lit(name)).otherwise(expr)
    return expr


def dormancy_band(gap_months: Column, config: LifecycleConfig = DEFAULT_CONFIG) -> Column:
    """Calendar-month gap -> band: 2, 3, 4 and 5-or-more; NULL below 2."""
    b2, b3, b4, b5 = config.dormancy_bands
    return (
        F.when(gap_months == 2, F.lit(b2))
        .when(gap_months == 3, F.lit(b3))
        .when(gap_months == 4, F.lit(b4))
        .when(gap_months >= 5, F.lit(b5))
    )


def is_light(n: Column, config: LifecycleConfig = DEFAULT_CONFIG) -> Column:
    return n.between(1, config.light_max_orders)


def is_heavy(n: Column, config: LifecycleConfig = DEFAULT_CONFIG) -> Column:
    return n >= config.heavy_min_orders


def frequency_bucket(n: Column, config: LifecycleConfig = DEFAULT_CONFIG) -> Column:
    """Order count of a month -> 'light' (1-2) | 'heavy' (3+)."""
    return F.when(is_light(n, config), F.lit("light")).when(is_heavy(n, config), F.lit("heavy"))


def decile_number(bucket: Column) -> Column:
    """'B1'..'B10' -> 1..10; anything else -> NULL."""
    return F.when(bucket.rlike("^B([1-9]|10)$"), F.substring(bucket, 2, 2).cast("int"))
