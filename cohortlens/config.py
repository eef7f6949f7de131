"""Business constants of the lifecycle metrics, gathered in one frozen config.

Every job takes a ``LifecycleConfig``; the defaults are the values the monthly
demand report has always used. Change them by building a new config, e.g.
``replace(DEFAULT_CONFIG, unknown_lead_region_id=99)``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class LifecycleConfig:
    # A month with 1..light_max_orders orders is "light", anything above is "heavy".
    light_max_orders: int = 2

    # customers.frequency codes of the two named segments; every other value is "others".
    business_frequency: int = 4
    personal_frequency: int = 5

    # Reserved region ids: 0 is the national total, 20 pools leads whose CRM region is unknown.
    national_region_id: int = 0
    unknown_lead_region_id: int = 20

    # Reactivation keeps only customers whose region id lies in this closed range.
    valid_region_min: int = 0
    valid_region_max: int = 30

    # Regions hidden from the metric tables before they opened: region id -> first month shown.
    region_launch_gate: dict[int, date] = field(
        default_factory=lambda: {8: date(2020, 9, 1)}
    )

    # Regions trimmed from the report before launch: region id -> first month.
    report_launch_months: dict[int, date] = field(
        default_factory=lambda: {7: date(2021, 6, 1), 11: date(2021, 6, 1)}
    )
    # Further regions that the business and personal reports trim.
    segment_launch_months: dict[int, date] = field(
        default_factory=lambda: {
            12: date(2021, 8, 1), 13: date(2021, 9, 1), 14: date(2021, 10, 1), 15: date(2021, 12, 1),
        }
    )

    # Lead eligibility: CRM lead type, object type and the lead source that is excluded.
    spot_lead_type: str = "Sf::Lead::Spot"
    spot_object_type: int = 1
    excluded_lead_source: str = "Secondary Data"

    # Marketing attribution code -> channel name; any other code (or none) is organic.
    attribution_channels: dict[int, str] = field(
        default_factory=lambda: {5: "FOS", 3: "attribution_paid", 7: "attribution_referrer"}
    )
    organic_channel: str = "attribution_organic"

    # Dormancy bands by calendar-month gap: 2, 3, 4, and 5 or more.
    dormancy_bands: tuple[str, ...] = ("g30_l60", "g60_l90", "g90_l120", "g120")

    # Partner tiers: months before this date are always eligible; later ones need a low rejection rate.
    rejection_rule_start: date = date(2017, 1, 1)
    max_rejection_pct: float = 10.0

    # Customer features.
    wallet_payment_type: str = "wallet_transaction"
    recent_orders: int = 5
    bad_rating_min: float = 1.0
    bad_rating_max: float = 3.0
    order_score_weights: tuple[int, ...] = (5, 3, 2)
    subscription_lookback_months: int = 6
    session_lookback_months: int = 1
    tenure_period_days: int = 30

    # A month's metrics are published at 00:00 on this day of the following month.
    publish_day_of_next_month: int = 5

    @property
    def heavy_min_orders(self) -> int:
        return self.light_max_orders + 1


DEFAULT_CONFIG = LifecycleConfig()
