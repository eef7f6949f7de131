"""Sales-lead counts from the four CRM tables.

A lead counts once per joined row of lead x detail x phone x attribution, so a
lead with two phones and two attributions counts four times. Instead of
materialising that fan-out, phones are counted per detail and attributions per
(lead, channel) first; the joined row count is then ``phones x attributions``
(each at least 1, since a missing side still yields one row). The result is
identical, and a detail or lead with an extreme number of child rows becomes a
single pre-aggregated row instead of a hot join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, LifecycleConfig
from cohortlens.functions.dates import month_start
from cohortlens.functions.labels import attribution_channel, lead_segment
from cohortlens.operators.relational import small_dimension


def eligible_lead_facts(leads: DataFrame, details: DataFrame, phones: DataFrame, attributions: DataFrame,
                        regions: DataFrame | None = None, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Eligible spot leads at (lead, detail, channel) grain with ``joined_rows`` multiplicity.

    Columns: lead_id, detail_id, sf_created_at, month, region_name, lead_frequency,
    attribution (the channel), joined_rows, and geo_region_id when ``regions`` is given.
    """
    lead = leads.where(
        (F.col("type") == config.spot_lead_type) & (F.col("object_type") == config.spot_object_type)
    ).select(F.col("id").alias("lead_id"), "sf_created_at", month_start("sf_created_at").alias("month"))
    det = details.where(
        F.col("lead_source").isNotNull() & (F.col("lead_source") != config.excluded_lead_source)
    ).select(
        F.col("id").alias("detail_id"), F.col("lead_spot_id").alias("lead_id"),
        F.col("geo_region_curated").alias("region_name"), F.col("frequency").alias("lead_frequency"),
    )
    phone_rows = phones.groupBy("detail_id").agg(F.count(F.lit(1)).alias("phone_rows"))
    attr_rows = attributions.groupBy(
        "lead_id", attribution_channel(F.col("attribution"), config).alias("attribution")
    ).agg(F.count(F.lit(1)).alias("attr_rows"))
    facts = (
        lead.join(det, "lead_id")
        .join(phone_rows, "detail_id", "left")
        .join(attr_rows, "lead_id", "left")
        .select(
            "lead_id", "detail_id", "sf_created_at", "month", "region_name", "lead_frequency",
            F.coalesce(F.col("attribution"), F.lit(config.organic_channel)).alias("attribution"),
            (F.coalesce(F.col("phone_rows"), F.lit(1)) * F.coalesce(F.col("attr_rows"), F.lit(1)))
            .cast("long").alias("joined_rows"),
        )
    )
    if regions is not None:
        facts = resolve_region_names(facts, regions)
    return facts


def resolve_region_names(df: DataFrame, regions: DataFrame, name_col: str = "region_name") -> DataFrame:
    """Map a CRM region name to a region id by exact match; no match gives NULL."""
    names = small_dimension(regions.select(F.col("name").alias(name_col), F.col("id").alias("geo_region_id")))
    return df.join(names, name_col, "left")


def lead_attribution(facts: DataFrame, regions: DataFrame, distinct_leads: bool = False) -> DataFrame:
    """Monthly eligible-lead rows per region name and channel, with the region id resolved.

    By default a lead counts once per joined phone x attribution row, as the
    published funnel always has; ``distinct_leads=True`` counts each lead once per
    (month, region name, channel) instead.
    """
    keys = ["month", "region_name", "attribution"]
    if distinct_leads:
        counts = facts.select(*keys, "lead_id").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("leads"))
    else:
        counts = facts.groupBy(*keys).agg(F.sum("joined_rows").cast("long").alias("leads"))
    return resolve_region_names(counts, regions).select(
        "month", "region_name", "geo_region_id", "attribution", "leads"
    )


def leads_by_segment(facts: DataFrame, regions: DataFrame) -> DataFrame:
    """Lead counts for business and personal leads (by CRM frequency text) plus all leads."""
    seg = F.explode(F.array(lead_segment(F.col("lead_frequency")), F.lit("all")))
    counts = (
        facts.withColumn("segment", seg)
        .where(F.col("segment").isNotNull())
        .groupBy("segment", "month", "region_name", "attribution")
        .agg(F.sum("joined_rows").cast("long").alias("leads"))
    )
    return resolve_region_names(counts, regions).select(
        "segment", "month", "region_name", "geo_region_id", "attribution", "leads"
    )


def lead_totals(attribution_counts: DataFrame, config: LifecycleConfig = DEFAULT_CONFIG,
                keys: tuple[str, ...] = ()) -> DataFrame:
    """New leads per month and region id; unknown regions pooled as one id, plus a national row."""
    region = F.coalesce(F.col("geo_region_id"), F.lit(config.unknown_lead_region_id)).cast("int")
    per_region = attribution_counts.groupBy(*keys, "month", region.alias("geo_region_id")).agg(
        F.sum("leads").cast("long").alias("leads")
    )
    national = per_region.groupBy(*keys, "month").agg(F.sum("leads").cast("long").alias("leads")).withColumn(
        "geo_region_id", F.lit(config.national_region_id).cast("int")
    )
    cols = [*keys, "month", "geo_region_id", "leads"]
    return per_region.select(*cols).unionByName(national.select(*cols))


def lead_subtotals(facts: DataFrame, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """New leads per month, region and channel with all their subtotals, from one aggregate.

    ``facts`` carry their region id. ``attribution`` 'all' is the sum over channels and
    the national region id that over regions, so the rows of 'all' equal ``lead_totals``.
    """
    region = F.coalesce(F.col("geo_region_id"), F.lit(config.unknown_lead_region_id)).cast("int")
    rows = facts.select("month", region.alias("region"), F.col("attribution").alias("channel"), "joined_rows")
    month, region, channel = (F.col(c) for c in ("month", "region", "channel"))
    sums = rows.groupingSets([[month, region, channel], [month, region], [month, channel], [month]],
                             month, region, channel).agg(
        F.sum("joined_rows").cast("long").alias("leads"),
        F.grouping("region").alias("no_region"), F.grouping("channel").alias("no_channel"))
    return sums.select(
        "month",
        F.when(F.col("no_region") == 1, config.national_region_id).otherwise(region).cast("int").alias("geo_region_id"),
        F.when(F.col("no_channel") == 1, "all").otherwise(channel).alias("attribution"), "leads")


CONVERSION_DAYS = (30, 60, 90)


def days_to_first_order(lead_links: DataFrame, order_links: DataFrame) -> DataFrame:
    """Per lead with a link to a customer: days to the next first order of a linked customer, or NULL.

    ``lead_links`` has (lead_id, lead_date, link), ``order_links`` (link, first_order_date),
    where a link is a customer id or a phone number. A number may stand on very
    many leads and accounts, so they are not joined row by row: each link keeps its
    distinct dates only, and a window finds the next order date after each lead date.
    """
    none = F.lit(None).cast("date")
    dates = lead_links.select("link", "lead_date", none.alias("order_date"), F.lit(False).alias("known")).unionByName(
        order_links.select("link", F.col("first_order_date").alias("lead_date"),
                           F.col("first_order_date").alias("order_date"), F.lit(True).alias("known"))).distinct()
    link = Window.partitionBy("link")
    upcoming = link.orderBy("lead_date").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    next_order = dates.withColumns({
        "next_order": F.min("order_date").over(upcoming), "linked": F.max("known").over(link),
    }).where(~F.col("known") & F.col("linked")).select("link", "lead_date", "next_order")
    return lead_links.join(next_order, ["link", "lead_date"]).groupBy("lead_id").agg(
        F.min(F.datediff("next_order", "lead_date")).alias("days"))


def eligible_details(leads: DataFrame, details: DataFrame, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """(lead_id, sf_created_at, lead_date, detail_id, region_name) of the eligible spot leads."""
    lead = leads.where(
        (F.col("type") == config.spot_lead_type) & (F.col("object_type") == config.spot_object_type)
    ).select(F.col("id").alias("lead_id"), "sf_created_at", F.to_date("sf_created_at").alias("lead_date"))
    detail = details.where(F.col("lead_source") != config.excluded_lead_source).select(
        F.col("id").alias("detail_id"), F.col("lead_spot_id").alias("lead_id"), F.col("geo_region_curated").alias("region_name"))
    return lead.join(detail, "lead_id")


def account_link(customer: str) -> Column:
    return F.concat(F.lit("account "), F.col(customer).cast("string"))


def number_link() -> Column:
    return F.concat(F.lit("number "), F.col("number"))


def links_of_leads(eligible: DataFrame, phones: DataFrame, created: str) -> DataFrame:
    """(lead_id, ``created``, link): the customers and numbers that the phones of each lead name."""
    return eligible.join(phones, "detail_id").select(
        "lead_id", created, F.explode(F.array(account_link("customer_id"), number_link())).alias("link")
    ).where(F.col("link").isNotNull()).distinct()


def lead_conversion_by_cohort(leads: DataFrame, details: DataFrame, phones: DataFrame, customer_phones: DataFrame,
                              first_orders: DataFrame, regions: DataFrame,
                              config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Eligible leads per month and region, and how many placed a first order within 30, 60 and 90 days.

    A lead is linked to the customers named on its phones and to those whose
    account has one of its numbers. A lead with details in several regions counts
    in each, and once in the month's national row.
    """
    eligible = eligible_details(leads, details, config)
    lead_links = links_of_leads(eligible, phones, "lead_date")
    first = first_orders.select("customer_id", "first_order_date")
    named = phones.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().join(
        first, "customer_id", "left").select(account_link("customer_id").alias("link"), "first_order_date")
    shared = customer_phones.where(F.col("number").isNotNull()).join(first, "customer_id", "left").select(
        number_link().alias("link"), "first_order_date")
    converted = days_to_first_order(lead_links, named.unionByName(shared))

    region = F.coalesce(F.col("geo_region_id"), F.lit(config.unknown_lead_region_id)).cast("int")
    cohorts = resolve_region_names(eligible, regions).select(
        "lead_id", month_start("lead_date").alias("month"),
        F.explode(F.array(region, F.lit(config.national_region_id))).alias("geo_region_id"),
    ).distinct()
    counts = cohorts.join(converted.withColumn("linked", F.lit(True)), "lead_id", "left").groupBy(
        "month", "geo_region_id").agg(
        F.count(F.lit(1)).alias("leads"), F.count("linked").alias("linked_leads"),
        *[F.count_if(F.col("days") <= k).alias(f"converted_{k}") for k in CONVERSION_DAYS],
    )
    return counts.withColumns({f"share_{k}": F.col(f"converted_{k}") / F.col("leads") for k in CONVERSION_DAYS})


VALUE_DAYS = 90


def credited_leads(lead_links: DataFrame, customer_links: DataFrame) -> DataFrame:
    """(customer_id, lead_id): the latest linked lead of the ``VALUE_DAYS`` days up to each customer's first order.

    ``lead_links`` has (lead_id, sf_created_at, link), ``customer_links`` (customer_id,
    first_order_date, link). A number may stand on very many leads and accounts, so
    only the last lead of each day and the distinct dates of a link meet, in a window.
    """
    day = F.unix_date(F.to_date("sf_created_at"))
    last = lead_links.groupBy("link", day.alias("day")).agg(F.max(F.struct("sf_created_at", "lead_id")).alias("lead"))
    asked = customer_links.select("link", F.unix_date("first_order_date").alias("day")).distinct()
    window = Window.partitionBy("link").orderBy("day").rangeBetween(-VALUE_DAYS, Window.currentRow)
    found = last.withColumn("asked", F.lit(False)).unionByName(
        asked.withColumn("asked", F.lit(True)), allowMissingColumns=True
    ).withColumn("lead", F.max("lead").over(window)).where("asked AND lead IS NOT NULL").select("link", "day", "lead")
    return customer_links.withColumn("day", F.unix_date("first_order_date")).join(found, ["link", "day"]).groupBy(
        "customer_id").agg(F.max("lead")["lead_id"].alias("lead_id"))


def channel_customer_value(leads: DataFrame, details: DataFrame, phones: DataFrame, attributions: DataFrame,
                           customer_phones: DataFrame, first_orders: DataFrame, orders: DataFrame,
                           config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """New customers by the channel of their last lead, with their orders and fares in the first ``VALUE_DAYS`` days.

    A lead with several channels credits each in full. Customers without a linked
    lead in the days before their first order have channel 'none'. ``orders`` has one row per order.
    """
    first = first_orders.where("first_order_date IS NOT NULL").groupBy("customer_id").agg(
        F.min("first_order_date").alias("first_order_date"))
    named = first.select("customer_id", "first_order_date", account_link("customer_id").alias("link"))
    shared = customer_phones.select("customer_id", number_link().alias("link")).where("link IS NOT NULL").distinct().join(
        first, "customer_id").select("customer_id", "first_order_date", "link")
    eligible = eligible_details(leads, details, config)
    credited = credited_leads(links_of_leads(eligible, phones, "sf_created_at"), named.unionByName(shared))
    channels = attributions.groupBy("lead_id").agg(
        F.collect_set(attribution_channel(F.col("attribution"), config)).alias("channels"))
    value = orders.join(first, "customer_id").where(
        F.datediff("order_date", "first_order_date").between(0, VALUE_DAYS - 1)
    ).groupBy("customer_id").agg(F.count("*").alias("orders"), F.sum("travel_fare").alias("fare_value"))
    channel = F.when(F.col("lead_id").isNull(), F.array(F.lit("none"))).otherwise(
        F.coalesce("channels", F.array(F.lit(config.organic_channel))))
    return first.join(credited, "customer_id", "left").join(channels, "lead_id", "left").join(
        value, "customer_id", "left").select(
        month_start("first_order_date").alias("month"), F.explode(channel).alias("channel"), "orders", "fare_value"
    ).groupBy("month", "channel").agg(
        F.count("*").alias("customers"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("fare_value"), F.lit(0.0)).alias("fare_value"))
