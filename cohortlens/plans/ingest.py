"""Loading raw source tables into clean, partitioned tables.

``order_checks`` states the validity rules of an order row; ``ingest_orders``
splits the raw rows into the clean table (one row per order, partitioned by
order month) and a quarantine table that records which check failed. A rerun
replaces the whole previous load, months that are gone from the source included,
whatever overwrite mode the session sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.relational import one_row_per_key
from cohortlens.sources.tables import conform


def order_checks() -> dict[str, Column]:
    """Label -> condition that is true for a bad row."""
    def negative(c: str) -> Column:
        return F.coalesce(F.col(c) < 0, F.lit(False))

    return {
        "order_date differs from order_ts": F.coalesce(F.col("order_date") != F.to_date("order_ts"), F.lit(False)),
        "month_start_date is not the month of order_date": F.coalesce(
            F.col("month_start_date") != F.trunc("order_date", "month"), F.lit(False)
        ),
        "travel_fare is negative": negative("travel_fare"),
        "discount is negative": negative("discount"),
        "driver_rating outside 1..5": F.coalesce(~F.col("driver_rating").between(1, 5), F.lit(False)),
    }


def split_orders(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean orders, one row per order_id; rejected rows with ``failed_check``).

    The clean rows are range-partitioned on (month, order_id): repeated rows of an
    order land in the same task, so removing them needs no further shuffle, and
    each task holds a contiguous slice of one month, so the partitioned write
    produces few, evenly sized files per month - a busy month is simply split
    over more tasks by the range boundaries.
    """
    good, bad = conform(raw, "spot_orders", order_checks())
    clean = one_row_per_key(good.repartitionByRange("month_start_date", "order_id"), ["month_start_date", "order_id"])
    return clean, bad


def ingest_orders(raw: DataFrame, clean_path: str, quarantine_path: str) -> None:
    clean, bad = split_orders(raw)
    clean.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "month_start_date").parquet(clean_path)
    bad.write.mode("overwrite").parquet(quarantine_path)


def ingest_leads(facts: DataFrame, path: str) -> None:
    """Write the eligible-lead fact table partitioned by lead month (range-partitioned, as for orders)."""
    facts.repartitionByRange("month", "lead_id").write.mode("overwrite").option(
        "partitionOverwriteMode", "static").partitionBy("month").parquet(path)
