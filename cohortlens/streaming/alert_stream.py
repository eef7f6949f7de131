"""Dormancy alerts from the order stream: customers who stop ordering, and those who come back.

Each customer's active months are kept as state, in blocks of customers: a batch
then works on whole columns and not on one customer at a time. The stream's clock is the load
time of the orders, not their date, so an order that reaches the warehouse late
is new data like any other. When the clock reaches the second month after a
customer's last active one, the block's timer raises the alert, without a new order of that
customer. Any order may add alerts or refute earlier ones; each batch writes what
changed to the idempotent log of :mod:`cohortlens.streaming.upsert_log`, with
``stands`` false for a withdrawn alert.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortlens.streaming.activity_stream import order_stream
from cohortlens.streaming.upsert_log import batch_writer, latest_values

#: Orders may arrive out of load order by this long.
DISORDER = "1 day"
#: Customers are dealt over this many blocks. A stream can't be resumed with another number.
BLOCKS = 2048
ALERT_KEYS = ["customer_id", "event", "last_active_month"]
ALERT_SCHEMA = "customer_id BIGINT, event STRING, last_active_month DATE, alert_date DATE, stands BOOLEAN"

# In the state, months and days are numbers counted from January 1970.
ACTIVE = ["customer_id", "month", "first_day"]
CHANGES = "customer_id BIGINT, event STRING, month INT, alert_day INT, stands BOOLEAN"


def month_begin(months: np.ndarray) -> np.ndarray:
    """The first day of each month."""
    return months.astype("datetime64[M]").astype("datetime64[D]").astype("int64")


def standing_alerts(active: pd.DataFrame, clock: int) -> pd.DataFrame:
    """(customer_id, event, month, alert_day) as of month ``clock``; ``month`` is the last active one.

    ``active`` has the first order's day of each active month, sorted by customer and month.
    """
    ids, months, days = (active[c].to_numpy("int64") for c in ACTIVE)
    ordered_again = np.roll(ids, -1) == ids
    ordered_again[-1:] = False
    dormant = np.where(ordered_again, np.roll(months, -1), clock) >= months + 2
    returned = dormant & ordered_again
    return pd.concat([
        pd.DataFrame({"customer_id": ids[found], "event": event, "month": months[found], "alert_day": day[found]})
        for event, found, day in (("dormant", dormant, month_begin(months + 2)), ("returned", returned, np.roll(days, -1)))])


def _follow(key: tuple[int], frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Update the active months of a block of customers and yield the alerts that came or went."""
    *columns, clock = state.get if state.exists else ([], [], [], 0)
    known = pd.DataFrame(dict(zip(ACTIVE, columns)), dtype="int64")
    active = pd.concat([known, *[frame[ACTIVE].astype("int64") for frame in frames]]).groupby(
        ACTIVE[:2], as_index=False)["first_day"].min()
    before = standing_alerts(known, clock)
    clock = max(clock, int(np.datetime64(state.getCurrentWatermarkMs(), "ms").astype("datetime64[M]").astype("int64")))
    state.update((*[active[c].tolist() for c in ACTIVE], clock))
    due = active.groupby("customer_id")["month"].max() + 2
    if (due > clock).any():
        state.setTimeoutTimestamp(int(month_begin(due[due > clock].to_numpy()).min()) * 86_400_000)
    # An alert with a new date replaces that with the old one; one that is gone is withdrawn.
    both = before.merge(standing_alerts(active, clock), "outer", ["customer_id", "event", "month"], suffixes=("_before", ""))
    changed = both[both["alert_day"] != both["alert_day_before"]]
    if len(changed):
        yield changed[["customer_id", "event", "month"]].assign(
            alert_day=changed["alert_day"].fillna(changed["alert_day_before"]).astype("int64"),
            stands=changed["alert_day"].notna())


def _first_days(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The first order day of each customer-month among some rows, before they are shuffled."""
    for frame in frames:
        yield frame.groupby(ACTIVE[:2], as_index=False).agg({"first_day": "min", "loaded": "max"})


def alert_updates(orders: DataFrame) -> DataFrame:
    """Streaming changes of alerts. A customer with very many orders sends few rows to the task that keeps its state."""
    month = (F.year("order_date") - 1970) * 12 + F.month("order_date") - 1
    rows = orders.select("customer_id", month.alias("month"), F.unix_date("order_date").alias("first_day"),
                         F.col("loaded_at").cast("timestamp").alias("loaded"))
    # The watermark trails by the same span again, so it equals the latest load time.
    days = rows.mapInPandas(_first_days, "customer_id long, month int, first_day int, loaded timestamp").withColumn(
        "loaded", F.col("loaded") + F.expr(f"interval {DISORDER}")).withWatermark("loaded", DISORDER)
    blocks = days.withColumn("block", F.pmod(F.hash("customer_id"), F.lit(BLOCKS)))
    changes = blocks.groupBy("block").applyInPandasWithState(
        _follow, CHANGES, "customers array<bigint>, months array<int>, days array<int>, clock int", "update",
        GroupStateTimeout.EventTimeTimeout)
    return changes.select(
        "customer_id", "event", F.add_months(F.lit("1970-01-01").cast("date"), F.col("month")).alias("last_active_month"),
        F.date_from_unix_date("alert_day").alias("alert_date"), "stands")


def run_alert_stream(spark: SparkSession, orders_path: str, log_path: str, checkpoint_path: str,
                     max_files_per_trigger: int | None = None):
    """Start (or resume) the stream; it drains the input, lets due timers fire and stops."""
    return (
        alert_updates(order_stream(spark, orders_path, max_files_per_trigger))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(batch_writer(log_path))
        .trigger(availableNow=True)
        .start()
    )


def current_alerts(spark: SparkSession, log_path: str, latest_month: date | None) -> DataFrame:
    """The alerts that stand as of the last batch, up to the latest month with an order.

    Orders may go on being loaded after that month; by then the clock can be ahead of it.
    """
    alerts = latest_values(spark, log_path, ALERT_KEYS, ["alert_date", "stands"], ALERT_SCHEMA)
    due = (F.col("event") == "returned") | (F.col("alert_date") <= F.lit(latest_month).cast("date"))
    return alerts.where(F.col("stands") & due).drop("stands")
