"""Intermediate tables shared by jobs that compute several metric families at once.

The customer-month activity table (one row per customer and active month, with
its neighbour months) feeds all three lifecycle families, and each family table
feeds several report parts. Building them once means orders are scanned,
aggregated and windowed a single time per job.

When the cluster names a shared checkpoint folder (``spark.checkpoint.dir``)
the activity table is checkpointed there: the lineage back to the order scan is
cut, and a lost executor costs a re-read of checkpoint files instead of a
re-scan of all orders. Without one it is persisted (memory, spilling to disk)
and lost blocks are recomputed from lineage. The small family tables are
persisted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cohortlens.config import DEFAULT_CONFIG, LifecycleConfig
from cohortlens.plans.lifecycle import acquisition_metrics, customer_activity, reactivation_metrics, retention_metrics
from cohortlens.session import checkpoint_root
from cohortlens.sources.tables import ORDER_KEYS, read_table


def shared_table(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the cluster's checkpoint folder if one is set, else persist it."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    if not checkpoint_root(df.sparkSession):
        return cached
    # Persisted first so the checkpoint write reuses the computed blocks instead
    # of computing the table a second time; afterwards reads go to the files.
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved


@dataclass
class Families:
    activity: DataFrame
    acquisition: DataFrame
    retention: DataFrame
    reactivation: DataFrame


def family_tables(spark: SparkSession, data_dir: str, by_segment: bool, config: LifecycleConfig = DEFAULT_CONFIG,
                  orders: DataFrame | None = None) -> Families:
    """The three lifecycle families from one shared, persisted activity table.

    ``orders`` replaces the folder's orders, e.g. by those loaded before some time.
    """
    if orders is None:
        orders = read_table(spark, data_dir, "spot_orders", validate=True, required=ORDER_KEYS)
    customers = read_table(spark, data_dir, "customers", validate=True)
    first_orders = read_table(spark, data_dir, "first_orders", validate=True)
    act = shared_table(customer_activity(orders))
    level = StorageLevel.MEMORY_AND_DISK
    return Families(
        activity=act,
        acquisition=acquisition_metrics(None, first_orders, customers if by_segment else None,
                                        config=config, activity=act).persist(level),
        retention=retention_metrics(None, customers, by_segment=by_segment, config=config, activity=act).persist(level),
        reactivation=reactivation_metrics(None, customers, by_segment=by_segment, config=config,
                                          activity=act).persist(level),
    )
