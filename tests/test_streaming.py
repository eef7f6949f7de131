"""Streams cut into several files in load order equal the batch results, also across a restart."""

import os
from datetime import date

import pyarrow.parquet as pq
import pyarrow.compute as pc

from cohortlens.jobs import leads, lifecycle, streams
from cohortlens.plans.reference_sql import load
from cohortlens.streaming import alert_stream
from oracle import assert_matches


def _write_slices(src, dest, sort_col, n):
    table = pq.read_table(src)
    table = table.sort_by(sort_col)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // n)
    paths = []
    for i in range(n):
        part = table.slice(i * step, step)
        p = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(part, p)
        paths.append(p)
    return paths


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_activity_stream_equals_batch_after_restart(spark, sf001, scratch_dir):
    staging = os.path.join(scratch_dir, "staging")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    parts = _write_slices(os.path.join(sf001, "spot_orders.parquet"), staging, "loaded_at", 6)
    log, ckpt = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "ckpt")
    for p in parts[:3]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    streams.streaming_customer_activity_job(spark, sf001, orders_path=landing, log_path=log,
                                            checkpoint_path=ckpt, max_files_per_trigger=1)
    for p in parts[3:]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    got = streams.streaming_customer_activity_job(spark, sf001, orders_path=landing, log_path=log,
                                                  checkpoint_path=ckpt, max_files_per_trigger=2)
    _same(got, lifecycle.customer_month_activity_job(spark, sf001))


def test_lead_stream_equals_batch(spark, sf001, scratch_dir):
    landing = os.path.join(scratch_dir, "leads")
    _write_slices(os.path.join(sf001, "leads.parquet"), landing, "sf_created_at", 4)
    got = streams.streaming_lead_counts_job(spark, sf001, leads_path=landing,
                                            log_path=os.path.join(scratch_dir, "log"),
                                            checkpoint_path=os.path.join(scratch_dir, "ckpt"),
                                            max_files_per_trigger=1)
    _same(got, leads.lead_attribution_job(spark, sf001))


def test_repeated_rows_split_across_files_count_once(spark, sf001, scratch_dir):
    src = pq.read_table(os.path.join(sf001, "spot_orders.parquet")).sort_by("loaded_at")
    dup = src.slice(0, 50)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    pq.write_table(src, os.path.join(landing, "a.parquet"))
    pq.write_table(dup, os.path.join(landing, "b.parquet"))
    assert pc.sum(pc.is_valid(dup["order_id"])).as_py() == 50
    got = streams.streaming_customer_activity_job(spark, sf001, orders_path=landing,
                                                  log_path=os.path.join(scratch_dir, "log"),
                                                  checkpoint_path=os.path.join(scratch_dir, "ckpt"),
                                                  max_files_per_trigger=1)
    _same(got, lifecycle.customer_month_activity_job(spark, sf001))


def test_empty_landing_folder_gives_empty_tables(spark, sf001, scratch_dir):
    landing = os.path.join(scratch_dir, "empty")
    os.makedirs(landing)
    got = streams.streaming_customer_activity_job(spark, sf001, orders_path=landing,
                                                  log_path=os.path.join(scratch_dir, "log"),
                                                  checkpoint_path=os.path.join(scratch_dir, "ckpt"))
    assert got.count() == 0
    assert got.columns == lifecycle.customer_month_activity_job(spark, sf001).columns


def test_alerts_equal_the_whole_table_after_any_cut_and_a_restart(spark, sf001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    parts = _write_slices(os.path.join(sf001, "spot_orders.parquet"), os.path.join(scratch_dir, "staging"), "loaded_at", 5)
    where = dict(orders_path=landing, log_path=os.path.join(scratch_dir, "log"),
                 checkpoint_path=os.path.join(scratch_dir, "ckpt"))
    for name, taken in (("first", parts[:2]), ("all", [parts[0], *parts[2:]])):  # the first file arrives twice
        for p in taken:
            os.link(p, os.path.join(landing, f"{name}-{os.path.basename(p)}"))
        got = streams.live_dormancy_alerts_job(spark, sf001, max_files_per_trigger=1, **where)
        so_far = os.path.join(scratch_dir, name)
        os.makedirs(so_far)
        pq.write_table(pq.read_table(landing), os.path.join(so_far, "spot_orders.parquet"))
        assert_matches(got, so_far, load("live_dormancy_alerts"))
    returned = got.where("event = 'returned'").select("customer_id", "alert_date")
    flags = lifecycle.reactivation_flags_job(spark, sf001).where("reactivated")
    assert returned.count() == flags.count() > 0


def test_no_orders_give_no_alerts(spark, sf001, scratch_dir):
    got = streams.live_dormancy_alerts_job(spark, sf001, orders_path=scratch_dir, log_path=f"{scratch_dir}-log",
                                           checkpoint_path=f"{scratch_dir}-ckpt")
    assert got.columns == ["customer_id", "event", "last_active_month", "alert_date"] and got.count() == 0


def test_alert_state_is_kept_by_blocks_of_customers(spark, scratch_dir):
    orders = os.path.join(scratch_dir, "orders")
    spark.range(5000).selectExpr("id AS order_id", "id AS customer_id", "DATE'2022-01-05' AS order_date",
                                 "TIMESTAMP_NTZ'2022-04-05 00:00:00' AS loaded_at").write.parquet(orders)
    log = os.path.join(scratch_dir, "log")
    query = alert_stream.run_alert_stream(spark, orders, log, os.path.join(scratch_dir, "ckpt"))
    query.awaitTermination()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) <= alert_stream.BLOCKS
    assert alert_stream.current_alerts(spark, log, date(2022, 3, 1)).count() == 5000
