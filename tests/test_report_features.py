"""The wide feature table agrees with each feature job; report folders are one ordered dataset per region."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cohortlens.jobs import features, report
from oracle import rows_of


def test_wide_features_equal_individual_jobs(spark, sf001, scratch_dir):
    wide = features.customer_features_job(spark, sf001, output_path=os.path.join(scratch_dir, "f"))
    for job, cols in [
        (features.customer_ltv_job, ["ltv"]),
        (features.cluster_profile_job, ["unique_business_count", "freq_business_id", "freq_drop_cluster_id"]),
        (features.vehicle_profile_job, ["unique_vehicles_count", "freq_vehicle_id"]),
        (features.order_score_job, ["order_score"]),
        (features.activity_index_job, ["activity_index"]),
        (features.last_month_sessions_job, ["last_month_sessions"]),
        (features.recent_discount_job, ["avg_discount_amount"]),
    ]:
        keys = ["customer_id", "month_start_date", *cols]
        assert rows_of(job(spark, sf001), keys) == rows_of(wide, keys)
    assert wide.count() == wide.select("customer_id").distinct().count()


def test_report_folders_are_ordered_per_region(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    back = report.regional_report_folders_job(spark, sf001, output_path=out)
    folders = glob.glob(os.path.join(out, "segment=*", "geo_region_id=*"))
    assert len(folders) == back.select("segment", "geo_region_id").distinct().count()
    for folder in folders[:5]:
        for f in glob.glob(os.path.join(folder, "*.parquet")):
            t = pq.read_table(f).to_pandas()
            keys = list(zip(t.section_no, t.metric_no, t.month))
            assert keys == sorted(keys)
    assert back.where(F.col("section_no") == 1).select("label").distinct().count() == 10
