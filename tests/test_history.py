"""The report from published history, and restatements after late orders."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens.jobs import history, lifecycle, report
from cohortlens.jobs.publishing import long_families, segmented_families
from cohortlens.plans import history as hp
from cohortlens.plans.publishing import published_rows

KEY = ["segment", "family", "month", "geo_region_id", "metric"]
LAUNCH = {7: "2021-06-01", 11: "2021-06-01"}
OWN_LAUNCH = {12: "2021-08-01", 13: "2021-09-01", 14: "2021-10-01", 15: "2021-12-01"}


@pytest.fixture(scope="module")
def published(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="cohortlens-history-"), "history")
    rows = history.history_report_job(spark, sf001, path).toPandas()
    return path, rows


def test_history_report_equals_the_kpis_from_orders(spark, sf001, published):
    rows = published[1]
    assert not rows.duplicated(KEY).any()
    assert rows.groupby("family").metric.nunique().sum() == 65
    national = rows[(rows.segment == "all") & (rows.geo_region_id == 0)]
    for family, job in (("acquisition", report.acquisition_kpis_job), ("retention", report.retention_kpis_job),
                        ("reactivation", report.reactivation_kpis_job)):
        want = job(spark, sf001).where("geo_region_id = 0").toPandas().set_index("month")
        got = national[national.family == family].pivot(index="month", columns="metric", values="value")
        shown = [c for c in want.columns if c in got.columns]
        assert len(shown) >= 5
        assert len(got) == len(want)
        for c in shown:
            assert got[c].sort_index().fillna(-1).tolist() == want[c].sort_index().astype(float).fillna(-1).tolist()


def test_history_report_trims_every_family_before_launch(published):
    rows = published[1].assign(month=published[1].month.astype(str))
    for region, first in {**LAUNCH, **OWN_LAUNCH}.items():
        own = rows[(rows.geo_region_id == region)]
        if region in OWN_LAUNCH:
            own = own[own.segment != "all"]
        assert (own.month >= first).all()
        acquired = set(zip(own[own.family == "acquisition"].segment, own[own.family == "acquisition"].month))
        assert set(zip(own.segment, own.month)) == acquired


def test_rows_repeated_by_a_rerun_count_once(spark, published):
    path, rows = published
    twice = published_rows(spark, path).unionByName(published_rows(spark, path))
    assert hp.history_report(twice, report.REPORT_SEGMENTS).count() == len(rows)


def test_restated_history_equals_a_full_recomputation(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/history"
    families = ["acquisition", "retention", "reactivation"]
    # Made-up old history: region 3 is off by one, region 4 is missing, region 99 never existed.
    long = long_families(segmented_families(spark, sf001))
    now = long["acquisition"].unionByName(long["retention"]).unionByName(long["reactivation"])
    stale = now.withColumn("value", F.when(F.col("geo_region_id") == 3, F.col("value") + 1).otherwise(F.col("value")))
    stale = stale.where("geo_region_id <> 4").unionByName(stale.where("geo_region_id = 5").withColumn(
        "geo_region_id", F.lit(99)))
    hp.publish_history(stale, families, path)
    changes = history.history_restatement_job(spark, sf001, history_path=path).toPandas()
    last = lifecycle.customer_month_activity_job(spark, sf001).agg(F.max("month")).first()[0]
    over = F.col("month") < F.lit(last)
    got = published_rows(spark, path)
    assert got.where(over).exceptAll(now.where(over)).count() == 0
    assert now.where(over).exceptAll(got.where(over)).count() == 0
    assert set(changes.geo_region_id) == {3, 4, 99}
    assert changes[changes.geo_region_id == 99].new_value.isna().all()
    assert changes[changes.geo_region_id == 4].old_value.isna().all()
    assert history.history_restatement_job(spark, sf001, history_path=path).count() == 0
