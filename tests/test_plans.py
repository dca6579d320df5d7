"""Plan shape of the batch queries: no nested-loop or cartesian joins, no
window partitioned by shop alone (a dominant shop would land in one task),
and scans that read only the columns a query needs."""

import re

import pytest

from couponcraft import jobs
from couponcraft.operators import recency

BATCH = [
    "label_rows",
    "split_windows",
    "user_offline_family",
    "user_online_family",
    "merchant_family",
    "user_merchant_family",
    "coupon_family",
    "recency_family",
    "label_window_recency",
    "merchant_top_coupon_user",
    "build_feature_tables",
    "exact_auc",
    "test_coverage",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_pairwise_joins_or_shop_windows(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
    for spec in re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan):
        keys = {re.sub(r"#\d+L?", "", k).strip() for k in spec.split(",") if k.strip()}
        assert keys != {"split_id", "merchant_id"} and keys != {"merchant_id"}, (name, keys)


def test_scan_reads_only_needed_columns(spark, small_dir):
    # Earlier tests may have cached the feature window, which would replace the scan.
    spark.catalog.clearCache()
    plan = _plan(jobs.user_counts(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "offline_log" in line]
    assert scans
    for line in scans:
        cols = {re.sub(r"#\d+L?", "", c).strip() for c in re.search(r"FileScan \w+ \[([^\]]*)\]", line).group(1).split(",")}
        assert cols <= {"user_id", "coupon_id", "date_received", "date"}, cols


def test_more_receipts_are_shared_by_more_tasks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(recency, "ROWS_PER_TASK", 10)
    plan = _plan(jobs.recency_family(spark, small_dir))
    tasks = [int(n) for n in re.findall(r"hashpartitioning\(split_id#\d+L?, user_id#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan)]
    assert tasks and min(tasks) > 8
