"""The command line runs writer jobs and single queries."""

import tempfile

from couponcraft.__main__ import main, queries


def test_query_and_labels_write_parquet(spark, small_dir):
    out = tempfile.mkdtemp(prefix="cli-test-")
    main(["query", "user_counts", small_dir, out])
    written = spark.read.parquet(f"{out}/user_counts")
    assert written.count() > 0 and "redeem_rate" in written.columns
    main(["labels", small_dir, out])
    splits = {r.split_id for r in spark.read.parquet(f"{out}/label_rows").select("split_id").distinct().collect()}
    assert splits == {1, 2, 3}
