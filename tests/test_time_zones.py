"""Arrival times carry no zone, so results must not follow the session's."""

import pytest

from couponcraft import jobs


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Shanghai"])
def test_clean_online_log_is_the_same_in_every_zone(spark, small_dir, zone):
    def rows():
        return sorted(map(str, jobs.clean_online_log(spark, small_dir).collect()))

    before = spark.conf.get("spark.sql.session.timeZone")
    want = rows()
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert rows() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
