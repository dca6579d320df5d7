"""Small made-up logs built inside tests."""

from __future__ import annotations

import datetime as dt

from couponcraft.sources.logs import OFFLINE_SCHEMA, SPLIT_PLAN_SCHEMA, TEST_SCHEMA


def d(s: str) -> dt.date:
    return dt.datetime.strptime(s, "%Y%m%d").date()


def offline_frame(spark, rows):
    """Rows of (user, merchant, coupon, terms, distance, received, date), dates as yyyymmdd text."""
    typed = [
        (u, m, c, t, dist, d(r) if r else None, d(p) if p else None)
        for (u, m, c, t, dist, r, p) in rows
    ]
    return spark.createDataFrame(typed, OFFLINE_SCHEMA)


def test_frame(spark, rows):
    typed = [(u, m, c, t, dist, d(r)) for (u, m, c, t, dist, r) in rows]
    return spark.createDataFrame(typed, TEST_SCHEMA)


def one_split_plan(spark, feature=("20160101", "20160331"), label=("20160401", "20160430"), online=None):
    online = online or label
    row = (1, d(feature[0]), d(feature[1]), d(label[0]), d(label[1]), d(online[0]), d(online[1]), "offline_log")
    return spark.createDataFrame([row], SPLIT_PLAN_SCHEMA)
