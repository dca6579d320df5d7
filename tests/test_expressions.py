"""Terms parsing, calendar columns and the redemption label on literal rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from couponcraft.functions.calendar import calendar_columns, yyyymmdd
from couponcraft.functions.labels import redemption_label
from couponcraft.functions.terms import normalise_terms, parsed_terms, valid_terms

CASES = [
    # text, rate, threshold, off, is_threshold
    ("0.9", 0.9, None, None, 0),
    ("150:20", 1 - 20 / 150, 150, 20, 1),
    (" 150:20 ", 1 - 20 / 150, 150, 20, 1),
    ("0:5", None, 0, 5, 1),
    ("junk", None, None, None, 0),
    ("1:2:3", None, None, None, 1),
    ("null", None, None, None, 0),
    ("NULL ", None, None, None, 0),
    ("", None, None, None, 0),
    (None, None, None, None, 0),
    ("1", 1.0, None, None, 0),
    (".5", 0.5, None, None, 0),
    ("1e-3", None, None, None, 0),
]


def test_parsed_terms(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    got = df.select("t", *parsed_terms(F.col("t"))).collect()
    by_text = {r["t"]: r for r in got}
    for text, rate, threshold, off, flag in CASES:
        r = by_text[text]
        if rate is None:
            assert r["rate"] is None, text
        else:
            assert r["rate"] == pytest.approx(rate), text
        assert (r["threshold"], r["off"], r["is_threshold"]) == (threshold, off, flag), text


def test_normalise_and_validity(spark):
    rows = [(" 30:5",), ("Null",), ("  ",), ("5:30",), ("1.5",), ("0",), ("0.85",), ("20:0",)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select("t", normalise_terms(F.col("t")).alias("n")).select(
        "t", "n", F.coalesce(valid_terms(F.col("n")), F.lit(False)).alias("ok")
    )
    result = {r["t"]: (r["n"], r["ok"]) for r in got.collect()}
    assert result[" 30:5"] == ("30:5", True)
    assert result["Null"] == (None, False)
    assert result["  "] == (None, False)
    assert result["5:30"] == ("5:30", False)
    assert result["1.5"] == ("1.5", False)
    assert result["0"] == ("0", False)
    assert result["0.85"] == ("0.85", True)
    assert result["20:0"] == ("20:0", False)


def test_calendar(spark):
    df = spark.createDataFrame([(dt.date(2016, 5, 28),), (dt.date(2016, 5, 30),), (dt.date(2016, 2, 1),)], "d date")
    got = {r["d"]: r for r in df.select("d", *calendar_columns(F.col("d")), yyyymmdd(F.col("d")).alias("n")).collect()}
    sat = got[dt.date(2016, 5, 28)]
    assert (sat["day_of_week"], sat["is_weekend"], sat["weekday6"], sat["day_of_month"]) == (6, 1, 1, 28)
    mon = got[dt.date(2016, 5, 30)]
    assert (mon["day_of_week"], mon["is_weekend"], mon["weekday1"]) == (1, 0, 1)
    for r in got.values():
        assert sum(r[f"weekday{k}"] for k in range(1, 8)) == 1
    assert got[dt.date(2016, 2, 1)]["n"] == 20160201


def test_label(spark):
    d = dt.date(2016, 5, 1)
    rows = [(None, d), (d + dt.timedelta(days=15), d), (d + dt.timedelta(days=16), d), (d - dt.timedelta(days=3), d)]
    df = spark.createDataFrame(rows, "date date, received date")
    got = [r["l"] for r in df.select(redemption_label(F.col("date"), F.col("received")).alias("l")).collect()]
    assert got == [0, 1, -1, 1]
