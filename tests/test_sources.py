"""CSV exports bind columns by position, read 'null' as missing and parse yyyyMMdd dates."""

import datetime as dt
import os
import tempfile

from couponcraft.sources.logs import read_offline_csv, read_online_csv, read_test_csv


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-test-")
    path = os.path.join(folder, "log.csv")
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_offline_csv(spark):
    # Made-up rows in the export layout; header names differ from the schema on purpose.
    path = _write(
        "User_id,Merchant_id,Coupon_id,Discount_rate,Distance,Date_received,Date\n"
        "1,2,null,null,null,null,20160217\n"
        "1,2,7,150:20,1,20160528,null\n"
    )
    rows = read_offline_csv(spark, path).orderBy("date_received").collect()
    assert rows[0].coupon_id is None and rows[0].distance is None and rows[0].date == dt.date(2016, 2, 17)
    assert rows[1].date_received == dt.date(2016, 5, 28) and rows[1].date is None
    assert rows[1].discount_rate == "150:20"


def test_test_and_online_csv(spark):
    test_path = _write("a,b,c,d,e,f\n4,5,6,0.9,null,20160701\n")
    r = read_test_csv(spark, test_path).first()
    assert (r.user_id, r.coupon_id, r.distance, r.date_received) == (4, 6, None, dt.date(2016, 7, 1))
    online_path = _write("a,b,c,d,e,f,g\n4,5,2,fixed,fixed,null,20160702\n")
    o = read_online_csv(spark, online_path).first()
    assert (o.action, o.coupon_id, o.date_received, o.date) == (2, "fixed", None, dt.date(2016, 7, 2))


def test_one_file_with_line_breaks_in_texts_is_read_by_many_tasks(spark):
    # Made-up rows; texts hold line breaks, blank lines, doubled quotes and separators.
    texts = ["0.9", "a\nb", 'say ""hi""\n', "\n\n", "x,y", "one\ntwo\nthree " + "long " * 60]
    lines = [f'{i},2,{i},"{texts[i % 6]}",null,20160528,null' for i in range(2000)]
    path = _write("\n".join(["u,m,c,\"rate\nof discount\",d,r,p", *lines[:1000], "", *lines[1000:]]) + "\n")
    sizes = {"spark.sql.files.maxPartitionBytes": "8k", "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in sizes}
    for key, value in sizes.items():
        spark.conf.set(key, value)
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 10
        rows = {r.user_id: r for r in read_offline_csv(spark, path).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(rows) == 2000
    assert all(rows[i].discount_rate == texts[i % 6].replace('""', '"') for i in range(2000))
    assert {(r.merchant_id, r.distance, r.date_received, r.date) for r in rows.values()} == {(2, None, dt.date(2016, 5, 28), None)}


def test_files_with_carriage_returns_and_empty_files(spark):
    path = _write("a,b,c,d,e,f\r\n4,5,6,0.9,null,20160701\r\n")
    assert [tuple(r) for r in read_test_csv(spark, path).collect()] == [(4, 5, 6, "0.9", None, dt.date(2016, 7, 1))]
    assert read_test_csv(spark, _write("")).count() == 0
    assert read_test_csv(spark, _write("a,b,c,d,e,f\n")).count() == 0
