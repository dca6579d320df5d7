"""Sparse set vectors turn back into their sets; receipts get the terms of their own day."""

import fixtures
from fixtures import d, offline_frame

from couponcraft.operators.one_hot import learn_vocabulary, one_hot
from couponcraft.operators.terms_history import terms_history, with_terms_of_day


def test_vectors_turn_back_into_sets(spark):
    rows = [(1, [30, 10]), (2, [20]), (3, []), (4, None), (5, [10, 10, None])]
    sets = spark.createDataFrame(rows, "user_id int, shops array<int>")
    vocabulary = learn_vocabulary(sets, "shops")
    member = {r.place: r.member for r in vocabulary.collect()}
    assert member == {0: 10, 1: 20, 2: 30}
    vectors = {r.user_id: r for r in one_hot(sets, ["user_id"], "shops", vocabulary).collect()}
    assert {i: {member[p] for p in r.places} for i, r in vectors.items()} == {i: set(s or []) - {None} for i, s in rows}
    assert {(r.size, r.unknown) for r in vectors.values()} == {(3, 0)}
    later = spark.createDataFrame([(6, [40, 20, 50])], sets.schema)
    assert tuple(one_hot(later, ["user_id"], "shops", vocabulary).first()) == (6, 3, [1], 2)
    assert learn_vocabulary(sets.limit(0), "shops").count() == 0


def test_receipts_get_the_terms_of_their_day(spark):
    # Made-up receipts of a coupon that becomes better, then worse again.
    offline = offline_frame(spark, [
        (1, 1, 7, "100:10", 1, "20160105", None),
        (2, 1, 7, " 100:10", 1, "20160107", None),
        (3, 1, 7, "100:30", 1, "20160110", None),
        (3, 1, 7, "100:30", 1, "20160110", None),
        (4, 1, 7, "100:10", 1, "20160110", None),
        (5, 1, None, "null", 1, None, "20160110"),
    ])
    later = fixtures.test_frame(spark, [(6, 1, 7, "100:10", 1, "20160701")])
    history = terms_history(offline, later)
    spans = sorted((r.valid_from, r.valid_to, r.terms) for r in history.collect())
    assert spans == [
        (d("20160105"), d("20160109"), "100:10"),
        (d("20160110"), d("20160630"), "100:30"),
        (d("20160701"), None, "100:10"),
    ]
    asked = [(i, 7, d(day)) for i, day in enumerate(("20160101", "20160109", "20160110", "20160301", "20160801"))]
    asked += [(5, 8, d("20160101")), (6, None, d("20160101")), (7, 7, None)]
    receipts = spark.createDataFrame(asked, "user_id int, coupon_id long, date_received date")
    off = {r.user_id: r.off for r in with_terms_of_day(receipts, history).collect()}
    assert off == {0: 10, 1: 10, 2: 30, 3: 30, 4: 10, 5: None, 6: None, 7: None}
