"""Recency features on a hand-worked case, and the guarded distinct counts."""

from couponcraft.operators import recency
from couponcraft.operators.windows import feature_rows

from fixtures import offline_frame, one_split_plan

# (user, coupon, receipt day); every row is shop 7, unused.
RECEIPTS = [
    (1, 1, "20160110"),
    (1, 1, "20160110"),
    (1, 1, "20160131"),
    (1, 1, "20160201"),
    (1, 2, "20160115"),
    (2, 1, "20160131"),
]

# user, coupon, day -> before, after, same day, last, first, to_last, from_first, is_last, is_first, gap_before, gap_after
EXPECTED = {
    (1, 1, "20160110"): (0, 3, 2, 20160201, 20160110, 91, 0, 1, 0, -1, 21),
    (1, 1, "20160131"): (-3, 1, 1, 20160201, 20160110, 70, 21, 1, 1, 21, 1),
    (1, 1, "20160201"): (-4, 0, 1, 20160201, 20160110, 0, 91, 0, 1, 1, -1),
    (1, 2, "20160115"): (-2, 2, 1, 20160115, 20160115, 0, 0, -1, -1, -1, -1),
    (2, 1, "20160131"): (0, 0, 1, 20160131, 20160131, 0, 0, -1, -1, -1, -1),
}


def _f(spark):
    rows = [(u, 7, c, "30:5", 1, day, None) for (u, c, day) in RECEIPTS]
    return feature_rows(offline_frame(spark, rows), one_split_plan(spark))


def test_recency_golden(spark):
    f = _f(spark)
    around = {(r.user_id, r.date_received.strftime("%Y%m%d")): r for r in recency.receipts_before_after(f).collect()}
    firsts = {
        (r.user_id, r.coupon_id, r.date_received.strftime("%Y%m%d")): r for r in recency.first_last_receipt(f).collect()
    }
    gaps = {(r.user_id, r.coupon_id, r.date_received.strftime("%Y%m%d")): r for r in recency.receipt_gaps(f).collect()}
    for (u, c, day), exp in EXPECTED.items():
        a = around[(u, day)]
        fl = firsts[(u, c, day)]
        g = gaps[(u, c, day)]
        got = (
            a.before,
            a.after,
            None,
            fl.last_day,
            fl.first_day,
            fl.to_last,
            fl.from_first,
            fl.is_last,
            fl.is_first,
            g.gap_before,
            g.gap_after,
        )
        assert got[:2] == exp[:2], (u, c, day)
        assert got[3:] == exp[3:], (u, c, day)
    # Same-day receipts of the user across all coupons.
    assert around[(1, "20160110")].same_day == 2
    assert around[(1, "20160115")].same_day == 1


def test_recency_family_matches_parts(spark):
    fam = {
        (r.user_id, r.coupon_id, r.date_received.strftime("%Y%m%d")): r for r in recency.recency_family(_f(spark)).collect()
    }
    for (u, c, day), exp in EXPECTED.items():
        r = fam[(u, c, day)]
        assert (r.r_before, r.r_after, r.r_last_day, r.r_first_day, r.r_gap_before, r.r_gap_after) == (
            exp[0],
            exp[1],
            exp[3],
            exp[4],
            exp[9],
            exp[10],
        )
        assert r.r_ucd_receipts == (2 if (u, c, day) == (1, 1, "20160110") else 1)


def test_sum_guards(spark):
    # Shop 5 has only shopper 9; shop 6 has shoppers 1 and 2.
    rows = [
        (9, 5, 11, "0.9", 1, "20160105", None),
        (1, 6, 12, "0.9", 1, "20160105", None),
        (2, 6, 12, "0.9", 1, "20160106", None),
    ]
    f = feature_rows(offline_frame(spark, rows), one_split_plan(spark))
    got = {(r.user_id, r.merchant_id): r for r in recency.distinct_counts(f).collect()}
    assert got[(9, 5)].merchant_users == 1
    assert got[(1, 6)].merchant_users is None and got[(1, 6)].merchant_users_fixed == 2
    # Single-merchant shoppers satisfy the shop-id sum guard.
    assert got[(9, 5)].user_merchants == 1
