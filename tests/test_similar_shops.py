"""Similar shops come out the same however few shops make a buyer a wide one."""

import random

import pytest

from couponcraft.operators.similar_shops import similar_merchants
from fixtures import offline_frame


def by_hand(rows, top):
    buyers = {}
    for user, shop, *_, date in rows:
        if date and user is not None and shop is not None:
            buyers.setdefault(shop, set()).add(user)
    out = set()
    for shop, own in buyers.items():
        others = [(-len(own & b) / len(own | b), other, len(own & b)) for other, b in buyers.items() if other != shop and own & b]
        out |= {(shop, i, other, shared, -s) for i, (s, other, shared) in enumerate(sorted(others)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    # Shoppers 1 and 2 buy nearly everywhere, and many shops have no other buyer.
    pairs = [(1, m) for m in range(40)] + [(2, m) for m in range(15, 50)]
    pairs += [(rng.randrange(3, 30), rng.choice([rng.randrange(12), rng.randrange(60)])) for _ in range(150)]
    table = [(u, m, None, None, None, None, "20160105") for u, m in pairs]
    unused = [(3, 70, 5, "0.9", 1, "20160101", None)]
    return table + table[:20] + unused + [(None, 1, None, None, None, None, "20160105"), (4, None, None, None, None, None, "20160105")]


@pytest.mark.parametrize("wide_shops", [1, 4, 20, 1000])
def test_wide_buyers_change_no_result(spark, rows, wide_shops):
    found = similar_merchants(offline_frame(spark, rows), top=3, wide_shops=wide_shops).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == by_hand(rows, 3)


def test_no_purchases_give_no_shops(spark):
    assert similar_merchants(offline_frame(spark, [])).count() == 0
