"""Known answers and brute force for the shopper and network jobs.  All rows are made up."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest

from redeemkit.operators import network, shoppers
from redeemkit.plans.insights import online_csv_activity
from redeemkit.schemas import OFFLINE_SCHEMA


@pytest.fixture()
def log(spark):
    """Builds an offline log from (user, merchant, coupon, discount, received, bought)."""
    return lambda rows: spark.createDataFrame([(u, m, c, d, "1", r, b) for u, m, c, d, r, b in rows], OFFLINE_SCHEMA)


def test_survival_curve_by_hand(log):
    rows = [
        ("a", "m", "c", "0.9", "20160101", "20160101"), ("b", "m", "c", "0.9", "20160101", "20160103"),
        ("c", "m", "c", "0.9", "20160630", "null"), ("d", "m", "c", "0.9", "20160628", None),
        ("e", "m", "c", "0.9", "20160105", "20160101"), ("f", "m", "c", "0.9", "null", "20160101"),
        ("g", "m", "c", "5:1", "20160101", "null"), ("h", "m", "null", "5:1", "null", "20160101"),
    ]
    found = sorted(map(tuple, shoppers.redemption_survival(log(rows), "20160101", "20160630").collect()))
    assert found == [
        ("rate", 0, 4, 1, 0.75, 2), ("rate", 1, 2, 0, 0.75, 2), ("rate", 2, 2, 1, 0.375, 2), ("spend_save", 0, 1, 0, 1.0, 0),
    ]


def test_uplift_recovers_a_planted_effect(log):
    """Busy shoppers get more coupons and buy more anyway; the coupon adds 20 points."""
    draw, rows = random.Random(3), []
    for u in range(6000):
        busy = draw.random() < 0.5
        rows += [(f"u{u}", "m", "null", "null", "null", "20160110")] * (8 if busy else 1)
        treated = draw.random() < (0.7 if busy else 0.2)
        if treated:
            rows.append((f"u{u}", "m", "c", "0.9", "20160415", "null"))
        if draw.random() < (0.5 if busy else 0.1) + 0.2 * treated:
            rows.append((f"u{u}", "m", "null", "null", "null", "20160520"))
    found, likeness = shoppers.coupon_uplift(log(rows), ("20160401", "20160430"), ("20160501", "20160531"))
    strata = {r.stratum: r for r in found.collect()}
    assert set(strata) == {0, 3, 8} or len(strata) == 3
    assert abs(strata[0].uplift - 0.2) < 0.04 and strata[0].shoppers == 6000
    plain = strata[0].treated_buyers / strata[0].treated - strata[0].untreated_buyers / (6000 - strata[0].treated)
    assert plain > 0.3
    for r in likeness.collect():
        assert abs(r.treated_purchases - r.untreated_purchases) < 1e-9


def test_uplift_without_shoppers_or_without_coupons(log):
    nobody, _ = shoppers.coupon_uplift(log([]), ("20160401", "20160430"), ("20160501", "20160531"))
    assert [tuple(r) for r in nobody.collect()] == [(0, 0, 0, 0, 0, None)]
    no_coupons, _ = shoppers.coupon_uplift(log([("a", "m", "null", "null", "null", "20160110")]), ("20160401", "20160430"), ("20160501", "20160531"))
    assert sorted(tuple(r)[1:] for r in no_coupons.collect()) == [(1, 0, 0, 0, None)] * 2


def _purchases(seed, users=300, stores=12):
    draw = random.Random(seed)
    weights = [1 / (k + 1) for k in range(stores)]
    return {f"u{u}": set(draw.choices([f"m{k}" for k in range(stores)], weights, k=draw.randint(1, 6))) for u in range(users)}


def test_importance_equals_a_dense_computation(log):
    held = _purchases(1)
    rows = [(u, m, "null", "null", "null", "20160101") for u, own in held.items() for m in own]
    rows += rows[:50] + [("null", "m1", "null", "null", "null", "20160101"), ("u1", "other", "c", "1:1", "20160101", "null")]
    found = {r.merchant_id: (r.shoppers, r.importance) for r in network.merchant_importance(log(rows)).collect()}
    names = sorted({m for own in held.values() for m in own})
    links = np.array([[m in own for m in names] for own in held.values()], float)
    n, k = links.sum(0), links.sum(1)
    step = (links / k[:, None]).T @ (links / n)
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * step, np.full(len(names), 0.15 / len(names)))
    assert sorted(found) == names and sum(r for _, r in found.values()) == pytest.approx(1, abs=1e-4)
    for name, shoppers_of, value in zip(names, n, exact):
        assert found[name] == (shoppers_of, pytest.approx(value, rel=5e-4))
    assert network.merchant_importance(log([])).count() == 0


def test_rules_equal_brute_force(log):
    held = _purchases(2)
    rows = [(u, m, "null", "null", "null", "20160101") for u, own in held.items() for m in own] * 2
    support = {}
    for size in range(1, 7):
        for items in combinations(sorted({m for own in held.values() for m in own}), size):
            count = sum(own.issuperset(items) for own in held.values())
            if count >= 20:
                support[items] = count
    known = {}
    for items, count in support.items():
        for last in items if len(items) > 1 else ():
            rest = tuple(i for i in items if i != last)
            confidence = count / support[rest]
            known[rest, last] = (count, pytest.approx(confidence), pytest.approx(confidence / (support[last,] / len(held))))
    found = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift) for r in network.bought_together(log(rows)).collect()}
    assert found == known and any(len(rest) > 1 for rest, _ in known)
    assert network.bought_together(log(rows[:5])).count() == 0


def test_intervals_follow_the_spread_between_shoppers(log):
    draw, held = random.Random(5), {}
    for u in range(2000):
        n = draw.choice((1, 1, 2, 30))
        held[f"u{u}"] = (n, sum(draw.random() < draw.choice((0.05, 0.3)) for _ in range(n)))
    rows = [(u, "m", "c", "0.9", "20160101", "20160102" if i < won else "null") for u, (n, won) in held.items() for i in range(n)]
    rows += [("x", "m", "c", "junk!", "20160101", "null")]
    found = {r.discount_kind: r for r in shoppers.redemption_rate_intervals(log(rows)).collect()}
    again = {r.discount_kind: r for r in shoppers.redemption_rate_intervals(log(rows[::-1]).repartition(5)).collect()}
    assert found == again and (found["junk"].low, found["junk"].high) == (0, 0)
    rate = found["rate"].redemption_rate
    s = math.sqrt(sum((won - rate * n) ** 2 for n, won in held.values())) / sum(n for n, _ in held.values())
    assert abs(found["rate"].low - (rate - 1.96 * s)) < 0.5 * s and abs(found["rate"].high - (rate + 1.96 * s)) < 0.5 * s


def test_online_files_go_by_their_headers(spark, scratch_dir):
    with open(f"{scratch_dir}/online.csv", "w") as file:
        file.write('extra,merchant_id,user_id\n"a,b",m1,u1\n"line\nbreak",m1,null\n,NULL,"u ""1"""\n')
    found = {tuple(r) for r in online_csv_activity(spark, scratch_dir).collect()}
    assert found == {("merchant", "m1", 2), ("merchant", "NULL", 1), ("user", "u1", 1), ("user", None, 1), ("user", 'u "1"', 1)}
    with open(f"{scratch_dir}/wrong.csv", "w") as file:
        file.write("user,merchant_id\n1,2\n")
    with pytest.raises(ValueError, match="no user_id"):
        online_csv_activity(spark, f"{scratch_dir}/wrong.csv")
