"""Laws of the jobs on counts known in time, and calibration against a plain loop."""

from __future__ import annotations

import random

import pytest

from redeemkit.operators import calibration, features
from redeemkit.schemas import FEATURE_COLUMNS, OFFLINE_SCHEMA, REQUEST_SCHEMA


def _pooled(points):
    """Pools neighbours until the shares rise: (score, label) to the share of each score."""
    blocks = []
    for score in sorted({s for s, _ in points}):
        own = [label for s, label in points if s == score]
        blocks.append([[score], sum(own), len(own)])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            scores_, won, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + scores_, blocks[-1][1] + won, blocks[-1][2] + n]
    return {s: won / n for own, won, n in blocks for s in own}


def test_calibration_pools_neighbours(spark):
    draw = random.Random(2)
    points = [(s, int(draw.random() < s * s)) for s in (draw.randrange(40) / 40 for _ in range(3000))]
    rows = spark.createDataFrame(points, "raw_prob double, label int")
    found = {r.raw_prob: r.prob for r in calibration.calibrator(rows)(rows).distinct().collect()}
    assert found == {s: pytest.approx(p) for s, p in _pooled(points).items()}


def test_request_counts_hold_earlier_days_only(spark):
    log = spark.createDataFrame([
        ("u", "m", "c", "1", "1", "20160601", "20160702"), ("u", "m", "null", "1", "1", "null", "20160630"), ("v", "m", "c", "1", "1", "20160701", "null"),
    ], OFFLINE_SCHEMA)
    asked = [("u", "m", "c", "1", "1", day) for day in ("20160701", "20160703", "20160703", "junk")] + [("null", "x", "c", "1", "1", "20160703")]
    found = features.point_in_time_scoring(spark.createDataFrame(asked, REQUEST_SCHEMA), log).collect()
    counts = sorted(((r.user_id or "", r.date_received), tuple(r[c] for c in FEATURE_COLUMNS)) for r in found)
    assert counts == [
        (("", "20160703"), (0,) * 5), (("u", "20160701"), (0, 1, 1, 0, 1)), (("u", "20160703"), (1, 2, 2, 1, 2)),
        (("u", "20160703"), (1, 2, 2, 1, 2)), (("u", "junk"), (0,) * 5),
    ]


@pytest.mark.parametrize("hot", [{"user_id": [], "merchant_id": []}, {"user_id": ["u1"], "merchant_id": ["m0", "m2"]}])
def test_known_counts_join_only_for_hot_keys(spark, monkeypatch, hot):
    draw = random.Random(5)
    days = ["20160101", "20160102", "20160105", "00000007", "+2016010", " 2016010", "2016", "null", None]
    # Made-up rows, some without ids and some with days that are none.
    rows = [
        (draw.choice(["u1", "u2", "null", None]), f"m{draw.randrange(3)}", draw.choice(["c", "null"]), "1", "1", draw.choice(days), draw.choice(days))
        for _ in range(300)
    ]
    is_day = lambda day: day is not None and len(day) == 8 and day.isdigit()
    present = lambda value: value not in (None, "null")
    sold = [(u, m, max(d, r) if is_day(r) else d, present(c)) for u, m, c, _, _, r, d in rows if present(d) and is_day(d)]
    expected = sorted(
        (
            sum(c for u, _, d, c in sold if present(u) and u == row[0] and d < row[5]), sum(1 for u, _, d, _ in sold if present(u) and u == row[0] and d < row[5]),
            sum(1 for r in rows if present(r[2]) and is_day(r[5]) and r[1] == row[1] and r[5] < row[5]),
            sum(c for _, m, d, c in sold if m == row[1] and d < row[5]), sum(1 for _, m, d, _ in sold if m == row[1] and d < row[5]),
        ) if is_day(row[5]) else (0,) * 5
        for row in rows if present(row[2])
    )
    monkeypatch.setattr(features, "hot_keys", lambda *_: hot)
    log = spark.createDataFrame(rows, OFFLINE_SCHEMA)
    for found in (features.point_in_time_table(log), features.point_in_time_scoring(log.where("coupon_id = 'c'"), log)):
        assert sorted(tuple(r[c] for c in FEATURE_COLUMNS) for r in found.collect()) == expected
        assert ("Join" in found._jdf.queryExecution().optimizedPlan().toString()) == bool(hot["user_id"])
