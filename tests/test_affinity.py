"""Affinity of shoppers and stores on purchases that are made up for the tests."""

from __future__ import annotations

import random

import pytest

from redeemkit.operators import affinity
from redeemkit.plans.insights import request_merchant_affinity
from redeemkit.schemas import OFFLINE_SCHEMA
from redeemkit.sources.tables import read_coupon_requests


@pytest.fixture(scope="module")
def visits():
    """Two groups of shoppers, each with its own 20 stores."""
    draw = random.Random(6)
    return {(f"u{u}", f"m{20 * (u % 2) + s}") for u in range(120) for s in draw.sample(range(20), 8)}


@pytest.fixture(scope="module")
def pairs(spark, visits):
    rows = [(u, m, "null", "null", "1", "null", "20160101") for u, m in sorted(visits) for _ in range(1 + (m == "m3"))]
    rows += [("u1", "m99", "c", "0.9", "1", "20160101", "null"), ("null", "m1", "c", "0.9", "1", "20160101", "20160102")]
    return affinity.bought_pairs(spark.createDataFrame(rows, OFFLINE_SCHEMA))


def test_shoppers_suit_the_stores_of_their_group(spark, visits, pairs):
    asked = [(f"u{u}", f"m{m}", "c", "1", "1", "20160701") for u in range(120) for m in range(40)]
    asked += [asked[0], ("u1", "m99", "c", "1", "1", "1"), ("new", "m1", "c", "1", "1", "1"), ("null", "m1", "c", "1", "1", "1"), (None, None, None, None, None, None)]
    requests = spark.createDataFrame(asked, "user_id string, merchant_id string, coupon_id string, discount_rate string, distance string, date_received string")
    found = affinity.request_affinity(requests, pairs).collect()
    assert len(found) == len(asked)
    known = [r for r in found if r.affinity is not None]
    assert len(known) == len(asked) - 4 and len({(r.user_id, r.merchant_id, r.affinity) for r in known}) == 120 * 40
    assert all(r.bought_before == ((r.user_id, r.merchant_id) in visits) for r in found)
    mean = lambda own: sum(own) / len(own)
    same_group = lambda r: int(r.user_id[1:]) % 2 == int(r.merchant_id[1:]) // 20
    unseen = [r for r in known if not r.bought_before]
    assert mean([r.affinity for r in unseen if same_group(r)]) > 0.2 + mean([r.affinity for r in unseen if not same_group(r)])


def test_affinity_ranks_held_out_purchases_better_than_popularity(pairs):
    found = affinity.ranking_quality(pairs).first()
    assert found.held_out > 100 and found.by_affinity > 0.7 and found.by_affinity > found.by_popularity + 0.1


def test_numbers_have_no_gaps(spark):
    rows = spark.range(5000).selectExpr("string(id % 1234) name").repartition(7)
    found = {r.name: r.n for r in affinity.numbered(rows, "name", "n").collect()}
    assert found == {name: n for n, name in enumerate(sorted(found))} and len(found) == 1234


def test_without_purchases_nothing_is_known(spark, small, pairs):
    nothing = pairs.limit(0)
    requests = read_coupon_requests(spark, small)
    found = affinity.request_affinity(requests, nothing)
    assert found.count() == requests.count() and found.where("affinity is not null or bought_before").isEmpty()
    assert tuple(affinity.ranking_quality(nothing).first()) == (0, None, None)


def test_job_answers_every_request(spark, small, odd, scratch_dir):
    for tables in (small, odd):
        out = f"{scratch_dir}/{tables.rsplit('/', 1)[1]}"
        assert request_merchant_affinity(spark, tables, out).count() == read_coupon_requests(spark, tables).count()
        assert spark.read.parquet(f"{out}/ranking.parquet").count() == 1
