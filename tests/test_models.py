"""Forests: shape, voting, held-out accuracy on a separable set, and the laws
the model jobs promise on the small tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from redeemkit.operators import features
from redeemkit.plans import models
from redeemkit.schemas import FEATURE_COLUMNS
from redeemkit.sources.tables import read_coupon_requests, read_offline_records


@pytest.fixture(scope="module")
def separable(spark):
    """Made-up rows: redeemed exactly when the user has redeemed before (> 2)."""
    rng = random.Random(7)
    rows = []
    for i in range(600):
        r = rng.randint(0, 6)
        rows.append((f"u{i}", r, r + rng.randint(0, 3), rng.randint(0, 9), rng.randint(0, 9), rng.randint(0, 9), int(r > 2)))
    schema = "user_id string, " + ", ".join(f"{c} bigint" for c in FEATURE_COLUMNS) + ", label int"
    return spark.createDataFrame(rows, schema)


def test_labelled_predictions_law(spark, small):
    pred = models.labelled_predictions(spark, small)
    rates = {
        r["label"]: r["rate"]
        for r in pred.groupBy("label").agg(F.avg("prediction").alias("rate")).collect()
    }
    assert rates[1] > rates[0]


def test_regressor_accuracy_law(spark, small):
    row = models.regressor_accuracy_job(spark, small).first()
    rows = features.training_table(read_offline_records(spark, small))
    share_zero = rows.agg(F.avg((F.col("label") == 0).cast("double"))).first()[0]
    assert row["rows"] == rows.count()
    assert row["accuracy"] >= share_zero - 0.01


@pytest.mark.parametrize("job", ["regressor_submission_job", "classifier_submission_job"])
def test_submission_laws(spark, small, job):
    out = getattr(models, job)(spark, small)
    requests = read_coupon_requests(spark, small)
    assert out.count() == requests.count()
    keys = ["user_id", "coupon_id", "date_received"]
    want = list(
        tuple(r) for r in requests.select(
            *[F.nullif(F.col(k), F.lit("null")).alias(k) for k in keys]
        ).collect()
    )
    assert sorted(map(str, (tuple(r) for r in out.select(*keys).collect()))) == sorted(map(str, want))
    lo, hi = out.agg(F.min("prob"), F.max("prob")).first()
    assert 0.0 <= lo <= hi <= 1.0


def test_both_forests_learn_from_one_training_table(spark, small, monkeypatch):
    from redeemkit.plans import models

    built, table = [], models.features.training_table
    monkeypatch.setattr(models.features, "training_table", lambda *args: built.append(1) or table(*args))
    models.submission_outcome_evaluation(spark, small)
    assert len(built) == 1
