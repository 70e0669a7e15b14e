"""Scores turned into probabilities that can be taken at their word."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calibrator(scored: DataFrame, score: str = "raw_prob"):
    """The non-decreasing function of ``score`` that is closest to the ``label`` of the
    rows, as a function that adds ``prob`` to other rows.

    Neighbouring scores are pooled while a higher one was redeemed less often.  Equal
    scores are one point, so the fit is over distinct scores; between two points the
    function is a straight line.  Without any rows, ``prob`` is the score itself.
    """
    points = scored.groupBy(F.col(score).alias("score")).agg(
        F.avg("label").alias("share"), F.count(F.lit(1)).cast("double").alias("weight")
    )
    if points.isEmpty():
        return lambda rows: rows.withColumn("prob", F.col(score))
    model = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="weight", predictionCol="prob").fit(points)
    return lambda rows: model.setFeaturesCol(score).transform(rows)
