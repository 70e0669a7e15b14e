"""Model jobs: train, evaluate and score random forests; fixed-score checks.

The training rows are materialised once per job (Parquet in the shared
folder), so fitting, evaluating and the row counts all read the same copy
instead of re-running the feature joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.config import job_output_dir
from redeemkit.functions.missing import normalize_missing
from redeemkit.operators import deliveries, features, forest, metrics
from redeemkit.operators.segments import labelled_receipts
from redeemkit.schemas import (
    FEATURE_COLUMNS,
    OFFLINE_FILES,
    RECEIPT_KEYS,
    REQUEST_FILES,
    USER_COUNTS,
)
from redeemkit.sources.files import write_merchant_table, write_submission, write_user_table
from redeemkit.sources.staging import materialize
from redeemkit.sources.tables import (
    read_coupon_requests,
    read_landed_lines,
    read_offline_records,
    read_receipt_deliveries,
)
from redeemkit.plans.ingest import ingest_kind

SCORED_MODELS = ("classifier", "regressor", "fixed_score")


def _split_training_rows(spark, tables_dir, history=None) -> DataFrame:
    log = read_offline_records(spark, tables_dir)
    users, merchants = history or features.history_counts(log)
    rows = features.training_table(log, users, merchants)
    return materialize(forest.with_holdout(rows), "training-rows")


def _scoring_rows(spark, tables_dir, history) -> DataFrame:
    users, merchants = history
    return features.scoring_table(read_coupon_requests(spark, tables_dir), users, merchants)


def holdout_classifier(spark: SparkSession, tables_dir: str, history=None):
    """The forest classifier fit on the training side of the hash split.

    ``history`` is the (users, merchants) count tables when the caller has
    them already.  Returns the model and the split training rows.
    """
    rows = _split_training_rows(spark, tables_dir, history)
    model = forest.train_classifier(rows.where(F.col("split") == "train"))
    return model, rows


def balanced_classifier(spark: SparkSession, tables_dir: str):
    """The same forest with rows weighted so both labels weigh the same."""
    rows = _split_training_rows(spark, tables_dir)
    train = forest.balanced_weights(rows.where(F.col("split") == "train"))
    model = forest.train_classifier(train, weight_col="weight")
    return model, rows


def classifier_holdout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the forest classifier on the held-out 30% of receipts.

    The class is the majority vote of the trees; the error is divided by
    the number of held-out rows evaluated.
    """
    model, rows = holdout_classifier(spark, tables_dir)
    train_rows = rows.where(F.col("split") == "train").count()
    held = forest.majority_class(
        model, rows.where(F.col("split") == "holdout").select(*FEATURE_COLUMNS, "label")
    )
    return metrics.classification_error(held).select(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.col("rows").alias("holdout_rows"),
        F.col("errors").alias("holdout_errors"),
        F.col("error").alias("holdout_error"),
    )


def classifier_submission_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scores every request with the holdout-validated classifier as 0.0 or 1.0
    and writes the submission as one headerless CSV file."""
    out = output_dir or job_output_dir(spark, "classifier_submission")
    history = features.history_counts(read_offline_records(spark, tables_dir))
    model, _ = holdout_classifier(spark, tables_dir, history)
    scored = forest.majority_class(model, _scoring_rows(spark, tables_dir, history), out="prob")
    result = materialize(metrics.submission_rows(scored), path=f"{out}/submission.parquet")
    write_submission(result, f"{out}/submission")
    return result


def labelled_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out receipts with label and the class-balanced forest's majority class."""
    model, rows = balanced_classifier(spark, tables_dir)
    held = rows.where(F.col("split") == "holdout").select(
        *RECEIPT_KEYS, *FEATURE_COLUMNS, "label"
    )
    return forest.majority_class(model, held).select(
        *RECEIPT_KEYS, "label", "prediction"
    )


def forest_nodes(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The class-balanced classifier forest flattened into one row per node."""
    out = output_dir or job_output_dir(spark, "forest_nodes")
    model, _ = balanced_classifier(spark, tables_dir)
    return forest.forest_nodes(spark, model, f"{out}/model")


def fitted_regressor(spark: SparkSession, log: DataFrame, users=None, merchants=None):
    """The regression forest fit on every labelled receipt; returns model and rows."""
    rows = materialize(features.training_table(log, users, merchants), "training-rows")
    return forest.train_regressor(rows), rows


def regressor_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sample share of receipts the regressor scores within 0.5 of the label."""
    model, rows = fitted_regressor(spark, read_offline_records(spark, tables_dir))
    scored = forest.propensity(model, rows.select(*FEATURE_COLUMNS, "label"), out="score")
    return metrics.threshold_accuracy(scored, score="score")


def regressor_submission_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scores every request with the regressor as a propensity in [0, 1] and
    writes the submission as one headerless CSV file."""
    out = output_dir or job_output_dir(spark, "regressor_submission")
    log = read_offline_records(spark, tables_dir)
    history = features.history_counts(log)
    model, _ = fitted_regressor(spark, log, *history)
    scored = forest.propensity(model, _scoring_rows(spark, tables_dir, history), out="prob")
    result = materialize(metrics.submission_rows(scored), path=f"{out}/submission.parquet")
    write_submission(result, f"{out}/submission")
    return result


def _fixed_score_rows(spark, tables_dir) -> DataFrame:
    log = read_offline_records(spark, tables_dir)
    receipts = labelled_receipts(log).select("user_id", "label")
    rows = features.attach_counts(receipts, materialize(features.user_features(log), "user-counts"), "user_id", USER_COUNTS)
    return metrics.with_fixed_score(rows, "score")


def fixed_score_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classification error of the fixed user score (class 1 above 0.5)."""
    rows = _fixed_score_rows(spark, tables_dir)
    predicted = rows.withColumn(
        "prediction", F.when(F.col("score") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    )
    return metrics.classification_error(predicted)


def fixed_score_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of receipts whose fixed user score lies within 0.5 of the label."""
    return metrics.threshold_accuracy(_fixed_score_rows(spark, tables_dir), score="score")


def fixed_score_submission(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Submission rows scored by the fixed user score, written as one CSV file."""
    out = output_dir or job_output_dir(spark, "fixed_score_submission")
    log = read_offline_records(spark, tables_dir)
    requests = read_coupon_requests(spark, tables_dir).select(
        *[c for c in RECEIPT_KEYS if c != "merchant_id"]
    )
    keyed = normalize_missing(requests)
    rows = features.attach_counts(keyed, materialize(features.user_features(log), "user-counts"), "user_id", USER_COUNTS)
    scored = metrics.with_fixed_score(rows, "prob")
    result = materialize(metrics.submission_rows(scored), path=f"{out}/submission.parquet")
    write_submission(result, f"{out}/submission")
    return result


def landed_to_submission(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The whole flow from landed CSV text to a submission.

    Ingests the offline log and the request files (typed tables and
    quarantines), writes the user and merchant count tables, fits the
    regressor on the ingested log and scores every accepted request line.
    """
    out = output_dir or job_output_dir(spark, "landed_to_submission")
    lines = read_landed_lines(spark, tables_dir)
    log = ingest_kind(lines, OFFLINE_FILES, f"{out}/offline")
    requests = ingest_kind(lines, REQUEST_FILES, f"{out}/requests", with_date=True)
    users, merchants = features.history_counts(log)
    write_user_table(users, f"{out}/users")
    write_merchant_table(merchants, f"{out}/merchants")
    model, _ = fitted_regressor(spark, log, users, merchants)
    keyed = features.scoring_table(requests, users, merchants, keep=("file_name", "line_no"))
    scored = forest.propensity(model, keyed, out="prob")
    result = materialize(
        scored.select("file_name", "line_no", "user_id", "coupon_id", "date_received", "prob"),
        path=f"{out}/scored.parquet",
    )
    write_submission(result, f"{out}/submission")
    return result


def submission_outcome_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compares the scores of both forests and the fixed score with what became of the
    requested coupons.

    The forests learn from the offline log alone; the outcomes come from receipts
    delivered later.  One row per model, also when there are no requests.
    """
    log = read_offline_records(spark, tables_dir)
    history = features.history_counts(log)
    classifier, known = holdout_classifier(spark, tables_dir, history)
    regressor = forest.train_regressor(known.drop("bucket", "split"))
    rows = metrics.with_fixed_score(_scoring_rows(spark, tables_dir, history), "fixed_score")
    rows = forest.propensity(regressor, forest.majority_class(classifier, rows, "classifier"), "regressor")
    receipts = deliveries.merge_deliveries(read_receipt_deliveries(spark, tables_dir))
    scores = materialize(
        deliveries.with_outcome(rows, receipts).select("outcome", *SCORED_MODELS), "scored-requests"
    ).unpivot("outcome", list(SCORED_MODELS), "model", "prob")
    models = spark.createDataFrame([(m,) for m in SCORED_MODELS], "model string")
    return models.join(metrics.outcome_metrics(scores), "model", "left").fillna(
        0, subset=["requests", "matched", "redeemed", "accurate"]
    )
