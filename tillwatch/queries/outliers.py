"""Unsupervised anomaly detection on the clean transactions."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models import anomalies
from tillwatch.models.isolation_forest import IsolationForest
from tillwatch.operators import distribution, features, sampling
from tillwatch.plans import anomaly_detection
from tillwatch.runtime.frames import create_local_dataframe
from tillwatch.runtime.scratch import new_folder
from tillwatch.sources import tables


def detect_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the anomaly detection job and return a summary of its report."""
    output_dir = new_folder(spark, "detection")
    return anomaly_detection.detect_anomalies(
        spark, data_dir, f"{output_dir}/models", f"{output_dir}/reports"
    )


def isolation_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an isolation forest, returning one row per tree node."""
    transactions_df = tables.materialize_transactions(
        spark, data_dir, anomalies.INPUT_COLUMNS
    )
    forest = IsolationForest.fit(features.with_model_inputs(transactions_df))
    forest.save(new_folder(spark, "forest"))
    return forest.nodes


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction and flag the lowest-scoring 2.5% as anomalies."""
    transactions_df = tables.materialize_transactions(
        spark, data_dir, anomalies.INPUT_COLUMNS
    )
    return anomalies.detect(transactions_df).scores


def anomaly_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of anomaly scores with ten equal-width bins."""
    return distribution.histogram(anomaly_scores(spark, data_dir), "anomaly_score")


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most anomalous transactions with their details."""
    transactions_df = tables.materialize_transactions(
        spark, data_dir, anomalies.REVIEW_COLUMNS
    )
    detection = anomalies.detect(transactions_df)
    return anomalies.worst_cases(detection.scores, transactions_df)


def anomalies_versus_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare volume and labelled fraud between anomalous and normal transactions."""
    transactions_df = tables.materialize_transactions(
        spark, data_dir, [*anomalies.INPUT_COLUMNS, "is_fraud"]
    )
    detection = anomalies.detect(transactions_df, keep=["is_fraud"])
    return anomalies.fraud_by_label(detection.scores)


def estimate_anomalies_from_sample(
    spark: SparkSession, data_dir: str, target: int = sampling.SAMPLE_TARGET
) -> DataFrame:
    """Detect anomalies in the stratified sample and extrapolate the count to all transactions."""
    total_count = tables.count_transactions(spark, data_dir)
    sample_df = tables.get_or_create_sample(
        spark, data_dir, target, anomalies.INPUT_COLUMNS
    )
    detection = anomalies.detect(sample_df, keep=[])
    return create_local_dataframe(
        spark,
        [anomaly_detection.counts(detection, total_count)],
        "total_transactions bigint, scored_transactions bigint, scored_anomalies bigint, "
        "anomaly_percentage double, total_anomalies bigint",
    ).withColumnsRenamed(
        {"scored_transactions": "sample_rows", "scored_anomalies": "sample_anomalies"}
    )
