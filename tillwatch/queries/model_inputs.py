"""Model input queries: feature engineering, category encoding, scaling, sampling and splitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models import classifiers
from tillwatch.operators import encoding, features, sampling
from tillwatch.operators.requests import parse_requests
from tillwatch.operators.scaling import Scaler
from tillwatch.plans import fraud_training
from tillwatch.runtime.scratch import materialize, new_folder, replace_table
from tillwatch.schema import (
    ANOMALY_FEATURES,
    DERIVED_FEATURES,
    ENCODED_FEATURES,
    FRAUD_FEATURES,
    NUMERIC_FEATURES,
    TRANSACTION_COLUMNS,
)
from tillwatch.sources import tables
from tillwatch.sources.tables import read_clean_transactions


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive time and balance features for each transaction."""
    features_df = features.with_features(
        read_clean_transactions(spark, data_dir, features.INPUT_COLUMNS)
    )
    return features_df.select("transaction_id", *DERIVED_FEATURES)


def anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven non-null anomaly detection features for each transaction."""
    features_df = features.with_model_inputs(
        read_clean_transactions(spark, data_dir, features.INPUT_COLUMNS)
    )
    return features_df.select("transaction_id", *ANOMALY_FEATURES)


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the anomaly features across all transactions and save the fitted scaler."""
    features_df = materialize(anomaly_features(spark, data_dir), "features")
    scaler = Scaler.fit(features_df, ANOMALY_FEATURES)
    scaler.save(spark, new_folder(spark, "scaler"))
    return scaler.transform(features_df)


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save and return the encoding dictionaries for the five categorical columns."""
    dictionary_df = encoding.build_dictionary(read_clean_transactions(spark, data_dir))
    return classifiers.save_dictionary(dictionary_df, new_folder(spark, "dictionary"))


def encode_feed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the feed using dictionaries built from historical data, counting unseen categories per row."""
    feed_df = tables.read_source_table(spark, data_dir, "transaction_feed")
    encoded_df = encoding.encode(feed_df, category_codes(spark, data_dir))
    return encoded_df.select("delivery_id", *ENCODED_FEATURES, "unseen_count")


def fraud_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table: fifteen features in the order saved models expect, plus the label."""
    labelled_df = fraud_training.labelled_rows(read_clean_transactions(spark, data_dir))
    dictionary_df = classifiers.save_dictionary(
        encoding.build_dictionary(labelled_df), new_folder(spark, "dictionary")
    )
    return encoding.encode(labelled_df, dictionary_df).select(
        "transaction_id", *FRAUD_FEATURES, "is_fraud"
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON scoring request into a validation status and numeric features."""
    parsed_df = parse_requests(
        tables.read_source_table(spark, data_dir, "score_requests")
    )
    return parsed_df.select("request_id", "status", *NUMERIC_FEATURES)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and balanced class weights for the labelled transactions."""
    return sampling.class_weights(read_clean_transactions(spark, data_dir))


def stratified_sample(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[int] = (sampling.SAMPLE_TARGET, 1000),
) -> DataFrame:
    """Write and return one class-stratified sample for each approximate row count in `targets`."""
    total_count = tables.count_transactions(spark, data_dir)
    transactions_df = read_clean_transactions(spark, data_dir)
    samples_df = sampling.stratified_samples(transactions_df, total_count, targets)
    return replace_table(
        samples_df.select("target", *TRANSACTION_COLUMNS),
        new_folder(spark, "sampling"),
        "samples",
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled transactions to a stratified 80/20 train/test split."""
    labels_df = tables.materialize_transactions(
        spark, data_dir, ["transaction_id", "is_fraud"]
    )
    return sampling.with_split(labels_df)
