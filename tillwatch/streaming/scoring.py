"""Streaming inference with saved models. Rows are scored independently, so the queries are stateless."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.models.anomalies import Detector
from tillwatch.plans import scoring
from tillwatch.streaming.runs import RunConfig

# Output schemas of the two jobs.
RESPONSE_SCHEMA = (
    "request_id bigint, status string, model_used string, fraud_probability double, "
    "fraud_probability_pct string, prediction string, risk_level string"
)
FLAG_SCHEMA = (
    "delivery_id bigint, transaction_id string, anomaly_score double, anomaly_label int"
)


def answer_requests(
    requests: DataFrame, model_dir: str, table_dir: str, run: RunConfig
) -> StreamingQuery:
    """Score each request with the classifiers saved in `model_dir` and append the response to `table_dir`."""
    return run.append(scoring.answer_requests(requests, model_dir), table_dir)


def flag_anomalies(
    feed: DataFrame, model_dir: str, table_dir: str, run: RunConfig
) -> StreamingQuery:
    """Score each record with the detector saved in `model_dir` and append its score and label to `table_dir`."""
    detector = Detector.load(feed.sparkSession, model_dir)
    scored_df = detector.score(feed, ["delivery_id", "transaction_id"]).drop(
        "raw_score"
    )
    return run.append(scored_df, table_dir)
