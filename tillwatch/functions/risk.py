"""Column expressions for the fraud label and for mapping model probabilities to scoring responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probability thresholds for the prediction and the risk levels.
FRAUD_THRESHOLD = 0.5
HIGH_RISK_THRESHOLD = 0.70
MEDIUM_RISK_THRESHOLD = 0.35


def is_fraud() -> Column:
    """True for confirmed fraud. Missing and disputed labels are not fraud."""
    return F.col("is_fraud") == 1


def is_labelled() -> Column:
    """True for rows labelled 0 or 1, which can be used for training or evaluation."""
    return F.col("is_fraud").isin(0, 1)


def fraud_count() -> Column:
    """Return an aggregate that counts confirmed frauds, aliased as `fraud_count`."""
    return F.count_if(is_fraud()).alias("fraud_count")


def risk_level(probability: Column) -> Column:
    """Bucket a probability into High, Medium or Low. A null probability returns null."""
    return (
        F.when(probability > HIGH_RISK_THRESHOLD, "High")
        .when(probability > MEDIUM_RISK_THRESHOLD, "Medium")
        .when(probability.isNotNull(), "Low")
    )


def response_columns(
    probability: Column, predicted_class: Column | None = None
) -> dict[str, Column]:
    """Return the scoring service's response columns, all null if the probability is null.

    The prediction and risk level use the unrounded probability. The prediction is also Fraud when
    the model predicts class 1 using its own, lower threshold.
    """
    is_predicted_fraud = probability >= FRAUD_THRESHOLD
    if predicted_class is not None:
        is_predicted_fraud |= predicted_class == 1
    rounded = probability.cast("decimal(5,4)")
    percent = (rounded * 100).cast("decimal(5,2)").cast("string")
    return {
        "prediction": F.when(
            probability.isNotNull(),
            F.when(is_predicted_fraud, "Fraud").otherwise("Legitimate"),
        ),
        "fraud_probability": rounded.cast("double"),
        "fraud_probability_pct": F.concat(
            F.regexp_replace(percent, "0$", ""), F.lit("%")
        ),
        "risk_level": risk_level(probability),
    }
