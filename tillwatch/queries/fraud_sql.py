"""DuckDB reference SQL for the `fraud` queries over recorded scores."""

from tillwatch.queries import shared_sql as sql
from tillwatch.queries.shared_sql import FRAUD_COUNT

_LABELLED_PREDICTIONS = "(SELECT * FROM legacy_scores WHERE is_fraud IN (0, 1) AND predicted_class IN (0, 1))"
_RISK_LEVEL = "CASE WHEN probability > 0.70e0 THEN 'High' WHEN probability > 0.35e0 THEN 'Medium' ELSE 'Low' END"


def _safe_ratio(numerator: str, denominator: str) -> str:
    return f"coalesce({sql.rounded_quotient(numerator, denominator, 4)}, 0)"


def _roc_auc(source: str) -> str:
    """Build a query that computes ROC AUC from the rank sum of fraud rows, using average ranks for ties."""
    return f"""
    SELECT model_name, positives, negatives,
        {sql.rounded_quotient("doubled_ranks - positives * (positives + 1)", "2 * positives * negatives", 4)} AS roc_auc
    FROM (
        SELECT model_name, {FRAUD_COUNT} AS positives, count(*) - {FRAUD_COUNT} AS negatives,
            sum(doubled_rank) FILTER (is_fraud = 1) AS doubled_ranks
        FROM (
            SELECT *, 2 * rank() OVER (PARTITION BY model_name ORDER BY probability) - 1
                + count(*) OVER (PARTITION BY model_name, probability) AS doubled_rank
            FROM {source} WHERE is_fraud IN (0, 1) AND probability IS NOT NULL
        ) GROUP BY model_name
    )"""


CLASSIFIER_METRICS = f"""
SELECT *, {_safe_ratio("tp + tn", "tn + fp + fn + tp")} AS accuracy, {_safe_ratio("tp", "tp + fp")} AS "precision",
    {_safe_ratio("tp", "tp + fn")} AS recall, {_safe_ratio("2 * tp", "2 * tp + fp + fn")} AS f1_score
FROM (
    SELECT model_name,
        count(*) FILTER (is_fraud = 0 AND predicted_class = 0) AS tn,
        count(*) FILTER (is_fraud = 0 AND predicted_class = 1) AS fp,
        count(*) FILTER (is_fraud = 1 AND predicted_class = 0) AS fn,
        count(*) FILTER (is_fraud = 1 AND predicted_class = 1) AS tp
    FROM {_LABELLED_PREDICTIONS} GROUP BY model_name
)"""

ROC_AUC_BY_MODEL = _roc_auc("legacy_scores")

BEST_MODEL = f"""
SELECT model_name, f1_score, tn + fp + fn + tp AS test_samples, count(*) OVER () AS models_compared
FROM ({CLASSIFIER_METRICS})
ORDER BY 2 * tp / greatest(2 * tp + fp + fn, 1) DESC, model_name LIMIT 1"""

MODEL_METRICS_LONG = f"""
SELECT model_name, unnest(['ACCURACY', 'PRECISION', 'RECALL', 'F1-SCORE', 'ROC-AUC']) AS metric,
    unnest([accuracy, "precision", recall, f1_score, roc_auc]) AS metric_value
FROM ({CLASSIFIER_METRICS}) LEFT JOIN ({_roc_auc(_LABELLED_PREDICTIONS)}) USING (model_name)"""

RISK_DECISIONS = f"""
SELECT score_id, model_name AS model_used,
    if(predicted_class = 1 OR probability >= 0.5, 'Fraud', 'Legitimate') AS prediction,
    CAST(points AS DOUBLE) / 10000 AS fraud_probability,
    CAST(points // 100 AS VARCHAR) || '.' || CAST(points // 10 % 10 AS VARCHAR)
        || if(points % 10 = 0, '', CAST(points % 10 AS VARCHAR)) || '%' AS fraud_probability_pct,
    {_RISK_LEVEL} AS risk_level
FROM (
    SELECT *, CAST(round(CAST(CAST(probability AS VARCHAR) AS DECIMAL(30, 25)), 4) * 10000 AS INTEGER) AS points
    FROM legacy_scores WHERE probability IS NOT NULL
)"""

RISK_BAND_OUTCOMES = f"""
SELECT model_name, {_RISK_LEVEL} AS risk_level, count(*) AS count,
    count(*) FILTER (is_fraud IN (0, 1)) AS labelled_count, {FRAUD_COUNT} AS fraud_count,
    {sql.rounded_quotient(f"100 * {FRAUD_COUNT}", "count(*) FILTER (is_fraud IN (0, 1))")} AS fraud_rate
FROM legacy_scores WHERE probability IS NOT NULL GROUP BY 1, 2"""
