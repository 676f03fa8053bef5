"""Tests that iterative jobs return the same result after losing all shuffle output and cached blocks mid-run."""

import pytest

from tests.helpers import assert_same_rows, collect_records
from tillwatch.operators import distribution
from tillwatch.queries import customers, outliers
from tillwatch.sources.tables import read_clean_transactions


def simulate_executor_loss(spark):
    """Drop the single local executor's shuffle output and cached blocks, as Spark does on executor loss."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, False)


@pytest.mark.parametrize(
    ("job", "owner", "step"),
    [
        (outliers.anomaly_scores, distribution, "quantile"),
    ],
)
def test_job_recovers_from_executor_loss_at_each_step(
    spark, small_dir, monkeypatch, job, owner, step
):
    expected = collect_records(job(spark, small_dir))
    original_step = getattr(owner, step)

    def run_step_with_executor_loss(*args):
        simulate_executor_loss(spark)
        result = original_step(*args)
        simulate_executor_loss(spark)
        return result

    monkeypatch.setattr(owner, step, run_step_with_executor_loss)
    assert_same_rows(collect_records(job(spark, small_dir)), expected)
