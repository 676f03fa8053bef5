"""JSON reports that jobs publish for dashboards, each stored as a single document."""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.operators.aggregates import CATEGORY_MEASURES
from tillwatch.runtime import files
from tillwatch.schema import PROFILE_MEASURES

_ENTRIES_PER_CHUNK = 10_000


def _iter_json_chunks(list_names: list[str], entries: Iterable[Row]) -> Iterator[str]:
    """Yield a JSON object of arrays in chunks, from (list name, JSON entry) rows sorted in `list_names` order."""
    groups = itertools.groupby(entries, key=lambda entry: entry[0])
    group_name, group = next(groups, (None, None))
    for list_index, name in enumerate(list_names):
        yield f'{"," if list_index else "{"}\n"{name}": [\n'
        if name == group_name:
            for chunk_index, chunk in enumerate(
                itertools.batched(group, _ENTRIES_PER_CHUNK)
            ):
                yield (",\n" if chunk_index else "") + ",\n".join(
                    entry for _, entry in chunk
                )
            group_name, group = next(groups, (None, None))
        yield "\n]"
    yield "\n}"


@dataclass(frozen=True)
class Report:
    """A JSON report, defined by its name in the report directory and its schema."""

    name: str
    schema: str

    @property
    def file_name(self) -> str:
        """The report's file name."""
        return f"{self.name}.json"

    def path(self, report_dir: str) -> str:
        """Return the report's path under `report_dir`."""
        return f"{report_dir}/{self.file_name}"

    def exists(self, spark: SparkSession, report_dir: str) -> bool:
        """Return whether the report has been published."""
        return files.exists(spark, self.path(report_dir))

    def write(
        self, spark: SparkSession, report_dir: str, document: dict[str, Any]
    ) -> None:
        """Write `document`, atomically replacing the previous version."""
        files.write_json(spark, self.path(report_dir), document)

    def write_lists(self, report_dir: str, entries: DataFrame) -> None:
        """Write a report of arbitrarily long lists from rows of `list`, `rank` within the list, and JSON `entry`.

        Spark sorts the entries, and the driver streams them to the file one partition at a time.
        """
        list_names = StructType.fromDDL(self.schema).names
        sorted_df = entries.orderBy(
            F.array_position(F.lit(list_names), F.col("list")), "rank"
        ).select("list", "entry")
        chunks = _iter_json_chunks(
            list_names, sorted_df.toLocalIterator(prefetchPartitions=True)
        )
        files.write_text(entries.sparkSession, self.path(report_dir), chunks)

    def read(self, spark: SparkSession, report_dir: str) -> DataFrame:
        """Read the report as a single-row DataFrame. Raises FileNotFoundError if it is missing."""
        path = self.path(report_dir)
        files.require_exists(spark, path, f"Report {self.name}")
        return spark.read.json(path, self.schema, multiLine=True, mode="FAILFAST")

    def load(self, spark: SparkSession, report_dir: str) -> dict[str, Any]:
        """Load the report as a dict. Raises FileNotFoundError if it is missing."""
        return files.read_json(spark, self.path(report_dir))


def _struct_array_type(fields: str) -> str:
    return f"array<struct<{fields}>>"


def _trend_schema(period: str) -> str:
    return _struct_array_type(
        f"{period} string, total_transactions bigint, total_amount double, fraud_count bigint"
    )


def _breakdown_schema(category: str) -> str:
    measures = (
        f"{name} {'bigint' if name.endswith('count') else 'double'}"
        for name in CATEGORY_MEASURES[category]
    )
    return _struct_array_type(f"{category} string, {', '.join(measures)}")


SUMMARY = Report(
    "summary_stats",
    """total_transactions bigint, total_transaction_value double, total_customers bigint,
    fraudulent_transactions bigint, average_transaction_amount double, fraud_rate double""",
)

AGGREGATES = Report(
    "fraud_aggregates",
    f"""transaction_type {_breakdown_schema("transaction_type")},
    payment_method {_breakdown_schema("payment_method")},
    location {_breakdown_schema("location")},
    device_type {_breakdown_schema("device_type")},
    monthly_trends {_trend_schema("month")},
    daily_trends {_trend_schema("transaction_date")}""",
)

FRAUD_REPORT = Report(
    "fraud_report",
    f"""{AGGREGATES.schema},
    suspicious_transactions array<struct<transaction_id string, customer_id bigint, transaction_date string,
        transaction_time string, transaction_type string, amount double, merchant string, location string,
        payment_method string, device_type string, status string>>""",
)

TIME_SERIES = Report(
    "time_series_aggregates",
    f"monthly {_trend_schema('month')}, daily {_trend_schema('transaction_date')}",
)

MODEL_COMPARISON = Report(
    "model_comparison",
    """models map<string, struct<accuracy double, precision double, recall double,
        f1_score double, roc_auc double, confusion_matrix array<array<bigint>>>>,
    best_model string, dataset_total_records bigint, training_sample_size bigint,
    test_samples bigint""",
)

SEGMENTS = Report(
    "customer_clusters",
    f"""elbow_curve array<struct<k int, inertia double, silhouette_score double>>,
    optimal_k int, inertia double, total_customers bigint,
    cluster_profiles array<struct<cluster_id int, label string, count bigint, percentage double,
        stats struct<{", ".join(f"{name} double" for name in PROFILE_MEASURES)}>>>""",
)

ANOMALIES = Report(
    "anomalies_summary",
    """total_transactions bigint, scored_transactions bigint, scored_anomalies bigint,
    total_anomalies bigint, anomaly_percentage double, lowest_score double, highest_score double,
    score_distribution array<struct<bin_start double, bin_end double, count bigint, label string>>,
    top_suspicious array<struct<transaction_id string, customer_id bigint, amount double,
        transaction_type string, payment_method string, location string, transaction_date string,
        transaction_time string, anomaly_score double, is_fraud int>>,
    note string""",
)
