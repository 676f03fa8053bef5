"""Customer segmentation queries, using centroids fitted to the profiles or provided by the caller."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models import kmeans, segments
from tillwatch.models.points import standardised_points
from tillwatch.models.segments import Segments
from tillwatch.models.silhouette import silhouettes
from tillwatch.operators import aggregates, sampling
from tillwatch.plans import increments, preparation, segmentation
from tillwatch.runtime.frames import create_local_dataframe
from tillwatch.runtime.scratch import new_folder
from tillwatch.schema import PROFILE_MEASURES
from tillwatch.sources import tables

Centroids = list[list[float]]

# Example centroids in standardised units: average, high-spending, fraud-prone and high-balance customers.
EXAMPLE_CENTROIDS = [
    [0, 0, 0, 0, 0, 0],
    [2, 2, 0, 0, 0, 0],
    [0, 0, 0, 0, 0, 2],
    [0, 0, 0, 2, 0, 0],
]

ELBOW_SAMPLE_SIZE = 50_000
SILHOUETTE_SAMPLE_SIZE = 5_000

_ASSIGNMENT_COLUMNS = ("customer_id", "cluster_id", "squared_distance")


def _read_supplied_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_source_table(spark, data_dir, tables.SUPPLIED_PROFILES)


def segment_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the segmentation job and return the labelled segments."""
    output_dir = new_folder(spark, "segmentation")
    return segmentation.segment_customers(
        spark, data_dir, f"{output_dir}/models", f"{output_dir}/reports"
    )


def assign_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit segments on historical data, merge the feed, and return each customer's segment before and after."""
    output_dir = new_folder(spark, "assignment")
    model_dir = f"{output_dir}/models"
    preparation.export_clean(
        tables.read_source_table(spark, data_dir, tables.RAW_TRANSACTIONS), output_dir
    )
    tables.write_profiles(tables.customer_profiles(spark, output_dir), output_dir)
    segmentation.segment_customers(spark, output_dir, model_dir, output_dir)
    segmentation.assign_segments(spark, output_dir, model_dir)
    increments.merge_feed(
        tables.read_source_table(spark, data_dir, "transaction_feed"), output_dir
    )
    return segmentation.assign_segments(spark, output_dir, model_dir)


def scaled_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the supplied profiles, treating nulls as 0, and save the scaler."""
    profiles = _read_supplied_profiles(spark, data_dir)
    scaler = segments.fit_scaler(profiles)
    scaler.save(spark, new_folder(spark, "scaler"))
    return scaler.transform(profiles.fillna(0, scaler.features))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit up to four clusters, save the model, and return each supplied profile's cluster."""
    profiles = _read_supplied_profiles(spark, data_dir)
    with standardised_points(profiles, PROFILE_MEASURES) as points:
        num_clusters = segments.reachable_count(points)
        model = segments.from_clustering(
            points, kmeans.fit(points, [num_clusters]).get(num_clusters)
        )
    model.save(spark, new_folder(spark, "models"))
    return model.assign(profiles).select(*_ASSIGNMENT_COLUMNS)


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inertia, silhouette score and centroids of the supplied profiles for k = 2 to 8."""
    with standardised_points(
        _read_supplied_profiles(spark, data_dir), PROFILE_MEASURES
    ) as points:
        curve = segments.elbow_curve(points, kmeans.fit(points, segments.ELBOW_COUNTS))
    schema = (
        "k int, inertia double, silhouette_score double, centres array<array<double>>"
    )
    return create_local_dataframe(spark, curve, schema)


def nearest_centre(
    spark: SparkSession, data_dir: str, centres: Centroids = EXAMPLE_CENTROIDS
) -> DataFrame:
    """Assign each supplied profile to the nearest of the given centroids."""
    profiles = _read_supplied_profiles(spark, data_dir)
    return (
        Segments(segments.fit_scaler(profiles), centres)
        .assign(profiles)
        .select(*_ASSIGNMENT_COLUMNS)
    )


def refine_centres(
    spark: SparkSession, data_dir: str, centres: Centroids = EXAMPLE_CENTROIDS
) -> DataFrame:
    """Run k-means on the supplied profiles from the given centroids until assignments stop changing."""
    with standardised_points(
        _read_supplied_profiles(spark, data_dir), PROFILE_MEASURES
    ) as points:
        [clustering] = kmeans.refine(points, [centres], tolerance=kmeans.SETTLED)
    refined = clustering.recentred()
    clusters = (
        {"cluster_id": cluster_id, "count": int(size), "inertia": inertia}
        | dict(zip(PROFILE_MEASURES, centroid))
        for cluster_id, (size, inertia, centroid) in enumerate(
            zip(refined.sizes, refined.errors, refined.centres)
        )
    )
    centroid_schema = ", ".join(f"{name} double" for name in PROFILE_MEASURES)
    return create_local_dataframe(
        spark,
        clusters,
        f"cluster_id int, count bigint, inertia double, {centroid_schema}",
    )


def segment_profiles(
    spark: SparkSession, data_dir: str, centres: Centroids = EXAMPLE_CENTROIDS
) -> DataFrame:
    """Return each segment's label, size, percentage and feature means for the given centroids."""
    profiles = _read_supplied_profiles(spark, data_dir)
    summaries = Segments(segments.fit_scaler(profiles), centres).describe(profiles)
    return create_local_dataframe(spark, summaries, segments.DESCRIPTION_SCHEMA)


def segment_silhouette(
    spark: SparkSession, data_dir: str, centres: Centroids = EXAMPLE_CENTROIDS
) -> DataFrame:
    """Compute the silhouette score of the segments defined by the given centroids."""
    with standardised_points(
        _read_supplied_profiles(spark, data_dir), PROFILE_MEASURES
    ) as points:
        [silhouette] = silhouettes(points, [centres])
    result = {
        "profile_count": points.scaler.rows,
        "cluster_count": silhouette.clusters,
        "silhouette_score": silhouette.score,
    }
    return create_local_dataframe(
        spark,
        [result],
        "profile_count bigint, cluster_count int, silhouette_score double",
    )


def fraud_by_segment(
    spark: SparkSession, data_dir: str, centres: Centroids = EXAMPLE_CENTROIDS
) -> DataFrame:
    """Return the transaction volume and fraud rate for each segment of the supplied profiles."""
    transactions = tables.read_clean_transactions(spark, data_dir)
    return aggregates.aggregate_by_segment(
        transactions, nearest_centre(spark, data_dir, centres)
    )


def sample_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two nested samples of the supplied profiles for quick elbow and silhouette analysis."""
    profiles = _read_supplied_profiles(spark, data_dir)
    return sampling.nested_samples(
        profiles, "customer_id", ELBOW_SAMPLE_SIZE, SILHOUETTE_SAMPLE_SIZE
    )
