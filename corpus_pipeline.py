"""Pipeline from raw documents to packed training windows: filter, deduplicate, mix and pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory. All but the last
return rows of `docs` with the schema unchanged. Null text is treated as empty, and every stage
accepts an empty DataFrame. The three middle stages key documents by id: they keep one row per id
and drop rows with a null id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import curriculum, exact_dedup, jaccard_join, queries, toxicity
from tillwatch.llm.support.workspace import Workspace, persist_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model using the labels in `sf_dir` and drop the documents it flags."""
    return toxicity.drop_toxic(
        docs,
        toxicity.fit_from_labels(docs, queries.read_table(spark, sf_dir, "labels")),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest id."""
    return exact_dedup.drop_duplicates(docs, stays="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, Jaccard similarity >= 0.8)."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and sort them in curriculum order."""
    return curriculum.order_by_curriculum(
        docs,
        curriculum.plan(docs, curriculum.assign_schedules(docs, queries.SCHEDULES)),
    )


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, preserving the storage order within each source.

    Each piece contains its token ids; `packing.build_sequences` concatenates them into full windows.
    """
    storage_order = F.struct(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return queries.training_pieces(docs, storage_order)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output for the next."""
    *intermediate_stages, (_, final_stage) = STAGES
    with Workspace(spark, "corpus") as workspace:
        docs = queries.read_table(spark, sf_dir, "documents")
        for _, stage in intermediate_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir), "windows")
