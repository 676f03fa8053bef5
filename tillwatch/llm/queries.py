"""Corpus operators with production settings, exposed as functions of `(spark, data_dir)`.

The data directory contains `documents.parquet`, `labels.parquet` and `embeddings.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import (
    curriculum,
    exact_dedup,
    jaccard_join,
    katz,
    packing,
    substring_dedup,
    tokenizing,
    top_k,
    toxicity,
)
from tillwatch.llm.support import documents

# Mean weights of 5, 2 and 1. The mix shifts from the lowest- to the highest-weighted sources during training.
SCHEDULES = ((4.0, 6.0), (2.0, 2.0), (1.5, 0.5))
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_in_fold(fold: int) -> Column:
    """Return whether a document belongs to `fold`, one of five deterministic folds."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a classifier trained with one of five folds held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(0)
    classifier = toxicity.fit_from_labels(
        docs.filter(~is_held_out),
        read_table(spark, data_dir, "labels").filter(~is_held_out),
    )
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), classifier.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and remaining-text digest."""
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return substring_dedup.remove_repeats(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in each group as kept."""
    docs = read_table(spark, data_dir, "documents")
    digests = documents.select_texts(docs).select(
        "doc_id", F.sha2("text", 256).alias("text_sha256")
    )
    return exact_dedup.find_duplicates(docs, stays="largest").join(digests, "doc_id")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard_join.find_components(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz bigram model trained on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1)
    model = katz.fit(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("log10_baseline").alias("base_score"),
        F.col("log10_probability").alias("score"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner-product neighbours of every 50th embedding, with vectors quantised to 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantise(F.col("embedding"), 256).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k.search(queries, vectors, k=5, skip_own_id=True)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples from each document, ordered by first use."""
    docs = read_table(spark, data_dir, "documents")
    plan = curriculum.plan(docs, curriculum.assign_schedules(docs, SCHEDULES))
    first_position = F.array_min("positions").alias("first_position")
    report = plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", first_position
    )
    return report.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def training_pieces(docs: DataFrame, order_by: Column | None = None) -> DataFrame:
    """Pack `docs` into 1024-token sequences and return each piece with its token `ids` and their checksum."""
    encoder = tokenizing.Encoder(tokenizing.read_tokenizer_file(TOKENIZER_FILE))
    return packing.pack(docs, encoder, END_ID, order_by=order_by).select(
        *("doc_id", "start", "length"),
        F.crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "source", "first_place", "ids"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `training_pieces` for all documents, without `ids`. Each sequence follows the corpus's source mix."""
    return training_pieces(read_table(spark, data_dir, "documents")).drop("ids")
