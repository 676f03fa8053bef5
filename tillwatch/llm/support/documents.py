"""Shared input handling for document tables with `doc_id` (an integer) and `text` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one full row per `doc_id`, for operators whose output references documents by id.

    Among rows with the same id, the one whose text sorts first is kept. Rows with a null id are
    dropped. Texts are shuffled only if there are duplicate ids.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_docs
    sort_key = F.struct("text", F.to_json(F.struct("*")))
    rows = valid_docs.select(
        "doc_id", F.struct("*").alias("row"), sort_key.alias("rank")
    )
    return (
        rows.groupBy("doc_id").agg(F.min_by("row", "rank").alias("row")).select("row.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, deduplicated by id. Neither output column contains nulls."""
    return deduplicate_by_id(docs.select(doc_id(), text()))


def text_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in UTF-8 bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def exclude_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Deduplicate `docs` by id and drop those listed in `excluded_ids`, preserving all columns."""
    rows = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    return rows.join(excluded_ids.select("doc_id"), "doc_id", "anti").select("row.*")
