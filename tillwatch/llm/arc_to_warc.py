"""Convert legacy ARC archives to WARC, deduplicating payloads."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import archives
from tillwatch.llm.support.skew import prepare_for_skew_join
from tillwatch.llm.support.workspace import persist_result

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLOCK_SCHEMA = "http_head binary, payload binary, fault string"


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ARC files at `path` as one row per record, keyed by `file` and `position` (uncompressed byte offset).

    `date` is in ISO 8601, and `status`, `checksum` and `location` are null in version 1.
    `http_head` is empty unless the content is an HTTP response. Corrupt records have `fault` set.
    """
    string_fields = ", ".join(
        f"{name} string"
        for name in ("url", "ip", "date", "mime_type", "status", "checksum", "location")
    )
    return archives.read_records(
        spark,
        path,
        archives.parse_arc,
        f"position long, version int, {string_fields}, {_BLOCK_SCHEMA}",
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at `path` as one row per record: `file`, `headers`, `http_head`, `payload` and `fault`."""
    return archives.read_records(
        spark,
        path,
        archives.parse_warc,
        f"headers map<string, string>, {_BLOCK_SCHEMA}",
    )


def _record_id(file: str, position: int, role: str = "record") -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{role}={position}').urn}>"


def _digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _escape_uri(url: str) -> str:
    return re.sub(r"[\x00-\x20<>]", lambda match: quote(match[0]), url)


def _convert_record(record: archives.Record) -> bytes:
    http_head = record["http_head"]
    original = record["original"]
    block = http_head if original else http_head + record["payload"]
    headers = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": _record_id(record["file"], record["position"]),
        "WARC-Date": record["date"],
        "WARC-Target-URI": _escape_uri(record["url"]),
        "WARC-IP-Address": (
            None if record["ip"] in ("0.0.0.0", "0", "-") else record["ip"]
        ),
        "WARC-Block-Digest": _digest(block),
        "WARC-Payload-Digest": _digest(record["payload"]),
        "Content-Type": (
            "application/http;msgtype=response"
            if http_head
            else record["mime_type"] or None
        ),
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["file"], original["position"]),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    return archives.encode_warc_record(headers, block)


def _encode_warc_file(records: Iterator[archives.Record]) -> Iterator[bytes]:
    for index, record in enumerate(records):
        if not index:
            headers = {
                "WARC-Type": "warcinfo",
                "WARC-Record-ID": _record_id(
                    record["file"], record["position"], "warcinfo"
                ),
                "WARC-Date": record["date"],
                "Content-Type": "application/warc-fields",
            }
            yield archives.encode_warc_record(
                headers, b"software: tillwatch\r\ndescription: converted from ARC\r\n"
            )
        yield _convert_record(record)


def _find_revisits(index_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return `file` and `position` for each response with a duplicate payload, plus the `original` it refers to."""
    responses_df = index_df.filter(
        (F.col("record_type") == "response")
        & (F.col("payload_bytes") >= min_revisit_bytes)
    )
    sort_key = F.struct(F.col("precedence").isNull(), "precedence", "file", "position")
    originals_df = responses_df.groupBy("content").agg(
        F.min_by(F.struct("file", "position", "url", "date"), sort_key).alias(
            "original"
        ),
        F.count("*").alias("captures"),
    )
    duplicates_df = responses_df.join(
        prepare_for_skew_join(originals_df.filter("captures > 1")), "content"
    )
    is_original = (F.col("file") == F.col("original.file")) & (
        F.col("position") == F.col("original.position")
    )
    return duplicates_df.filter(~is_original).select("file", "position", "original")


def convert(
    spark: SparkSession,
    arc_path: str,
    warc_folder: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write the ARC files at `arc_path` as gzipped WARC files into the new `warc_folder`.

    HTTP captures become `response` records, other captures `resource`, and ARC file headers
    `metadata`. Record IDs are derived from file and position, so they are stable across reruns.
    Responses with identical payloads of at least `min_revisit_bytes`, including empty payloads, are
    deduplicated: the one with the lowest `precedence` keeps the payload and the rest become
    `revisit` records. `precedence` is an expression over the columns of `read_arc` and defaults to
    the date. Nulls sort last, and ties are broken by file and position.

    Returns one row per ARC record, with `file`, `position`, `url`, `payload_bytes`, `record_type`
    and `fault`. Corrupt records are reported with their fault and a null type, and are not converted.
    Archives with no records produce empty WARC files.
    """
    record_type = (
        F.when(F.col("fault").isNotNull(), None)
        .when(F.col("url").startswith("filedesc:"), "metadata")
        .when(
            (F.length("http_head") > 0) | F.col("url").rlike("(?i)^https?:"), "response"
        )
        .otherwise("resource")
    )
    records_df = read_arc(spark, arc_path).withColumn("record_type", record_type)
    index_df = records_df.select(
        *("file", "position", "url", "date", "record_type", "fault"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.unhex(F.sha2("payload", 256)).alias("content"),
        (F.col("date") if precedence is None else precedence).alias("precedence"),
    )
    index_df = persist_result(index_df, "arc-index")
    revisits_df = persist_result(
        _find_revisits(index_df, min_revisit_bytes), "revisits"
    )

    def mark_revisits(df: DataFrame) -> DataFrame:
        resolved_type = F.when(F.col("original").isNotNull(), "revisit").otherwise(
            F.col("record_type")
        )
        return df.join(revisits_df, ["file", "position"], "left").withColumn(
            "record_type", resolved_type
        )

    archives.write_records(
        mark_revisits(records_df.filter("fault IS NULL")),
        _encode_warc_file,
        warc_folder,
        "warc.gz",
    )
    return mark_revisits(index_df).select(
        "file", "position", "url", "payload_bytes", "record_type", "fault"
    )
