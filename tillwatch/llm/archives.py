"""Record parsing, encoding and Spark I/O for ARC (versions 1 and 2) and WARC 1.1 files."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import datetime
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.runtime import files

# Record header fields, keyed by the version that the ARC file declares.
ARC_FIELDS = {
    1: ("url", "ip", "date", "mime_type", "length"),
    2: (
        "url",
        "ip",
        "date",
        "mime_type",
        "status",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}

_ARC_FIELD_PATTERNS = {
    "url": r"\S.*?",
    "date": r"\d{12}(?:\d\d)?",
    "mime_type": r".*?",
    "length": r"\d{1,18}",
}
_ARC_HEADERS = {
    version: re.compile(
        " ".join(
            rf"(?P<{name}>{_ARC_FIELD_PATTERNS.get(name, r'\S+')})" for name in names
        ),
        re.ASCII,
    )
    for version, names in ARC_FIELDS.items()
}
_HTTP_HEAD = re.compile(rb"HTTP/.*?\r?\n\r?\n", re.DOTALL)
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 3
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_COMPRESSED_CHUNK_BYTES = 2**13
_BATCH_BYTES = 4 * 2**20
_RECORD_BYTES = 512

Record = dict[str, Any]
Parser = Callable[[BinaryIO], Iterator[Record]]


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length cannot trigger a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _split_block(block: bytes) -> Record:
    http_head = match[0] if (match := _HTTP_HEAD.match(block)) else b""
    return {"http_head": http_head, "payload": block[len(http_head) :]}


def _iso_date(digits: str) -> str | None:
    try:
        return f"{datetime.fromisoformat(f'{digits[:8]}T{digits[8:]}').isoformat()}Z"
    except ValueError:
        return None


def parse_arc(stream: BinaryIO) -> Iterator[Record]:
    """Parse an ARC file. Records are delimited by their declared lengths, so they can hold arbitrary bytes.

    Malformed input yields a record with `fault` set, and parsing resumes at the next header line.
    """
    version, offset, is_resyncing = 1, 0, False
    while line := stream.readline():
        position, offset = offset, offset + len(line)
        text = line.rstrip(b"\r\n").decode(errors="replace")
        # The filedesc record declares the version only after its own header line.
        is_filedesc = text.startswith("filedesc:")
        header = _ARC_HEADERS[1 if is_filedesc else version].fullmatch(text)
        if not header:
            if text and not is_resyncing:
                is_resyncing = True
                yield {"position": position, "fault": "unreadable header line"}
            continue
        block = _read_up_to(stream, int(header["length"]))
        offset = offset + len(block)
        is_resyncing = False
        date = _iso_date(header["date"])
        if is_filedesc:
            version = 2 if block.startswith(b"2 ") else 1
            header = _ARC_HEADERS[version].fullmatch(text) or header
        fault = (
            "shorter than declared"
            if len(block) < int(header["length"])
            else None if date else "impossible date"
        )
        metadata = {
            "position": position,
            "version": version,
            "date": date,
            "fault": fault,
        }
        yield header.groupdict() | metadata | _split_block(block)


def parse_warc(stream: BinaryIO) -> Iterator[Record]:
    """Parse a WARC file, lowercasing header names. Malformed input yields a final record with `fault` set."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while field := stream.readline().strip().decode(errors="replace"):
            name, _, value = field.partition(":")
            headers[name.lower()] = value.strip(" \t")
        if (
            not line.startswith(b"WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            yield {"fault": "unreadable header"}
            return
        block = _read_up_to(stream, length := int(headers["content-length"]))
        fault = "shorter than declared" if len(block) < length else None
        yield {"headers": headers, "fault": fault} | _split_block(block)


def encode_warc_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers set to None and escaping CR/LF to prevent header injection."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    lines = [
        "WARC/1.1",
        *(field.replace("\r", "%0D").replace("\n", "%0A") for field in fields),
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


class _MultiMemberGzipReader(io.RawIOBase):
    """Reader for concatenated gzip members. With one member per record, `gzip.GzipFile` takes twice as long."""

    def __init__(self, compressed: bytes):
        self._rest = memoryview(compressed)
        self._member = zlib.decompressobj(_GZIP_WINDOW)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while self._rest:
            if self._member.eof:
                self._member = zlib.decompressobj(_GZIP_WINDOW)
            chunk = self._rest[:_COMPRESSED_CHUNK_BYTES]
            data = self._member.decompress(chunk, len(buffer))
            unconsumed = (
                self._member.unused_data
                if self._member.eof
                else self._member.unconsumed_tail
            )
            self._rest = self._rest[len(chunk) - len(unconsumed) :]
            if data:
                buffer[: len(data)] = data
                return len(data)
        if not self._member.eof:
            raise EOFError("The last gzip member is cut off")
        return 0


def _parse_file(content: bytes, parse: Parser) -> Iterator[Record]:
    is_gzipped = content.startswith(_GZIP_MAGIC)
    try:
        yield from parse(
            io.BufferedReader(_MultiMemberGzipReader(content))
            if is_gzipped
            else io.BytesIO(content)
        )
    except (EOFError, zlib.error):
        yield {"fault": "damaged compression"}


def _batch_by_size[T](
    items: Iterable[T], size_of: Callable[[T], int]
) -> Iterator[list[T]]:
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += size_of(item) + _RECORD_BYTES
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def read_records(
    spark: SparkSession, path: str, parse: Parser, schema: str
) -> DataFrame:
    """Read records from all plain or gzipped files at `path`, adding the source path as `file`.

    Each task loads a whole file into memory as stored (conventionally at most 100 MB for ARC) and
    decompresses it one record at a time.
    """
    spark_schema = StructType.fromDDL(f"file string, {schema}")
    arrow_schema = to_arrow_schema(spark_schema)

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                records = (
                    record | {"file": file_path}
                    for record in _parse_file(content.as_py(), parse)
                )
                for chunk in _batch_by_size(
                    records, lambda record: len(record.get("payload", b""))
                ):
                    yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(parse_partition, spark_schema)
    )


def write_records(
    df: DataFrame,
    encode: Callable[[Iterator[Record]], Iterator[bytes]],
    output_dir: str,
    extension: str,
) -> None:
    """Serialize each partition with `encode` and write it as one file in `output_dir`, which must not exist.

    Each record is a separate gzip member, so readers can seek to it. Output goes through Spark's
    text writer, whose commit protocol discards files from failed and duplicate task attempts.
    """

    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        for chunk in _batch_by_size(
            encode(row for batch_slice in slices for row in batch_slice.to_pylist()),
            len,
        ):
            members = b"".join(
                gzip.compress(record, _GZIP_LEVEL, mtime=0) for record in chunk
            )
            # The writer terminates each row with a zero byte, which is also the last byte of any gzip member under 16 MiB.
            if members[-1]:
                members += gzip.compress(b"", mtime=0)
            yield pa.record_batch({"value": [members[:-1]]})

    compressed_df = df.mapInArrow(compress_partition, "value binary").select(
        F.col("value").cast("string")
    )
    compressed_df.write.text(output_dir, compression="none", lineSep="\0")
    spark = df.sparkSession
    for name in files.list_names(spark, output_dir):
        if name.endswith(".txt"):
            file_system, part_path = files.resolve_hadoop_path(
                spark, f"{output_dir}/{name}"
            )
            file_system.rename(
                part_path,
                files.resolve_hadoop_path(
                    spark, f"{output_dir}/{name.removesuffix('txt')}{extension}"
                )[1],
            )
