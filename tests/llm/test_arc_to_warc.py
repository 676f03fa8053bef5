"""Tests for ARC to WARC conversion, using hand-written files with synthetic captures."""

import base64
import gzip
import hashlib
import io

import pytest

from tests.helpers import collect_records
from tillwatch.llm import arc_to_warc, archives

HTTP_HEAD = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# Mimics both ARC and WARC headers, and is not valid UTF-8.
ADVERSARIAL_PAYLOAD = b"\nhttp://fake.example/ 1.1.1.1 19990101000000 text/html 5\nWARC/1.1\r\n\r\n\xff\x00"
LARGE_PAYLOAD = b"0123456789abcdef" * (2**20 + 1)


def arc_record(header, content):
    return f"{header} {len(content)}\n".encode() + content + b"\n"


ARC_V1_RECORDS = [
    arc_record(
        "filedesc://one.arc 0.0.0.0 19960923142103 text/plain",
        b"1 0 Example\nURL IP-address ...\n",
    ),
    arc_record(
        "http://a.example/with space 10.0.0.1 19961104142103 text/html",
        HTTP_HEAD + ADVERSARIAL_PAYLOAD,
    ),
    arc_record(
        "http://a.example/empty 10.0.0.1 199611041422 text/html; charset=x", HTTP_HEAD
    ),
    arc_record(
        "dns:a.example 10.0.0.9 19961104142101 text/dns", b"a.example. IN A 10.0.0.1"
    ),
]
ARC_V2_RECORDS = [
    arc_record(
        "filedesc://two.arc 0.0.0.0 19960923142103 text/plain 200 - - 0 two.arc",
        b"2 0 Example\nURL ...\n",
    ),
    arc_record(
        "http://b.example/copy 10.0.0.2 19950101000000 text/html 200 abc - 99 two.arc",
        HTTP_HEAD + ADVERSARIAL_PAYLOAD,
    ),
    arc_record(
        "http://b.example/empty 10.0.0.2 19990101000000 text/html 200 - - 99 two.arc",
        HTTP_HEAD,
    ),
    arc_record(
        "http://b.example/large 10.0.0.2 19990101000000 text/html 200 - - 99 two.arc",
        HTTP_HEAD + LARGE_PAYLOAD,
    ),
]


def digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


@pytest.fixture
def arc_folder(tmp_path):
    (tmp_path / "arc").mkdir()
    return tmp_path / "arc"


def test_converts_arc_v1_and_v2_with_correct_payloads_dates_and_digests(
    spark, arc_folder, tmp_path
):
    (arc_folder / "one.arc").write_bytes(b"".join(ARC_V1_RECORDS))
    (arc_folder / "two.arc.gz").write_bytes(
        b"".join(map(gzip.compress, ARC_V2_RECORDS))
    )
    manifest = collect_records(
        arc_to_warc.convert(spark, str(arc_folder), f"{tmp_path}/warc")
    )
    warc_records = [
        row.asDict()
        for row in arc_to_warc.read_warc(spark, f"{tmp_path}/warc").collect()
    ]
    by_uri = {
        row["headers"].get("warc-target-uri"): row["headers"] | row
        for row in warc_records
    }

    assert {uri: row["warc-type"] for uri, row in by_uri.items()} == {
        None: "warcinfo",
        "filedesc://one.arc": "metadata",
        "filedesc://two.arc": "metadata",
        "dns:a.example": "resource",
        "http://a.example/with%20space": "revisit",
        "http://a.example/empty": "response",
        "http://b.example/copy": "response",
        "http://b.example/empty": "revisit",
        "http://b.example/large": "response",
    }
    original = by_uri["http://b.example/copy"]
    revisit = by_uri["http://a.example/with%20space"]
    assert (original["payload"], original["warc-block-digest"]) == (
        ADVERSARIAL_PAYLOAD,
        digest(HTTP_HEAD + ADVERSARIAL_PAYLOAD),
    )
    assert (
        revisit["http_head"],
        revisit["payload"],
        revisit["warc-payload-digest"],
    ) == (HTTP_HEAD, b"", digest(ADVERSARIAL_PAYLOAD))
    assert revisit["warc-refers-to"] == original["warc-record-id"]
    assert revisit["warc-refers-to-date"] == "1995-01-01T00:00:00Z"
    assert by_uri["http://a.example/empty"]["warc-date"] == "1996-11-04T14:22:00Z"
    assert by_uri["filedesc://two.arc"]["content-type"] == "text/plain"
    assert by_uri["http://b.example/large"]["payload"] == LARGE_PAYLOAD
    assert len({row["headers"]["warc-record-id"] for row in warc_records}) == len(
        warc_records
    )
    assert len(manifest) == 8 and not any(
        row["fault"] for row in manifest + warc_records
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "warc").glob("part-*.warc.gz")
    )
    assert decompressed.startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    ) and decompressed.endswith(b"\r\n\r\n")


def test_reports_corrupt_records_and_converts_valid_ones(spark, arc_folder, tmp_path):
    # Deliberately corrupted for the test.
    bad_date = arc_record(
        "http://c.example/ 10.0.0.3 19961399000000 text/html", HTTP_HEAD
    )
    parts = [
        ARC_V1_RECORDS[0],
        b"junk\nmore junk\n",
        ARC_V1_RECORDS[2],
        ARC_V1_RECORDS[2],
        bad_date,
        ARC_V1_RECORDS[1][:-9],
    ]
    (arc_folder / "one.arc").write_bytes(b"".join(parts))
    (arc_folder / "two.arc.gz").write_bytes(gzip.compress(ARC_V2_RECORDS[0])[:20])
    manifest = collect_records(
        arc_to_warc.convert(
            spark, str(arc_folder), f"{tmp_path}/warc", min_revisit_bytes=1
        )
    )
    assert sorted(row["fault"] or row["record_type"] for row in manifest) == [
        *("damaged compression", "impossible date", "metadata", "response", "response"),
        *("shorter than declared", "unreadable header line"),
    ]


def test_escapes_crlf_to_prevent_header_injection():
    (record,) = archives.parse_warc(
        io.BytesIO(archives.encode_warc_record({"A": "x\r\nB: y", "C": None}, b""))
    )
    assert record["headers"] == {"a": "x%0D%0AB: y", "content-length": "0"}


def test_empty_directory_returns_no_records(spark, arc_folder, tmp_path):
    assert arc_to_warc.convert(spark, str(arc_folder), f"{tmp_path}/warc").count() == 0
    assert arc_to_warc.read_warc(spark, f"{tmp_path}/warc").count() == 0
