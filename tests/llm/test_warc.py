"""Tests for writing and reading deduplicated WARC files. All captures are synthetic."""

import base64
import gzip
import hashlib
import zlib
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException

from skyripple.llm.revisits import (
    fill_revisit_digests,
    resolve_revisits,
    write_deduplicated,
)
from skyripple.llm.warc_files import read_warc
from tests.builders import collect_column, collect_dicts, make_df, write_files
from tests.llm.builders import sorted_tuples, with_conflicting_columns

DATE = datetime(2025, 3, 2, tzinfo=timezone.utc)
TRICKY_PAYLOAD = b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00\xff"
# (page ID, payload, page ID of the original response if a revisit record is expected)
CAPTURES = [
    (7, TRICKY_PAYLOAD, 3),
    (3, TRICKY_PAYLOAD, None),
    (3, TRICKY_PAYLOAD, 3),
    (None, TRICKY_PAYLOAD, 3),
    (4, None, None),
    (5, b"", 4),
    (6, "é".encode() * 2_000_000, None),
    *((n, b"hot", 10 if n > 10 else None) for n in range(10, 300)),
]


def make_pages_df(spark, captures):
    url_overrides = {4: None, 5: "http://a.test/x y\r\nWARC-Type: fake"}
    rows = [
        {
            "page_id": n,
            "url": url_overrides.get(n, f"http://a.test/{n}"),
            "payload": payload,
        }
        for n, payload, _ in captures
    ]
    return make_df(spark, "page_id long, url string, payload binary", rows)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_external_record(record_type, block, digest_input):
    return make_warc_record(
        record_type, block, f"WARC-Payload-Digest: sha1:{digest(digest_input)}"
    )


def make_warc_record(record_type, block, *fields):
    header = "".join(
        f"{line}\r\n" for line in ("WARC/1.0", f"warc-type: {record_type}", *fields)
    )
    header += f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("broadcast", [True, False])
def test_round_trip_preserves_captures_and_deduplicates_payloads(
    spark, tmp_path, oversized, broadcast
):
    if not broadcast:
        oversized(1000)
    files_df = write_deduplicated(
        with_conflicting_columns(make_pages_df(spark, CAPTURES)),
        str(tmp_path),
        date=DATE,
    )
    assert sum(collect_column(files_df, "records")) == len(CAPTURES)
    records = collect_dicts(resolve_revisits(read_warc(spark, str(tmp_path))))
    assert sorted_tuples(records, "page_id", "payload", "refers_to") == sorted(
        ((n, payload or b"", original_id) for n, payload, original_id in CAPTURES),
        key=repr,
    )
    records_by_id = {record["record_id"]: record for record in records}
    assert len(records_by_id) == len(records)
    for record in records:
        assert record["payload_digest"] == digest(record["payload"])
        assert record["date"] == "2025-03-02T00:00:00Z"
        if record["record_type"] == "revisit":
            original = records_by_id[record["refers_to_id"]]
            assert original["record_type"] == "response"
            assert original["url"] == record["refers_to_url"]
    assert "http://a.test/x%20y%0D%0AWARC-Type:%20fake" in {
        record["url"] for record in records
    }
    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert (
        warc_bytes.count(TRICKY_PAYLOAD),
        warc_bytes.count(b"\r\n\r\nhot\r\n\r\n"),
    ) == (1, 1)


def test_small_payloads_are_not_deduplicated_and_each_record_is_a_gzip_member(
    spark, tmp_path
):
    pages_df = make_pages_df(
        spark, [(1, b"ab", None), (1, b"ab", None), (8, b"abc", None), (9, b"abc", 8)]
    )
    write_deduplicated(pages_df, str(tmp_path), min_bytes=3)
    record_types = collect_column(
        read_warc(spark, str(tmp_path)), "record_type", "page_id"
    )
    assert record_types == ["response"] * 3 + ["revisit"]
    for path in tmp_path.iterdir():
        assert (
            zlib.decompressobj(31).decompress(path.read_bytes()).count(b"WARC/1.1") == 1
        )
    with pytest.raises(FileExistsError):
        write_deduplicated(pages_df, str(tmp_path))


def test_flags_digest_mismatch_and_missing_original_in_external_archives(
    spark, tmp_path
):
    http_header = b"HTTP/1.1 200 OK\r\n\r\n"
    plain_warc = make_external_record(
        "response", http_header + b"a", b"a"
    ) + make_external_record("revisit", http_header, b"lost")
    warc_to_gzip = make_external_record(
        "response", http_header + b"b", b"c"
    ) + make_external_record("revisit", http_header, b"a")
    input_dir = write_files(
        tmp_path, {"1.warc": plain_warc, "in/2.warc.gz": gzip.compress(warc_to_gzip)}
    )
    records_df = resolve_revisits(read_warc(spark, input_dir))
    assert set(
        sorted_tuples(records_df, "record_type", "payload", "intact", "resolved")
    ) == {
        ("response", b"a", True, True),
        ("response", b"b", False, True),
        ("revisit", b"a", None, True),
        ("revisit", None, None, False),
    }


def test_parses_http_bodies_across_line_endings_and_transfer_encodings(spark, tmp_path):
    chunked_header = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
    chunked_body = b"2;x=y\r\nab\r\nA\r\n0\r\n\r\n56789\r\n0\r\n\r\n"
    decoded_body = b"ab0\r\n\r\n56789"
    # (stored block, bytes hashed for the digest header, expected payload)
    cases = [
        (b"HTTP/1.0 200 OK\n\na\r\n\r\nb", b"a\r\n\r\nb", b"a\r\n\r\nb"),
        (b"HTTP/1.1 204 No Content\r\n", b"", b""),
        (chunked_header + chunked_body, decoded_body, decoded_body),
        (chunked_header + chunked_body, chunked_body, decoded_body),
        (chunked_header + b"face\r\nvalue", b"face\r\nvalue", b"face\r\nvalue"),
    ]
    files = {
        f"{n}.warc": make_external_record("response", block, digest_input)
        + make_external_record("revisit", b"", digest_input)
        for n, (block, digest_input, _) in enumerate(cases)
    }
    records = collect_dicts(
        resolve_revisits(read_warc(spark, write_files(tmp_path, files))), "file"
    )
    assert [record["payload"] for record in records] == [
        c[2] for c in cases for _ in range(2)
    ]
    assert all(
        record["intact"] for record in records if record["record_type"] == "response"
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_resolves_revisits_by_hex_digest_or_record_id(
    spark, tmp_path, oversized, broadcast
):
    if not broadcast:
        oversized(1000)
    sha1, sha256 = (
        f"{name}:{hashlib.new(name, b'a').hexdigest()}" for name in ("sha1", "sha256")
    )
    references = [
        [f"WARC-Payload-Digest: {sha1}"],
        [f"WARC-Payload-Digest: {sha256}", "WARC-Refers-To: <urn:a>"],
        ["WARC-Refers-To:", "\t<urn:a>"],
        ["WARC-Refers-To: <urn:lost>"],
        [],
    ]
    fields = ("WARC-Record-ID: <urn:a>", "WARC-Page-ID: 0b5e-77")
    archive = make_warc_record("response", b"HTTP/1.1 200 OK\r\n\r\na", *fields)
    for n, reference in enumerate(references):
        archive += make_warc_record("revisit", b"", f"WARC-Page-ID: {n}", *reference)
    records_df = fill_revisit_digests(
        read_warc(spark, write_files(tmp_path, {"1.warc": archive}))
    )
    expected = [(0, b"a"), (1, b"a"), (2, b"a"), (3, None), (4, None), (None, b"a")]
    assert sorted_tuples(resolve_revisits(records_df), "page_id", "payload") == expected


def test_truncated_archive_raises(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"cut.warc": make_external_record("response", b"x" * 50, b"")[:-20]}
    )
    with pytest.raises(PySparkException, match="cut.warc ends within a record"):
        read_warc(spark, input_dir).count()
