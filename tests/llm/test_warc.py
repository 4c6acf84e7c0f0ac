"""Tests for writing and reading WARC files. The pages and corrupt files are synthetic test data."""

import gzip
import zlib
from base64 import b32encode
from collections import Counter
from hashlib import sha1

import pytest
from pyspark.errors import PythonException
from pyspark.sql.datasource import EqualTo
from pyspark.sql.types import StructType

from gaugeworks.llm.warc import (
    messages,
    ranges,
    read_archived_pages,
    read_warc,
    write_pages,
)
from gaugeworks.llm.warc.records import encode_record
from gaugeworks.llm.warc.source import WarcReader
from tests.llm.support import to_multiset, make_df, prose

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def make_third_party_record(record_type, uri, block):
    """Build a record as another crawler might: WARC/1.0, different header casing and a folded header."""
    headers = f"WARC/1.0\r\nwarc-type: {record_type}\r\nX-Note: one\r\n two\r\nContent-Type: application/http\r\n"
    headers += f"WARC-Target-URI: {uri}\r\n" * bool(uri)
    return (
        f"{headers}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


THIRD_PARTY_RECORDS = [
    make_third_party_record("warcinfo", None, b""),
    make_third_party_record("request", "http://a.example/", b"GET / HTTP/1.1\r\n\r\n"),
    make_third_party_record(
        "response", "http://a.example/", b"HTTP/1.1 200 OK\r\n\r\nWARC/1.0\r\n\r\n"
    ),
    make_third_party_record(
        "response", "https://b.example/", b"HTTP/1.1 404 Not Found\n\ngone"
    ),
]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, compression):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_html = prose(300_000, 1)
    cases = [
        (1, "http://x.example/\r\nWARC-Type: forged", warc_like_html, "revisit", 3),
        (3, None, warc_like_html, "response", None),
        (None, "u", warc_like_html, "revisit", 3),
        (4, "u", None, "revisit", 5),
        (4, "u", None, "revisit", 5),
        (5, "", "", "response", None),
        (5, "", "", "response", None),
        (6, "http://ü.example/", long_html, "response", None),
    ]
    output_dir = str(tmp_path / "with space")
    write_pages(
        make_df(spark, [case[:3] for case in cases], PAGE_SCHEMA),
        output_dir,
        compression=compression,
        file_bytes=1000,
    )
    expected = Counter(
        (
            page_id,
            len(payload := (html or "").encode()),
            b32encode(sha1(payload).digest()).decode(),
            record_type,
            refers_to,
        )
        for page_id, _, html, record_type, refers_to in cases
    )
    assert (
        to_multiset(read_archived_pages(spark, output_dir).drop("url"), "*") == expected
    )
    file_contents = [file.read_bytes() for file in (tmp_path / "with space").iterdir()]
    assert (
        b"".join(
            map(gzip.decompress, file_contents)
            if compression == "gzip"
            else file_contents
        ).count(warc_like_html.encode())
        == 1
    )


def test_payloads_below_size_threshold_are_not_deduplicated(spark, tmp_path):
    write_pages(
        make_df(spark, [(n, "u", "x" * (2 + n % 2)) for n in range(4)], PAGE_SCHEMA),
        str(tmp_path),
        3,
    )
    assert set(
        to_multiset(
            read_archived_pages(spark, str(tmp_path)).dropna(), "page_id", "refers_to"
        )
    ) == {(1, 3)}


def test_handles_empty_input(spark, tmp_path):
    write_pages(make_df(spark, [], PAGE_SCHEMA), str(tmp_path / "new"))
    assert read_archived_pages(spark, str(tmp_path / "new")).collect() == []


def test_reads_third_party_files_and_pushdown_matches_spark_filters(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    (tmp_path / "empty.warc").write_bytes(b"")
    records_df = read_warc(spark, str(tmp_path))
    assert records_df.rdd.getNumPartitions() >= 3
    in_memory_df = spark.createDataFrame(records_df.collect(), records_df.schema)
    responses = to_multiset(
        in_memory_df.filter("record_type = 'response'"),
        "http_status",
        "string(payload)",
        "headers['x-note']",
    )
    assert responses == {
        (200, "WARC/1.0\r\n\r\n", "one two"): 3,
        (404, "gone", "one two"): 3,
    }
    for predicate in (
        "record_type IN ('request', 'response') AND target_uri NOT LIKE 'https%' AND content_length > 18",
        "target_uri IS NULL",
        "NOT target_uri <=> 'http://a.example/' AND http_status IS NULL",
        "true",
    ):
        assert to_multiset(records_df.filter(predicate), "target_uri") == to_multiset(
            in_memory_df.filter(predicate), "target_uri"
        )


def test_filtered_or_pruned_payloads_are_not_decoded(spark, tmp_path):
    corrupt_record = bytearray(
        encode_record(
            {"WARC-Type": "resource"}, prose(200_000, 1).encode(), compress=True
        )
    )
    corrupt_record[-200_000:] = b"\xff" * 200_000
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record
        + encode_record({"WARC-Type": "metadata"}, b"fine", compress=True)
    )
    assert to_multiset(
        read_warc(spark, str(tmp_path)).filter("record_type = 'metadata'"),
        "string(payload)",
    ) == {("fine",): 1}
    assert len(read_warc(spark, str(tmp_path), "record_type STRING").collect()) == 2
    with pytest.raises(PythonException, match="a.warc.gz is damaged"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "content",
    [
        THIRD_PARTY_RECORDS[2][:-9],
        encode_record(
            {"WARC-Payload-Digest": "sha1:" + "A" * 32}, b"x", compress=False
        ),
    ],
)
def test_truncated_file_or_digest_mismatch_raises(spark, tmp_path, content):
    (tmp_path / "a.warc").write_bytes(content)
    with pytest.raises(PythonException, match="a.warc is damaged"):
        read_warc(spark, str(tmp_path / "a.warc"), verify=True).collect()


def read_payloads_by_range(path, range_bytes):
    options = {
        "path": f"file:{path}",
        "whole_file_bytes": 0,
        "partition_bytes": range_bytes,
    }
    reader = WarcReader(options, StructType().add("payload", "binary"))
    return [
        [
            row["payload"]
            for batch in reader.read(partition)
            for row in batch.to_pylist()
        ]
        for partition in reader.partitions()
    ]


@pytest.mark.parametrize("layout", ["plain", "sized members", "members", "one member"])
def test_reads_each_record_exactly_once_for_any_split_size(
    tmp_path, monkeypatch, layout
):
    monkeypatch.setattr(ranges, "_SEARCH_BYTES", 37)
    payloads = [prose(3 * index, index).encode() for index in range(8)] + [
        b"\x1f\x8b\x08 WARC/1.1\r\n"
    ]
    records = [
        encode_record({}, payload, compress=layout == "sized members")
        for payload in payloads
    ]
    content = b"".join(
        [gzip.compress(record, 0) for record in records]
        if layout == "members"
        else records
    )
    (tmp_path / "a.warc").write_bytes(
        gzip.compress(content) if layout == "one member" else content
    )
    for range_bytes in (1, 7, 50, 300):
        payloads_by_range = read_payloads_by_range(tmp_path / "a.warc", range_bytes)
        assert sum(payloads_by_range, []) == payloads
        assert (payloads in payloads_by_range) == (layout == "one member")


def test_split_starting_inside_nested_archive_raises(tmp_path):
    (tmp_path / "a.warc").write_bytes(
        encode_record({}, b"".join(THIRD_PARTY_RECORDS), compress=False)
    )
    with pytest.raises(ValueError, match="larger whole_file_bytes"):
        read_payloads_by_range(tmp_path / "a.warc", 100)


def test_any_header_supports_projection_and_predicate_pushdown(spark, tmp_path):
    addresses = [f"192.0.2.{index % 3}" if index else None for index in range(30)]
    records = [
        encode_record({"WARC-IP-Address": address}, b"page", compress=True)
        for address in addresses
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(records))
    df = read_warc(
        spark,
        str(tmp_path),
        "warc_ip_address STRING, payload BINARY",
        whole_file_bytes=0,
    )
    assert to_multiset(
        df.filter("warc_ip_address != '192.0.2.1'"), "warc_ip_address"
    ) == {
        ("192.0.2.0",): 9,
        ("192.0.2.2",): 10,
    }
    header_filter = EqualTo(("warc_ip_address",), "192.0.2.1")
    payload_filter = EqualTo(("payload",), b"")
    assert WarcReader({}, df.schema).pushFilters([header_filter, payload_filter]) == [
        payload_filter
    ]


def encode_chunked(body):
    return b"".join(
        b"%X;note\r\n%b\r\n" % (len(chunk), chunk)
        for chunk in (body[:3], body[3:], b"")
    )


def test_decodes_http_bodies_according_to_encoding_headers(tmp_path, monkeypatch):
    monkeypatch.setattr(messages, "MAX_INFLATED_BYTES", 1000)
    page = b"<p>0\r\n\r\npage</p>"
    chunked_header = b"Transfer-Encoding: chunked\r\n"
    gzip_header = b"content-encoding: GZIP\r\n"
    cases = [
        (b"", page, page),
        (chunked_header, encode_chunked(page), page),
        (chunked_header + gzip_header, encode_chunked(gzip.compress(page)), page),
        (
            b"Content-Encoding: deflate, gzip\r\n",
            gzip.compress(zlib.compress(page)),
            page,
        ),
        (gzip_header, b"", b""),
        (chunked_header, encode_chunked(page)[:-15], None),
        (gzip_header, gzip.compress(page)[:-5], None),
        (gzip_header, gzip.compress(page * 100), None),
        (b"Content-Encoding: br\r\n", page, None),
    ]
    blocks = (
        b"HTTP/1.1 200 OK\r\n" + headers + b"\r\n" + payload
        for headers, payload, _ in cases
    )
    records = (
        encode_record({"Content-Type": "application/http"}, block, compress=False)
        for block in blocks
    )
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    reader = WarcReader(
        {"path": f"file:{tmp_path}"},
        StructType().add("payload", "binary").add("body", "binary"),
    )
    (batch,) = reader.read(*reader.partitions())
    assert batch.to_pylist() == [
        {"payload": payload, "body": body} for _, payload, body in cases
    ]
