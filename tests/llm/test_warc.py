"""Tests for reading and writing WARC files. The corrupt archives are synthetic."""

import gzip
import random
import zlib

import pytest

from plotmill.llm import queries, sql, warc
from plotmill.llm.warc_records import MalformedDataError, extract_http_payload
from plotmill.storage import ScratchSpace
from tests.llm.support import add_conflicting_columns
from tests.support import NOON, assert_rows_equal, create_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_HTTP_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


@pytest.fixture
def read(spark):
    with ScratchSpace(spark) as scratch:
        yield lambda folder: warc.read_warc(spark, str(folder), scratch)


def build_warc_record(block: bytes, **fields) -> bytes:
    field_lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n"
        for name, value in fields.items()
        if value
    )
    header = f"WARC/1.0\r\n{field_lines}Content-Type: application/http;\r\n msgtype=response\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_chunk_framing():
    body = b"3;note=x\r\na\r\n\r\nA \r\n0123456789\r\n0\r\nTrailer: t\r\n\r\n"
    assert extract_http_payload(CHUNKED_HTTP_HEADER + body) == b"a\r\n0123456789"
    assert extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n3\r\nabc") == b"3\r\nabc"
    for malformed_body in (b"3\r\nabcd\r\n0\r\n\r\n", b"3\r\nabc\r\n", b"x\r\n", b""):
        with pytest.raises(MalformedDataError):
            extract_http_payload(CHUNKED_HTTP_HEADER + malformed_body)


def test_edge_case_pages_round_trip_with_segments_across_files(
    spark, many_tasks, tmp_path, read, monkeypatch
):
    monkeypatch.setattr(warc, "FILE_BYTES", 20_000)
    long_html = "".join(
        random.Random(11).choices(
            ["é", "\r\n\r\n", "WARC/1.1", "0\r\n", "\0", "🌱"], k=60_000
        )
    )
    responses = [
        (1, None),
        (2, ""),
        (3, "x" * 99),
        (4, "x" * 99),
        (5, "é" * 50),
        (7, long_html),
        (7, long_html),
        (None, "y" * 500),
    ]
    revisits = [
        (6, "é" * 50, 5),
        (None, "é" * 50, 5),
        (8, long_html, 7),
        *((n, "é" * 50, 5) for n in range(10, 300)),
    ]
    urls = {1: None, 2: "http://a.invalid/b c\r\nWARC-Type: é"}
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [
            (n, urls.get(n, "http://a.invalid/"), html)
            for n, html, *_ in responses + revisits
        ],
    )
    pages_df = add_conflicting_columns(pages_df, "text", "digest", "page")
    warc.write_warc(
        pages_df, str(tmp_path / "out"), NOON, segment_bytes=150, chunk_bytes=64
    )

    records_df = read(tmp_path / "out")
    expected = [(n, html or "", "response", None, None) for n, html in responses]
    expected += [
        (n, html, "revisit", original_id, None) for n, html, original_id in revisits
    ]
    assert_rows_equal(
        records_df.selectExpr(
            "page_id", "string(payload)", "record_type", "refers_to", "problem"
        ),
        expected,
    )
    escaped_url = "http://a.invalid/b%20c%0D%0AWARC-Type:%20%C3%A9"
    assert_rows_equal(
        records_df.where("page_id < 3").select("url"),
        [("about:blank",), (escaped_url,)],
    )

    files = [
        path.read_bytes()
        for path in (tmp_path / "out").glob("*.warc.gz")
        if path.stat().st_size
    ]
    assert (
        sum(b"WARC-Type: continuation" in gzip.decompress(content) for content in files)
        > 5
    )
    assert all(
        zlib.decompressobj(31).decompress(content).count(b"WARC-Record-ID") == 1
        for content in files
    )


@pytest.mark.parametrize("whole_file_bytes", [warc.WHOLE_FILE_BYTES, 0])
def test_reassembles_segments_in_order_and_reports_errors(
    tmp_path, read, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(warc, "WHOLE_FILE_BYTES", whole_file_bytes)
    block = CHUNKED_HTTP_HEADER + b"5\r\nhello\r\n0\r\n\r\n"
    segment_blocks = {1: block[:50], 2: block[50:54], 3: block[54:]}

    def build_segments(record_id, segment_numbers, total_length=len(block)):
        return [
            (
                build_warc_record(
                    segment_blocks[n],
                    Type="response",
                    Record_ID=record_id,
                    Segment_Number=1,
                )
                if n == 1
                else build_warc_record(
                    segment_blocks[n],
                    Type="continuation",
                    Segment_Origin_ID=record_id,
                    Segment_Number=n,
                    Segment_Total_Length=n == 3 and total_length,
                )
            )
            for n in segment_numbers
        ]

    records = (
        build_segments("whole", [3, 2, 2, 1])
        + build_segments("gap", [1, 3])
        + build_segments("open", [1, 2])
    )
    records += (
        build_segments("alone", [1])
        + build_segments("headless", [2, 3])
        + build_segments("length", [1, 2, 3], total_length=5)
    )
    records += [
        build_warc_record(
            b"", Type="revisit", Record_ID=f"again {record_id}", Refers_To=record_id
        )
        for record_id in ("whole", "gap")
    ]
    records += [
        build_warc_record(
            block, Record_ID="forged", Payload_Digest="sha256:" + "0" * 64
        ),
        build_warc_record(block[:-9], Record_ID="torn"),
    ]
    (tmp_path / "a b%20.warc").write_bytes(
        b"".join(records[::2]) + build_warc_record(block, Record_ID="cut")[:-20]
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    expected_errors = {
        "gap": "segment missing or ambiguous",
        "open": "last segment missing",
        "alone": "last segment missing",
        "headless": "first segment missing",
        "length": "total length differs",
        "again gap": "original missing",
        "forged": "payload digest differs",
        "torn": "broken chunk framing",
        None: "damaged archive: a block is cut short",
    }
    expected = [
        ("whole", "hello", None),
        ("again whole", "hello", None),
        *((record_id, None, error) for record_id, error in expected_errors.items()),
    ]
    assert_rows_equal(
        read(tmp_path).selectExpr("record_id", "string(payload)", "problem"), expected
    )


def test_empty_input_round_trips(spark, tmp_path, read):
    warc.write_warc(create_df(spark, PAGES_SCHEMA, []), str(tmp_path / "out"))
    assert read(tmp_path / "out").isEmpty()


def test_query_matches_sql(spark, data_dir, corpus_sql):
    assert_rows_equal(
        queries.warc_round_trip(spark, data_dir), corpus_sql(sql.WARC_RECORDS)
    )
