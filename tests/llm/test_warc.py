"""Round-trip tests for WARC archives. The pages, URLs and corrupt archives defined here are synthetic."""

import gzip
import json
import random
from datetime import UTC, datetime
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest

from chartloom.llm import jobs, warc
from tests.llm.corpus import make_df, random_text
from tests.support.compare import assert_same_rows, read_parquet_records

WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" + "é" * 60
PAGES = [
    *(
        (n, f"https://example.org/{n}", WARC_LIKE_PAYLOAD)
        for n in (7, 3, 3, None, *range(100, 140))
    ),
    *((n, "https://example.org/short", "x" * 99) for n in (10, 11)),
    *((n, "https://example.org/just-enough", "é" * 50) for n in (12, 13)),
    (14, None, None),
    (15, "https://example.org/\r\nPage-ID: 1\r\n\r\n", ""),
    (-16, "https://example.org/ü", random_text(1, 400_000)),
]


def expected_records(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, other_html in pages
            if other_html == html and other_id is not None
        )
        is_revisit = len(payload) >= 100 and page_id != original_id
        type_and_reference = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), sha256(payload).hexdigest(), *type_and_reference


def write_pages(spark, rows, data_dir):
    pages_df = make_df(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    conflicting_columns = (
        f"0 AS {name}" for name in ("payload", "digest", "original", "block", "record")
    )
    pages_df.selectExpr("*", *conflicting_columns).write.parquet(
        f"{data_dir}/pages.parquet"
    )
    return str(data_dir)


def make_third_party_record(record_type, block):
    return b"WARC/1.0\r\nwarc-type: %s\r\ncontent-length:%d\r\n\r\n%s\r\n\r\n" % (
        record_type,
        len(block),
        block,
    )


def test_edge_case_pages_round_trip_and_revisits_reference_original_response(
    spark, tmp_path, output, as_if_huge
):
    data_dir = write_pages(spark, PAGES, tmp_path / "in")
    assert_same_rows(
        jobs.archive_pages(spark, data_dir, output, datetime(2026, 1, 2, tzinfo=UTC)),
        expected_records(PAGES),
    )
    records = {
        row.page_id: row
        for row in warc.read_archives(spark, f"{output}/indexed").collect()
    }
    assert (records[3].payload, records[7].payload) == (WARC_LIKE_PAYLOAD.encode(), b"")
    assert (records[14].url, records[-16].url) == (
        "about:blank",
        "https://example.org/ü",
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes())
        for path in Path(output, "indexed").glob("*.gz")
    )
    assert (
        decompressed.count(f"WARC-Refers-To: {records[3].record_id}\r\n".encode()) == 42
    )
    assert decompressed.count(b"WARC-Date: 2026-01-02T00:00:00Z\r\n") == len(PAGES)


def test_writes_each_record_unchanged_as_separate_gzip_member(spark, tmp_path, output):
    blocks = {
        b"warcinfo": b"software: none",
        b"resource": random.Random(1).randbytes(3_000_000),
        b"metadata": b"",
    }
    records = [make_third_party_record(*item) for item in blocks.items()]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/one stream%20.warc.gz").write_bytes(
        gzip.compress(b"".join(records), 1)
    )
    (tmp_path / "in/notes.txt").write_text("not an archive")
    assert_same_rows(
        warc.normalise_archives(spark, f"{tmp_path}/in", output),
        [("one stream%20.warc.gz", 3, None)],
    )

    data = Path(output, "one stream%20.warc.gz").read_bytes()
    index = [
        json.loads(line)
        for line in Path(output, "one stream%20.warc.gz.idx").read_text().splitlines()
    ]
    assert [
        gzip.decompress(data[entry["offset"] :][: entry["length"]]) for entry in index
    ] == records
    assert sum(entry["length"] for entry in index) == len(data)
    (resource_record,) = warc.read_archives(
        spark, output, "record_type = 'resource'"
    ).collect()
    assert resource_record.payload == blocks[b"resource"]


def test_strips_http_headers_of_any_length_from_payload(spark, tmp_path, output):
    blocks = [
        b"HTTP/1.1 200 OK\r\nX-Filler: %s\r\n\r\n\xffbody\r\n\r\n" % (b"x" * n)
        for n in (1, 2019, 100_000)
    ]
    records = [
        make_third_party_record(b"response\r\ncontent-type: application/http", block)
        for block in blocks
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/long.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    warc.normalise_archives(spark, f"{tmp_path}/in", output)
    assert [row.payload for row in warc.read_archives(spark, output).collect()] == [
        b"\xffbody\r\n\r\n"
    ] * 3


def test_recovers_records_preceding_archive_corruption(spark, tmp_path, output):
    valid_record = make_third_party_record(b"resource", b"fine")
    large_record = make_third_party_record(
        b"resource", random.Random(1).randbytes(900_000)
    )
    archives = {
        "cut": gzip.compress(valid_record + large_record)[:-1000],
        "short": gzip.compress(valid_record + large_record[:-1000]),
        "stray": gzip.compress(valid_record + b"<html>\n"),
        "unsized": gzip.compress(valid_record + b"WARC/1.0\r\n\r\n"),
        "plain": valid_record,
        "split": gzip.compress(valid_record[:9])
        + gzip.compress(valid_record[9:] + valid_record),
    }
    (tmp_path / "in").mkdir()
    for name, data in archives.items():
        (tmp_path / f"in/{name}.warc.gz").write_bytes(data)
    report = warc.normalise_archives(spark, f"{tmp_path}/in", output).collect()
    outcomes = {
        row.archive.partition(".")[0]: (row.records, row.error is not None)
        for row in report
    }
    assert outcomes == dict.fromkeys(archives, (1, True)) | {
        "plain": (0, True),
        "split": (2, False),
    }
    assert [row.payload for row in warc.read_archives(spark, output).collect()] == [
        b"fine"
    ] * 6


def test_empty_input_produces_no_records(spark, tmp_path):
    assert jobs.archive_pages(spark, write_pages(spark, [], tmp_path)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_job_round_trips_all_sample_pages(spark, sample_data, scale):
    pages = [
        (row["page_id"], row["url"], row["html"])
        for row in read_parquet_records(sample_data / scale, "pages")
    ]
    assert_same_rows(
        jobs.archive_pages(spark, str(sample_data / scale)), expected_records(pages)
    )
