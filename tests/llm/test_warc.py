"""Tests for WARC archives, read back both through the index and by sequential scan."""

import gzip
import hashlib
from base64 import b32encode
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from presslake.llm import jobs, warc
from tests.llm.support import collect_multiset, make_df, generate_text, read_sample_rows

PAGES = [
    (5, "http://example.com/a", "<p>same</p>"),
    (3, "http://example.com/ü b\r\nWARC-Type: forged", "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (None, "http://example.com/nameless", "<p>same</p>"),
    (None, None, "only without an id"),
    (7, "", None),
    (8, "http://example.com/empty", ""),
    (8, "http://example.com/empty", ""),
    (
        9,
        "http://example.com/nested",
        "😀\x00\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (10, "http://example.com/long", generate_text(1, 1000) * 1000),
    *[
        (100 + i, f"http://example.com/{i}", generate_text(i if i % 3 else "hot", 50))
        for i in range(300)
    ],
]


def make_pages_df(spark, rows):
    return make_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def expected_records(pages):
    records = Counter()
    for page_id, _, html in pages:
        matching_ids = [
            i
            for i, _, other in pages
            if (other or "") == (html or "") and i is not None
        ]
        canonical_id = min(matching_ids, default=None)
        payload = (html or "").encode()
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        records[
            page_id,
            len(payload),
            b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        ] += 1
    return records


def summarize_records(records):
    return collect_multiset(
        records,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archive") / "a folder")
    warc.write_archive(
        make_pages_df(spark, PAGES).coalesce(1), archive_dir, file_bytes=1000
    )
    return archive_dir


def test_sample_pages_round_trip(spark, sample_dir):
    pages = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    assert summarize_records(
        jobs.archived_pages(spark, sample_dir)
    ) == expected_records(pages)


def test_edge_case_and_duplicate_pages_round_trip(spark, archive, many_tasks):
    index = warc.read_index(spark, archive)
    assert summarize_records(warc.read_records(index, archive)) == expected_records(
        PAGES
    )
    assert collect_multiset(warc.read_pages(index, archive)) == Counter(
        (i, u, h or "") for i, u, h in PAGES
    )


def test_revisit_in_filtered_index_resolves_to_original_html(spark, archive):
    filtered_index = warc.read_index(spark, archive).filter(
        "url = 'http://example.com/a'"
    )
    assert collect_multiset(warc.read_pages(filtered_index, archive)) == Counter(
        PAGES[:1]
    )


def test_files_are_readable_as_standard_warc_without_index(archive):
    files = list(Path(archive, "records").glob("*.warc.gz"))
    headers = []
    for file in files:
        with gzip.open(file) as stream:
            while version := stream.readline():
                assert version == b"WARC/1.1\r\n"
                lines = iter(stream.readline, b"\r\n")
                headers.append(
                    dict(line.decode().rstrip().split(": ", 1) for line in lines)
                )
                assert stream.read(int(headers[-1]["Content-Length"]) + 4).endswith(
                    b"\r\n\r\n"
                )
    assert len(files) > 1 and len(headers) == len(PAGES) + len(files)
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    } < response_ids


def test_nearby_byte_ranges_are_coalesced():
    entries = [
        {"offset": offset, "length": 10, "payload_bytes": 5}
        for offset in (0, 10, 25, 100, 100)
    ]
    offset_groups = [
        [entry["offset"] for entry in group]
        for group in warc.coalesce_ranges(entries, max_gap=5)
    ]
    assert offset_groups == [[0, 10, 25], [100, 100]]


def test_index_digest_mismatch_raises(spark, archive):
    corrupt_index = (
        warc.read_index(spark, archive).limit(1).withColumn("payload_digest", lit("A"))
    )
    with pytest.raises(PythonException, match="DamagedRecord"):
        warc.read_records(corrupt_index, archive).collect()


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, out_dir):
    index = warc.write_archive(
        make_pages_df(spark, PAGES[:8]), out_dir, min_revisit_bytes=1
    )
    assert collect_multiset(
        index.filter("record_type = 'revisit'"), "page_id"
    ) == Counter([(5,), (None,)])


def test_empty_input_writes_empty_archive(spark, out_dir):
    index = warc.write_archive(make_pages_df(spark, []), out_dir)
    assert warc.read_records(index, out_dir).collect() == []
