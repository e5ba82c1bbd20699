"""Test WARC archives with exact round trips and independent format parsing. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staycast.llm import queries, queries_sql, warc
from staycast.sources.figures import create_dataframe
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, run_corpus_sql, prose
from tests.test_lost_work import fail_first_task_attempt

LARGE_PAYLOAD = "é" * 500
WARC_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)


def pages(spark, html_rows):
    rows = [
        (page_id, f"https://example.org/{page_id}", html) for page_id, html in html_rows
    ]
    return create_dataframe(spark, rows, "page_id long, url string, html string")


def to_local_path(file_uri: str) -> Path:
    return Path(file_uri.removeprefix("file:"))


@pytest.fixture(scope="module")
def originals(spark):
    payloads = [
        *EDGE_CASE_TEXTS,
        WARC_LIKE_PAYLOAD,
        prose("long", 400_000),
        LARGE_PAYLOAD[1:] + "x",
        LARGE_PAYLOAD[1:] + "x",
    ]
    rows_with_duplicates = [
        (page_id, LARGE_PAYLOAD if page_id % 3 == 0 else prose(page_id, 200))
        for page_id in range(100, 400)
    ]
    return pages(
        spark,
        [
            *enumerate(payloads),
            *rows_with_duplicates,
            (399, LARGE_PAYLOAD),
            (None, LARGE_PAYLOAD),
        ],
    ).coalesce(2)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("crawl") / "my archives%20")


@pytest.fixture(scope="module")
def index(originals, folder):
    conflicting_columns_df = originals.withColumns(
        dict.fromkeys(("payload", "content", "row", "file"), F.lit("other"))
    )
    return warc.write_archives(conflicting_columns_df, folder, max_file_bytes=100_000)


def test_pages_round_trip_exactly(originals, index):
    assert_same_rows(warc.read_pages(index, index), originals.fillna("", "html"))


def test_only_large_duplicates_become_revisits_of_highest_page_id(index):
    duplicates_df = index.where(
        index.payload_digest == hashlib.sha1(LARGE_PAYLOAD.encode()).hexdigest()
    )
    (response,) = duplicates_df.where("record_type = 'response'").collect()
    assert response.page_id == 399
    revisits = to_sorted_tuples(
        index.where("record_type = 'revisit'").select("page_id", "refers_to")
    )
    assert revisits == [
        (page_id, response.record_id) for page_id in (None, *range(102, 400, 3))
    ]


def test_resolves_revisit_when_response_is_not_selected(index):
    assert to_sorted_tuples(warc.read_pages(index.where("page_id = 102"), index)) == [
        (102, "https://example.org/102", LARGE_PAYLOAD)
    ]


def test_files_conform_to_warc_spec_and_index_ranges_are_contiguous(index):
    index_pdf = index.toPandas()
    assert index_pdf["record_id"].is_unique and index_pdf["file"].nunique() > 3
    for file_uri, file_entries in index_pdf.sort_values("offset").groupby("file"):
        content = to_local_path(file_uri).read_bytes()
        end_offsets = list(file_entries["offset"] + file_entries["length"])
        assert b"WARC-Type: warcinfo" in gzip.decompress(
            content[: file_entries["offset"].iloc[0]]
        )
        assert (
            end_offsets == [*file_entries["offset"].iloc[1:], len(content)]
            and file_entries["offset"].max() < 100_000
        )
        for entry in file_entries.itertuples():
            raw_header, block = gzip.decompress(
                content[entry.offset :][: entry.length]
            ).split(b"\r\n\r\n", 1)
            headers = dict(
                re.findall(r"\r\n([\w-]+): (.*?)(?=\r|$)", raw_header.decode("ascii"))
            )
            assert (
                raw_header.startswith(b"WARC/1.1\r\n")
                and block[int(headers["Content-Length"]) :] == b"\r\n\r\n"
            )
            assert (
                base64.b32decode(headers["WARC-Block-Digest"][5:])
                == hashlib.sha1(block[:-4]).digest()
            )
            assert (
                base64.b32decode(headers["WARC-Payload-Digest"][5:]).hex()
                == entry.payload_digest
            )
            assert headers["WARC-Target-URI"] == entry.url
            assert ("WARC-Profile" in headers) == (entry.record_type == "revisit")


def test_scanned_index_matches_written_index(spark, index, folder):
    scanned_df = warc.index_archives(spark, folder).where("record_type != 'warcinfo'")
    file_name = F.substring_index("file", "/", -1)
    assert_same_rows(
        scanned_df.withColumn("file", file_name), index.withColumn("file", file_name)
    )


def test_plan_reads_coalesces_only_nearby_ranges(spark):
    byte_ranges = [
        ("a", 30, 10),
        ("a", 0, 10),
        ("a", 0, 10),
        ("a", 15, 5),
        ("a", 51, 60),
        ("a", 111, 5),
        ("b", 40, 5),
    ]
    reads_df = warc.plan_reads(
        create_dataframe(spark, byte_ranges, "file string, offset long, length long"),
        10,
        100,
    )
    assert to_sorted_tuples(
        reads_df.select("file", "start", "end", "records.offset")
    ) == [
        ("a", 0, 40, [0, 15, 30]),
        ("a", 51, 111, [51]),
        ("a", 111, 116, [111]),
        ("b", 40, 45, [40]),
    ]


def test_corrupt_record_does_not_affect_other_records(spark, tmp_path):
    index_df = warc.write_archives(
        pages(spark, enumerate("abc")).coalesce(1), str(tmp_path / "new")
    )
    middle_entry = index_df.where("page_id = 1").first()
    with to_local_path(middle_entry.file).open("r+b") as file:
        file.seek(middle_entry.offset + 20)
        file.write(bytes(50))
    records_df = warc.read_records(index_df).select(
        "page_id", F.col("payload").cast("string"), F.col("error").isNull()
    )
    assert to_sorted_tuples(records_df) == [
        (None, None, False),
        (0, "a", True),
        (2, "c", True),
    ]


def test_indexes_uncompressed_third_party_archive_up_to_truncation(spark, tmp_path):
    def build_record(record_type: str, block: bytes) -> bytes:
        header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:{record_type}>\r\nWARC-Target-URI: <http://a.example/>"
        header += f"\r\nContent-Type: application/http; msgtype={record_type}\r\nContent-Length: {len(block)}\r\n\r\n"
        return header.encode() + block + b"\r\n\r\n"

    request = build_record("request", b"GET / HTTP/1.0\r\n\r\n")
    response = build_record("response", b"HTTP/1.0 200 OK\r\n\r\n\xffok")
    (tmp_path / "old.warc").write_bytes(request + response + response[:-7])
    index_df = warc.index_archives(spark, str(tmp_path))
    assert to_sorted_tuples(
        index_df.select("offset", "length", "record_type", F.col("error").isNull())
    ) == [
        (0, len(request), "request", True),
        (len(request), len(response), "response", True),
        (len(request + response), len(response) - 7, None, False),
    ]
    assert to_sorted_tuples(warc.read_pages(index_df, index_df)) == [
        (None, "http://a.example/", "�ok")
    ]


def test_urls_cannot_inject_headers_and_retries_do_not_duplicate_records(
    spark, tmp_path
):
    rows = [(1, "http://a.example/ö x\r\nWARC-Type: revisit", "one"), (2, None, "two")]
    flaky_df = fail_first_task_attempt(
        create_dataframe(spark, rows, "page_id long, url string, html string")
    )
    index_df = warc.write_archives(flaky_df, str(tmp_path / "new"))
    assert to_sorted_tuples(warc.read_pages(index_df, index_df)) == [
        (1, "http://a.example/%C3%B6%20x%0D%0AWARC-Type:%20revisit", "one"),
        (2, "about:blank", "two"),
    ]


def test_empty_input_returns_empty_index_and_existing_directory_is_not_overwritten(
    spark, tmp_path
):
    index_df = warc.write_archives(pages(spark, []), str(tmp_path / "new"))
    assert warc.read_pages(index_df, index_df).count() == index_df.count() == 0
    with pytest.raises(FileExistsError):
        warc.write_archives(pages(spark, []), str(tmp_path / "new"))


def test_archived_pages_match_sql_reference(spark, medium_dir, tmp_path):
    table = pq.read_table(f"{medium_dir}/pages.parquet")
    payloads = [
        None if i % 50 == 0 else table["html"][i % 90].as_py()
        for i in range(len(table))
    ]
    pq.write_table(
        table.set_column(2, "html", pa.array(payloads)), tmp_path / "pages.parquet"
    )
    expected = run_corpus_sql(str(tmp_path), queries_sql.ARCHIVED_PAGES)
    assert 0 < expected["refers_to"].null_count < len(expected)
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)
