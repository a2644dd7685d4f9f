"""Tests for reading and writing WARC files. Pages are synthetic and file corruption is simulated."""

import base64
import gzip
import hashlib
import re

import pytest
from pyspark.errors import PythonException

from ranklake.llm import queries, warc
from ranklake.sources.tables import create_small_dataframe
from tests.llm.corpus import with_columns
from tests.support import assert_same_rows, collect_rows, table

PAGES = [
    (5, "https://a.test/", "<p>ñ</p>"),
    (3, "https://b.test/ x\r\nWARC-Type: forged", "<p>ñ</p>"),
    (3, "https://b.test/ x\r\nWARC-Type: forged", "<p>ñ</p>"),
    (None, "https://c.test/é", "<p>ñ</p>"),
    (8, None, None),
    (9, "", ""),
    (1, "https://d.test/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (2, "https://e.test/", "long 😀" * 1_000_000),
]


def pages(spark, rows=PAGES):
    return create_small_dataframe(spark, rows, "page_id long, url string, html string")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive 100%"
    pages_df = with_columns(pages(spark), "payload", "content", "file")
    warc.write_archive(pages_df.coalesce(1), str(archive_dir), file_bytes=1200)
    return archive_dir


def test_sample_round_trips_with_payload_digests(spark, sample_dir):
    payloads = {
        page["page_id"]: page["html"].encode() for page in table(sample_dir, "pages")
    }
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "response",
            None,
        )
        for page_id, payload in payloads.items()
    ]
    assert_same_rows(queries.archive_pages(spark, sample_dir), expected)


def test_duplicate_payloads_become_revisit_records_referring_to_lowest_page_id(
    spark, archive
):
    records = warc.read_records(warc.read_index(spark, str(archive)), str(archive))
    assert records.count() == len(PAGES)
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "refers_to", "payload_bytes", "payload"
    )
    assert_same_rows(revisits, [(5, 3, 9, None), (9, 8, 0, None)])


def test_read_pages_resolves_revisits_even_when_response_is_filtered_out(
    spark, archive
):
    index = warc.read_index(spark, str(archive))
    assert_same_rows(
        warc.read_pages(index, str(archive)),
        [(page_id, url, html or "") for page_id, url, html in PAGES],
    )
    assert (
        collect_rows(
            warc.read_pages(index.filter("url = 'https://a.test/'"), str(archive))
        )
        == PAGES[:1]
    )


def test_files_are_valid_gzip_and_index_offsets_point_to_records(spark, archive):
    files = list(archive.glob("*.warc.gz"))
    assert len(files) > 1
    assert all(
        gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo"
        )
        for file in files
    )
    headers = []
    for entry in warc.read_index(spark, str(archive)).collect():
        record = gzip.decompress(
            (archive / entry.file).read_bytes()[
                entry.offset : entry.offset + entry.length
            ]
        )
        header, block = record.split(b"\r\n\r\n", 1)
        headers.append(dict(re.findall(r"(?m)^([\w-]+): ([^\r]*)", header.decode())))
        assert len(block) == int(headers[-1]["Content-Length"]) + 4
        assert headers[-1]["WARC-Type"] == entry.record_type
        assert headers[-1]["WARC-Payload-Digest"] == f"sha1:{entry.payload_digest}"
    assert {header.get("WARC-Refers-To") for header in headers} - {
        header["WARC-Record-ID"] for header in headers
    } == {None}


def test_coalesces_nearby_ranges_up_to_max_bytes():
    ranges = [(0, 10), (10, 20), (25, 30), (100, 110), (110, 200), (200, 205)]
    assert list(warc.coalesce_ranges(ranges, max_gap=5, max_bytes=50)) == [
        ranges[:3],
        *([span] for span in ranges[3:]),
    ]


def test_reads_only_selected_ranges_and_detects_corruption(spark, tmp_path):
    index = warc.write_archive(
        pages(spark, PAGES[:5]).coalesce(1), str(tmp_path), min_revisit_bytes=10
    )
    assert index.filter("record_type = 'revisit'").isEmpty()
    entry = index.filter("page_id = 5").first()
    with open(tmp_path / entry.file, "r+b") as file:
        file.seek(entry.offset + entry.length // 2)
        file.write(b"damage")
    assert warc.read_records(index.filter("page_id <> 5"), str(tmp_path)).count() == 3
    with pytest.raises(PythonException, match="gzip member"):
        warc.read_records(index, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive_and_overwrite_is_rejected(spark, tmp_path):
    assert (
        warc.read_records(
            warc.write_archive(pages(spark, []), str(tmp_path)), str(tmp_path)
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        warc.write_archive(pages(spark, []), str(tmp_path))
