"""Tests for WARC archives stored in seekable Zstandard bundles, using synthetic pages."""

import io
from datetime import datetime
from hashlib import sha1

import pyarrow as pa
import pytest
import zstandard

from tests.llm.samples import make_long_text, with_conflicting_columns
from tests.support import collect_sorted_rows, table
from weirline.llm.seekable import SeekableReader
from weirline.llm.warc import (
    fetch_records,
    read_archive,
    read_index,
    record_id,
    write_archive,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
AT_THE_LIMIT = "é" * 500
BELOW_THE_LIMIT = "e" * 999
HTML = {
    **dict.fromkeys([1, 9, 4], AT_THE_LIMIT),
    **dict.fromkeys([2, 3], BELOW_THE_LIMIT),
    5: None,
    6: "",
    7: "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    8: make_long_text(),
}
URLS = {2: None, 3: "http://example.com/a b\r\nWARC-Type: forged"}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("an archive")
    rows = [
        (page_id, URLS.get(page_id, f"http://example.com/{page_id}"), html)
        for page_id, html in HTML.items()
    ]
    pages_df = with_conflicting_columns(
        table(spark, [*rows, rows[0], (None, "", "no id")], PAGES_SCHEMA).repartition(2)
    )
    write_archive(
        pages_df, str(archive_dir), captured_at=datetime(2024, 6, 1), frame_bytes=2000
    )
    return archive_dir


def test_records_round_trip_with_large_duplicates_as_revisits(spark, archive):
    columns = [
        "page_id",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
    ]
    expected = []
    for page_id, html in sorted(HTML.items()):
        payload = (html or "").encode()
        record_fields = (
            ("revisit", record_id(9), None)
            if page_id in (1, 4)
            else ("response", None, payload)
        )
        expected.append(
            (page_id, *record_fields, len(payload), sha1(payload).hexdigest())
        )
    records_df = read_archive(spark, str(archive))
    assert collect_sorted_rows(records_df.select(*columns)) == expected
    assert collect_sorted_rows(records_df.where("page_id IN (2, 3)").select("url")) == [
        ("about:blank",),
        ("http://example.com/a%20b%0D%0AWARC-Type:%20forged",),
    ]


def test_index_locates_each_record_and_bundles_are_valid_zstd(spark, archive):
    for warc_record_id, _, bundle, frame, offset, length in collect_sorted_rows(
        read_index(spark, str(archive))
    ):
        compressed = (archive / bundle).read_bytes()
        reader = SeekableReader(pa.BufferReader(compressed))
        record = reader.frame(frame)[offset : offset + length]
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert (
            f"WARC-Record-ID: {warc_record_id}\r\nWARC-Date: 2024-06-01T00:00:00Z".encode()
            in record
        )
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(io.BytesIO(compressed), read_across_frames=True)
            .read()
        )
        assert decompressed == b"".join(map(reader.frame, range(len(reader))))


def test_fetches_records_by_id(spark, archive):
    record_ids_df = table(
        spark, [(record_id(page_id),) for page_id in (7, 2, 2, 404)], "record_id string"
    )
    fetched_df = fetch_records(record_ids_df, str(archive)).select("page_id", "payload")
    assert collect_sorted_rows(fetched_df) == [
        (2, HTML[2].encode()),
        (7, HTML[7].encode()),
    ]


def test_truncated_bundle_is_rejected(archive):
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(
            pa.BufferReader(next(archive.glob("bundles/*.zst")).read_bytes()[:-3])
        )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    write_archive(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert collect_sorted_rows(read_archive(spark, str(tmp_path))) == []
