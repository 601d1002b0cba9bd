"""Store web pages as WARC 1.1 records in seekable Zstandard bundles. Archive directory layout::

    bundles/*.warc.zst   records grouped into independent frames, with a seek table at the end
    index/               Parquet: each record's id, bundle, frame, and offset and length in the frame

Fetching a record only decompresses a single frame. Large payloads are deduplicated: the payload is stored
once in a response record, and duplicate pages get revisit records that reference it.
"""

import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, struct, unhex

from weirline.llm import blobs
from weirline.llm.corpus import deduplicate_by_key, sanitise_text
from weirline.llm.seekable import SeekableReader, SeekableWriter
from weirline.llm.tasks import Columns, map_partitions, iter_text_blocks
from weirline.sources.files import qualify_path
from weirline.sources.scratch import materialise

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame int, offset bigint, length bigint"
RECORD_SCHEMA = (
    "record_id string, page_id bigint, record_type string, url string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)
_HEADER_TERMINATOR = b"\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7F]")


def record_id(page_id: int) -> str:
    """Return the deterministic WARC record ID for a page."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'page:{page_id}')}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode whitespace and control characters in a URI to prevent header injection."""
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def _format_headers(first_line: str, headers: dict[str, Any]) -> bytes:
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in headers.items())]
        ).encode()
        + _HEADER_TERMINATOR
    )


def _format_record(page: dict[str, Any], warc_record_id: str, warc_date: str) -> bytes:
    payload, original = page["text"], page["original"]
    block = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": warc_record_id,
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record_id(original["page_id"]),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    else:
        block += payload
    return (
        _format_headers("WARC/1.1", warc_headers | {"Content-Length": len(block)})
        + block
        + _HEADER_TERMINATOR
    )


def _parse_headers(content: bytes, start: int) -> tuple[dict[str, str], int]:
    end = content.index(_HEADER_TERMINATOR, start)
    _, *lines = content[start:end].decode().split("\r\n")
    return dict(line.split(": ", 1) for line in lines), end + len(_HEADER_TERMINATOR)


def _parse_record(content: bytes, start: int) -> tuple[dict[str, Any], int]:
    """Parse the record at offset ``start`` in a frame and return it with the next record's offset."""
    warc_headers, block_offset = _parse_headers(content, start)
    http_headers, payload_offset = _parse_headers(content, block_offset)
    end = block_offset + int(warc_headers["Content-Length"])
    record = {
        "record_id": warc_headers["WARC-Record-ID"],
        "page_id": int(warc_headers["Page-ID"]),
        "record_type": warc_headers["WARC-Type"],
        "url": warc_headers["WARC-Target-URI"],
        "refers_to": warc_headers.get("WARC-Refers-To"),
        "payload_digest": warc_headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload": (
            content[payload_offset:end]
            if warc_headers["WARC-Type"] == "response"
            else None
        ),
    }
    if (payload := record["payload"]) is not None:
        if (hashlib.sha1(payload).hexdigest(), len(payload)) != (
            record["payload_digest"],
            record["payload_bytes"],
        ):
            raise ValueError(
                f"The payload of record {record['record_id']} does not match its headers"
            )
    return record, end + len(_HEADER_TERMINATOR)


def _rows_to_columns(rows: list[dict[str, Any]]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}


def _find_revisits(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Find pages with duplicate payloads. The highest ``page_id`` per payload is the ``original`` of the rest."""
    large_pages_df = pages_df.where(length("text") >= min_revisit_bytes)
    digests_df = materialise(
        large_pages_df.select(
            "page_id", "url", unhex(sha2("text", 256)).alias("digest")
        )
    )
    groups_df = digests_df.groupBy("digest").agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("n")
    )
    duplicates_df = digests_df.join(materialise(groups_df.where("n > 1")), "digest")
    return materialise(
        duplicates_df.where("page_id != original.page_id").select("page_id", "original")
    )


def write_archive(
    pages_df: DataFrame,
    archive_dir: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 256 << 10,
    compression_level: int = 3,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new archive, with one bundle per task.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at least
    ``min_revisit_bytes`` bytes are stored once, in the response record of the highest ``page_id``.

    Rows are deduplicated by ``page_id``, keeping the maximum HTML value, and rows with a null ``page_id`` are
    dropped. A missing URL is written as ``about:blank``. Empty input produces an empty index. Records are
    timestamped with ``captured_at`` (treated as UTC if naive), which defaults to the current time. Pages are
    never split across records, and extra columns are ignored.
    """
    archive_dir = qualify_path(pages_df.sparkSession, archive_dir)
    capture_time = captured_at or datetime.now(UTC)
    warc_date = (
        capture_time.astimezone(UTC) if capture_time.tzinfo else capture_time
    ).strftime("%Y-%m-%dT%H:%M:%SZ")
    sanitised_df = pages_df.select(
        col("page_id").cast("bigint"),
        sanitise_text(col("url")).alias("url"),
        sanitise_text(col("html")).cast("binary").alias("text"),
    )
    deduplicated_df = deduplicate_by_key(sanitised_df, "page_id", "text", "url")

    def write_bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = iter_text_blocks(batches)
        if (first_block := next(blocks, None)) is None:
            return
        bundle_name = blobs.unique_file_name("bundles/pages", ".warc.zst")
        with blobs.create(archive_dir, bundle_name) as output:
            writer = SeekableWriter(output, frame_bytes, compression_level)
            for block in chain([first_block], blocks):
                ids = list(map(record_id, block["page_id"].to_pylist()))
                records = [
                    _format_record(page, identifier, warc_date)
                    for page, identifier in zip(block.to_pylist(), ids)
                ]
                frames, offsets = zip(*map(writer.add, records))
                yield {
                    "record_id": ids,
                    "page_id": block["page_id"],
                    "bundle": [bundle_name] * len(ids),
                    "frame": frames,
                    "offset": offsets,
                    "length": list(map(len, records)),
                }
            writer.finish()

    with_originals_df = deduplicated_df.join(
        _find_revisits(deduplicated_df, min_revisit_bytes), "page_id", "left"
    )
    map_partitions(with_originals_df, write_bundle, INDEX_SCHEMA).write.parquet(
        f"{archive_dir}/index"
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archive index, which holds the location of each record."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Parse all records in an archive's bundles into a DataFrame with ``RECORD_SCHEMA``.

    Response payloads are validated against their digests. Revisit records have a null payload but carry the
    digest and size of the original, and ``refers_to`` holds the ``record_id`` of the original response.
    """
    archive_dir = qualify_path(spark, archive_dir)

    def read_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for bundle_name in chain.from_iterable(
            batch["bundle"].to_pylist() for batch in batches
        ):
            with blobs.open_file(archive_dir, bundle_name) as file:
                reader = SeekableReader(file)
                for content in map(reader.frame, range(len(reader))):
                    records, offset = [], 0
                    while offset < len(content):
                        record, offset = _parse_record(content, offset)
                        records.append(record)
                    yield _rows_to_columns(records)

    bundles_df = blobs.spread(
        read_index(spark, archive_dir).select("bundle").distinct()
    )
    return map_partitions(bundles_df, read_bundles, RECORD_SCHEMA)


def fetch_records(record_ids_df: DataFrame, archive_dir: str) -> DataFrame:
    """Look up records by ``record_id``, reading only the frames that contain them, once each."""
    spark = record_ids_df.sparkSession
    archive_dir = qualify_path(spark, archive_dir)

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index_entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for bundle_name, bundle_entries in groupby(index_entries, itemgetter("bundle")):
            with blobs.open_file(archive_dir, bundle_name) as file:
                reader = SeekableReader(file)
                for frame, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    content = reader.frame(frame)
                    yield _rows_to_columns(
                        [
                            _parse_record(content, entry["offset"])[0]
                            for entry in frame_entries
                        ]
                    )

    locations_df = read_index(spark, archive_dir).join(
        record_ids_df.select("record_id").distinct(), "record_id"
    )
    sorted_df = locations_df.repartition("bundle", "frame").sortWithinPartitions(
        "bundle", "frame"
    )
    return map_partitions(sorted_df, read_frames, RECORD_SCHEMA)
