"""Archive web pages as WARC 1.1 files with a capture index, and read them back through it.

Each record is a separate gzip member, so it can be read by byte range while the whole file remains valid gzip.
Payloads are deduplicated: a repeated payload is stored once, and its duplicates are written as ``revisit`` records.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, shiftright, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carestrata.llm.arrays import rechunk_batches
from carestrata.llm.capture_index import CaptureIndex
from carestrata.llm.columns import spread
from carestrata.llm.member_files import MemberReader, MemberWriter
from carestrata.operators.joins import join_lookup, join_skewed
from carestrata.sources.storage import Storage
from carestrata.workspace import materialize

# The profile that the WARC standard defines for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_DEFAULT_URL = "about:blank"

_CAPTURE_SCHEMA = (
    "page_id long, url string, record_type string, digest string, revisited boolean,"
    " file string, offset long, length long"
)
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)
_OFFSET_RANGE_BITS = 22
"""Log2 of the offset range size in bytes. Records in the same range of a file are read in order by one task."""
_BATCH_BYTES = 4 << 20
_RESPONSE_CACHE_SIZE = 8


class WebArchive:
    """WARC files in ``records`` and their index in ``index``, under a folder accessible to every executor."""

    def __init__(self, spark: SparkSession, folder: str):
        self.index = CaptureIndex(spark, f"{folder}/index")
        self._records_uri = Storage(spark).uri(f"{folder}/records")

    def write(
        self,
        pages: DataFrame,
        *,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 100,
        max_file_bytes: int = 256 << 20,
        compression_level: int = 3,
        block_lines: int = 1000,
    ) -> None:
        """Write and index one record per row of ``page_id``, ``url`` and ``html``. The archive is write-once.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes the
        response and pages with higher ids become revisits. Only digests are shuffled to find duplicates, unless there
        are too many to broadcast.

        Null html becomes an empty payload, and a null or empty URL is recorded as ``about:blank``. A row with a null id
        is always a response. Duplicate rows each get a record. Payloads are never truncated, other columns are ignored,
        and empty input produces an empty index.
        """
        payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
        hashed_pages = pages.select(
            col("page_id").cast("long"),
            col("url").cast("string"),
            payload.alias("payload"),
            sha2(payload, 256).alias("digest"),
        )
        originals = (
            hashed_pages.where(
                (F.length("payload") >= min_revisit_bytes) & col("page_id").isNotNull()
            )
            .groupBy("digest")
            .agg(
                F.min(struct("page_id", "url")).alias("original"),
                count("*").alias("copies"),
            )
            .where("copies > 1")
            .drop("copies")
        )
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        schema = to_arrow_schema(StructType.fromDDL(_CAPTURE_SCHEMA))
        write_files = partial(
            _write_files,
            self._records_uri,
            date,
            max_file_bytes,
            compression_level,
            schema,
        )
        with_originals = join_lookup(
            hashed_pages, materialize(originals, "repeated-payloads"), ["digest"]
        )
        captures = materialize(
            with_originals.mapInArrow(write_files, _CAPTURE_SCHEMA), "captures"
        )

        # Store the payload location in each revisit's index entry so readers avoid a second lookup.
        payload_locations = (
            captures.where("revisited")
            .groupBy("digest", lit("revisit").alias("record_type"))
            .agg(F.min(struct("file", "offset", "length")).alias("response"))
        )
        entries = join_skewed(
            captures.drop("revisited"),
            payload_locations,
            ["digest", "record_type"],
            "left",
        )
        self.index.write(entries, block_lines)

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Look up each ``url`` in the index and read all of its captures."""
        return self.read(self.index.lookup(urls))

    def read(self, captures: DataFrame) -> DataFrame:
        """Read each index entry's record as ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``.

        For a revisit, ``refers_to`` and ``payload`` are the id and the full payload of the original response.
        """
        read_records = partial(
            _read_records,
            self._records_uri,
            to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA)),
        )
        locations = captures.select("file", "offset", "length", "response")
        partitioned = spread(
            locations, "file", shiftright("offset", _OFFSET_RANGE_BITS)
        )
        return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
            read_records, _RECORD_SCHEMA
        )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an uncompressed record into its header fields and content block."""
    header, _, body = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or body[length:] != b"\r\n\r\n":
        raise ValueError(f"The record {fields.get('WARC-Record-ID')} is damaged.")
    return fields, body[:length]


def _serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        (
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            b"\r\n\r\n",
        )
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or _DEFAULT_URL
    )


def _build_page_record(page: dict, date: str, is_revisit: bool) -> bytes:
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], page["digest"], date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    if not is_revisit:
        return _serialize_record(fields, http_header + page["payload"])
    original = page["original"]
    fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["WARC-Refers-To"] = _record_id(
        original["page_id"], original["url"], page["digest"], date
    )
    fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(original["url"])
    fields["WARC-Refers-To-Date"] = date
    return _serialize_record(fields, http_header)


def _write_files(
    uri: str,
    date: str,
    max_bytes: int,
    level: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for chunk in rechunk_batches(batches, "payload")
        for page in chunk.to_pylist()
    )
    page = next(pages, None)
    while page:
        writer, captures = MemberWriter(uri, level), []
        warcinfo_fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(
                "warcinfo", page["page_id"], page["digest"], date
            ),
            "WARC-Date": date,
            "Content-Type": "application/warc-fields",
        }
        writer.append(
            _serialize_record(
                warcinfo_fields,
                b"software: carestrata\r\nformat: WARC File Format 1.1\r\n",
            )
        )
        while page and (not captures or writer.size < max_bytes):
            has_duplicates = (
                page["original"] is not None and page["page_id"] is not None
            )
            is_revisit = (
                has_duplicates and page["page_id"] != page["original"]["page_id"]
            )
            offset, length = writer.append(_build_page_record(page, date, is_revisit))
            record_type, revisited = (
                ("revisit", False) if is_revisit else ("response", has_duplicates)
            )
            captures.append(
                (
                    page["page_id"],
                    page["url"],
                    record_type,
                    page["digest"],
                    revisited,
                    offset,
                    length,
                )
            )
            page = next(pages, None)
        *metadata_cols, offsets, lengths = zip(*captures)
        yield pa.record_batch(
            [
                *metadata_cols,
                [writer.publish(".warc.gz")] * len(captures),
                offsets,
                lengths,
            ],
            schema,
        )


def _read_records(
    uri: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    with MemberReader(uri) as reader:
        read_response = lru_cache(_RESPONSE_CACHE_SIZE)(
            lambda *location: parse_record(reader.read(*location))
        )
        for *location, response in (
            capture for batch in batches for capture in zip(*batch.to_pydict().values())
        ):
            fields, block = parse_record(reader.read(*location))
            refers_to = None
            if fields["WARC-Type"] == "revisit":
                original_fields, block = read_response(*response.values())
                if (
                    original_fields["WARC-Payload-Digest"]
                    != fields["WARC-Payload-Digest"]
                ):
                    raise ValueError(
                        f"The revisit {fields['WARC-Record-ID']} points to another payload."
                    )
                refers_to = _parse_page_id(original_fields)
            payload = block.partition(b"\r\n\r\n")[2]
            records.append(
                (
                    _parse_page_id(fields),
                    fields["WARC-Target-URI"],
                    fields["WARC-Type"],
                    refers_to,
                    payload,
                )
            )
            buffered_bytes += len(block)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*records)), schema)
                records, buffered_bytes = [], 0
    if records:
        yield pa.record_batch(list(zip(*records)), schema)


def _parse_page_id(fields: dict[str, str]) -> int | None:
    return int(fields["Page-ID"]) if "Page-ID" in fields else None
