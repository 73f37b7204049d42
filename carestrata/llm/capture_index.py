"""A two-level index from URLs to archived records.

Each capture is one line: its URL key, a space, and its fields as JSON. The lines are range-partitioned and sorted into
*shards*, and each shard is stored as gzip *blocks*. A sparse *directory* holds the first and last key and the byte
range of each block. A lookup binary-searches the directory, reads only the blocks that can match, and binary-searches
their lines. Each shard stores its own part of the directory, so no task has to load all of it.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from carestrata.llm.member_files import MemberReader, MemberWriter
from carestrata.sources.storage import Storage

_SUMMARY_NAME = "shards.json"
_EXTENT_SCHEMA = "first string, last string, file string, offset long, length long"
_REQUEST_SCHEMA = "file string, offset long, length long, prefix string"
_ROWS_PER_BATCH = 10_000
_COMPRESSION_LEVEL = 6

_URL_PATTERN = (
    r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?(?:[^/?#]*@)?"  # Scheme and credentials.
    r"([^/?#]*?)\.?(?::(?:80|443)|(:\d+))?(?=[/?#]|\z)"  # Host and port.
    r"([^?#]*)\??([^#]*)"  # Path and query.
)


class Extent(NamedTuple):
    """The key range of a block or shard, and the file location of the block's lines or the shard's directory."""

    first: str
    last: str
    file: str
    offset: int
    length: int


def to_surt_key(url: Column) -> Column:
    """Convert a URL to a SURT key, so that a domain's pages sort together: ``org,example,blog)/path?a=1&b=2``.

    Scheme, credentials, a leading ``www``, ports 80 and 443, the fragment, spaces and control characters are
    dropped. The host is lowercased and query parameters are sorted. A null URL is treated as an empty string.
    """
    cleaned_url = regexp_replace(coalesce(url, lit("")), r"[\x00-\x20]+", "")
    host, port, path, query = (
        regexp_extract(cleaned_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    host_labels = split(regexp_replace(lower(host), r"^www\d*\.", ""), r"\.")
    sorted_query = when(
        query != "", concat(lit("?"), array_join(sort_array(split(query, "&")), "&"))
    )
    normalized_path = when(path == "", "/").otherwise(path)
    return concat_ws(
        "",
        array_join(reverse(host_labels), ","),
        port,
        lit(")"),
        normalized_path,
        sorted_query,
    )


class CaptureIndex:
    """A capture index stored in a folder that must be accessible to both the Spark and Arrow file systems."""

    def __init__(self, spark: SparkSession, folder: str):
        self._storage = Storage(spark)
        self._folder = folder
        self._uri = self._storage.uri(folder)

    def write(self, captures: DataFrame, block_lines: int = 1000) -> None:
        """Index captures by their ``url`` column. All columns are stored and returned by lookups.

        The shard manifest, with one entry per shuffle partition, is published last so a partial index is never visible.
        """
        uri = self._uri

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            writer, blocks = None, []
            for lines in _batched(
                (line for batch in batches for line in batch["line"].to_pylist()),
                block_lines,
            ):
                writer = writer or MemberWriter(uri, _COMPRESSION_LEVEL)
                byte_range = writer.append(
                    "".join(f"{line}\n" for line in lines).encode()
                )
                blocks.append(
                    (_extract_key(lines[0]), _extract_key(lines[-1]), byte_range)
                )
            if writer:
                file_name = writer.publish(".cdxj.gz")
                dir_writer = MemberWriter(uri, _COMPRESSION_LEVEL)
                entries = [
                    Extent(first, last, file_name, *byte_range)
                    for first, last, byte_range in blocks
                ]
                byte_range = dir_writer.append(json.dumps(entries).encode())
                shard = Extent(
                    entries[0].first,
                    entries[-1].last,
                    dir_writer.publish(".directory.gz"),
                    *byte_range,
                )
                yield pa.RecordBatch.from_pylist([shard._asdict()])

        line = concat_ws(
            " ", to_surt_key(col("url")), to_json(struct(*captures.columns))
        ).alias("line")
        sorted_lines = (
            captures.select(line)
            .repartitionByRange("line")
            .sortWithinPartitions("line")
        )
        shards = sorted(sorted_lines.mapInArrow(write_shard, _EXTENT_SCHEMA).collect())
        manifest = {"schema": captures.schema.jsonValue(), "shards": shards}
        self._storage.publish_text(
            f"{self._folder}/{_SUMMARY_NAME}", json.dumps(manifest)
        )

    def lookup(self, urls: DataFrame) -> DataFrame:
        """Return the captures whose key equals the SURT key of any ``url``. Each capture is returned once."""
        return self.search(
            urls.select(
                concat(to_surt_key(col("url").cast("string")), lit(" ")).alias("prefix")
            )
        )

    def search(self, prefixes: DataFrame) -> DataFrame:
        """Return the captures whose key starts with a ``prefix``, once per distinct matching prefix.

        ``org,example)`` matches a host and ``org,example,`` its subdomains. Requests are repartitioned by block before
        reading, so a prefix that covers much of the index is distributed across the cluster.
        """
        manifest = json.loads(
            self._storage.read_bytes(f"{self._folder}/{_SUMMARY_NAME}")
        )
        uri = self._uri
        shards = [Extent(*shard) for shard in manifest["shards"]]

        def plan_block_reads(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            loaded_shard, directory = None, []
            with MemberReader(uri) as reader:
                for prefix in (
                    prefix
                    for batch in batches
                    for prefix in batch["prefix"].to_pylist()
                ):
                    for shard in _find_overlapping_extents(shards, prefix):
                        if shard is not loaded_shard:
                            entries = json.loads(
                                reader.read(shard.file, shard.offset, shard.length)
                            )
                            loaded_shard, directory = shard, [
                                Extent(*entry) for entry in entries
                            ]
                        for block in _find_overlapping_extents(directory, prefix):
                            yield {
                                "file": block.file,
                                "offset": block.offset,
                                "length": block.length,
                                "prefix": prefix,
                            }

        def read_matching_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            requests = (
                request
                for batch in batches
                for request in zip(*batch.to_pydict().values())
            )
            with MemberReader(uri) as reader:
                for block, block_requests in groupby(
                    requests, lambda request: request[:-1]
                ):
                    lines = reader.read(*block).decode().split("\n")[:-1]
                    for *_, prefix in block_requests:
                        matches = lines[
                            bisect_left(lines, prefix) : _prefix_upper_bound(
                                lines, prefix, str
                            )
                        ]
                        yield from ({"line": line} for line in matches)

        return (
            prefixes.select("prefix")
            .dropna()
            .distinct()
            .repartitionByRange("prefix")
            .sortWithinPartitions("prefix")
            .mapInArrow(
                lambda batches: _to_record_batches(plan_block_reads(batches)),
                _REQUEST_SCHEMA,
            )
            .repartition("file", "offset")
            .sortWithinPartitions("file", "offset")
            .mapInArrow(
                lambda batches: _to_record_batches(read_matching_lines(batches)),
                "line string",
            )
            .select(
                inline(
                    array(
                        from_json(
                            split("line", " ", 2)[1],
                            StructType.fromJson(manifest["schema"]),
                        )
                    )
                )
            )
        )


def _extract_key(line: str) -> str:
    return line[: line.index(" ") + 1]


def _find_overlapping_extents(
    extents: Sequence[Extent], prefix: str
) -> Sequence[Extent]:
    start = bisect_left(extents, prefix, key=lambda extent: extent.last)
    return extents[
        start : _prefix_upper_bound(extents, prefix, lambda extent: extent.first)
    ]


def _prefix_upper_bound(items: Sequence, prefix: str, key: Callable[..., str]) -> int:
    """Return the index of the first item that sorts after all keys with this prefix."""
    return bisect_left(items, True, key=lambda item: key(item)[: len(prefix)] > prefix)


def _batched(items: Iterator, batch_size: int) -> Iterator[list]:
    return iter(lambda: list(islice(items, batch_size)), [])


def _to_record_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    return map(pa.RecordBatch.from_pylist, _batched(rows, _ROWS_PER_BATCH))
