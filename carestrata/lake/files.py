"""List, checksum, copy and describe files on the executors.

A listing is a DataFrame, so the number of files is not limited by one machine. Files are streamed in chunks, so their
size is not limited by memory, as it is with Spark's ``binaryFile`` source. They are opened through Arrow's file
systems, which cover local and mounted disks, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import string
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC
from functools import partial
from itertools import islice
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    lit,
    replace,
    row_number,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carestrata.sources.storage import Storage
from carestrata.workspace import small_table

CHUNK_BYTES = 8 << 20

FILE_COLUMNS = "file string, rows long, schema map<string,string>, size_bytes long, sha256 string, written_at string, error string"

# File extensions that Arrow uses to detect compression.
COMPRESSED_FILE_PATTERN = r"\.(bz2|gz|lz4|zst)$"

_ENTRY_COLUMNS = "file string, is_folder boolean, size_bytes long, modified long"
_ROWS_PER_BATCH = 1024

# Matches Spark and Hadoop metadata files and files that are still being written.
_IGNORED_PATH_PATTERN = r"(^|/)(\.|_[^/=]*(/|$))|\._COPYING_$"

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FileSet(NamedTuple):
    """Files under a root directory. ``listing`` has one row per file, with its relative path in ``file``."""

    root_uri: str
    listing: DataFrame

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, within: Sequence[str] | None = None
    ) -> FileSet:
        """Recursively list files under ``root``, or its entries named in ``within``, with size and modification time.

        Each top-level entry is listed in a task, every time the listing is evaluated.
        """
        root_uri = Storage(spark).uri(root)
        entries_df = small_table(
            spark, "file string", [(name,) for name in within or [""]]
        )
        if not within:
            entries_df = _repartition_by_file(
                map_partitions(
                    entries_df, partial(_list_entries, root_uri, False), _ENTRY_COLUMNS
                )
            )
        listing_df = map_partitions(
            entries_df, partial(_list_entries, root_uri, True), _ENTRY_COLUMNS
        )
        return cls(root_uri, listing_df.where("NOT is_folder").drop("is_folder"))

    def data_files(self, extension: str = "") -> FileSet:
        """Filter to data files with the given extension, excluding files such as ``_SUCCESS``."""
        is_data_file = ~col("file").rlike(_IGNORED_PATH_PATTERN) & col("file").endswith(
            extension
        )
        return self._replace(listing=self.listing.where(is_data_file))

    def numbered(self) -> DataFrame:
        """Return the listing with ``file_no``, a zero-based index ordered by path within each top-level entry."""
        window = Window.partitionBy(substring_index("file", "/", 1)).orderBy("file")
        return self.listing.withColumn(
            "file_no", row_number().over(window).cast("long") - 1
        )

    def relative_path(self, file_uri: Column) -> Column:
        """Convert a scan's ``_metadata.file_path`` to the relative ``file`` path. Cheap enough to evaluate per row."""
        # Spark uses both file:/ and file:///, and does not escape plus signs, which URL decoding turns into spaces.
        scheme, _, root = unquote(self.root_uri).partition("/")
        slash_count = sum(
            file_uri.startswith(scheme + "/" * count).cast("int") for count in (1, 2, 3)
        )
        decoded_uri = url_decode(replace(file_uri, lit("+"), lit("%2B")))
        path = (
            when(file_uri.contains("%"), decoded_uri).otherwise(file_uri).cast("binary")
        )
        return substr(
            path, slash_count + len((scheme + root.strip("/")).encode()) + 2
        ).cast("string")

    def map(
        self, func: Callable[[fs.FileSystem, str, dict], dict], schema_ddl: str
    ) -> DataFrame:
        """Apply ``func`` to each file, merge the result into its listing row, and project to ``schema_ddl``."""
        root_uri = self.root_uri

        def process_partition(rows: Iterable[dict]) -> Iterator[dict]:
            file_system, root = resolve_uri(root_uri)
            return (
                row | func(file_system, posixpath.join(root, row["file"]), row)
                for row in rows
            )

        return map_partitions(
            _repartition_by_file(self.listing), process_partition, schema_ddl
        )


def map_partitions(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterator[dict]], schema_ddl: str
) -> DataFrame:
    """Apply a generator function to each partition's rows. Intended for expensive per-row work, such as file I/O."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in batch.to_pylist())
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def describe_parquet_files(files: FileSet) -> DataFrame:
    """Return ``FILE_COLUMNS`` metadata for each file. Unreadable files have ``error`` set."""
    return files.map(partial(_describe_parquet, True), FILE_COLUMNS)


def read_parquet_footers(files: FileSet) -> DataFrame:
    """Like ``describe_parquet_files``, but read only the footer metadata."""
    return files.map(partial(_describe_parquet, False), FILE_COLUMNS)


def copy_files(files: FileSet, target_uri: str) -> DataFrame:
    """Return a ``FILE_COLUMNS`` DataFrame that, when evaluated, copies each file to its path under ``target_uri``."""

    def copy_file(file_system: fs.FileSystem, path: str, entry: dict) -> dict[str, Any]:
        target_fs, target_root = resolve_uri(target_uri)
        with whole_file(target_fs, posixpath.join(target_root, entry["file"])) as sink:
            return _compute_checksum(file_system, path, sink)

    return files.map(copy_file, FILE_COLUMNS)


@contextmanager
def whole_file(file_system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it, so failed or retried tasks never expose a partial file."""
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
    file_system.create_dir(posixpath.dirname(path))
    with file_system.open_output_stream(temp_path, compression=None) as sink:
        yield sink
    file_system.move(temp_path, path)


def open_bytes(root_uri: str, file: str, offset: int = 0) -> pa.NativeFile:
    """Open a file at a byte offset, decompressing it if it has a compression extension."""
    file_system, root = resolve_uri(root_uri)
    path = posixpath.join(root, file)
    if re.search(COMPRESSED_FILE_PATTERN, file):
        source = file_system.open_input_stream(path)
        source.read(offset)
    else:
        source = file_system.open_input_file(path)
        source.seek(min(offset, source.size()))
    return source


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path, for use inside tasks.

    Hadoop does not percent-encode non-ASCII characters, and uses the ``s3a`` scheme for S3.
    """
    return fs.FileSystem.from_uri(
        re.sub("^s3a:", "s3:", quote(uri, safe=string.punctuation))
    )


def _repartition_by_file(entries: DataFrame) -> DataFrame:
    return entries.repartition(
        int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file"
    )


def _list_entries(
    root_uri: str, recursive: bool, entries: Iterable[dict]
) -> Iterator[dict]:
    """Yield metadata for each entry, expanding directories into their contents and skipping missing paths."""
    file_system, root = resolve_uri(root_uri)
    prefix = root.rstrip("/") + "/"
    for entry in entries:
        file_infos = [file_system.get_file_info(prefix + entry["file"])]
        if not file_infos[0].is_file:
            file_infos = file_system.get_file_info(
                fs.FileSelector(
                    file_infos[0].path, allow_not_found=True, recursive=recursive
                )
            )
        for info in file_infos:
            metadata = {
                "is_folder": not info.is_file,
                "size_bytes": info.size,
                "modified": info.mtime_ns,
            }
            yield {"file": info.path.removeprefix(prefix), **metadata}


def _describe_parquet(
    with_checksum: bool, file_system: fs.FileSystem, path: str, _: dict
) -> dict[str, Any]:
    try:
        footer = parquet.read_metadata(path, filesystem=file_system)
        schema = [
            (field.name, str(field.type)) for field in footer.schema.to_arrow_schema()
        ]
        return {"rows": footer.num_rows, "schema": schema} | (
            _compute_checksum(file_system, path) if with_checksum else {}
        )
    except (OSError, pa.ArrowException) as error:
        return {"error": str(error)}


def _compute_checksum(
    file_system: fs.FileSystem, path: str, sink: pa.NativeFile | None = None
) -> dict[str, Any]:
    digest = hashlib.sha256()
    with file_system.open_input_stream(path, compression=None) as source:
        while chunk := source.read(CHUNK_BYTES):
            digest.update(chunk)
            if sink is not None:
                sink.write(chunk)
    info = file_system.get_file_info(path)
    written_at = info.mtime.astimezone(UTC).isoformat(timespec="seconds")
    return {
        "size_bytes": info.size,
        "sha256": digest.hexdigest(),
        "written_at": written_at,
    }
