"""Zone manifests, which let consumers detect corrupt files and schema changes without rerunning the pipeline."""

from __future__ import annotations

import json
import logging
import sys
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    count,
    from_json,
    isnull,
    lit,
    regexp_replace,
    rtrim,
    sort_array,
    struct,
    substring_index,
    to_json,
    when,
)

from carestrata.lake.files import (
    FILE_COLUMNS,
    describe_parquet_files,
    resolve_uri,
    map_partitions,
    whole_file,
)
from carestrata.lake.zone import Zone
from carestrata.workspace import small_table

MANIFEST_NAME = "manifest.json"

log = logging.getLogger(__name__)

# Pickle the manifest writer by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def utc_now() -> str:
    return datetime.now(UTC).isoformat(timespec="seconds")


def describe_zone(zone: Zone, within: Sequence[str] | None = None) -> DataFrame:
    """Return one metadata row per Parquet file in a zone, optionally limited to the entries named in ``within``."""
    return describe_parquet_files(zone.parquet_files(within))


def record_manifest(
    zone: Zone, path: str | None = None, within: Sequence[str] | None = None
) -> DataFrame:
    """Write a zone's manifest to ``path`` (by default, inside the zone) and return its entries.

    Unreadable files get no entry. They are listed under ``unreadable`` in the manifest, and a warning is logged.
    """
    path = path or zone.path_of(MANIFEST_NAME)
    write_manifest(zone, describe_zone(zone, within), path)
    return read_manifest(zone.spark, path).drop("error")


def read_zone_manifest(zone: Zone) -> DataFrame:
    """Read a zone's manifest entries, or return an empty DataFrame if it has no manifest."""
    path = zone.path_of(MANIFEST_NAME)
    return (
        read_manifest(zone.spark, path)
        if zone.storage.exists(path)
        else small_table(zone.spark, FILE_COLUMNS)
    )


def extend_manifest(zone: Zone, unchanged_df: DataFrame) -> None:
    """Update a zone's manifest, reusing the entries in ``unchanged_df`` and reading only the remaining files."""
    files = zone.parquet_files()
    added_df = describe_parquet_files(
        files._replace(listing=files.listing.join(unchanged_df, "file", "anti"))
    )
    write_manifest(
        zone,
        unchanged_df.join(files.listing, "file", "semi").unionByName(added_df),
        zone.path_of(MANIFEST_NAME),
    )


def write_manifest(zone: Zone, files_df: DataFrame, path: str) -> None:
    """Atomically write ``files_df`` as a single JSON document, sorted by file name.

    The tasks that read the file metadata also serialize the entries, and a final task streams them into the document.
    Each entry is on its own line, so Spark can read them back in parallel.
    """
    entry_json = when(isnull("error"), to_json(struct("*")))
    entries_df = files_df.select("file", "error", entry_json.alias("text")).repartition(
        1
    )
    opening = f'{{"zone": {json.dumps(zone.name)}, "generated_at": "{utc_now()}", "unreadable": ['
    write_partition = partial(_write_document, zone.storage.uri(path), opening)
    sorted_df = entries_df.sortWithinPartitions(isnull("error"), "file")
    [(unreadable_count, first_error)] = map_partitions(
        sorted_df, write_partition, "unreadable long, example string"
    ).collect()
    if unreadable_count:
        log.warning(
            "Zone %s has %d unreadable files, such as %s",
            zone.name,
            unreadable_count,
            first_error,
        )


def _write_document(uri: str, opening: str, entries: Iterable[dict]) -> Iterator[dict]:
    """Write the manifest and yield the unreadable file count and first error. Unreadable entries must come first."""
    unreadable_count = 0
    first_error = None
    readable_count = 0
    with whole_file(*resolve_uri(uri)) as sink:
        sink.write(opening.encode())
        for entry in entries:
            if entry["text"] is None:
                sink.write(
                    (
                        (", " if unreadable_count else "") + json.dumps(entry["file"])
                    ).encode()
                )
                unreadable_count, first_error = (
                    unreadable_count + 1,
                    first_error or "{file}: {error}".format(**entry),
                )
            else:
                sink.write(
                    (
                        (",\n" if readable_count else '], "files": [\n') + entry["text"]
                    ).encode()
                )
                readable_count += 1
        sink.write(b"\n]}\n" if readable_count else b'], "files": []}\n')
    yield {"unreadable": unreadable_count, "example": first_error}


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the entries of a manifest written by ``write_manifest``."""
    lines_df = spark.read.text(path).filter(col("value").startswith('{"file"'))
    return lines_df.select(
        from_json(rtrim("value", lit(",")), FILE_COLUMNS).alias("entry")
    ).select("entry.*")


def extract_table_name(path_column: str) -> Column:
    """Extract a file's table name: the first path segment, without any ``.parquet`` extension."""
    return regexp_replace(substring_index(path_column, "/", 1), r"\.parquet$", "")


def verify_zone(zone: Zone, path: str | None = None) -> DataFrame:
    """Compare a zone with its manifest and return ``status``, ``manifest_rows`` and ``found_rows`` per table.

    Statuses, in order of precedence: missing, unlisted, unreadable, schema_changed, content_changed and ok.
    """

    def nest_metadata(files_df: DataFrame, alias: str) -> DataFrame:
        metadata = struct("rows", "sha256", to_json("schema").alias("schema"), "error")
        return files_df.select("file", metadata.alias(alias))

    def collect_schemas(alias: str) -> Column:
        return sort_array(collect_set(f"{alias}.schema"))

    expected_df = nest_metadata(
        read_manifest(zone.spark, path or zone.path_of(MANIFEST_NAME)), "listed"
    )
    actual_df = nest_metadata(describe_zone(zone), "found")
    is_unreadable = count("found.error") > 0
    status = (
        when(count("found") == 0, "missing")
        .when(count("listed") == 0, "unlisted")
        .when(is_unreadable, "unreadable")
        .when(collect_schemas("listed") != collect_schemas("found"), "schema_changed")
        .when(
            ~bool_and(col("listed.sha256").eqNullSafe(col("found.sha256"))),
            "content_changed",
        )
        .otherwise("ok")
    )
    return (
        expected_df.join(actual_df, "file", "full")
        .groupBy(extract_table_name("file").alias("table_name"))
        .agg(
            status.alias("status"),
            F.sum("listed.rows").alias("manifest_rows"),
            when(~is_unreadable, F.sum("found.rows")).alias("found_rows"),
        )
    )
