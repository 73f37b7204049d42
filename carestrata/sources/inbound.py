"""Parse and validate the backlog of inbound text files, stored as a table with one row per file.

Each file is parsed using its own header or keys to tolerate schema drift: fields may be reordered, missing or added
between files. Malformed files and records are quarantined with a reason and never block the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    exists,
    expr,
    flatten,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_keys,
    posexplode_outer,
    size,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from carestrata import feeds
from carestrata.feeds import RECEIVED_AT, SOURCE_FILE, Feed
from carestrata.functions.documents import (
    csv_cells,
    csv_lines,
    json_objects,
    without_byte_order_mark,
)
from carestrata.functions.nulls import not_null
from carestrata.functions.quoting import to_sql_literals
from carestrata.functions.text import missing_as_null
from carestrata.operators.reshape import with_field_names

INBOUND_FEEDS = (
    feeds.ALPHA_PATIENTS,
    feeds.BETA_PATIENTS,
    feeds.DIAGNOSES,
    feeds.MEDICATIONS,
)

LOADABLE_STATUSES = ("ok", "drifted")
REPORT_COLUMNS = (
    "file_path",
    "dataset",
    "status",
    "missing_fields",
    "extra_fields",
    "record_count",
    "ragged_records",
)


def distinct_files(files: DataFrame, *selected_feeds: Feed) -> DataFrame:
    """Deduplicate files by path, optionally filtering by feed. Rows with the same path are treated as one file."""
    if selected_feeds:
        files = files.filter(
            col("dataset").isin([feed.name for feed in selected_feeds])
        )
    return files.dropDuplicates(["file_path"])


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file into records and validate its fields, as input for ``records`` and ``extract_rejects``.

    Adds ``header`` and ``rows`` for CSV files, ``objects`` for JSON files, ``problem`` (the parse error) for
    unreadable files, and the columns in ``REPORT_COLUMNS``.
    """
    file_format = _case_by_feed(lambda feed: to_sql_literals(feed.file_format))
    is_csv = file_format == "csv"
    is_json = file_format == "json"
    text = col("text")
    lines = col("lines")
    objects = col("objects")
    parse_error = (
        when(file_format.isNull(), "unknown dataset")
        .when(is_csv & lines.isNull(), "unclosed quote")
        .when(is_csv & (size(lines) == 0), "no header")
        .when(
            is_json & (objects.isNull() | exists(objects, isnull)),
            "not one JSON array of objects",
        )
    )
    split_files = (
        files.withColumn("text", without_byte_order_mark(col("file_text")))
        .withColumns(
            {
                "lines": when(is_csv, csv_lines(text)),
                "objects": when(is_json, json_objects(text)),
            }
        )
        .withColumn("problem", parse_error)
    )
    is_readable = isnull("problem")
    parsed_files = split_files.withColumns(
        {
            "header": when(is_readable, csv_cells(get(lines, 0))),
            "rows": when(
                is_readable, transform(F.slice(lines, 2, array_size(lines)), csv_cells)
            ),
            "objects": when(is_readable, objects),
        }
    )
    return _with_validation_report(parsed_files.drop("text", "lines"))


def _with_validation_report(parsed_files: DataFrame) -> DataFrame:
    expected = _case_by_feed(
        lambda feed: f"array({to_sql_literals(*feed.file_fields.names)})"
    )
    json_keys = when(size("objects") == 0, expected).otherwise(
        flatten(transform("objects", map_keys))
    )
    fields = col("fields")
    missing = array_except(expected, fields)
    extra = array_except(fields, expected)
    ragged_rows = F.filter("rows", lambda row: size(row) != size("header"))
    status = (
        when(isnotnull("problem"), "unreadable")
        .when(~array_contains(fields, expected[0]), "missing_key")
        .when(size(missing) + size(extra) > 0, "drifted")
        .otherwise("ok")
    )
    return parsed_files.withColumn(
        "fields", array_distinct(coalesce("header", json_keys))
    ).withColumns(
        {
            "status": status,
            "missing_fields": array_join(sort_array(missing), ","),
            "extra_fields": array_join(sort_array(extra), ","),
            "record_count": coalesce(array_size("rows"), array_size("objects")).cast(
                "long"
            ),
            "ragged_records": when(
                isnull("problem"), zeroifnull(array_size(ragged_rows))
            ).cast("long"),
        }
    )


def _case_by_feed(value_sql: Callable[[Feed], str]) -> Column:
    branches = [
        f"WHEN {to_sql_literals(feed.name)} THEN {value_sql(feed)}"
        for feed in INBOUND_FEEDS
    ]
    return expr(f"CASE dataset {' '.join(branches)} END")


def records(parsed_files: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's valid records as untrimmed strings in its stored layout, with lineage columns.

    ``record_no`` is 1-based and counts rejected records too, so it always matches the position in the source file.
    """
    read_records = _csv_records if feed.file_format == "csv" else _json_records
    raw_records = read_records(
        parsed_files.filter(col("dataset") == feed.name), feed.file_fields
    ).select(
        "file_path",
        substring_index("file_path", "/", -1).alias(SOURCE_FILE),
        RECEIVED_AT,
        (col("place") + 1).cast("long").alias("record_no"),
        *feed.file_fields.names,
    )
    return with_field_names(raw_records, feed.file_fields, feed.fields)


def valid_record_count() -> Column:
    """Return an expression for the number of rows that ``records`` produces from a parsed file."""
    return col("record_count") - zeroifnull(
        array_size(F.filter("rows", _has_extra_cells))
    )


def _has_extra_cells(row: Column) -> Column:
    return size(row) > size("header")


def _csv_records(files: DataFrame, fields: StructType) -> DataFrame:
    positions = [
        expr(f"array_position(header, {to_sql_literals(name)}) - 1 AS {name}")
        for name in fields.names
    ]
    return (
        files.withColumns({"column_of": struct(*positions), "width": size("header")})
        .select("*", posexplode_outer("rows").alias("place", "cells"))
        .filter("array_size(cells) <= width")
        .withColumns({name: get("cells", f"column_of.{name}") for name in fields.names})
        .withColumns({name: missing_as_null(name) for name in fields.names})
    )


def _json_records(files: DataFrame, fields: StructType) -> DataFrame:
    def extract_field(field: StructField) -> Column:
        text = try_element_at("object", lit(field.name))
        return (
            from_json(text, field.dataType)
            if isinstance(field.dataType, StructType)
            else text
        )

    return (
        files.select("*", posexplode_outer("objects").alias("place", "object"))
        .filter(not_null("object"))
        .withColumns({field.name: extract_field(field) for field in fields})
    )


def extract_rejects(parsed_files: DataFrame) -> DataFrame:
    """Return the rejects to quarantine: files with a ``problem``, and CSV records with more cells than the header.

    ``record_no`` is null for file-level rejects. ``content`` is the file's text, or the record's cells as JSON.
    """

    def build_reject(record_no: Column, reason: Column, content: Column) -> Column:
        return struct(
            record_no.cast("long").alias("record_no"),
            reason.alias("reason"),
            content.alias("content"),
        )

    def check_width(row: Column, index: Column) -> Column:
        return when(
            _has_extra_cells(row),
            build_reject(index + 1, lit("too many cells"), to_json(row)),
        )

    file_reject = array(build_reject(lit(None), col("problem"), col("file_text")))
    rejects = when(isnotnull("problem"), file_reject).otherwise(
        array_compact(transform("rows", check_width))
    )
    return parsed_files.select("file_path", "dataset", inline(rejects))
