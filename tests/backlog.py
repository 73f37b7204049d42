"""Reference parser for the inbound file backlog, built on Python's ``csv`` and ``json`` modules."""

import csv
import io
import json
import os
from dataclasses import dataclass, field

from pyarrow import parquet

from carestrata import feeds
from carestrata.functions.text import MISSING_MARKERS
from carestrata.sources.inbound import INBOUND_FEEDS

FEEDS_BY_NAME = {feed.name: feed for feed in INBOUND_FEEDS}


@dataclass
class ParsedFile:
    """Parse result for one file. ``records`` maps each valid record's number to its values in the stored schema."""

    row: dict
    status: str = "unreadable"
    details: tuple = (None, None, None, None)
    records: dict = field(default_factory=dict)


def parse_backlog(data_dir):
    rows = parquet.read_table(
        os.path.join(data_dir, f"{feeds.INBOUND_FILES}.parquet")
    ).to_pylist()
    return [parse_file(row) for row in {row["file_path"]: row for row in rows}.values()]


def parse_file(row):
    feed = FEEDS_BY_NAME.get(row["dataset"])
    if feed is None:
        return ParsedFile(row)
    try:
        parse = _parse_csv if feed.file_format == "csv" else _parse_json
        columns, record_count, ragged_count, records = parse(
            row["file_text"].removeprefix("\N{BYTE ORDER MARK}")
        )
    except (csv.Error, ValueError):
        return ParsedFile(row)
    expected_columns = feed.file_fields.names
    columns = set(expected_columns if columns is None else columns)
    missing = sorted(set(expected_columns) - columns)
    extra = sorted(columns - set(expected_columns))
    status = (
        "missing_key"
        if expected_columns[0] in missing
        else "drifted" if missing or extra else "ok"
    )
    conformed = {
        number: _to_stored_shape(record, feed.file_fields, feed.fields)
        for number, record in records.items()
    }
    return ParsedFile(
        row,
        status,
        (",".join(missing), ",".join(extra), record_count, ragged_count),
        conformed,
    )


def _parse_csv(text):
    header, *rows = [
        cells
        for cells in csv.reader(io.StringIO(text, newline=""), strict=True)
        if cells
    ]
    records = {
        number: {
            name: cell
            for name, cell in zip(header, cells)
            if cell not in MISSING_MARKERS
        }
        for number, cells in enumerate(rows, 1)
        if len(cells) <= len(header)
    }
    return header, len(rows), sum(len(cells) != len(header) for cells in rows), records


def _parse_json(text):
    objects = json.loads(text, parse_int=str, parse_float=str)
    if not isinstance(objects, list) or not all(
        isinstance(element, dict) for element in objects
    ):
        raise ValueError("not an array of objects")
    return (
        set().union(*objects) if objects else None,
        len(objects),
        0,
        dict(enumerate(objects, 1)),
    )


def _to_stored_shape(value, source_type, target_type):
    if not isinstance(value, dict):
        return value
    return {
        target_field.name: _to_stored_shape(
            value.get(source_field.name), source_field.dataType, target_field.dataType
        )
        for source_field, target_field in zip(source_type, target_type)
    }
