"""Test data builders and assertion helpers. All patients, names and contact details in the tests are synthetic."""

import math
import os
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carestrata import feeds
from carestrata.plans import sql

AS_OF = date(2026, 4, 25)
INGESTED_AT = datetime(2024, 6, 1)


def day(offset):
    """Return the date ``offset`` days after 2023-12-31, so day 1 is 2024-01-01."""
    return None if offset is None else date(2023, 12, 31) + timedelta(offset)


def table(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Omitted fields are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_feed_df(spark, feed, rows):
    """Create a raw feed DataFrame, assigning ``ingest_seq`` in input order unless a row sets it."""
    records = [
        {"ingest_seq": seq, "received_at": INGESTED_AT, **row}
        for seq, row in enumerate(rows, 1)
    ]
    return table(spark, feed.schema, records)


def write_tables(output_dir, rows, lookups=None):
    """Write all feed and lookup tables as Parquet, adding default keys and ingest metadata to the (feed, row) pairs."""
    os.makedirs(output_dir, exist_ok=True)

    def write_parquet(source, records):
        path = f"{output_dir}/{source.name}.parquet"
        parquet.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(source.schema)), path
        )

    for feed in feeds.FEEDS:
        feed_rows = enumerate((row for source, row in rows if source is feed), 1)
        write_parquet(
            feed,
            [
                {"ingest_seq": seq, feed.key: str(seq), "received_at": INGESTED_AT}
                | row
                for seq, row in feed_rows
            ],
        )
    for lookup in feeds.LOOKUPS:
        write_parquet(
            lookup,
            [
                dict(zip(lookup.schema.names, row))
                for row in (lookups or {}).get(lookup, [])
            ],
        )
    return str(output_dir)


def read_parquet_rows(directory, *columns):
    """Read the rows of all Parquet files under a directory without using Spark."""
    rows = [
        row
        for file in Path(directory).rglob("*.parquet")
        for row in parquet.ParquetFile(file).read().to_pylist()
    ]
    return [tuple(row.get(name) for name in columns or row) for row in rows]


def evaluate_expression(spark, expression, inputs, data_type="string"):
    """Evaluate an expression over column ``x`` and return the results in input order."""
    df = table(spark, f"place int, x {data_type}", list(enumerate(inputs)))
    return [
        value
        for _, value in sorted(
            df.select("place", expression).collect(), key=lambda row: row[0]
        )
    ]


def sort_rows(rows):
    """Return rows as sorted tuples. Floats are compared last because engines may differ in their final digits."""

    def sort_key(row):
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that rows are equal within floating-point tolerance, ignoring row order."""
    actual = sort_rows(actual.collect() if hasattr(actual, "collect") else actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"


def _is_close(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-13)
    return got == wanted


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in [source.name for source in (*feeds.FEEDS, *feeds.LOOKUPS)] + [
            feeds.INBOUND_FILES
        ]:
            path = os.path.join(data_dir, f"{name}.parquet")
            file_pattern = (
                os.path.join(path, "*.parquet") if os.path.isdir(path) else path
            )
            connection.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def copy_tables_ingested_before(data_dir, cutoff_date, output_dir):
    """Copy the lookups and the feed rows received before ``cutoff_date``, and write an empty inbound files table."""
    for source in (*feeds.FEEDS, *feeds.LOOKUPS):
        filters = (
            [(feeds.RECEIVED_AT, "<", datetime.fromisoformat(cutoff_date))]
            if source in feeds.FEEDS
            else None
        )
        arrow_table = parquet.read_table(
            f"{data_dir}/{source.name}.parquet", filters=filters
        )
        parquet.write_table(arrow_table, f"{output_dir}/{source.name}.parquet")
    parquet.write_table(
        to_arrow_schema(feeds.INBOUND_SCHEMA).empty_table(),
        f"{output_dir}/{feeds.INBOUND_FILES}.parquet",
    )
    return str(output_dir)


def fetch_sql_records(data_dir, query_name):
    """Run a named SQL query and return its rows as dicts."""
    columns, rows = run_sql(data_dir, sql.build_query(query_name))
    return [dict(zip(columns, row)) for row in rows]


def get_executed_plan(df):
    """Run the query and return its final physical plan, including adaptive query execution (AQE) changes."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
