"""Helpers for measuring a local Spark session's shuffle writes from its shuffle files."""

from contextlib import suppress
from pathlib import Path


def get_shuffle_file_sizes(spark):
    """Return the size in bytes of each existing shuffle data file, keyed by file name."""
    sizes = {}
    for local_dir in (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file.name] = file.stat().st_size
    return sizes


def collect_with_shuffle_bytes(df):
    existing_files = get_shuffle_file_sizes(df.sparkSession)
    rows = df.collect()
    return rows, sum(
        size
        for name, size in get_shuffle_file_sizes(df.sparkSession).items()
        if name not in existing_files
    )
