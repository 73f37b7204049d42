"""Job entry points. Each takes a SparkSession and a directory of feed tables, and returns a DataFrame.

See ``carestrata.sources.tables.TableFolder`` for the directory layout. Jobs that write output also take
``output_dir``, which defaults to a new directory under the cluster's shared checkpoint directory. ``sql`` reimplements
the exact (non-approximate) jobs in DuckDB SQL as a reference for the tests.
"""
