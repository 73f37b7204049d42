"""Operators for schema alignment, unions and unpivoting."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any columns of ``schema`` that are missing from ``df`` as typed nulls."""
    existing = set(df.columns)
    missing = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in existing
    }
    return df.withColumns(missing) if missing else df


def with_field_names(
    df: DataFrame, source_schema: StructType, target_schema: StructType
) -> DataFrame:
    """Rename the columns and nested fields of ``source_schema`` to match ``target_schema`` by position."""
    changed_fields = [
        (old, new)
        for old, new in zip(source_schema, target_schema, strict=True)
        if old != new
    ]
    if not changed_fields:
        return df
    cast_df = df.withColumns(
        {old.name: col(old.name).cast(new.dataType) for old, new in changed_fields}
    )
    return cast_df.withColumnsRenamed(
        {old.name: new.name for old, new in changed_fields}
    )


def unpivot_expressions(
    expressions: Mapping[str, Column], label: str, value: str
) -> Column:
    """Return a generator expression for ``select`` that unpivots named, same-typed expressions into one row each."""
    return inline(
        array(
            *[
                struct(lit(name).alias(label), expr.alias(value))
                for name, expr in expressions.items()
            ]
        )
    )
