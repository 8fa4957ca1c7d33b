"""Helpers for building column lists and literals."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def named(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def sums(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, as a balanced tree to avoid deep recursion on long lists."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:])


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal from one JSON string, avoiding a JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small constant DataFrame. Unlike `createDataFrame`, it needs no Python workers."""
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row, strict=True)) for row in rows]
    rows_array = literal_array(records, row_type.simpleString())
    return (
        spark.range(0, 1, numPartitions=1)
        .select(F.inline(rows_array))
        .limit(len(records))
    )
