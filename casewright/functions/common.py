"""Shared helpers for building column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    from_json,
    lit,
    sort_array,
    transform,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value (lists, dicts) to a literal of the given array, map or struct type."""
    return from_json(lit(json.dumps(value)), data_type)


def empty_string_array() -> Column:
    return expr("CAST(array() AS array<string>)")


def sorted_distinct(values: ColumnOrName) -> Column:
    """Deduplicate and sort an array. Strings are sorted by code point."""
    return sort_array(array_distinct(values))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return transform(array(value), body)[0]


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Spark inlines a projected column's expression into every filter on it, but cannot inline generator output.
    """
    return df.select("*", explode(array(value)).alias(name))
