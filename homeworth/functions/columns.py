"""Small general-purpose column helpers."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, log, transform, when


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: Column | str) -> Column:
    return col(quoted(value)) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def long_lit(value: int) -> Column:
    """Return an integer literal typed as bigint regardless of its magnitude."""
    return lit(value).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; Spark does no subexpression elimination inside lambdas."""
    return transform(array(value), lambda x: body(x))[0]


def total(values: Iterable[Column | str]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, map(as_column, values))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true, treating null as false."""
    return coalesce(reduce(operator.or_, conditions, lit(False)), lit(False))


def is_finite(*values: Column | str) -> Column:
    """Return whether all values are finite, i.e. not null, NaN or infinite."""
    return reduce(
        operator.and_, [F.abs(as_column(value)) < float("inf") for value in values]
    )


def has_multiple_values(value: Column | str) -> Column:
    """Return whether a group has at least two distinct values, without the rounding error of a variance check."""
    return F.min(value) < F.max(value)


def log_if_positive(value: Column | str) -> Column:
    """Return the natural logarithm for positive values and null otherwise."""
    return when(as_column(value) > 0, log(as_column(value)))
