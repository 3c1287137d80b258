"""Helpers for building column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, get, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(lambda left, right: left & right, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(lambda left, right: left | right, conditions, lit(False))


def is_true(condition: Column) -> Column:
    """Check whether the condition is true, treating null as false."""
    return coalesce(condition, lit(False))


def name_at(names: Iterable[str], index: ColumnOrName) -> Column:
    """Look up a name by zero-based index, so rows can store a compact integer until the final step."""
    return get(lit(list(names)), as_column(index))
