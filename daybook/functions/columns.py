"""Column helpers for literals and null-safe conditions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, equal_null, expr, isnull, lit

type ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def date_literal(day: date) -> Column:
    """Build a date literal for any year. `lit` would use Java's legacy hybrid Julian calendar."""
    return expr(_to_sql_literal(day))


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, so that it can be safely negated or stored."""
    return condition.eqNullSafe(True)


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality, where null equals only null."""
    return ~equal_null(left, right)


def null_safe_isin(column: str, values: Collection[date | int | None]) -> Column:
    """Test whether `column` is one of the given dates or integers. Unlike `isin`, None matches null."""
    literals = [_to_sql_literal(value) for value in sorted(set(values) - {None})]
    in_values = (
        expr(f"`{column}` IN ({', '.join(literals)})") if literals else lit(False)
    )
    return in_values | isnull(column) if None in values else in_values


def _to_sql_literal(value: date | int) -> str:
    return f"DATE '{value}'" if isinstance(value, date) else f"{value:d}"
