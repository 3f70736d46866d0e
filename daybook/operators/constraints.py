"""Unique key and not-null constraints for the summary table. Parquet enforces neither."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    count,
    isnotnull,
    isnull,
    when,
)

from daybook.schema import SUMMARY_SCHEMA, SUMMARY_KEY


class ConstraintError(ValueError):
    """Raised when rows to be written violate a unique key or not-null constraint."""


def satisfies_not_null() -> Column:
    """Return a predicate for summary rows that satisfy the not-null constraints."""
    return reduce(operator.and_, map(isnotnull, SUMMARY_SCHEMA.names))


def null_violations() -> Column:
    """Return an array of a summary row's not-null violations, such as 'null_status'."""
    violations = (
        when(isnull(column), f"null_{column}") for column in SUMMARY_SCHEMA.names
    )
    return array_compact(array(*violations))


def filter_valid_rows(summary: DataFrame) -> DataFrame:
    """Return the summary rows that satisfy the not-null constraints."""
    return summary.filter(satisfies_not_null())


def filter_rejected_rows(summary: DataFrame) -> DataFrame:
    """Return the summary rows with nulls, listing the failed constraints in `violations`."""
    return summary.filter(~satisfies_not_null()).withColumn(
        "violations", null_violations()
    )


def enforce_constraints(df: DataFrame) -> None:
    """Raise `ConstraintError`, naming one offending key, if any row violates a constraint."""
    violation = (
        df.groupBy(*SUMMARY_KEY)
        .agg(
            count("*").alias("copies"), bool_and(satisfies_not_null()).alias("complete")
        )
        .filter("copies > 1 OR NOT complete")
        .first()
    )
    if violation:
        reason = (
            f"is offered {violation.copies} times"
            if violation.complete
            else "has a null"
        )
        raise ConstraintError(
            f"key ({violation.business_date}, {violation.status!r}) {reason}"
        )
