"""Normalize the feed's column types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from daybook.functions.parsing import finite_or_null, strict_date, strict_timestamp

TEXT_PARSERS = {"business_date": strict_date, "ingested_at": strict_timestamp}


def is_string_column(feed: DataFrame, column: str) -> bool:
    """Return whether the column still holds raw, unparsed strings."""
    return isinstance(feed.schema[column].dataType, StringType)


def typed_value(feed: DataFrame, column: str) -> Column:
    """Return the business date or ingestion time column, parsing it if it is still a string."""
    return (
        TEXT_PARSERS[column](column) if is_string_column(feed, column) else col(column)
    )


def typed(feed: DataFrame) -> DataFrame:
    """Parse date and timestamp strings. Unparseable values become null; no rows are dropped.

    Non-finite amounts become null too. The function is idempotent, so operators that take a feed
    accept it either raw or typed.
    """
    parsed_columns = {column: typed_value(feed, column) for column in TEXT_PARSERS}
    return feed.withColumns(parsed_columns | {"amount": finite_or_null("amount")})
