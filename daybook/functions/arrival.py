"""Expressions for the ingestion time, arrival lag and channel of typed feed rows."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    floor,
    lit,
    make_dt_interval,
    substring_index,
)

from daybook.functions.columns import ColumnOrName, as_column


def ingestion_date() -> Column:
    """Return the date on which the row was ingested."""
    return col("ingested_at").cast("date")


def lag_days() -> Column:
    """Return the days from business date to ingestion date; negative for future-dated rows."""
    return datediff(ingestion_date(), "business_date")


def channel() -> Column:
    """Extract the sales channel, which is the part of `source_file` before the first hyphen."""
    return substring_index("source_file", "-", 1)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole seconds between two `timestamp_ntz` values, regardless of session time zone."""
    return (as_column(end) - as_column(start)).cast("bigint")


def time_bucket_start(timestamp: ColumnOrName, minutes: int) -> Column:
    """Floor `timestamp` to the start of its `minutes`-long bucket, counting from midnight.

    `date_trunc` would convert through the session time zone and shift times in a DST gap.
    """
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    bucket_index = floor(seconds_between(midnight, timestamp) / (minutes * 60)).cast(
        "int"
    )
    return midnight + make_dt_interval(mins=lit(minutes)) * bucket_index
