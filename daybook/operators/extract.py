"""Select the feed rows that a run has to process.

A row belongs to a window if its business date or its ingestion date falls in it. The second
condition catches late-arriving events, whose business date earlier runs have already processed.
"""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    date_add,
    explode,
    lit,
    ltrim,
    trim,
)

from daybook.dates import ONE_DAY, DateRange, Dates
from daybook.functions.arrival import ingestion_date, lag_days
from daybook.functions.columns import null_safe_isin, is_true
from daybook.operators.normalize import is_string_column, typed, typed_value
from daybook.schema import ARCHIVE_PARTITION


def in_window(feed: DataFrame, window: DateRange) -> Column:
    """Return a predicate for `feed` rows whose business or ingestion date is in the window."""
    return _date_range_predicate(feed, window, "business_date", "ingested_at")


def extract_window(feed: DataFrame, window: DateRange) -> DataFrame:
    """Return the typed rows whose business or ingestion date is in the window, each row once."""
    if ARCHIVE_PARTITION not in feed.columns:
        return typed(feed.filter(in_window(feed, window)))
    # Each predicate alone lets Spark prune most of the archive; combined with OR, neither would.
    ingestion_only = filter_by_ingestion_window(feed, window).filter(
        ~is_true(window.covers("business_date"))
    )
    return filter_by_business_window(feed, window).unionByName(ingestion_only)


def filter_by_business_window(feed: DataFrame, window: DateRange) -> DataFrame:
    """Return the typed rows whose business date is in the window."""
    return typed(feed.filter(_date_range_predicate(feed, window, "business_date")))


def filter_by_business_dates(feed: DataFrame, dates: Dates) -> DataFrame:
    """Return the typed rows whose business date is in `dates`."""
    if not is_string_column(feed, "business_date"):
        return typed(feed.filter(null_safe_isin("business_date", dates)))
    # Dates have only one valid format, so comparing strings avoids parsing every row.
    predicate = trim("business_date").isin([str(day) for day in dates if day])
    if None in dates:
        predicate |= typed_value(feed, "business_date").isNull()
    return typed(feed.filter(predicate))


def filter_by_ingestion_window(feed: DataFrame, window: DateRange) -> DataFrame:
    """Return the typed rows whose ingestion date is in the window."""
    return typed(feed.filter(_date_range_predicate(feed, window, "ingested_at")))


def filter_ingested_before(feed: DataFrame, cutoff: date) -> DataFrame:
    """Return the rows ingested before `cutoff`, leaving column types unchanged."""
    return feed.filter(
        _date_range_predicate(
            feed, DateRange(date.min, cutoff - ONE_DAY), "ingested_at"
        )
    )


def extract_window_with_flags(feed: DataFrame, window: DateRange) -> DataFrame:
    """Return the window's rows with flags for matching by business date and by ingestion date."""
    return extract_window(feed, window).withColumns(
        {
            "by_business_date": is_true(window.covers("business_date")),
            "by_ingestion_date": is_true(window.covers(ingestion_date())),
        }
    )


def late_rows(feed: DataFrame, window: DateRange) -> DataFrame:
    """Return the rows that match the window only by ingestion date, with `days_late` added."""
    return (
        filter_by_ingestion_window(feed, window)
        .filter(~is_true(window.covers("business_date")))
        .withColumn("days_late", lag_days())
    )


def extract_runs(
    feed: DataFrame, run_dates: DateRange, lookback_days: int
) -> DataFrame:
    """Extract many runs in one scan, returning each typed row once per matching `run_date`.

    Run dates are derived from each row and exploded, so no join against the calendar is needed.
    """
    candidate_dates = (
        date_add(day, offset)
        for day in (col("business_date"), ingestion_date())
        for offset in range(lookback_days + 1)
    )
    return (
        extract_window(feed, run_dates.reaching_back(lookback_days))
        .select(explode(array_distinct(array(*candidate_dates))).alias("run_date"), "*")
        .filter(run_dates.covers("run_date"))
    )


def _date_range_predicate(feed: DataFrame, window: DateRange, *columns: str) -> Column:
    """Build a pushdown-friendly predicate that any of the columns has a date in the window.

    Spark pushes down a disjunction only if the source can evaluate all of it. So the pushable
    part is a separate predicate, placed before the exact one.
    """
    pushdown, exact = zip(
        *(_build_column_predicates(feed, window, column) for column in columns),
        strict=True,
    )
    return reduce(operator.or_, pushdown) & reduce(operator.or_, exact)


def _build_column_predicates(
    feed: DataFrame, window: DateRange, column: str
) -> tuple[Column, Column]:
    if column == "ingested_at" and ARCHIVE_PARTITION in feed.columns:
        return lit(True), window.covers(ARCHIVE_PARTITION)
    if not is_string_column(feed, column):
        return lit(True), window.covers(col(column).cast("date"))
    # ISO strings sort chronologically, and '!' sorts directly after the space that may follow
    # the date. So only the rows in the range have to be parsed.
    text = col(column)
    bounds = (f"{window.first}", f"{window.last}!")
    pushdown = text.between(*bounds) | text.startswith(" ")
    return (
        pushdown,
        ltrim(text).between(*bounds) & typed_value(feed, column).isNotNull(),
    )
