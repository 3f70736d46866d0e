"""Determine what to recompute when events arrive late or are corrected.

A window's rows give only partial totals for a late date, and do not reveal a corrected event's
previous business date. So the affected dates are found first, and then each is recomputed from
every version of every event that ever had that business date. Both steps filter the feed by event
id before the shuffle, which avoids shuffling years of unaffected history.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, equal_null, isnotnull, when

from daybook.dates import DateRange, Dates, collect_distinct_dates
from daybook.functions.arrival import ingestion_date
from daybook.functions.columns import date_literal, null_safe_isin, is_true
from daybook.operators.consolidate import latest_events, order_states
from daybook.operators.extract import (
    filter_by_business_dates,
    extract_window,
    in_window,
)
from daybook.operators.joins import prefilter_by_ids
from daybook.operators.normalize import typed
from daybook.operators.skew import SkewAwareGroups


def find_affected_dates(
    feed: DataFrame, window: DateRange, *, follow_anonymous: bool = False
) -> set[date | None]:
    """Return the business dates of the window's rows and of all rows sharing an event id with them.

    None represents rows without a parseable date. The result is empty if the window has no rows.

    Rows with a null event id count as versions of one event, so one in the window supersedes the
    latest earlier one even though no id links them. `follow_anonymous` adds that row's date.
    """
    candidates = prefilter_by_ids(feed, extract_window(feed, window), "event_id")
    earlier_arrival = when(
        ingestion_date() < date_literal(window.first), col("ingested_at")
    )
    # One row per event and date bounds each window partition, however often an event is re-sent.
    event_dates = (
        typed(candidates.withColumn("in_window", in_window(feed, window)))
        .groupBy("event_id", "business_date")
        .agg(
            bool_or("in_window").alias("in_window"),
            F.max(earlier_arrival).alias("sent_before"),
        )
    )
    by_event = Window.partitionBy("event_id")
    is_linked = isnotnull("event_id") | col("in_window")
    if follow_anonymous:
        is_linked |= equal_null("sent_before", F.max("sent_before").over(by_event))
    is_affected = bool_or("in_window").over(by_event) & is_linked
    return collect_distinct_dates(
        event_dates.withColumn("affected", is_affected).filter("affected")
    )


def find_dates_to_repair(
    feed: DataFrame, window: DateRange, *, follow_anonymous: bool = True
) -> set[date | None]:
    """Return the affected dates plus the window's dates, or an empty set if it has no rows."""
    dates = find_affected_dates(feed, window, follow_anonymous=follow_anonymous)
    return dates.union(window.days()) if dates else dates


def filter_feed_for_dates(feed: DataFrame, dates: Dates) -> DataFrame:
    """Prefilter the feed, keeping at least all versions of events that ever had one of `dates`."""
    return prefilter_by_ids(feed, filter_by_business_dates(feed, dates), "event_id")


def detail_of_dates(feed: DataFrame, dates: Dates) -> DataFrame:
    """Return the latest order states on the given dates without consolidating the whole feed."""
    events = latest_events(filter_feed_for_dates(feed, dates))
    return order_states(events.filter(null_safe_isin("business_date", dates)))


def get_event_versions_for_dates(feed: DataFrame, dates: Dates) -> DataFrame:
    """Return the rows on `dates` (flagged `on_affected_date`) and their events' other versions."""
    df = typed(feed).withColumn(
        "on_affected_date", is_true(null_safe_isin("business_date", dates))
    )
    affected = df.filter("on_affected_date")
    candidates = df.filter("NOT on_affected_date AND event_id IS NOT NULL")
    other_versions = SkewAwareGroups(feed, ["event_id"]).join(
        prefilter_by_ids(candidates, affected, "event_id"),
        affected.select("event_id").distinct(),
        "left_semi",
    )
    return affected.unionByName(other_versions)
