"""Tests for incremental extraction. The malformed dates and timestamps are synthetic."""

import pytest
from pyspark.sql.functions import col

from daybook.dates import DateRange
from daybook.operators import extract
from daybook.operators.normalize import typed
from daybook.queries import dataset
from daybook.schema import FEED_COLUMNS
from daybook.sinks.append_only import FeedArchive
from daybook.sources.tables import read_any_feed
from tests.helpers import (
    april,
    row_multiset,
    make_event,
    make_feed,
    date_fields,
    get_physical_plan,
    values,
)

WINDOW = DateRange.lookback(april(11))
parametrize_raw_and_typed = pytest.mark.parametrize(
    "form", [lambda df: df, typed], ids=["raw", "typed"]
)


@parametrize_raw_and_typed
def test_window_bounds_are_inclusive_to_the_second(spark, form):
    timestamps = ["2026-04-08 23:59:59", "2026-04-09 00:00:00", "2026-04-11 23:59:59"]
    timestamps += [
        "2026-04-12 00:00:00",
        "  2026-04-10 08:00:00 ",
        " 2026-04-12 08:00:00",
    ]
    rows = (
        make_event(i, business_date=None, ingested_at=ts)
        for i, ts in enumerate(timestamps)
    )
    actual_df = extract.extract_window(form(make_feed(spark, *rows)), WINDOW)
    assert values(actual_df, "event_id") == row_multiset(1, 2, 4)


@parametrize_raw_and_typed
def test_extracts_rows_matching_either_date_once_and_keeps_duplicates(spark, form):
    feed_df = make_feed(
        spark,
        make_event(1, **date_fields(10)),
        make_event(1, **date_fields(10)),
        make_event(2, **date_fields(10, arriving=20)),
        make_event(3, **date_fields(1, arriving=10)),
        make_event(4, **date_fields(1)),
        make_event(5, ingested_at="2026-04-10 25:00:00"),
    )
    actual_df = extract.extract_window_with_flags(form(feed_df), WINDOW)
    assert values(
        actual_df, "event_id", "by_business_date", "by_ingestion_date"
    ) == row_multiset(
        (1, True, True),
        (1, True, True),
        (2, True, False),
        (3, False, True),
        (5, True, False),
    )


@parametrize_raw_and_typed
def test_malformed_business_dates_are_treated_as_null(spark, form):
    raw_dates = [" 2026-04-10 ", "2026-04-10x", None, "2026-04-11"]
    feed_df = form(
        make_feed(
            spark,
            *(make_event(i, business_date=text) for i, text in enumerate(raw_dates))
        )
    )
    assert values(
        extract.filter_by_business_dates(feed_df, {april(10)}), "event_id"
    ) == row_multiset(0)
    assert values(
        extract.filter_by_business_dates(feed_df, {None, april(11)}), "event_id"
    ) == row_multiset(1, 2, 3)
    assert extract.filter_by_business_dates(feed_df, set()).isEmpty()


def test_late_rows_include_future_and_null_business_dates(spark):
    feed_df = make_feed(
        spark,
        make_event(1, **date_fields(9, arriving=11)),
        make_event(2, **date_fields(1, arriving=10)),
        make_event(3, **date_fields(15, arriving=10)),
        make_event(4, business_date=""),
    )
    actual_df = extract.late_rows(feed_df, WINDOW)
    assert values(actual_df, "event_id", "days_late") == row_multiset(
        (2, 9), (3, -5), (4, None)
    )


@pytest.mark.parametrize("lookback", [0, 3])
def test_multi_run_extract_matches_individual_runs(spark, hostile_dir, lookback):
    feed_df = dataset.feed(spark, str(hostile_dir))
    run_dates = DateRange(april(8), april(10))
    all_runs_df = extract.extract_runs(feed_df, run_dates, lookback)
    for day in run_dates.days():
        single_run_df = extract.extract_window(
            feed_df, DateRange.lookback(day, lookback)
        )
        assert values(
            all_runs_df.filter(col("run_date") == day).drop("run_date")
        ) == values(single_run_df)


def test_window_filter_is_pushed_down_without_shuffle(spark, hostile_dir):
    plan = get_physical_plan(
        extract.extract_window(dataset.feed(spark, str(hostile_dir)), WINDOW)
    )
    assert "GreaterThanOrEqual(business_date,2026-04-09)" in plan
    assert "Exchange" not in plan


def test_archive_extract_matches_feed_and_prunes_partitions(
    spark, hostile_dir, tmp_path
):
    feed_df = dataset.feed(spark, str(hostile_dir))
    FeedArchive(spark, str(tmp_path)).append(feed_df, "history")
    actual_df = extract.extract_window(read_any_feed(spark, str(tmp_path)), WINDOW)
    assert values(actual_df, *FEED_COLUMNS) == values(
        extract.extract_window(feed_df, WINDOW)
    )
    assert "PartitionFilters: [isnotnull(ingestion_date" in get_physical_plan(actual_df)
    assert "GreaterThanOrEqual(business_date,2026-04-09)" in get_physical_plan(
        actual_df
    )
