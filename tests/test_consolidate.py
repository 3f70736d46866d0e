"""Test two-stage deduplication, summary aggregation and detection of dates affected by late events."""

import random

import pytest

from daybook.dates import DateRange
from daybook.functions.columns import null_safe_isin
from daybook.operators import constraints
from daybook.operators.closure import find_affected_dates, detail_of_dates
from daybook.operators.consolidate import latest_events, latest_orders
from daybook.operators.summary import summarize
from daybook.queries import dataset
from daybook.schema import SUMMARY_SCHEMA
from tests.helpers import (
    april,
    row_multiset,
    make_event,
    make_feed,
    date_fields,
    get_physical_plan,
    make_df,
    values,
)
from tests.hostile_tables import feed_rows

WINDOW = DateRange.lookback(april(11))


def test_later_event_replaces_order_state(spark):
    feed = make_feed(
        spark,
        make_event(1, order_id=7, status="pending", ingested_at="2026-04-10 08:00:00"),
        make_event(2, order_id=7, status="paid", ingested_at="2026-04-10 09:00:00"),
    )
    assert values(summarize(latest_orders(feed))) == row_multiset(
        (april(10), "paid", 1, 1, 10.0)
    )


def test_keeps_latest_event_version_and_ranks_null_timestamps_last(spark):
    feed = make_feed(
        spark,
        make_event(1, amount=3.0, ingested_at=None),
        make_event(1, amount=1.0, **date_fields(10, arriving=11)),
        make_event(1, amount=2.0),
    )
    assert values(latest_events(feed), "amount") == row_multiset(1.0)


def test_breaks_ties_by_greatest_source_file_and_event_id(spark):
    feed = make_feed(
        spark,
        make_event(1, order_id=7, source_file="z"),
        make_event(2, order_id=7, source_file="a", amount=99.0),
        make_event(2, order_id=7, source_file="b", amount=1.0),
    )
    assert values(
        latest_orders(feed), "event_id", "source_file", "amount"
    ) == row_multiset((2, "b", 1.0))


def test_corrected_event_is_excluded_from_its_previous_business_date(spark):
    feed = make_feed(
        spark,
        make_event(1, order_id=7, **date_fields(5)),
        make_event(2, order_id=7, **date_fields(5, arriving=6)),
        make_event(2, order_id=7, **date_fields(7)),
    )
    actual = values(latest_orders(feed), "business_date", "event_id")
    assert actual == row_multiset((april(5), 1), (april(7), 2))


def test_latest_orders_is_idempotent_and_ignores_row_order_and_duplicates(spark):
    rows = feed_rows(400, seed=1)
    detail = latest_orders(make_feed(spark, *rows))
    shuffled = make_feed(spark, *random.Random(2).sample(rows * 2, 2 * len(rows)))
    assert (
        values(latest_orders(shuffled))
        == values(detail)
        == values(latest_orders(detail))
    )


def test_both_stages_reduce_hot_keys_before_shuffle(spark, hostile_dir):
    plan = get_physical_plan(dataset.detail(spark, str(hostile_dir)))
    assert plan.count("Exchange") == 2
    assert plan.count("row_number(), 1, Partial") == 2


def test_summary_skips_null_inputs_and_rejects_groups_with_null_keys_or_totals(spark):
    feed = make_feed(
        spark,
        make_event(1, order_id=None, customer_id=None),
        make_event(2, amount=float("nan")),
        make_event(3),
        make_event(4, status="draft", amount=None),
        make_event(5, status=None, business_date=None),
    )
    summary_df = summarize(latest_orders(feed))
    assert values(constraints.filter_valid_rows(summary_df)) == row_multiset(
        (april(10), "paid", 2, 1, 20.0)
    )
    assert dict(
        constraints.filter_rejected_rows(summary_df)
        .select("status", "violations")
        .collect()
    ) == {
        "draft": ["null_total_amount"],
        None: ["null_business_date", "null_status"],
    }


@pytest.mark.parametrize(
    ("status", "message"), [("paid", "offered 2 times"), (None, "has a null")]
)
def test_enforce_constraints_reports_violated_constraint(spark, status, message):
    df = make_df(
        spark,
        SUMMARY_SCHEMA,
        [(april(1), "paid", 1, 1, 1.0), (april(1), status, 2, 2, 2.0)],
    )
    with pytest.raises(constraints.ConstraintError, match=message):
        constraints.enforce_constraints(df)


def test_affected_dates_include_late_rows_and_previous_dates_of_corrected_events(spark):
    feed = make_feed(
        spark,
        make_event(1, **date_fields(1)),
        make_event(2, **date_fields(2, arriving=10)),
        make_event(3, **date_fields(3)),
        make_event(3, **date_fields(10)),
        make_event(4, business_date=None),
    )
    assert find_affected_dates(feed, WINDOW) == {april(2), april(3), april(10), None}


def test_null_id_row_supersedes_only_the_latest_prior_null_id_row(spark):
    feed = make_feed(
        spark,
        make_event(None, **date_fields(1)),
        make_event(None, **date_fields(2)),
        make_event(None, **date_fields(10)),
    )
    assert find_affected_dates(feed, WINDOW) == {april(10)}
    assert find_affected_dates(feed, WINDOW, follow_anonymous=True) == {
        april(2),
        april(10),
    }


@pytest.mark.parametrize("dates", [{april(5)}, {None, april(9), april(30)}])
def test_detail_of_dates_matches_full_detail_filtered_by_date(
    spark, hostile_dir, dates
):
    feed = dataset.feed(spark, str(hostile_dir))
    expected = latest_orders(feed).filter(null_safe_isin("business_date", dates))
    assert values(detail_of_dates(feed, dates)) == values(expected)
