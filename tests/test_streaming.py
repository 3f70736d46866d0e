"""Streaming results must not depend on arrival order, batch boundaries or mid-batch failures."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import monotonically_increasing_id

from daybook.queries import dataset, streams
from daybook.schema import MESSAGES_SCHEMA
from daybook.sinks.ledger import Ledger
from daybook.streaming.ingestion import HourlyIngestion, LateDateTracker
from daybook.streaming.landing import MessageLanding
from daybook.streaming.orders import EventDedup, LiveDetail, LiveSummary
from daybook.streaming.payments import PaymentTimeouts
from daybook.streaming.sessions import DeliverySessions
from tests.helpers import (
    assert_matches_sql,
    row_multiset,
    make_event,
    fail_once,
    make_feed,
    values,
)

EXPECTED_SQL_BY_JOB = {
    EventDedup: streams.STREAM_EVENT_DEDUP_SQL,
    LiveSummary: streams.STREAM_ORDERS_ANALYTICS_SQL,
    LiveDetail: streams.STREAM_LATEST_ORDERS_SQL,
    HourlyIngestion: streams.STREAM_HOURLY_INGESTION_SQL,
    LateDateTracker: streams.STREAM_LATE_DATES_SQL,
    PaymentTimeouts: streams.STREAM_PAYMENT_TIMEOUTS_SQL,
    DeliverySessions: streams.STREAM_DELIVERY_SESSIONS_SQL,
    MessageLanding: streams.STREAM_MESSAGE_LANDING_SQL,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends input rows, runs a new job instance and returns its result."""

    def append_and_run(job_type, df):
        df.write.mode("append").parquet(f"{tmp_path}/inbox")
        job = job_type(spark, f"{tmp_path}/job")
        job.drain(f"{tmp_path}/inbox")
        return job.result()

    return append_and_run


def make_event_at(day_and_time: str, **overrides):
    return make_event(1, ingested_at=f"2026-04-{day_and_time}", **overrides)


@pytest.mark.parametrize("job_type", EXPECTED_SQL_BY_JOB)
def test_result_matches_sql_after_out_of_order_arrival_and_failure(
    spark, monkeypatch, hostile_dir, deliver, job_type
):
    read_source = (
        dataset.messages if job_type.source_schema == MESSAGES_SCHEMA else dataset.feed
    )
    df = read_source(spark, str(hostile_dir))
    first_batch, second_batch = (
        df.filter(monotonically_increasing_id() % 2 == parity) for parity in (0, 1)
    )

    deliver(job_type, first_batch)
    fail_once(monkeypatch, Ledger, "record")
    with pytest.raises(StreamingQueryException, match="Outage"):
        deliver(job_type, second_batch)
    assert_matches_sql(
        deliver(job_type, df.limit(0)), EXPECTED_SQL_BY_JOB[job_type], hostile_dir
    )


def test_late_event_merges_sessions_across_weekly_partition_boundary(spark, deliver):
    sessions = deliver(
        DeliverySessions,
        make_feed(spark, make_event_at("08 23:30:00"), make_event_at("09 00:30:00")),
    )
    assert values(sessions, "row_count") == row_multiset(1, 1)
    sessions = deliver(
        DeliverySessions,
        make_feed(spark, make_event_at("09 00:00:00"), make_event_at("09 01:00:01")),
    )
    assert values(sessions, "row_count") == row_multiset(3, 1)


def test_late_events_update_order_outcome(spark, deliver):
    steps = [
        (
            [
                make_event_at("10 08:00:00", status="paid"),
                make_event_at("10 09:00:00", status="pending"),
            ],
            "open",
        ),
        ([make_event_at("09 08:00:00", status="pending")], "paid"),
        ([make_event_at("09 07:59:59", status="pending")], "timed_out"),
    ]
    for rows, outcome in steps:
        assert values(
            deliver(PaymentTimeouts, make_feed(spark, *rows)), "outcome"
        ) == row_multiset(outcome)
