"""Tests for shuffle volume and task counts. All feeds are synthetic."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from daybook.databases.sqlite import SqliteDatabase
from daybook.dates import DateRange
from daybook.operators import joins
from daybook.operators.consolidate import latest_events, latest_orders
from daybook.operators.sizing import TASK_ROWS_SETTING
from daybook.plans import backfill, daily
from daybook.reports.monitoring import compute_run_funnel
from daybook.reports.quality import build_file_scorecard
from daybook.reports.sales import compute_period_rollup
from daybook.schema import RUN_LOG_SCHEMA
from daybook.sinks.event_store import EventStore
from daybook.sinks.targets import DetailTable, SummaryTable, Targets
from tests.helpers import (
    april,
    row_multiset,
    list_parquet_files,
    make_event,
    make_feed,
    date_fields,
    get_physical_plan,
    settings,
    make_df,
    values,
)

ROWS = 4000
HISTORY = [
    make_event(event_id, customer_id=event_id, **date_fields(1 + event_id % 10))
    for event_id in range(ROWS)
]


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("volume") / "feed")
    make_feed(spark, *HISTORY).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def small_tasks(spark) -> Iterator[None]:
    with settings(spark, {TASK_ROWS_SETTING: "400"}):
        yield


@contextmanager
def shuffling_at_most(spark: SparkSession, max_rows: float) -> Iterator[None]:
    """Assert that jobs started in the block write at most `max_rows` shuffle records in total."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Spark evicts skipped stages from the status store first; they write no shuffle records.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    assert stage_ids
    assert (
        sum(
            status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in stage_ids
        )
        <= max_rows
    )


@pytest.mark.usefixtures("small_tasks")
def test_scorecard_task_count_scales_with_row_count(feed):
    for df, expected_tasks in ((feed, 11), (feed.union(feed), 21)):
        scorecard_df = build_file_scorecard(df)
        assert f", {expected_tasks}), REPARTITION_BY_NUM" in get_physical_plan(
            scorecard_df
        )
        assert values(scorecard_df, "event_count", "resent_rows") == row_multiset(
            (ROWS, 0)
        )


@pytest.mark.usefixtures("small_tasks")
def test_backfill_does_not_reshuffle_rows_for_each_run(spark, feed):
    with shuffling_at_most(spark, 8 * ROWS):
        summaries_df = backfill.build_run_summaries(
            feed, DateRange(april(1), april(20)), lookback_days=6
        )
        actual = values(summaries_df, "orders_count", "customers_count", "total_amount")
    assert actual == {(400, 400, 4000.0): 10 * 7}


def test_prefilter_with_sparse_ids_excludes_adjacent_ids(spark):
    df = spark.range(-5000, 5000)
    ids_df = df.filter("id % 13 = 0")
    assert values(joins.prefilter_by_ids(df, ids_df, "id")) == values(ids_df)


def test_filter_bit_collisions_cause_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(joins, "_FILTER_BITS", 4096)
    df = spark.range(-5000, 5000).selectExpr("nullif(id, 99) AS id")
    ids_df = df.filter("id % 13 = 1 OR id IS NULL")
    candidates, unmatched = map(values, joins.split_by_ids(df, ids_df, "id"))
    assert values(ids_df) < candidates and candidates + unmatched == values(df)
    assert (
        values(ids_df) <= values(joins.prefilter_by_ids(df, ids_df, "id")) <= candidates
    )


def test_store_read_shuffles_only_updated_events(spark, tmp_path, feed):
    store = EventStore(spark, str(tmp_path))
    store.merge(feed, "history")
    store.merge(
        make_feed(spark, *(row | date_fields(11) for row in HISTORY[::40])),
        "corrections",
    )
    with shuffling_at_most(spark, ROWS / 10):
        date_counts = values(store.events(), "business_date")
    assert (date_counts.total(), date_counts[april(1)], date_counts[april(11)]) == (
        ROWS,
        300,
        100,
    )


@pytest.mark.usefixtures("small_tasks")
def test_large_initial_load_writes_bounded_files_with_contiguous_event_ids(
    spark, tmp_path, feed
):
    EventStore(spark, str(tmp_path)).merge(feed, "history")
    ids_per_file = sorted(
        pq.read_table(file)["event_id"].to_pylist()
        for file in list_parquet_files(tmp_path)
    )
    assert max(map(len, ids_per_file)) <= 600
    assert [event_id for event_ids in ids_per_file for event_id in event_ids] == list(
        range(ROWS)
    )


@pytest.mark.usefixtures("small_tasks")
def test_multi_bucket_initial_load_shuffles_once(spark, tmp_path, feed):
    df = feed.withColumn("event_id", feed.event_id * 10**5)
    store = EventStore(spark, str(tmp_path))
    with shuffling_at_most(spark, 1.1 * ROWS):
        store.merge(df, "history")
    assert len(list(tmp_path.glob("bucket=*"))) == 12
    assert values(store.events()) == values(latest_events(df))


@pytest.mark.usefixtures("small_tasks", "tiny_slices")
def test_large_initial_load_keeps_latest_version_of_skewed_event_ids(spark, tmp_path):
    skewed_events = [
        row | {"event_id": event_id} for event_id in (7, None) for row in HISTORY[:1000]
    ]
    df = make_feed(spark, *skewed_events, *HISTORY, *HISTORY[::9])
    store = EventStore(spark, str(tmp_path))
    store.merge(df, "history")
    assert values(store.events()) == values(latest_events(df))
    assert values(store.outcome("history"), "merge_action") == {"inserted": ROWS + 1}


@pytest.mark.usefixtures("small_tasks")
def test_detail_load_shuffles_once_per_stage(spark, tmp_path, feed):
    detail = DetailTable(spark, f"{tmp_path}/detail")
    with shuffling_at_most(spark, 2.1 * ROWS):
        EventStore(spark, f"{tmp_path}/events", Targets(detail=detail)).merge(
            feed, "history"
        )
    assert values(detail.read()) == values(latest_orders(feed))
    assert len(list_parquet_files(tmp_path / "detail")) <= 20


@pytest.mark.usefixtures("small_tasks", "tiny_slices")
def test_detail_load_handles_skewed_order_id_and_null_keys(spark, tmp_path):
    skewed_events = [row | {"order_id": 7} | date_fields(1) for row in HISTORY[:2000]]
    null_key_events = [
        make_event(None),
        make_event(-1, order_id=None),
        make_event(-2, business_date=None),
    ]
    df = make_feed(spark, *skewed_events, *HISTORY[2000:], *null_key_events)
    detail = DetailTable(spark, f"{tmp_path}/detail")
    EventStore(spark, f"{tmp_path}/events", Targets(detail=detail)).merge(df, "history")
    assert values(detail.read()) == values(latest_orders(df))


@pytest.mark.usefixtures("small_tasks")
def test_sparse_corrections_to_both_tables_shuffle_only_affected_dates(
    spark, tmp_path, feed
):
    targets = Targets.under(spark, str(tmp_path))
    store = EventStore(spark, f"{tmp_path}/events", targets)
    store.merge(feed, "history")
    # Both versions of an event are shuffled on merge and on read; the latest goes to both tables.
    with shuffling_at_most(spark, 6.2 * len(HISTORY[::10])):
        store.merge(
            make_feed(spark, *(row | date_fields(11) for row in HISTORY[::10])),
            "corrections",
        )
    expected = row_multiset(*((april(day), 400) for day in range(2, 12)))
    assert values(targets.summary.read(), "business_date", "orders_count") == expected


@pytest.mark.usefixtures("small_tasks")
def test_rollup_task_count_scales_with_row_count(feed):
    task_counts = []
    for df in (feed, feed.union(feed)):
        rollup_df = compute_period_rollup(latest_orders(df))
        grouping_tasks, ordering_tasks = re.findall(
            r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(rollup_df)
        )
        task_counts.append(min(int(grouping_tasks), int(ordering_tasks)))
        grand_total_df = rollup_df.filter("grain = 'all' AND status IS NULL")
        assert values(grand_total_df) == row_multiset(
            ("all", None, None, ROWS, ROWS, 10.0 * ROWS)
        )
    assert task_counts[1] >= 2 * task_counts[0] - 1


@pytest.mark.usefixtures("small_tasks")
def test_large_feed_loads_into_database_without_shuffle(spark, tmp_path, feed):
    database = SqliteDatabase(spark, f"{tmp_path}/source.db")
    with shuffling_at_most(spark, 0):
        database.create_from(feed, "feed")
    assert values(database.read("feed", feed.schema)) == values(feed)


@pytest.mark.usefixtures("small_tasks")
def test_rebuild_shuffles_once_per_stage(spark, tmp_path, feed):
    detail = DetailTable(spark, str(tmp_path))
    with shuffling_at_most(spark, 2.1 * ROWS):
        daily.rebuild(feed, Targets(detail=detail))
    assert values(detail.read()) == values(latest_orders(feed))


def test_summary_load_does_not_deduplicate_stored_events_again(spark, tmp_path, feed):
    summary = SummaryTable(spark, f"{tmp_path}/summary")
    with shuffling_at_most(spark, 3.1 * ROWS):
        EventStore(spark, f"{tmp_path}/events", Targets(summary=summary)).merge(
            feed, "history"
        )
    assert values(summary.read(), "orders_count", "customers_count") == {(400, 400): 10}


@pytest.mark.usefixtures("small_tasks")
def test_summary_only_load_limits_rows_per_task(spark, tmp_path, monkeypatch, feed):
    summary = SummaryTable(spark, f"{tmp_path}/summary")
    plans = []

    def capture_plan_and_replace(summary_df, dates):
        plans.append(get_physical_plan(summary_df))
        return SummaryTable.replace(summary, summary_df, dates)

    monkeypatch.setattr(summary, "replace", capture_plan_and_replace)
    store = EventStore(spark, f"{tmp_path}/events", Targets(summary=summary))
    store.merge(feed, "history")
    assert re.search(r"rangepartitioning\(business_date.*order_id.*, 11\)", plans[0])
    store.merge(
        make_feed(spark, *(row | date_fields(11) for row in HISTORY[::10])),
        "corrections",
    )
    expected = row_multiset(
        *((april(day), "paid", 400, 400, 4000.0) for day in range(2, 12))
    )
    assert values(summary.read()) == expected


def test_incremental_merge_shuffles_once_and_leaves_nothing_cached(
    spark, tmp_path, feed
):
    store = EventStore(spark, str(tmp_path))
    store.merge(make_feed(spark, make_event(-1)), "first")
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with shuffling_at_most(spark, 1.1 * ROWS):
        store.merge(feed, "second")
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    assert values(store.events(), "event_id") == row_multiset(*range(-1, ROWS))


def test_funnel_does_not_reshuffle_rows_for_each_attempt(spark, feed):
    resent_event = HISTORY[9] | date_fields(10, arriving=12)
    order_update = make_event(-1, order_id=19, **date_fields(10, arriving=12))
    start_times = [datetime(2026, 4, 11 + i % 2, 12) for i in range(70)]
    attempts = [
        (i, april(10), 9, "manual", 1, run_ts, run_ts, "success")
        for i, run_ts in enumerate(start_times)
    ]
    df = feed.union(make_feed(spark, resent_event, order_update))
    run_log_df = make_df(spark, RUN_LOG_SCHEMA, attempts)
    with shuffling_at_most(spark, 5 * ROWS):
        actual = values(compute_run_funnel(df, run_log_df))
    expected_counts = [(ROWS, 0, ROWS, ROWS), (ROWS + 2, 0, ROWS + 1, ROWS)]
    assert actual == row_multiset(
        *((i, april(10), *expected_counts[i % 2]) for i in range(70))
    )


@pytest.mark.usefixtures("tiny_slices")
def test_funnel_counts_all_events_for_skewed_order_id(spark):
    df = make_feed(
        spark, *(make_event(event_id, order_id=7) for event_id in range(200))
    )
    run_ts = datetime(2026, 4, 11)
    run_log_df = make_df(
        spark,
        RUN_LOG_SCHEMA,
        [(1, april(10), 2, "manual", 1, run_ts, run_ts, "success")],
    )
    assert values(compute_run_funnel(df, run_log_df)) == row_multiset(
        (1, april(10), 200, 0, 200, 1)
    )
