"""Tests for the daily job and recovery from missed, failed or interrupted runs."""

from datetime import datetime
from unittest.mock import Mock

import pytest

from daybook.dates import DateRange
from daybook.operators.consolidate import latest_orders
from daybook.operators.constraints import filter_valid_rows
from daybook.operators.extract import filter_ingested_before
from daybook.operators.summary import summarize
from daybook.plans import backfill, daily, recovery
from daybook.queries.extraction import analytics_closure
from daybook.queries.recovery import daily_run_restart
from daybook.schema import RUN_LOG_SCHEMA, SUMMARY_SCHEMA
from daybook.sinks.ledger import Journal, Ledger
from daybook.sinks.targets import (
    DetailTable,
    LoadResult,
    SummaryTable,
    SummaryTotals,
    Targets,
)
from tests.helpers import (
    Outage,
    april,
    row_multiset,
    list_parquet_files,
    make_event,
    fail_once,
    make_feed,
    date_fields,
    make_df,
    values,
)
from tests.hostile_tables import feed_rows

HISTORY = [
    make_event(1, **date_fields(1)),
    make_event(2, **date_fields(1), status="pending"),
    make_event(3, **date_fields(2)),
]
LATE_ROW = make_event(4, **date_fields(1, arriving=10), amount=5.0)


@pytest.fixture
def targets(spark, tmp_path):
    return Targets.under(spark, str(tmp_path))


def read_totals(targets):
    return values(targets.summary.read(), "business_date", "status", "total_amount")


def assert_targets_match_feed(targets, feed_df):
    assert values(targets.detail.read()) == values(latest_orders(feed_df))
    assert values(targets.summary.read()) == values(
        filter_valid_rows(summarize(latest_orders(feed_df)))
    )


def test_window_run_overwrites_late_key_totals_using_only_late_rows(spark, targets):
    daily.rebuild(make_feed(spark, *HISTORY), targets)
    for _ in range(2):
        daily.run_window(make_feed(spark, *HISTORY, LATE_ROW), targets, april(11))
    assert values(targets.detail.read(), "event_id") == row_multiset(1, 2, 3, 4)
    assert read_totals(targets) == row_multiset(
        (april(1), "paid", 5.0), (april(1), "pending", 10.0), (april(2), "paid", 10.0)
    )


def test_repair_run_fully_recomputes_only_affected_partitions(spark, tmp_path, targets):
    daily.rebuild(make_feed(spark, *HISTORY), targets)
    unaffected_files = {
        path
        for path in list_parquet_files(tmp_path)
        if "2026-04-02" in path.parent.name
    }
    feed_df = make_feed(spark, *HISTORY, LATE_ROW)
    for _ in range(2):
        dates = daily.run_with_repair(feed_df, targets, april(11)).dates
        assert dates == {april(1), april(9), april(10), april(11)}
        assert_targets_match_feed(targets, feed_df)
    assert len(unaffected_files) == 2 and unaffected_files <= list_parquet_files(
        tmp_path
    )


@pytest.mark.parametrize("job", [daily.run_window, daily.run_with_repair])
def test_empty_window_leaves_targets_unchanged(spark, tmp_path, targets, job):
    daily.rebuild(make_feed(spark, make_event(1, **date_fields(10))), targets)
    files_before = list_parquet_files(tmp_path)
    job(make_feed(spark, *HISTORY), targets, april(11))
    assert list_parquet_files(tmp_path) == files_before


@pytest.mark.parametrize("job", [daily.run_window, daily.run_with_repair])
def test_run_reports_load_totals_and_warns_about_quarantined_rows(
    spark, caplog, targets, job
):
    feed_df = make_feed(
        spark, make_event(1), make_event(2), make_event(3, status=None, amount=7.5)
    )
    with caplog.at_level("INFO", logger="daybook"):
        load_result = job(feed_df, targets, april(11)).load
    assert load_result == LoadResult(
        stored=SummaryTotals(1, 2, 20.0), quarantined=SummaryTotals(1, 1, 7.5)
    )
    assert "2026-04-09 to 2026-04-11" in caplog.text and str(load_result) in caplog.text
    [warning] = (
        record.message for record in caplog.records if record.levelname == "WARNING"
    )
    assert "7.50" in warning


def test_dry_run_covers_dates_rewritten_by_repair(spark, tmp_path, targets):
    feed_df = make_feed(
        spark,
        *HISTORY,
        make_event(None, **date_fields(2)),
        make_event(None, **date_fields(10)),
    )
    feed_df.write.parquet(f"{tmp_path}/orders_raw.parquet")
    daily.run_with_repair(feed_df, targets, april(11))
    assert values(targets.summary.read(), "business_date") == row_multiset(
        april(2), april(10)
    )
    assert values(analytics_closure(spark, str(tmp_path))) == values(
        targets.summary.read()
    )


def test_empty_window_is_cleared_when_clear_if_empty_is_set(spark, targets):
    daily.rebuild(
        make_feed(
            spark, make_event(1, **date_fields(10)), make_event(2, **date_fields(1))
        ),
        targets,
    )
    daily.run_window(
        make_feed(spark, *HISTORY), targets, april(11), clear_if_empty=True
    )
    assert read_totals(targets) == row_multiset((april(1), "paid", 10.0))


def test_rebuild_removes_dates_missing_from_feed(spark, targets):
    daily.rebuild(make_feed(spark, *HISTORY), targets)
    daily.rebuild(make_feed(spark, LATE_ROW), targets)
    assert_targets_match_feed(targets, make_feed(spark, LATE_ROW))


def test_catch_up_on_dirty_feed_matches_rebuild(spark, targets):
    feed_df = make_feed(spark, *feed_rows(80, seed=4))
    daily.rebuild(filter_ingested_before(feed_df, april(8)), targets)
    recovery.catch_up_runs(
        feed_df, targets, DateRange(april(8), april(9)), lookback_days=0
    )
    assert_targets_match_feed(targets, filter_ingested_before(feed_df, april(10)))


def test_catch_up_scan_count_does_not_grow_with_run_count(spark, targets):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    feed_df = make_feed(
        spark, *(make_event(day, **date_fields(day)) for day in range(1, 5))
    )
    instrumented_df = feed_df.mapInArrow(count_rows, feed_df.schema)
    recovery.catch_up_runs(instrumented_df, targets, DateRange(april(1), april(1)))
    single_run_row_count = rows_scanned.value
    recovery.catch_up_runs(instrumented_df, targets, DateRange(april(2), april(4)))
    assert 0 < rows_scanned.value - single_run_row_count <= single_run_row_count
    assert_targets_match_feed(targets, feed_df)


def test_retry_recovers_from_failure_between_writes(spark, monkeypatch, targets):
    daily.rebuild(make_feed(spark, *HISTORY), targets)
    feed_df = make_feed(spark, *HISTORY, LATE_ROW)
    fail_once(monkeypatch, SummaryTable, "replace")
    recovery.run_with_retries(
        lambda: daily.run_with_repair(feed_df, targets, april(11)), pause_seconds=0
    )
    assert_targets_match_feed(targets, feed_df)


def test_daily_run_restart_computes_detail_once(spark, tmp_path, monkeypatch):
    make_feed(
        spark, *HISTORY, make_event(4, **date_fields(1, arriving=11))
    ).write.parquet(f"{tmp_path}/orders_raw.parquet")
    detail_spy = Mock(wraps=daily.detail_of_dates)
    monkeypatch.setattr(daily, "detail_of_dates", detail_spy)
    stored_rows = values(daily_run_restart(spark, str(tmp_path)))
    assert stored_rows == row_multiset(
        (april(1), 3, 2, 3, 30.0), (april(2), 1, 1, 1, 10.0)
    )
    assert detail_spy.call_count == 1


class TestRestartableRun:
    """Checkpointed runs with a duplicate late row, null keys and a correction that empties 2 April."""

    @pytest.fixture
    def feed(self, spark, targets):
        daily.rebuild(make_feed(spark, *HISTORY), targets)
        null_key_rows = [
            make_event(None),
            make_event(5, order_id=None),
            make_event(6, business_date=None),
        ]
        return make_feed(
            spark, *HISTORY, LATE_ROW, LATE_ROW, make_event(3), *null_key_rows
        )

    @pytest.fixture
    def run(self, spark, tmp_path, targets):
        def run_job(feed_df, day=11):
            journal = Journal(spark, f"{tmp_path}/progress")
            return recovery.run_with_checkpoint(feed_df, targets, april(day), journal)

        return run_job

    def test_retry_after_detail_write_does_not_read_feed(
        self, monkeypatch, targets, feed, run
    ):
        fail_once(monkeypatch, SummaryTable, "replace")
        with pytest.raises(Outage):
            run(feed)
        result = run(feed.filter("raise_error('the feed was read') IS NULL"))
        assert_targets_match_feed(targets, feed)
        assert result == daily.run_with_repair(feed, targets, april(11))

    @pytest.mark.parametrize("step", [(DetailTable, "replace"), (Journal, "append")])
    def test_failure_before_checkpoint_triggers_full_rerun(
        self, monkeypatch, targets, feed, run, step
    ):
        fail_once(monkeypatch, *step)
        recovery.run_with_retries(lambda: run(feed), pause_seconds=0)
        assert_targets_match_feed(targets, feed)

    def test_rerun_after_success_loads_new_rows(self, spark, targets, feed, run):
        run(make_feed(spark, *HISTORY, LATE_ROW))
        run(feed)
        assert_targets_match_feed(targets, feed)

    def test_later_run_completes_abandoned_run(self, monkeypatch, targets, feed, run):
        fail_once(monkeypatch, SummaryTable, "replace")
        with pytest.raises(Outage):
            run(feed)
        feed = feed.union(
            make_feed(feed.sparkSession, make_event(7, **date_fields(20)))
        )
        run(feed, day=20)
        assert_targets_match_feed(targets, feed)

    def test_empty_window_is_noop(self, tmp_path, feed, run):
        files_before = list_parquet_files(tmp_path)
        assert run(feed.limit(0)) == daily.RunResult()
        assert list_parquet_files(tmp_path) == files_before


@pytest.mark.parametrize(("error", "expected_attempts"), [(Outage, 3), (ValueError, 1)])
def test_job_is_retried_twice_unless_input_is_invalid(error, expected_attempts):
    attempts = []

    def failing_job():
        attempts.append(1)
        raise error

    with pytest.raises(error):
        recovery.run_with_retries(failing_job, pause_seconds=0)
    assert len(attempts) == expected_attempts


def test_resume_loads_failed_and_unattempted_dates_once(spark, tmp_path, targets):
    attempts = [
        (1, "failed"),
        (1, "success"),
        (2, None),
        (4, "success"),
        (5, "running"),
    ]
    run_log_df = make_df(
        spark,
        RUN_LOG_SCHEMA,
        [
            (
                run_id,
                april(day),
                None,
                "scheduled",
                1,
                datetime(2026, 5, 1),
                None,
                state,
            )
            for run_id, (day, state) in enumerate(attempts)
        ],
    )
    feed_df = make_feed(
        spark, *(make_event(day, **date_fields(day)) for day in range(1, 7))
    )
    completed_runs = Ledger(spark, f"{tmp_path}/finished")

    resumed_dates = recovery.resume_runs(
        feed_df, run_log_df, targets, completed_runs, lookback_days=0
    )
    assert resumed_dates == [april(2), april(3), april(5)]
    assert values(targets.summary.read(), "business_date") == row_multiset(
        *resumed_dates
    )

    files_before = list_parquet_files(tmp_path)
    assert (
        recovery.resume_runs(
            feed_df, run_log_df, targets, completed_runs, lookback_days=0
        )
        == []
    )
    assert list_parquet_files(tmp_path) == files_before


def test_backfill_rejects_entire_week_with_invalid_row(spark, targets):
    def make_summary(*rows):
        return make_df(
            spark,
            SUMMARY_SCHEMA,
            [(april(day), "paid", 1, 1, total) for day, total in rows],
        )

    targets.summary.replace(make_summary((6, 1.0), (13, 1.0), (14, 1.0)))
    results_df = backfill.load_by_week(
        make_summary((6, 2.0), (12, None), (13, 2.0)), targets.summary
    )
    assert values(results_df, "week_start", "accepted") == row_multiset(
        (april(6), False), (april(13), True)
    )
    assert read_totals(targets) == row_multiset(
        (april(6), "paid", 1.0), (april(13), "paid", 2.0)
    )
