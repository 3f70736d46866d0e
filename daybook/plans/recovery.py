"""Recover the targets after missed, failed or interrupted runs."""

import logging
import time
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col

from daybook.dates import DEFAULT_LOOKBACK_DAYS, ONE_DAY, DateRange
from daybook.operators.closure import find_dates_to_repair, filter_feed_for_dates
from daybook.operators.extract import filter_ingested_before
from daybook.operators.normalize import typed
from daybook.plans.daily import RunResult, recompute_dates, run_with_repair
from daybook.sinks.ledger import Journal, Ledger
from daybook.sinks.targets import Targets
from daybook.storage import checkpoint

log = logging.getLogger(__name__)

DEFAULT_RETRIES = 2
DEFAULT_RETRY_PAUSE_SECONDS = 120.0


def run_with_retries[T](
    job: Callable[[], T],
    max_retries: int = DEFAULT_RETRIES,
    pause_seconds: float = DEFAULT_RETRY_PAUSE_SECONDS,
) -> T:
    """Run a job, retrying it from the start on failure. All jobs in this package are idempotent.

    A `ValueError` indicates invalid input, such as a schema mismatch, and is not retried.
    """
    for attempt in range(1, max_retries + 1):
        try:
            return job()
        except ValueError:
            raise
        except Exception as error:
            log.warning(
                "attempt %d failed, retrying in %g s: %s", attempt, pause_seconds, error
            )
            time.sleep(pause_seconds)
    return job()


def run_with_checkpoint(
    feed: DataFrame,
    targets: Targets,
    run_date: date,
    journal: Journal,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> RunResult:
    """Apply `run_with_repair` to both targets, letting a retry resume after the detail write.

    Between the two writes, `journal` records the dates still pending in the summary. A retry then
    summarizes the stored detail without reading the feed, so newly arrived rows wait for the next
    run. A run that completed, or failed before the checkpoint, is rerun in full.
    """
    window = str(DateRange.lookback(run_date, lookback_days))
    pending = journal.last()
    dates = {
        date.fromisoformat(iso_date) if iso_date else None
        for iso_date in pending.get("dates", ())
    }
    if pending.get("window") != window:
        detail_only = Targets(detail=targets.detail)
        dates |= run_with_repair(feed, detail_only, run_date, lookback_days).dates
        if not dates:
            return RunResult()
        journal.append(
            {"window": window, "dates": sorted(str(day or "") for day in dates)}
        )
    load_result = Targets(summary=targets.summary).replace(
        targets.detail.read(dates), dates
    )
    journal.append({})
    log.info(
        "summarized %d business dates of the stored detail: %s", len(dates), load_result
    )
    return RunResult(frozenset(dates), load_result)


def catch_up_runs(
    feed: DataFrame,
    targets: Targets,
    run_dates: DateRange,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    after_run: Callable[[date], None] | None = None,
) -> None:
    """Replay missed runs sequentially, oldest first, each against the feed as of its run date.

    The rows that any run might need are filtered and checkpointed first, so the number of feed
    scans does not depend on the number of runs.
    """
    feed = filter_ingested_before(feed, run_dates.last + ONE_DAY)
    dates = find_dates_to_repair(feed, run_dates.reaching_back(lookback_days))
    feed = checkpoint(typed(filter_feed_for_dates(feed, dates)))
    for run_date in run_dates.days():
        run_with_repair(
            filter_ingested_before(feed, run_date + ONE_DAY),
            targets,
            run_date,
            lookback_days,
        )
        if after_run:
            after_run(run_date)


def get_unfinished_run_dates(run_log: DataFrame) -> list[date]:
    """Return the dates with no successful attempt, from the first logged run to the last."""
    outcomes = run_log.groupBy("run_date").agg(bool_or(col("run_state") == "success"))
    success_by_date = dict(outcomes.collect())
    if not success_by_date:
        return []
    logged_range = DateRange(min(success_by_date), max(success_by_date))
    return [day for day in logged_range.days() if not success_by_date.get(day)]


def resume_runs(
    feed: DataFrame,
    run_log: DataFrame,
    targets: Targets,
    finished: Ledger,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> list[date]:
    """Load the windows of all unfinished runs in one job and return their run dates.

    The dates are then recorded in `finished`, so resuming again is a no-op.
    """
    completed_dates = set(finished)
    run_dates = [
        day
        for day in get_unfinished_run_dates(run_log)
        if day.isoformat() not in completed_dates
    ]
    if run_dates:
        windows = (DateRange.lookback(day, lookback_days) for day in run_dates)
        recompute_dates(
            feed, targets, {day for window in windows for day in window.days()}
        )
    for day in run_dates:
        finished.record(day.isoformat())
    return run_dates
