"""The daily job's three modes: window load, window load with repair, and full rebuild."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from daybook.dates import DEFAULT_LOOKBACK_DAYS, DateRange, Dates
from daybook.operators.closure import find_dates_to_repair, detail_of_dates
from daybook.operators.consolidate import latest_events, latest_orders
from daybook.operators.extract import extract_window
from daybook.sinks.targets import LoadResult, Targets
from daybook.storage import checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """The business dates a run overwrote (none if its window was empty) and its load result."""

    dates: frozenset[date | None] = frozenset()
    load: LoadResult = LoadResult()


def rebuild(feed: DataFrame, targets: Targets) -> LoadResult:
    """Fully refresh the targets from the entire feed."""
    load_result = targets.replace_from_events(latest_events(feed), feed)
    log.info("rebuilt the targets: %s", load_result)
    return load_result


def recompute_dates(feed: DataFrame, targets: Targets, dates: Dates) -> LoadResult:
    """Recompute the given business dates from the entire feed, leaving all others untouched."""
    load_result = targets.replace(detail_of_dates(feed, dates), dates)
    log.info("recomputed %d business dates: %s", len(dates), load_result)
    return load_result


def run_window(
    feed: DataFrame,
    targets: Targets,
    run_date: date,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    *,
    clear_if_empty: bool = False,
) -> RunResult:
    """Load only the run's lookback window. This is the cheapest mode, as it reads nothing else.

    Dates in the window are overwritten. Late rows are also upserted into earlier dates, with metrics
    computed from the late rows only; `run_with_repair` fully recomputes those dates instead.
    An empty window usually means that the source is not ready, so by default it is a no-op.
    """
    window = DateRange.lookback(run_date, lookback_days)
    orders = checkpoint(latest_orders(extract_window(feed, window)))
    if orders.isEmpty() and not clear_if_empty:
        log.warning("no rows from %s; targets left as they are", window)
        return RunResult()
    load_result = targets.upsert(orders, replacing=window.days())
    log.info("loaded the window from %s: %s", window, load_result)
    return RunResult(frozenset(window.days()), load_result)


def run_with_repair(
    feed: DataFrame,
    targets: Targets,
    run_date: date,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    *,
    follow_anonymous: bool = True,
) -> RunResult:
    """Recompute the window and every date affected by its late or corrected events.

    If the targets were correct before the window began, the result matches a full rebuild.
    Without `follow_anonymous`, only event ids link dates, so one stale row without an id may remain.
    """
    window = DateRange.lookback(run_date, lookback_days)
    dates = find_dates_to_repair(feed, window, follow_anonymous=follow_anonymous)
    if not dates:
        log.warning("no rows from %s; targets left as they are", window)
        return RunResult()
    log.info("repairing the window from %s", window)
    return RunResult(frozenset(dates), recompute_dates(feed, targets, dates))
