"""Individual pipeline stages: casting, window extraction, deduplication and the repair closure."""

from pyspark.sql import DataFrame, SparkSession

from daybook.dates import DEFAULT_LOOKBACK_DAYS
from daybook.operators import closure, constraints, extract
from daybook.operators.normalize import typed
from daybook.operators.summary import summarize
from daybook.queries import dataset, sql
from daybook.queries.dataset import PERIOD, WINDOW
from daybook.reports.corrections import deduplicate_with_delivery_count


def typed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all feed rows with dates and timestamps parsed and invalid values set to null."""
    return typed(dataset.feed(spark, data_dir))


TYPED_FEED_SQL = f"{sql.WITH_FEED} SELECT * FROM feed"


def window_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the lookback window, flagging matches on business date and on ingestion date."""
    return extract.extract_window_with_flags(dataset.feed(spark, data_dir), WINDOW)


WINDOW_EXTRACT_SQL = f"""{sql.WITH_FEED}
    SELECT *, coalesce({sql.BOOKED_IN_WINDOW}, false) AS by_business_date,
        coalesce({sql.INGESTED_IN_WINDOW}, false) AS by_ingestion_date
    FROM window_rows"""


def window_business_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a business date in the lookback window, regardless of ingestion time."""
    return extract.filter_by_business_window(dataset.feed(spark, data_dir), WINDOW)


WINDOW_BUSINESS_ONLY_SQL = f"""{sql.WITH_FEED}
    SELECT * FROM feed WHERE {sql.BOOKED_IN_WINDOW}"""


def window_ingested_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows ingested in the lookback window, regardless of business date."""
    return extract.filter_by_ingestion_window(dataset.feed(spark, data_dir), WINDOW)


WINDOW_INGESTED_ONLY_SQL = f"""{sql.WITH_FEED}
    SELECT * FROM feed WHERE {sql.INGESTED_IN_WINDOW}"""


def late_rows_captured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that match the lookback window only on ingestion date, with their lag in days."""
    return extract.late_rows(dataset.feed(spark, data_dir), WINDOW)


LATE_ROWS_CAPTURED_SQL = f"""{sql.WITH_FEED}
    SELECT *, (ingested_at::DATE - business_date)::INTEGER AS days_late FROM window_rows
    WHERE business_date IS NULL OR NOT {sql.BOOKED_IN_WINDOW}"""


def backfill_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row once for every daily run in the period that extracts it."""
    return extract.extract_runs(
        dataset.feed(spark, data_dir), PERIOD, DEFAULT_LOOKBACK_DAYS
    )


BACKFILL_WINDOWS_SQL = f"""{sql.WITH_FEED} SELECT * FROM {sql.RUN_EXTRACTS}"""


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each event with its delivery count."""
    return deduplicate_with_delivery_count(dataset.feed(spark, data_dir))


DEDUP_EVENTS_SQL = f"""{sql.WITH_FEED},
    counted AS (SELECT *, count(*) OVER (PARTITION BY event_id) AS deliveries FROM feed)
    SELECT * FROM {sql.events("counted")}"""


def latest_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each order on each business date."""
    return dataset.detail(spark, data_dir)


LATEST_ORDER_STATE_SQL = f"{sql.WITH_FEED} SELECT * FROM detail"


def affected_event_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows to reprocess for dates affected by the run's late and corrected events."""
    feed = dataset.feed(spark, data_dir)
    return closure.get_event_versions_for_dates(
        feed, closure.find_affected_dates(feed, WINDOW) - {None}
    )


AFFECTED_EVENT_CLOSURE_SQL = f"""{sql.WITH_FEED},
    flagged AS (SELECT *, coalesce(business_date IN (FROM touched_dates), false)
        AS on_affected_date FROM feed)
    SELECT * FROM flagged
    WHERE on_affected_date OR event_id IN (SELECT event_id FROM flagged WHERE on_affected_date)"""


def analytics_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the repair: return the full summary of the dates to replace without writing it."""
    feed = dataset.feed(spark, data_dir)
    orders = closure.detail_of_dates(feed, closure.find_dates_to_repair(feed, WINDOW))
    return constraints.filter_valid_rows(summarize(orders))


ANALYTICS_CLOSURE_SQL = f"""{sql.WITH_FEED}
    SELECT * FROM {sql.summary("feed")} WHERE business_date IN {sql.REPAIRED_DATES}"""
