"""Queries that run the daily job and load its detail and summary tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, trunc

from daybook.dates import DateRange
from daybook.functions import money
from daybook.functions.columns import null_safe_isin
from daybook.operators.extract import extract_window, filter_ingested_before
from daybook.operators.summary import summarize
from daybook.plans import backfill, daily
from daybook.queries import dataset, sql
from daybook.queries.dataset import PERIOD, RUN_DATE, WINDOW
from daybook.reports.validation import build_run_report
from daybook.schema import SUMMARY_KEY
from daybook.sinks.targets import DetailTable, SummaryTable, Targets
from daybook.storage import checkpoint, new_scratch_path

RESTATED_DATES = DateRange(date(2026, 4, 3), RUN_DATE)


def orders_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the summary table from the full feed and return it sorted by date and status."""
    summary = SummaryTable(spark, new_scratch_path(spark, "summary"))
    daily.rebuild(dataset.feed(spark, data_dir), Targets(summary=summary))
    return summary.read().orderBy(*SUMMARY_KEY)


ORDERS_ANALYTICS_SQL = f"{sql.WITH_FEED} SELECT * FROM {sql.summary('feed')}"


def daily_window_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lookback window into empty detail and summary tables and return the summary."""
    targets = Targets.under(spark, new_scratch_path(spark, "daily"))
    targets.create()
    daily.run_window(dataset.feed(spark, data_dir), targets, RUN_DATE)
    return targets.summary.read()


DAILY_WINDOW_RUN_SQL = f"{sql.WITH_FEED} SELECT * FROM {sql.summary('window_rows')}"


def daily_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lookback window and report extracted, stored and quarantined totals per date."""
    targets = Targets.under(spark, new_scratch_path(spark, "daily"))
    targets.create()
    extracted = checkpoint(extract_window(dataset.feed(spark, data_dir), WINDOW))
    daily.run_window(extracted, targets, RUN_DATE)
    summary = targets.summary
    return build_run_report(
        extracted, targets.detail.read(), summary.read(), summary.read_rejected()
    )


DAILY_RUN_REPORT_SQL = f"""{sql.WITH_FEED},
    extracted AS (SELECT business_date, count(*) AS extracted_rows FROM window_rows GROUP BY ALL),
    offered AS (SELECT business_date AS day, count(*) AS size, {sql.total()} AS total,
        day IS NOT NULL AND status IS NOT NULL AND total IS NOT NULL AS sound
        FROM {sql.select_latest_orders("window_rows")} GROUP BY business_date, status)
    SELECT business_date, extracted_rows, coalesce(sum(size), 0)::BIGINT AS detail_rows,
        count(*) FILTER (sound) AS stored_groups,
        coalesce({sql.total("if(sound, total, NULL)")}, 0) AS stored_amount,
        count(*) FILTER (NOT sound) AS quarantined_groups,
        coalesce(sum(size) FILTER (NOT sound), 0)::BIGINT AS quarantined_rows,
        coalesce({sql.total("if(sound, NULL, total)")}, 0) AS quarantined_amount
    FROM extracted LEFT JOIN offered ON business_date IS NOT DISTINCT FROM day GROUP BY ALL"""


def daily_detail_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest orders in the lookback window, partitioned by date, and return them."""
    detail = DetailTable(spark, new_scratch_path(spark, "detail"))
    detail.create()
    daily.run_window(dataset.feed(spark, data_dir), Targets(detail=detail), RUN_DATE)
    return detail.read()


DAILY_DETAIL_EXPORT_SQL = (
    f"{sql.WITH_FEED} SELECT * FROM {sql.select_latest_orders('window_rows')}"
)


def late_repair_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pre-window history, run with late-data repair and flag the `refreshed` summary rows."""
    feed = dataset.feed(spark, data_dir)
    targets = Targets.under(spark, new_scratch_path(spark, "repair"))
    daily.rebuild(filter_ingested_before(feed, WINDOW.first), targets)
    refreshed_dates = daily.run_with_repair(
        feed, targets, RUN_DATE, follow_anonymous=False
    ).dates
    return targets.summary.read().withColumn(
        "refreshed", null_safe_isin("business_date", refreshed_dates)
    )


LATE_REPAIR_RUN_SQL = f"""{sql.WITH_FEED},
    affected AS (FROM touched_dates WHERE business_date IS NOT NULL
        UNION FROM calendar WHERE {sql.in_date_range("day", WINDOW)})
    SELECT *, true AS refreshed FROM {sql.summary("feed")} WHERE business_date IN (FROM affected)
    UNION ALL
    SELECT *, false FROM {sql.summary(sql.before(WINDOW.first))}
    WHERE business_date NOT IN (FROM affected)"""


def _restate_dates(feed: DataFrame, targets: Targets) -> None:
    daily.rebuild(filter_ingested_before(feed, WINDOW.first), targets)
    daily.recompute_dates(feed, targets, RESTATED_DATES.days())


def summary_replace_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pre-window history, overwrite a date range and return the full summary table."""
    summary = SummaryTable(spark, new_scratch_path(spark, "summary"))
    _restate_dates(dataset.feed(spark, data_dir), Targets(summary=summary))
    return summary.read()


SUMMARY_REPLACE_WINDOW_SQL = f"""{sql.WITH_FEED}
    SELECT * FROM {sql.summary("feed")} WHERE {sql.in_date_range("business_date", RESTATED_DATES)}
    UNION ALL
    SELECT * FROM {sql.summary(sql.before(WINDOW.first))}
    WHERE NOT {sql.in_date_range("business_date", RESTATED_DATES)}"""


def detail_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pre-window history, overwrite a range of partitions and return the full detail table."""
    detail = DetailTable(spark, new_scratch_path(spark, "detail"))
    _restate_dates(dataset.feed(spark, data_dir), Targets(detail=detail))
    return detail.read()


DETAIL_PARTITION_OVERWRITE_SQL = f"""{sql.WITH_FEED}
    SELECT * FROM detail WHERE {sql.in_date_range("business_date", RESTATED_DATES)}
    UNION ALL
    SELECT * FROM {sql.select_latest_orders(sql.before(WINDOW.first))}
    WHERE business_date IS NULL OR NOT {sql.in_date_range("business_date", RESTATED_DATES)}"""


def backfill_run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary for each daily run in the period from that run's lookback window."""
    return backfill.build_run_summaries(dataset.feed(spark, data_dir), PERIOD)


BACKFILL_RUN_SUMMARIES_SQL = f"""{sql.WITH_FEED}
    SELECT * FROM {sql.summary(sql.RUN_EXTRACTS, per="run_date,")}"""


def summary_load_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the summary in weekly batches and report submitted and stored totals per batch."""
    summary = SummaryTable(spark, new_scratch_path(spark, "summary"))
    load_results = backfill.load_by_week(
        summarize(dataset.detail(spark, data_dir)), summary
    )
    stored_totals = (
        summary.read()
        .groupBy(trunc("business_date", "week").alias("week_start"))
        .agg(
            count("*").alias("stored_rows"),
            money.total("total_amount").alias("stored_amount"),
        )
    )
    return load_results.join(stored_totals, "week_start", "left").fillna(0)


SUMMARY_LOAD_ALL_OR_NOTHING_SQL = f"""{sql.WITH_FEED},
    offered AS (SELECT business_date, status, {sql.total()} AS amount FROM detail
        WHERE business_date IS NOT NULL GROUP BY ALL)
    SELECT date_trunc('week', business_date)::DATE AS week_start, count(*) AS offered_rows,
        count(*) FILTER (status IS NULL OR amount IS NULL) AS violating_rows,
        violating_rows = 0 AS accepted, if(accepted, offered_rows, 0) AS stored_rows,
        if(accepted, {sql.total()}, 0) AS stored_amount
    FROM offered GROUP BY week_start"""
