"""Queries that run the daily job with relational databases as source and sink."""

from pyspark.sql import DataFrame, SparkSession

from daybook.databases.base import Database
from daybook.operators.extract import filter_ingested_before
from daybook.plans import daily
from daybook.queries import dataset, sql
from daybook.queries.dataset import RUN_DATE, WINDOW
from daybook.sinks.targets import Targets
from daybook.sources.database import FEED_TABLE, read_window, snapshot_feed
from daybook.storage import new_scratch_path


def _create_source_database(spark: SparkSession, data_dir: str) -> Database:
    source_db = dataset.create_database(spark, "source")
    source_db.create_from(dataset.feed(spark, data_dir), FEED_TABLE)
    return source_db


def database_window_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the feed into a database and read the lookback window back in parallel partitions."""
    return read_window(_create_source_database(spark, data_dir), WINDOW)


DATABASE_WINDOW_EXTRACT_SQL = f"{sql.WITH_FEED} SELECT * FROM window_rows"


def database_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run with repair from a database into a preloaded summary database and detail directory."""
    feed = snapshot_feed(_create_source_database(spark, data_dir))
    analytics_db = dataset.create_database(spark, "analytics")
    targets = Targets.under(spark, new_scratch_path(spark, "daily"), analytics_db)
    daily.rebuild(filter_ingested_before(feed, WINDOW.first), targets)
    daily.run_with_repair(feed, targets, RUN_DATE)
    return targets.summary.read()


DATABASE_DAILY_RUN_SQL = f"""{sql.WITH_FEED}
    SELECT * FROM {sql.summary("feed")} WHERE business_date IN {sql.REPAIRED_DATES}
    UNION ALL
    SELECT * FROM {sql.summary(sql.before(WINDOW.first))}
    WHERE business_date NOT IN {sql.REPAIRED_DATES}"""
