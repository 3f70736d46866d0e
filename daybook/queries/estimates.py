"""Approximate metrics for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from daybook.queries import dataset
from daybook.reports import estimates
from daybook.sinks.partitioned import PartitionedTable, one_file_each
from daybook.storage import new_scratch_path


def approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary counts with an approximate distinct customer count."""
    return estimates.estimate_daily_customers(dataset.detail(spark, data_dir))


def approx_period_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily customer sketches and use them to estimate distinct counts for longer periods."""
    path = new_scratch_path(spark, "digests")
    sketches = PartitionedTable(
        spark, path, estimates.CUSTOMER_SKETCH_SCHEMA, layout=one_file_each
    )
    sketches.replace(estimates.build_customer_sketches(dataset.detail(spark, data_dir)))
    return estimates.estimate_period_customers(sketches.read())


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the lag from business date to ingestion for each channel."""
    return estimates.estimate_lag_quantiles(dataset.feed(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each day's paid amounts."""
    return estimates.estimate_amount_quantiles(dataset.detail(spark, data_dir))


def heavy_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys among the feed's event, order and customer IDs."""
    return estimates.find_hot_keys(dataset.feed(spark, data_dir))
