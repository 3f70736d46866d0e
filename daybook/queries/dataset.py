"""Readers for the tables in a data directory, and the fixed dates used by the built-in queries."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from daybook.databases.sqlite import SqliteDatabase
from daybook.dates import DateRange
from daybook.operators.consolidate import latest_orders
from daybook.sources import tables
from daybook.storage import new_scratch_path

RUN_DATE = date(2026, 4, 11)
WINDOW = DateRange.lookback(RUN_DATE)
PERIOD = DateRange(date(2026, 1, 1), date(2026, 4, 30))
# Dates at which a table is split when it is replayed as a series of deliveries.
DELIVERY_CUTOFFS = (date(2026, 3, 1), date(2026, 4, 9))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event feed."""
    return tables.read_feed(spark, f"{data_dir}/orders_raw.parquet")


def incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incoming delivery, which has not yet been appended to the feed."""
    return tables.read_feed(spark, f"{data_dir}/orders_incoming.parquet")


def detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per order and business date from the full feed."""
    return latest_orders(feed(spark, data_dir))


def batch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the delivered batch files."""
    return tables.read_batch_lines(spark, f"{data_dir}/batch_lines.parquet")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the queue messages."""
    return tables.read_messages(spark, f"{data_dir}/order_messages.parquet")


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scheduler's run log."""
    return tables.read_run_log(spark, f"{data_dir}/scheduler_runs.parquet")


def create_database(spark: SparkSession, purpose: str) -> SqliteDatabase:
    """Create an empty database in the shared directory, which must be on a mounted file system."""
    return SqliteDatabase(spark, f"{new_scratch_path(spark, purpose)}.db")


def split_into_deliveries(df: DataFrame, arrival_column: str) -> Iterator[DataFrame]:
    """Yield batches of `df` in arrival order, with each row in exactly one batch."""
    for cutoff in DELIVERY_CUTOFFS:
        is_on_or_after_cutoff = col(arrival_column) >= str(cutoff)
        yield df.filter(~is_on_or_after_cutoff | isnull(arrival_column))
        df = df.filter(is_on_or_after_cutoff)
    yield df
