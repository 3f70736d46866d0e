"""Extract rows from a feed table in a relational database."""

from pyspark.sql import DataFrame

from daybook.databases.base import Database
from daybook.dates import DateRange
from daybook.operators.extract import extract_window
from daybook.operators.normalize import TEXT_PARSERS, typed
from daybook.schema import RAW_FEED_SCHEMA
from daybook.storage import materialize_as_parquet

FEED_TABLE = "orders_raw"


def read_window(
    database: Database, window: DateRange, table: str = FEED_TABLE
) -> DataFrame:
    """Read typed rows for a date window from a table that stores dates and timestamps as strings.

    Date parsing differs between databases, so only a coarse filter is pushed down. Spark then
    applies the exact filter to the candidate rows.
    """
    candidates_df = database.read_days(
        table, RAW_FEED_SCHEMA, list(TEXT_PARSERS), window
    )
    return extract_window(typed(candidates_df), window)


def snapshot_feed(database: Database, table: str = FEED_TABLE) -> DataFrame:
    """Read the full feed in parallel and materialize it in the shared directory.

    A repair scans the history several times. With a snapshot, the database is read only once and
    every scan sees the same rows.
    """
    return materialize_as_parquet(database.read(table, RAW_FEED_SCHEMA))
