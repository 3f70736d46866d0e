"""Append-only tables with exactly-once writes, keyed by delivery (batch) name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc
from pyspark.sql.types import DateType, StringType, StructType

from daybook.dates import Dates, collect_distinct_dates
from daybook.functions.arrival import ingestion_date
from daybook.operators.normalize import typed
from daybook.schema import ARCHIVE_PARTITION, FEED_SCHEMA, build_schema
from daybook.sinks.ledger import Ledger
from daybook.sinks.partitioned import PartitionedTable, balanced, overwrite_partitions


class AppendOnlyTable:
    """An append-only Parquet table partitioned by date and then by `delivery` name.

    The `date_value` expression computes each row's date, which is stored in `date_column`. Each
    delivery writes to its own partitions, so retrying an interrupted append overwrites its partial
    output without affecting other deliveries.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_column: str,
        date_value: Column,
    ) -> None:
        self._columns = schema.names
        self._date_column = date_column
        self._date = date_value.alias(date_column)
        storage_schema = build_schema(
            schema, **{date_column: DateType()}, delivery=StringType()
        )
        self._rows = PartitionedTable(spark, path, storage_schema, date_column)
        self._appended = Ledger(spark, f"{path}/_appended")

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._rows.create()

    def dates_of(self, df: DataFrame) -> Dates:
        """Return the date partitions that `df` would be appended to."""
        return collect_distinct_dates(df, self._date)

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the given date partitions (all by default), including the `delivery` column."""
        return self._rows.read(dates)

    def append(self, df: DataFrame, delivery: str) -> bool:
        """Append `df` and return True, or return False if the delivery is already committed."""
        if delivery in self._appended:
            return False
        df = df.select(*self._columns, self._date, lit(delivery).alias("delivery"))
        partition_by = [self._date_column, "delivery"]
        overwrite_partitions(
            balanced(df, self._date_column), self._rows.path, partition_by
        )
        self._appended.record(delivery)
        return True


class FeedArchive(AppendOnlyTable):
    """An archive of all feed rows, cast to the feed schema and partitioned by ingestion date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, FEED_SCHEMA, ARCHIVE_PARTITION, ingestion_date())

    def append(self, df: DataFrame, delivery: str) -> bool:
        return super().append(typed(df), delivery)


class MessageArchive(AppendOnlyTable):
    """An archive of rows derived from queue messages, partitioned by enqueue week."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        week_start = trunc(col("enqueued_at").cast("date"), "week")
        super().__init__(spark, path, schema, "enqueued_week", week_start)
