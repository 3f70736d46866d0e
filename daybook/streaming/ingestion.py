"""Streaming jobs that monitor feed ingestion: hourly volume and dates with late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, trunc, window
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from daybook.dates import DEFAULT_LOOKBACK_DAYS
from daybook.functions import money
from daybook.functions.arrival import lag_days
from daybook.operators.consolidate import keep_top_row_per_key
from daybook.operators.normalize import typed
from daybook.schema import FEED_SCHEMA, build_schema
from daybook.sinks.append_only import AppendOnlyTable
from daybook.sinks.merge_table import MergeTable, bucket_by_week
from daybook.sinks.partitioned import PartitionedTable, one_file_each
from daybook.storage import checkpoint
from daybook.streaming.job import StreamJob

_HOURLY_TOTALS_SCHEMA = build_schema(
    hour_start=TimestampNTZType(),
    status=StringType(),
    row_count=LongType(),
    late_rows=LongType(),
    total_amount=DoubleType(),
)
_LATE_DATES_SCHEMA = build_schema(
    business_date=DateType(),
    late_rows=LongType(),
    late_events=LongType(),
    first_arrival=TimestampNTZType(),
    last_arrival=TimestampNTZType(),
    business_week=DateType(),
)


class HourlyIngestion(StreamJob):
    """Aggregates row counts, late row counts and amounts by ingestion hour and status.

    The running totals fit in Spark's state store; each micro-batch upserts only those that changed.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._hours = MergeTable(
            spark,
            f"{root}/hours",
            _HOURLY_TOTALS_SCHEMA,
            bucket_by_week("hour_start"),
            _keep_latest_hourly_totals,
        )

    def result(self) -> DataFrame:
        return self._hours.read()

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            typed(stream_df)
            .groupBy(
                window("ingested_at", "1 hour").start.alias("hour_start"), "status"
            )
            .agg(
                count("*").alias("row_count"),
                count_if(lag_days() > 0).alias("late_rows"),
                money.total().alias("total_amount"),
            )
        )

    def _apply(self, batch_df: DataFrame, batch_name: str) -> None:
        self._hours.merge(checkpoint(batch_df), batch_name)


def _keep_latest_hourly_totals(hours: DataFrame) -> DataFrame:
    return keep_top_row_per_key(hours, ["hour_start", "status"], ["row_count"])


class LateDateTracker(StreamJob):
    """Stores rows that arrive after the lookback window and lists their dates for backfill."""

    def __init__(
        self, spark: SparkSession, root: str, lookback_days: int = DEFAULT_LOOKBACK_DAYS
    ) -> None:
        super().__init__(spark, root)
        self._lookback_days = lookback_days
        week_start = trunc("business_date", "week")
        self.late_rows = AppendOnlyTable(
            spark, f"{root}/late_rows", FEED_SCHEMA, "business_week", week_start
        )
        self._dates = PartitionedTable(
            spark,
            f"{root}/dates",
            _LATE_DATES_SCHEMA,
            "business_week",
            layout=one_file_each,
        )
        self.late_rows.create()
        self._dates.create()

    def result(self) -> DataFrame:
        return self._dates.read().drop("business_week")

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        return typed(stream_df).filter(lag_days() > self._lookback_days)

    def _apply(self, batch_df: DataFrame, batch_name: str) -> None:
        batch_df = checkpoint(batch_df)
        self.late_rows.append(batch_df, batch_name)
        # Distinct counts are not additive, so recompute the affected weekly partitions.
        self._dates.overwrite(
            self.late_rows.read(self.late_rows.dates_of(batch_df))
            .groupBy("business_week", "business_date")
            .agg(
                count("*").alias("late_rows"),
                count_distinct("event_id").alias("late_events"),
                F.min("ingested_at").alias("first_arrival"),
                F.max("ingested_at").alias("last_arrival"),
            )
        )
