"""Sessionize row arrivals per batch file to show stalled or repeated deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from daybook.functions.arrival import seconds_between, time_bucket_start
from daybook.operators.normalize import typed
from daybook.schema import build_schema
from daybook.sinks.merge_table import MergeTable, bucket_by_week
from daybook.streaming.job import StreamJob

_SESSIONS_SCHEMA = build_schema(
    source_file=StringType(),
    first_at=TimestampNTZType(),
    last_at=TimestampNTZType(),
    row_count=LongType(),
)


class DeliverySessions(StreamJob):
    """Groups each file's rows into sessions with at most `gap_minutes` between consecutive rows.

    Sessions are partitioned by week, so a micro-batch merges only into the affected weeks. The few
    sessions that cross a week boundary are merged on read.
    """

    def __init__(self, spark: SparkSession, root: str, gap_minutes: int = 30) -> None:
        super().__init__(spark, root)
        self._gap_minutes = gap_minutes
        self._sessions = MergeTable(
            spark,
            f"{root}/sessions",
            _SESSIONS_SCHEMA,
            bucket_by_week("first_at"),
            self._join_within_weeks,
        )

    def result(self) -> DataFrame:
        return self._join_close(self._sessions.read(), ["source_file"])

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            typed(stream_df)
            .filter("source_file IS NOT NULL AND ingested_at IS NOT NULL")
            .select("source_file", "ingested_at", "ingested_at", lit(1).cast("long"))
            .toDF(*_SESSIONS_SCHEMA.names)
        )

    def _apply(self, batch_df: DataFrame, batch_name: str) -> None:
        self._sessions.merge(batch_df, batch_name)

    def _join_within_weeks(self, spans_df: DataFrame) -> DataFrame:
        # Spans that start in the same gap-sized time bucket always share a session. Pre-aggregating
        # them leaves a few hundred spans per file and week, regardless of the file's row count.
        bucketed_df = spans_df.withColumn(
            "slot", time_bucket_start("first_at", self._gap_minutes)
        )
        aggregated_df = _merge_spans(bucketed_df, ["source_file", "slot"]).withColumn(
            "week", bucket_by_week("first_at")
        )
        return self._join_close(aggregated_df, ["source_file", "week"]).drop("week")

    def _join_close(self, spans_df: DataFrame, key: Sequence[str]) -> DataFrame:
        window_spec = Window.partitionBy(*key).orderBy("first_at")
        max_previous_end = F.max("last_at").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = seconds_between("reached", "first_at") > self._gap_minutes * 60
        sessionized_df = spans_df.withColumn("reached", max_previous_end).withColumn(
            "session", count_if(is_new_session).over(window_spec)
        )
        return _merge_spans(sessionized_df, [*key, "session"]).drop("session")


def _merge_spans(spans_df: DataFrame, key: Sequence[str]) -> DataFrame:
    return spans_df.groupBy(*key).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("row_count").alias("row_count"),
    )
