"""Streaming version of the daily job: events, order states and the summary."""

from pyspark.sql import DataFrame, SparkSession

from daybook.schema import MESSAGES_SCHEMA
from daybook.sinks.event_store import EventStore
from daybook.sinks.targets import DetailTable, SummaryTable, Targets
from daybook.sources.messages import decode
from daybook.storage import checkpoint
from daybook.streaming.job import StreamJob


class EventDedup(StreamJob):
    """Keeps the latest version of each event and updates any downstream `targets`."""

    def __init__(
        self, spark: SparkSession, root: str, targets: Targets | None = None
    ) -> None:
        super().__init__(spark, root)
        self._store = EventStore(spark, f"{root}/events", targets)
        self._targets = targets
        if targets:
            targets.create()

    def result(self) -> DataFrame:
        return self._store.events()

    def _apply(self, batch_df: DataFrame, batch_name: str) -> None:
        self._store.merge(batch_df, batch_name)


class LiveSummary(EventDedup):
    """Maintains the summary, restating past dates when late rows or corrections change them."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(
            spark, root, Targets(summary=SummaryTable(spark, f"{root}/summary"))
        )

    def result(self) -> DataFrame:
        return self._targets.summary.read()


class LiveDetail(EventDedup):
    """Maintains the latest order states directly from queue messages."""

    source_schema = MESSAGES_SCHEMA

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(
            spark, root, Targets(detail=DetailTable(spark, f"{root}/detail"))
        )

    def result(self) -> DataFrame:
        return self._targets.detail.read()

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        return decode(stream_df).drop("payload")

    def _apply(self, batch_df: DataFrame, batch_name: str) -> None:
        super()._apply(checkpoint(batch_df).filter("NOT dead_letter"), batch_name)
