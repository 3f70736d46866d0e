"""Exactly-once ingestion of messages from an at-least-once queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from daybook.dates import Dates
from daybook.schema import FEED_SCHEMA, FEED_COLUMNS, MESSAGES_SCHEMA
from daybook.sinks.append_only import MessageArchive
from daybook.sources.messages import decode
from daybook.storage import checkpoint
from daybook.streaming.job import StreamJob

_LANDED_SCHEMA = StructType(
    [MESSAGES_SCHEMA["message_id"], MESSAGES_SCHEMA["enqueued_at"], *FEED_SCHEMA]
)


class MessageLanding(StreamJob):
    """Appends decoded messages to `events`, and malformed ones with their payload to `dead_letters`."""

    source_schema = MESSAGES_SCHEMA

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.events = MessageArchive(spark, f"{root}/events", _LANDED_SCHEMA)
        self.dead_letters = MessageArchive(
            spark, f"{root}/dead_letters", MESSAGES_SCHEMA
        )
        self.events.create()
        self.dead_letters.create()

    def result(self) -> DataFrame:
        return self._landed().select(
            "message_id", "enqueued_at", "dead_letter", *FEED_COLUMNS
        )

    def _landed(self, weeks: Dates | None = None) -> DataFrame:
        events_df = self.events.read(weeks).withColumn("dead_letter", lit(False))
        dead_letters_df = self.dead_letters.read(weeks).withColumn(
            "dead_letter", lit(True)
        )
        return events_df.unionByName(dead_letters_df, allowMissingColumns=True)

    def _apply(self, batch_df: DataFrame, batch_name: str) -> None:
        # Redeliveries keep their enqueue time, so only the batch's weeks can contain duplicates.
        existing_df = self._landed(self.events.dates_of(batch_df)).filter(
            col("delivery") != batch_name
        )
        new_df = batch_df.dropDuplicates(["message_id"]).join(
            existing_df, "message_id", "left_anti"
        )
        decoded_df = checkpoint(decode(new_df))
        self.events.append(decoded_df.filter("NOT dead_letter"), batch_name)
        self.dead_letters.append(decoded_df.filter("dead_letter"), batch_name)
