"""Base class for streaming jobs: source setup, checkpointing and recovery."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from daybook.schema import RAW_FEED_SCHEMA
from daybook.sources.parquet_files import read_validated_stream, refusing_mismatches

DEFAULT_BATCH_BYTES = 64 << 30


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under `root`.

    After a failure, Spark replays the uncommitted micro-batch under the same name. `_apply` must
    be idempotent to give exactly-once results.
    """

    source_schema: StructType = RAW_FEED_SCHEMA
    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored output."""

    @abstractmethod
    def _apply(self, batch_df: DataFrame, batch_name: str) -> None:
        """Apply one micro-batch to the job's tables."""

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def watch(
        self, input_dir: str, batch_bytes: int = DEFAULT_BATCH_BYTES
    ) -> DataFrame:
        """Stream the Parquet files arriving in `input_dir`, in micro-batches of bounded size."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        return read_validated_stream(reader, input_dir, self.source_schema)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint, running every `interval` or until available data is processed."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self._transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(
                lambda batch_df, batch_id: self._apply(batch_df, f"batch-{batch_id}")
            )
            .trigger(**trigger)
            .start()
        )

    def drain(self, input_dir: str, interval: str | None = None) -> None:
        """Process the files that have arrived since the last run, once or every `interval`.

        A file with a missing column or type mismatch raises `SchemaMismatchError`, and nothing from
        its micro-batch is written. To recover, replace the file under the same name and restart.
        """
        with refusing_mismatches(input_dir):
            self.start(self.watch(input_dir), interval).awaitTermination()
