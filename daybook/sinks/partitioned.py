"""A date-partitioned Parquet table that supports overwriting individual partitions."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook.dates import Dates, collect_distinct_dates
from daybook.functions.columns import null_safe_isin
from daybook.operators.joins import join_null_safe
from daybook.storage import Folder, checkpoint, create_empty_df

# Distributes rows across write tasks, given a DataFrame and the name of its partition column.
type Layout = Callable[[DataFrame, str], DataFrame]

# Spark's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Marker file for a cleared partition. Contains the name of the partition's empty Parquet file.
_EMPTY_MARKER = "_EMPTY"


def balanced(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance by `column` so that AQE coalesces small partitions and splits large ones."""
    return rows.hint("rebalance", column)


def one_file_each(rows: DataFrame, column: str) -> DataFrame:
    """Repartition for one file per date, spreading an aggregate's file-open cost across tasks."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, column)


def as_arranged(rows: DataFrame, _column: str) -> DataFrame:
    """Keep the existing partitioning, for input where each task already holds only a few dates."""
    return rows


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Dynamically overwrite the partitions in `rows`, committing only after all tasks finish."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


class PartitionedTable:
    """A Parquet table partitioned by a date column.

    `key` is required only for `upsert` and must include the partition column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str = "business_date",
        *,
        key: Sequence[str] = (),
        layout: Layout = balanced,
    ) -> None:
        self.path = path
        self.spark = spark
        self.schema = schema
        self.partition_column = partition_by
        self._key = key
        self._layout = layout
        self._folder = Folder(spark, path)

    @property
    def location(self) -> str:
        """The table's absolute path."""
        return self._folder.location()

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._folder.create()

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the whole table, which must exist, or only the partitions for `dates`.

        Passing `dates` avoids listing the files of other partitions.
        """
        reader = self.spark.read.schema(self.schema)
        if dates is None:
            return reader.parquet(self.path).select(*self.schema.names)
        paths = [f"{self.path}/{self._subfolder(day)}" for day in self._stored(dates)]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return (
            reader.option("basePath", self.path)
            .parquet(*paths)
            .select(*self.schema.names)
        )

    def dates(self) -> set[date | None]:
        """Return the dates of non-empty partitions without scanning any data."""
        return {day for day in self._stored() if self._any_file(day)}

    def append(self, rows: DataFrame) -> None:
        """Append `rows` without repartitioning, writing one file per date per task."""
        writer = rows.select(*self.schema.names).write.partitionBy(
            self.partition_column
        )
        writer.mode("append").parquet(self.path)

    def overwrite(self, rows: DataFrame, layout: Layout | None = None) -> None:
        """Overwrite the partitions present in `rows`, using `layout` or the table's default."""
        self.create()
        rows = (layout or self._layout)(
            rows.select(*self.schema.names), self.partition_column
        )
        overwrite_partitions(rows, self.path, [self.partition_column])

    def replace(
        self, rows: DataFrame, dates: Dates | None = None, layout: Layout | None = None
    ) -> None:
        """Overwrite the given dates (the whole table by default) with the matching `rows`.

        Dates with no matching rows are cleared. This is idempotent, so an interrupted call can
        safely be retried.
        """
        if dates is not None:
            rows = rows.filter(null_safe_isin(self.partition_column, dates))
        self._overwrite_or_clear(rows, dates, layout)

    def upsert(self, rows: DataFrame, replacing: Dates) -> None:
        """Fully overwrite the dates in `replacing` and upsert by key on all other dates.

        `rows` is evaluated more than once.
        """
        other_dates = self._stored().difference(replacing)
        if other_dates and (
            upsert_dates := other_dates
            & collect_distinct_dates(rows, self.partition_column)
        ):
            unmatched_df = checkpoint(
                join_null_safe(self.read(upsert_dates), rows, self._key, "left_anti")
            )
            rows = rows.select(*self.schema.names).unionByName(unmatched_df)
        self._overwrite_or_clear(rows, replacing)

    def _overwrite_or_clear(
        self, rows: DataFrame, dates: Dates | None, layout: Layout | None = None
    ) -> None:
        old_files = {day: self._any_file(day) for day in self._stored(dates)}
        self.overwrite(rows, layout)
        # Dynamic overwrite skips partitions with no new rows. Clear any that still have old files.
        for day, old_file in old_files.items():
            if old_file and self._folder.has(old_file):
                self._write_empty(day)

    def _stored(self, dates: Dates | None = None) -> set[date | None]:
        """Return existing partition dates, including empty ones, optionally limited to `dates`."""
        prefix = f"{self.partition_column}="
        partition_values = (
            name[len(prefix) :]
            for name in self._folder.names()
            if name.startswith(prefix)
        )
        stored_dates = {
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in partition_values
        }
        return stored_dates if dates is None else stored_dates.intersection(dates)

    def _subfolder(self, day: date | None) -> str:
        return f"{self.partition_column}={day or _NULL_PARTITION}"

    def _any_file(self, day: date | None) -> str | None:
        """Return the relative path of one data file in the partition, or None if it has no rows."""
        partition_dir = self._subfolder(day)
        file_names = set(self._folder.names(partition_dir))
        marker_path = f"{partition_dir}/{_EMPTY_MARKER}"
        if self._folder.has(marker_path):
            file_names.discard(self._folder.read(marker_path))
        return f"{partition_dir}/{min(file_names)}" if file_names else None

    def _write_empty(self, day: date | None) -> None:
        folder = Folder(self.spark, f"{self.path}/{self._subfolder(day)}")
        empty_df = create_empty_df(self.spark, self.schema).drop(self.partition_column)
        empty_df.write.mode("overwrite").parquet(folder.path)
        folder.write(_EMPTY_MARKER, folder.names()[0])
