"""SQLite connector. Spark has no built-in support, so each task opens the file directly."""

import sqlite3
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import partial
from heapq import heappop, heappush
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from daybook.databases.base import Database, Execute
from daybook.dates import DateRange
from daybook.operators.constraints import ConstraintError
from daybook.operators.sizing import estimate_row_count, get_partition_count
from daybook.schema import SchemaMismatchError

_LOCK_TIMEOUT_SECONDS = 6 * 3600
_FETCH_SIZE = 10_000
_SLICES_PER_TASK = 256

# SQLite storage classes mapped to Spark and Arrow types.
_SPARK_TYPES = {"integer": "bigint", "real": "double", "text": "string"}
_ARROW_TYPES = {"integer": pa.int64(), "real": pa.float64(), "text": pa.string()}


class SqliteDatabase(Database):
    """A serverless database file, which must be mounted at the same path on every executor.

    Reads are concurrent, but writes are serialized. SQLite therefore suits the summary of a feed
    of any size, but the feed itself only if it fits on one disk.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        location = urlparse(path)
        if location.scheme not in ("", "file"):
            raise ValueError(
                f"SQLite needs a mounted file system, which {path} is not on"
            )
        uri = Path(location.path).absolute().as_uri()
        self._spark = spark
        connect = partial(sqlite3.connect, uri=True, timeout=_LOCK_TIMEOUT_SECONDS)
        self._reader = partial(connect, f"{uri}?mode=ro")
        self._writer = partial(connect, uri)

    @contextmanager
    def transaction(self) -> Iterator[Execute]:
        def execute(sql: str) -> None:
            try:
                connection.execute(sql)
            except sqlite3.IntegrityError as error:
                raise ConstraintError(str(error)) from error

        with closing(self._writer()) as connection, connection:
            execute("BEGIN IMMEDIATE")
            yield execute

    def has_table(self, table: str) -> bool:
        with closing(self._writer()) as connection:
            return bool(_get_column_names(connection, table))

    def create_from(self, df: DataFrame, table: str) -> None:
        column_types = {field.name: _get_storage_class(field) for field in df.schema}
        columns_ddl = ", ".join(
            f'"{name}" {dtype}' for name, dtype in column_types.items()
        )
        with self.transaction() as execute:
            execute(f"CREATE TABLE {table} ({columns_ddl})")
            execute(f"CREATE TABLE {table}_parts (part INTEGER PRIMARY KEY)")

        connect = self._writer
        stage_rows_sql = (
            f"INSERT INTO task.own_rows VALUES ({', '.join('?' * len(column_types))})"
        )
        mark_partition_sql = f"INSERT OR IGNORE INTO {table}_parts VALUES (?)"

        def insert_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as connection, connection:
                # Tasks convert and stage rows in parallel, each in a private database that spills
                # to disk, and take the write lock only for the final copy.
                connection.execute("ATTACH '' AS task")
                connection.execute(f"CREATE TABLE task.own_rows ({columns_ddl})")
                for batch in batches:
                    pdf = batch.to_pandas(integer_object_nulls=True)
                    connection.executemany(
                        stage_rows_sql, pdf.itertuples(index=False, name=None)
                    )
                # The partition marker commits with the rows, so task retries are idempotent.
                if connection.execute(
                    mark_partition_sql, [TaskContext.get().partitionId()]
                ).rowcount:
                    connection.execute(
                        f"INSERT INTO {table} SELECT * FROM task.own_rows"
                    )
            yield from ()

        casts = (
            col(name).cast(_SPARK_TYPES[dtype]) for name, dtype in column_types.items()
        )
        output_df = df.select(*casts)
        # Large inputs are already split into partitions of bounded size.
        if get_partition_count(self._spark, estimate_row_count(df)) == 1:
            output_df = output_df.hint("rebalance")
        output_df.mapInArrow(insert_partition, "unused int").write.format("noop").mode(
            "append"
        ).save()
        with self.transaction() as execute:
            execute(f"DROP TABLE {table}_parts")

    def read(self, table: str, schema: StructType) -> DataFrame:
        return self._read_slices(table, schema, "TRUE", {})

    def read_days(
        self,
        table: str,
        schema: StructType,
        text_columns: Sequence[str],
        date_range: DateRange,
    ) -> DataFrame:
        # Simple range predicates can use an index. '!' sorts directly after the space.
        date_predicate = " OR ".join(
            f"{column} BETWEEN :first AND :last OR {column} BETWEEN ' ' AND '!'"
            for column in text_columns
        )
        bounds = {"first": str(date_range.first), "last": f"{date_range.last}!"}
        return self._read_slices(table, schema, date_predicate, bounds)

    def _read_slices(
        self, table: str, schema: StructType, condition: str, parameters: dict[str, str]
    ) -> DataFrame:
        """Read small rowid ranges, assigned round-robin so clustered matches do not cause skew."""
        num_tasks = self._spark.sparkContext.defaultParallelism
        with closing(self._reader()) as connection:
            if missing := set(schema.names) - _get_column_names(connection, table):
                raise SchemaMismatchError(
                    f"table {table} lacks the columns {sorted(missing)}"
                )
            rowid_ranges = _split_row_id_ranges(
                connection, table, num_tasks * _SLICES_PER_TASK
            )

        connect = self._reader
        column_types = {field.name: _get_storage_class(field) for field in schema}
        arrow_schema = pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}
        )
        query = f"""SELECT {", ".join(_build_value_sql(name, dtype) for name, dtype in column_types.items())}
            FROM {table} WHERE rowid BETWEEN :start AND :end AND ({condition})"""

        def read_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            task_ids = [
                task_id for batch in batches for task_id in batch["id"].to_pylist()
            ]
            assigned_ranges = [
                bounds
                for task_id in task_ids
                for bounds in rowid_ranges[task_id::num_tasks]
            ]
            with closing(connect()) as connection:
                for start, end in assigned_ranges:
                    cursor = connection.execute(
                        query, {**parameters, "start": start, "end": end}
                    )
                    while rows := cursor.fetchmany(_FETCH_SIZE):
                        yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

        spark_schema = ", ".join(
            f"{name} {_SPARK_TYPES[dtype]}" for name, dtype in column_types.items()
        )
        task_ids_df = self._spark.range(num_tasks, numPartitions=num_tasks)
        df = task_ids_df.mapInArrow(read_partition, spark_schema)
        return df.select(*(col(field.name).cast(field.dataType) for field in schema))


def _split_row_id_ranges(
    connection: sqlite3.Connection, table: str, max_ranges: int
) -> list[tuple[int, int]]:
    """Return up to `max_ranges` sorted rowid ranges covering all rows, querying only their bounds.

    Repeatedly bisects the widest range and shrinks each half to its actual min and max rowid, so
    no ranges are wasted on gaps.
    """
    bounds_sql = f"""SELECT (SELECT min(rowid) FROM {table} WHERE rowid BETWEEN :start AND :end),
        (SELECT max(rowid) FROM {table} WHERE rowid BETWEEN :start AND :end)"""
    range_heap: list[tuple[int, int, int]] = []

    def push_range(start: int, end: int) -> None:
        first, last = connection.execute(
            bounds_sql, {"start": start, "end": end}
        ).fetchone()
        if first is not None:
            heappush(range_heap, (first - last, first, last))

    push_range(-(2**63), 2**63 - 1)
    while 0 < len(range_heap) < max_ranges and range_heap[0][0]:
        _, first, last = heappop(range_heap)
        middle = (first + last) // 2
        push_range(first, middle)
        push_range(middle + 1, last)
    return sorted((first, last) for _, first, last in range_heap)


def _get_storage_class(field: StructField) -> str:
    return {LongType(): "integer", DoubleType(): "real"}.get(field.dataType, "text")


def _build_value_sql(column: str, storage_class: str) -> str:
    """Build a column's cast. SQLite is dynamically typed, so non-numbers in numeric columns read as null."""
    if storage_class == "text":
        return f"CAST({column} AS TEXT)"
    type_check = f"typeof({column}) IN ('integer', '{storage_class}')"
    return f"CASE WHEN {type_check} THEN CAST({column} AS {storage_class}) END"


def _get_column_names(connection: sqlite3.Connection, table: str) -> set[str]:
    cursor = connection.execute("SELECT lower(name) FROM pragma_table_info(?)", [table])
    return {name for (name,) in cursor}
