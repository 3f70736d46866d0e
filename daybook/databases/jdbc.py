"""JDBC database connector."""

import operator
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from daybook.databases.base import Database, Execute
from daybook.dates import DateRange
from daybook.operators.constraints import ConstraintError
from daybook.schema import validate_schema

# Standard SQLSTATE class for integrity constraint violations, such as key or not-null.
_INTEGRITY_VIOLATION = "23"
# A prime modulus and its golden-ratio multiplier, for a multiplicative hash that any database can
# compute in 32 bits.
_HASH_RANGE, _HASH_FACTOR = 32_749, 20_240


@dataclass(frozen=True)
class JdbcDatabase(Database):
    """A JDBC database that executors access over up to `connections` concurrent connections.

    A table with the integer column `slice_by` is read in parallel, hash-partitioned on that
    column. Unlike range partitioning, this spreads the rows of a short date range evenly, however
    their ids are distributed.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    slice_by: str = "event_id"
    max_key_length: int = 4000

    @contextmanager
    def transaction(self) -> Iterator[Execute]:
        def execute(sql: str) -> None:
            with closing(connection.prepareStatement(sql)) as statement:
                try:
                    statement.executeUpdate()
                except Py4JJavaError as error:
                    cause = error.java_exception
                    if (cause.getSQLState() or "").startswith(_INTEGRITY_VIOLATION):
                        raise ConstraintError(cause.getMessage()) from error
                    raise

        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                yield execute
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def has_table(self, table: str) -> bool:
        with self._connect() as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            with closing(
                metadata.getTables(None, connection.getSchema(), name, None)
            ) as tables:
                return tables.next()

    def create_from(self, df: DataFrame, table: str) -> None:
        writer = df.write.options(batchsize=10_000, numPartitions=self.connections)
        writer.jdbc(self.url, table, mode="error", properties=dict(self.properties))
        # If an executor is lost just after a task commits, the retry inserts duplicate rows.
        actual_count = self._load(
            f"(SELECT COUNT(*) AS row_count FROM {table}) counted"
        ).first()[0]
        if actual_count != (expected_count := df.count()):
            raise RuntimeError(
                f"table {table} got {actual_count} rows instead of {expected_count}"
            )

    def read(self, table: str, schema: StructType) -> DataFrame:
        df = self._load(table)
        if key := next(
            (name for name in df.columns if name.lower() == self.slice_by), None
        ):
            df = self._load(
                table, predicates=_build_partition_predicates(key, self.connections)
            )
        return _apply_schema(df, schema, table)

    def read_days(
        self,
        table: str,
        schema: StructType,
        text_columns: Sequence[str],
        date_range: DateRange,
    ) -> DataFrame:
        # Prefix matches work on large-text columns and under any collation; comparisons do not.
        prefixes = [*map(str, date_range.days()), " "]
        conditions = (
            col(column).startswith(prefix)
            for column in text_columns
            for prefix in prefixes
        )
        return self.read(table, schema).filter(reduce(operator.or_, conditions))

    def _load(self, table: str, **partition_options: object) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, table, properties=dict(self.properties), **partition_options
        )

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))


def _build_partition_predicates(key: str, num_partitions: int) -> list[str]:
    remainder_sql = f'ABS(MOD(COALESCE("{key}", 0), {_HASH_RANGE}))'
    hash_sql = f"MOD({remainder_sql} * {_HASH_FACTOR}, {_HASH_RANGE})"
    bounds = [_HASH_RANGE * i // num_partitions for i in range(num_partitions + 1)]
    return [
        f"{hash_sql} BETWEEN {low} AND {high - 1}" for low, high in pairwise(bounds)
    ]


def _apply_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    df = df.toDF(*(column.lower() for column in df.columns))
    df = df.select(*(column for column in schema.names if column in df.columns))
    validate_schema(df.schema, schema, source=table)
    return df
