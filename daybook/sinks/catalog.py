"""Register stored tables in the Spark catalog so they can be queried with SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from daybook.dates import Dates, collect_distinct_dates
from daybook.operators.joins import join_null_safe
from daybook.sinks.partitioned import PartitionedTable
from daybook.sinks.targets import Targets
from daybook.storage import Folder

DETAIL_NAME = "latest_orders"
SUMMARY_NAME = "orders_analytics"


class PublishedTable:
    """An external catalog table backed by a `PartitionedTable`. Never modifies the data files."""

    def __init__(
        self, spark: SparkSession, database: str, name: str, stored: PartitionedTable
    ) -> None:
        self.name = name
        self._spark = spark
        self._table = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
        self._stored = stored
        self._column = stored.partition_column

    def publish(self) -> None:
        """Register the table if needed and sync the catalog with its non-empty partitions."""
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._table} ({self._stored.schema.toDDL()})
            USING parquet PARTITIONED BY ({self._column}) LOCATION {_text(self._stored.location)}"""
        )
        catalog_dates = collect_distinct_dates(self._partitions(), self._column)
        stored_dates = self._stored.dates()
        if to_add := self._specs(stored_dates - catalog_dates):
            self._spark.sql(
                f"ALTER TABLE {self._table} ADD IF NOT EXISTS {' '.join(to_add)}"
            )
        if to_drop := self._specs(catalog_dates - stored_dates):
            self._spark.sql(
                f"ALTER TABLE {self._table} DROP IF EXISTS {', '.join(to_drop)}"
            )
        self._spark.catalog.refreshTable(self._table)

    def row_counts(self) -> DataFrame:
        """Return the `row_count` visible through SQL for each partition in the catalog."""
        counts_df = self._spark.table(self._table).groupBy(self._column).count()
        joined_df = join_null_safe(
            self._partitions(), counts_df, [self._column], "left"
        )
        return joined_df.selectExpr(self._column, "coalesce(count, 0) AS row_count")

    def _partitions(self) -> DataFrame:
        day = substring_index("partition", "=", -1).try_cast("date")
        return self._spark.sql(f"SHOW PARTITIONS {self._table}").select(
            day.alias(self._column)
        )

    def _specs(self, dates: Dates) -> list[str]:
        def to_sql_literal(day: date | None) -> str:
            return f"'{day}'" if day else "NULL"

        return [f"PARTITION ({self._column} = {to_sql_literal(day)})" for day in dates]


def publish(spark: SparkSession, root: str, database: str) -> list[PublishedTable]:
    """Sync the catalog `database` with the detail and summary tables under `root`.

    Call this after each load. It is idempotent, so an interrupted call can safely be retried.
    """
    targets = Targets.under(spark, root)
    stored = {DETAIL_NAME: targets.detail, SUMMARY_NAME: targets.summary.rows}
    location = Folder(spark, f"{root}/catalog").location()
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_text(location)}"
    )
    tables = [
        PublishedTable(spark, database, name, table) for name, table in stored.items()
    ]
    for table in tables:
        table.publish()
    return tables


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
