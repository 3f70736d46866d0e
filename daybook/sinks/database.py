"""Relational sink for the summary, with database-enforced primary key and NOT NULL constraints."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from daybook.databases.base import Database, Execute
from daybook.dates import Dates
from daybook.functions.columns import null_safe_isin
from daybook.operators.constraints import ConstraintError
from daybook.schema import SUMMARY_SCHEMA

SUMMARY_TABLE = "orders_analytics"


class DatabaseSummaryTable:
    """A summary table with atomic loads: a constraint violation rolls back the entire load.

    Executors cannot share a transaction, so they write to a staging table. A single transaction
    then deletes the old rows and inserts the staged ones. The database should compare strings
    exactly: a case-insensitive collation rejects 'paid' and 'PAID' as duplicate keys.
    """

    def __init__(self, database: Database, table: str = SUMMARY_TABLE) -> None:
        self._database = database
        self._table = table
        max_length = database.max_key_length
        self._types = {
            "business_date": "DATE",
            "status": f"VARCHAR({max_length})" if max_length else "TEXT",
            "orders_count": "BIGINT",
            "customers_count": "BIGINT",
            "total_amount": "DOUBLE PRECISION",
        }

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if self._database.has_table(self._table):
            return
        columns = ", ".join(
            f"{name} {sql_type} NOT NULL" for name, sql_type in self._types.items()
        )
        with self._database.transaction() as execute:
            execute(
                f"CREATE TABLE {self._table} ({columns}, PRIMARY KEY (business_date, status))"
            )

    def read(self) -> DataFrame:
        """Read the summary table."""
        return self._database.read(self._table, SUMMARY_SCHEMA)

    def replace(self, df: DataFrame, dates: Dates | None = None) -> None:
        """Overwrite the given dates (the whole table by default) with the matching rows of `df`."""
        if dates is not None:
            df = df.filter(null_safe_isin("business_date", dates))
        with self._staged(df) as staging_table, self._database.transaction() as execute:
            self._delete_dates(execute, dates)
            self._insert(execute, staging_table)

    def upsert(self, df: DataFrame, replacing: Dates) -> None:
        """Fully overwrite the dates in `replacing` and upsert by key on all other dates."""
        with self._staged(df) as staging_table, self._database.transaction() as execute:
            self._delete_dates(execute, replacing)
            self._delete_keys(execute, staging_table)
            self._insert(execute, staging_table)

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        max_length = self._database.max_key_length
        if max_length and not df.filter(f"length(status) > {max_length}").isEmpty():
            raise ConstraintError(
                f"a status is longer than the {max_length} characters of a key"
            )
        self.create()
        staging_table = f"staging_{uuid.uuid4().hex}"
        try:
            self._database.create_from(df.select(*SUMMARY_SCHEMA.names), staging_table)
            yield staging_table
        finally:
            if self._database.has_table(staging_table):
                with self._database.transaction() as execute:
                    execute(f"DROP TABLE {staging_table}")

    def _delete_dates(self, execute: Execute, dates: Dates | None) -> None:
        if dates is None:
            execute(f"DELETE FROM {self._table}")
        for day in filter(None, dates or ()):
            execute(
                f"DELETE FROM {self._table} WHERE business_date = '{day.isoformat()}'"
            )

    def _delete_keys(self, execute: Execute, staging_table: str) -> None:
        execute(
            f"""DELETE FROM {self._table} WHERE EXISTS (
                SELECT 1 FROM {staging_table} staged
                WHERE staged."business_date" = {self._table}.business_date
                AND CAST(staged."status" AS {self._types["status"]}) = {self._table}.status)"""
        )

    def _insert(self, execute: Execute, staging_table: str) -> None:
        columns = ", ".join(SUMMARY_SCHEMA.names)
        staged_columns = ", ".join(f'"{name}"' for name in SUMMARY_SCHEMA.names)
        execute(
            f"INSERT INTO {self._table} ({columns}) SELECT {staged_columns} FROM {staging_table}"
        )
