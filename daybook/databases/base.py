"""The relational database interface used by the jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from daybook.dates import DateRange

type Execute = Callable[[str], None]


class Database(ABC):
    """A relational source or target. Table names are interpolated into SQL without escaping."""

    # Maximum length in characters of a string key column, if the database has a limit.
    max_key_length: int | None = None

    @abstractmethod
    def transaction(self) -> AbstractContextManager[Execute]:
        """Yield an `execute(sql)` function whose statements commit atomically.

        A key or not-null constraint violation raises `ConstraintError`.
        """

    @abstractmethod
    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def create_from(self, df: DataFrame, table: str) -> None:
        """Create a table, which must not exist yet, and insert each row of `df` exactly once."""

    @abstractmethod
    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read the columns in `schema`. Raises `SchemaMismatchError` if any are missing."""

    @abstractmethod
    def read_days(
        self,
        table: str,
        schema: StructType,
        text_columns: Sequence[str],
        date_range: DateRange,
    ) -> DataFrame:
        """Like `read`, but the database may skip rows where no text column matches the date range.

        A value matches if it starts with a yyyy-MM-dd date in the range, ignoring leading spaces.
        """
