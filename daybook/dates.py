"""Calendar date ranges and run lookback windows."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add

from daybook.functions.columns import ColumnOrName, as_column, date_literal

DEFAULT_LOOKBACK_DAYS = 2
ONE_DAY = timedelta(days=1)

# Business dates. None represents rows whose date is missing or unparseable.
type Dates = Collection[date | None]


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __str__(self) -> str:
        return f"{self.first} to {self.last}"

    @classmethod
    def lookback(cls, run_date: date, days: int = DEFAULT_LOOKBACK_DAYS) -> Self:
        """Return the lookback window covering `run_date` and the `days` days before it."""
        return cls(run_date, run_date).reaching_back(days)

    @classmethod
    def week(cls, monday: date) -> Self:
        """Return the seven-day range starting on `monday`, capped at `date.max`."""
        return cls(monday, monday + min(timedelta(days=6), date.max - monday))

    def reaching_back(self, days: int) -> Self:
        """Return a copy of this range that starts `days` days earlier."""
        return replace(self, first=self.first - timedelta(days=days))

    def days(self) -> list[date]:
        """Return the dates in the range in ascending order."""
        return [self.first + timedelta(days=offset) for offset in range(len(self))]

    def covers(self, date_col: ColumnOrName) -> Column:
        """Return a condition that is true when `date_col` is within the range."""
        return as_column(date_col).between(
            date_literal(self.first), date_literal(self.last)
        )

    def calendar(self, spark: SparkSession, column: str) -> DataFrame:
        """Build a date spine (one row per date) for reports that include days with no activity."""
        date_col = date_add(date_literal(self.first), col("id").cast("int"))
        return spark.range(len(self), numPartitions=1).select(date_col.alias(column))


def collect_distinct_dates(
    df: DataFrame, date_col: ColumnOrName = "business_date"
) -> set[date | None]:
    """Collect the distinct dates to the driver. Their cardinality is bounded by the calendar."""
    return {row[0] for row in df.select(date_col).distinct().collect()}
