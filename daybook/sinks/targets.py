"""Target tables of the daily job: the order detail and the daily summary."""

import logging
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit
from pyspark.sql.types import ArrayType, StringType

from daybook.databases.base import Database
from daybook.dates import Dates
from daybook.functions import money
from daybook.functions.columns import null_safe_isin
from daybook.operators import constraints
from daybook.operators.consolidate import order_states
from daybook.operators.normalize import typed
from daybook.operators.sizing import (
    RANGE_ID_COLUMN,
    estimate_row_count,
    repartition_by_range,
    get_partition_count,
)
from daybook.operators.skew import SkewAwareGroups
from daybook.operators.summary import summarize
from daybook.schema import (
    DETAIL_KEY,
    FEED_SCHEMA,
    SUMMARY_SCHEMA,
    SUMMARY_KEY,
    build_schema,
)
from daybook.sinks.database import DatabaseSummaryTable
from daybook.sinks.partitioned import (
    Layout,
    PartitionedTable,
    as_arranged,
    one_file_each,
)
from daybook.storage import checkpoint

log = logging.getLogger(__name__)

_REJECTED_SCHEMA = build_schema(SUMMARY_SCHEMA, violations=ArrayType(StringType()))


@dataclass(frozen=True)
class SummaryTotals:
    """Row count, order count and total amount for a set of summary rows."""

    groups: int = 0
    orders: int = 0
    amount: float = 0.0

    def __str__(self) -> str:
        return f"{self.groups} summary rows ({self.orders} orders, amount {self.amount:.2f})"


@dataclass(frozen=True)
class LoadResult:
    """Totals for the summary rows stored and quarantined by one load."""

    stored: SummaryTotals = SummaryTotals()
    quarantined: SummaryTotals = SummaryTotals()

    def __str__(self) -> str:
        return f"stored {self.stored}, quarantined {self.quarantined}"


class DetailTable(PartitionedTable):
    """The latest state of each order per business date, partitioned by that date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, FEED_SCHEMA, "business_date", key=DETAIL_KEY)


class SummaryTable:
    """The daily summary table, with unique key and not-null constraints.

    It is stored at `path`, or in `database` if one is given. In both cases, rows that violate
    a not-null constraint are written to a quarantine directory next to `path`.
    """

    def __init__(
        self, spark: SparkSession, path: str, database: Database | None = None
    ) -> None:
        make_table = partial(PartitionedTable, key=SUMMARY_KEY, layout=one_file_each)
        self.path = path
        self.rows = (
            DatabaseSummaryTable(database)
            if database
            else make_table(spark, path, SUMMARY_SCHEMA)
        )
        self._quarantine = make_table(
            spark, f"{path.rstrip('/')}_rejected", _REJECTED_SCHEMA
        )

    def create(self) -> None:
        """Create the summary and quarantine tables if they do not exist."""
        self.rows.create()
        self._quarantine.create()

    def read(self) -> DataFrame:
        """Read the stored summary."""
        return self.rows.read()

    def read_rejected(self) -> DataFrame:
        """Read the quarantined rows with their constraint violations."""
        return self._quarantine.read()

    def replace(self, summary_df: DataFrame, dates: Dates | None = None) -> LoadResult:
        """Overwrite the given dates, or the whole table. Dates with no new rows are cleared.

        A duplicate key raises `ConstraintError` before anything is written.
        """
        if dates is not None:
            summary_df = summary_df.filter(null_safe_isin("business_date", dates))
        summary_df, load_result = self._checked(summary_df)
        self._quarantine.replace(constraints.filter_rejected_rows(summary_df), dates)
        self.rows.replace(constraints.filter_valid_rows(summary_df), dates)
        return load_result

    def upsert(self, summary_df: DataFrame, replacing: Dates) -> LoadResult:
        """Overwrite the `replacing` dates as `replace` does, and upsert by key on other dates."""
        summary_df, load_result = self._checked(summary_df)
        self._quarantine.upsert(constraints.filter_rejected_rows(summary_df), replacing)
        self.rows.upsert(constraints.filter_valid_rows(summary_df), replacing)
        return load_result

    def _checked(self, summary_df: DataFrame) -> tuple[DataFrame, LoadResult]:
        """Checkpoint the summary, fail on duplicate keys, and total the valid and rejected rows."""
        summary_df = checkpoint(summary_df)
        totals_df = summary_df.groupBy(constraints.satisfies_not_null()).agg(
            count_distinct(*SUMMARY_KEY),
            count("*"),
            coalesce(F.sum("orders_count"), lit(0)),
            coalesce(money.total("total_amount"), lit(0.0)),
        )
        totals = {}
        for is_valid, key_count, row_count, order_count, amount in totals_df.collect():
            if is_valid and key_count < row_count:
                constraints.enforce_constraints(
                    constraints.filter_valid_rows(summary_df)
                )
            totals["stored" if is_valid else "quarantined"] = SummaryTotals(
                row_count, order_count, amount
            )
        if "quarantined" in totals:
            log.warning(
                "%s have a null and go to %s",
                totals["quarantined"],
                self._quarantine.path,
            )
        return summary_df, LoadResult(**totals)


@dataclass(frozen=True)
class Targets:
    """The tables that a job loads. Both are optional."""

    detail: DetailTable | None = None
    summary: SummaryTable | None = None

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, database: Database | None = None
    ) -> Self:
        """Return both tables at their default paths under `root`. The summary uses `database` if given."""
        summary = SummaryTable(spark, f"{root}/summary", database)
        return cls(DetailTable(spark, f"{root}/detail"), summary)

    def create(self) -> None:
        """Create the target tables if they do not exist."""
        for table in filter(None, (self.detail, self.summary)):
            table.create()

    def replace(
        self,
        orders_df: DataFrame,
        dates: Dates | None = None,
        layout: Layout | None = None,
    ) -> LoadResult:
        """Overwrite the given dates, or all dates, with the latest order states and their summary.

        The summary is computed from the stored detail, so the orders are consolidated only once
        and the summary is consistent with what readers of the detail see.
        """
        if self.detail:
            self.detail.replace(orders_df, dates, layout)
            if self.summary:
                orders_df = self.detail.read(dates)
        return (
            self.summary.replace(summarize(orders_df), dates)
            if self.summary
            else LoadResult()
        )

    def replace_from_events(
        self, events_df: DataFrame, source_df: DataFrame, dates: Dates | None = None
    ) -> LoadResult:
        """Like `replace`, but derive the order states from events deduplicated from `source_df`.

        For a large source, a single range shuffle on date and order ID co-locates each order's
        events in partitions small enough to sort in memory, and sets the detail's file layout.
        The range boundaries come from one scan of the key columns of `source_df`.
        """
        spark = events_df.sparkSession
        if get_partition_count(spark, estimate_row_count(source_df)) == 1:
            return self.replace(order_states(events_df), dates)
        key = ["business_date", "order_id"]
        order_groups = SkewAwareGroups(typed(source_df), key, keep_sample=True)
        candidates_df = order_groups.thinned(events_df, order_states)
        partitioned_df = repartition_by_range(
            candidates_df, key, order_groups.population_rows, order_groups.light_marks()
        )
        return self.replace(
            order_states(partitioned_df, [RANGE_ID_COLUMN]).drop(RANGE_ID_COLUMN),
            dates,
            as_arranged,
        )

    def upsert(self, orders_df: DataFrame, replacing: Dates) -> LoadResult:
        """Overwrite the `replacing` dates in full, and upsert by key on other dates."""
        if self.detail:
            self.detail.upsert(orders_df, replacing)
        return (
            self.summary.upsert(summarize(orders_df), replacing)
            if self.summary
            else LoadResult()
        )
