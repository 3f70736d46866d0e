"""Consolidate the extracts of many runs at once, without duplicating each row per run.

Run windows overlap, so a row belongs to several runs. Adjacent runs are grouped into a `block` of
at most 64, and the `runs` bitmask records which runs of a block include the row. The rows of a key
are sorted in descending order, and each is selected for those of its runs that no preceding row has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    floor,
    lag,
    lit,
    nullif,
    row_number,
    sequence,
    struct,
    unix_date,
)

from daybook.dates import DateRange
from daybook.functions.arrival import ingestion_date
from daybook.operators.consolidate import EVENT_ORDER, VERSION_ORDER
from daybook.operators.extract import extract_window
from daybook.operators.joins import broadcast_if_small
from daybook.operators.normalize import typed
from daybook.operators.sizing import repartition_by_key
from daybook.operators.skew import SkewAwareGroups
from daybook.schema import DETAIL_KEY, FEED_COLUMNS

_BLOCK_DAYS = 48
_BLOCK_RUNS = 64


def explode_window_days(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per window `day`, turning a range join into an equi-join."""
    window_day = explode(sequence("window_start", "run_date"))
    return runs.filter("window_start <= run_date").withColumn("day", window_day)


def explode_event_dates(feed: DataFrame) -> DataFrame:
    """Emit each typed row once per `day`: its business date and, if different, ingestion date."""
    event_day = explode(
        array("business_date", nullif(ingestion_date(), "business_date"))
    )
    return typed(feed).withColumn("day", event_day)


class RunExtracts:
    """Independently consolidated feed extracts for `runs`, identified by the column `name`.

    A run extracts rows whose business or ingestion date is between its `window_start` and
    `run_date`, excluding those ingested after its `started_at`, if set. An optional `scan_range`
    covering all run windows lets the source prune the rest of the feed.
    """

    def __init__(
        self,
        feed: DataFrame,
        runs: DataFrame,
        name: str,
        scan_range: DateRange | None = None,
    ) -> None:
        self._feed = feed if scan_range is None else extract_window(feed, scan_range)
        self._places = broadcast_if_small(_places(runs, name))
        self._spans = broadcast_if_small(_spans(runs.join(self._places, name)))
        self._events = SkewAwareGroups(feed, ["event_id"])
        self._orders = SkewAwareGroups(feed, ["order_id"])
        self.feed_rows = self._events.population_rows

    def events(self) -> DataFrame:
        """Return deduplicated events, each with the bitmask of `runs` that retain it.

        `won` is the subset of those runs that also retain it after order-level deduplication.
        A row can appear more than once, but never twice for the same run. `alike` counts the events
        it represents: itself, plus any with the same runs that it superseded in pre-aggregation.
        """
        extracted = (
            explode_event_dates(self._feed.select(*FEED_COLUMNS))
            .join(self._spans, "day")
            .filter(
                "(ingested_at > until) IS NOT TRUE AND (after IS NULL OR ingested_at > after)"
            )
            .select(*FEED_COLUMNS, "block", "runs")
        )
        versions = self._contest(extracted, self._events, ["event_id"], VERSION_ORDER)
        events = versions.filter("won != 0").selectExpr(
            *FEED_COLUMNS, "block", "won AS runs"
        )
        return self._contest(events, self._orders, DETAIL_KEY, EVENT_ORDER)

    def latest_orders(self) -> DataFrame:
        """Return the rows left after event- and order-level deduplication, with their `runs`."""
        return (
            self.events()
            .filter("won != 0")
            .selectExpr(*FEED_COLUMNS, "block", "won AS runs")
        )

    def per_run(self, df: DataFrame) -> DataFrame:
        """Expand the `runs` bitmask into one row per run, with that run's name and `bit`."""
        return df.join(self._places, "block").filter("(runs & bit) != 0")

    def _contest(
        self,
        df: DataFrame,
        groups: SkewAwareGroups,
        key: Sequence[str],
        order: Sequence[str],
    ) -> DataFrame:
        """Add `won`, the bitmask of runs in which the row ranks highest for its key."""
        key = [*key, "block"]
        # Only the top row per `runs` bitmask can be selected, so pre-aggregating bounds the size
        # of a hot key by the run calendar.
        df = groups.thinned(
            df.withColumn("alike", lit(1)),
            lambda hot_df: _deduplicate_with_count(hot_df, [*key, "runs"], order),
        )
        desc_window = Window.partitionBy(*key).orderBy(*map(desc_nulls_last, order))
        preceding_mask = bit_or("runs").over(
            desc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        selected_mask = col("runs").bitwiseAND(
            bitwise_not(coalesce(preceding_mask, lit(0)))
        )
        return repartition_by_key(df, key, self.feed_rows).withColumn(
            "won", selected_mask
        )


def _deduplicate_with_count(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the highest row by `order` for each key, with the key's row count as `alike`."""
    other_columns = (
        column for column in df.columns if column not in (*key, *order, "alike")
    )
    return (
        df.groupBy(*key)
        .agg(
            F.max(struct(*order, *other_columns)).alias("greatest"),
            count("*").alias("alike"),
        )
        .select(*key, "greatest.*", "alike")
    )


def _places(runs: DataFrame, name: str) -> DataFrame:
    """Assign each run a `block` and a `bit` in that block's bitmask."""
    period = floor(unix_date(F.min("run_date")) / _BLOCK_DAYS)
    return (
        runs.groupBy(name)
        .agg(period.alias("period"))
        .withColumn(
            "place", row_number().over(Window.partitionBy("period").orderBy(name)) - 1
        )
        .selectExpr(
            name,
            f"shiftleft(period, 32) + place DIV {_BLOCK_RUNS} AS block",
            f"shiftleft(1L, place % {_BLOCK_RUNS}) AS bit",
        )
    )


def _spans(runs: DataFrame) -> DataFrame:
    """Build the intervals (`after`, `until`] between run start times, per `day` and `block`.

    `runs` is the bitmask of runs that extract the rows ingested in each interval.
    """
    start_time_window = Window.partitionBy("day", "block").orderBy(
        asc_nulls_last("until")
    )
    forward_frame = start_time_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return (
        explode_window_days(runs)
        .groupBy("day", "block", col("started_at").alias("until"))
        .agg(bit_or("bit").alias("runs"))
        .withColumns(
            {
                "after": lag("until").over(start_time_window),
                "runs": bit_or("runs").over(forward_frame),
            }
        )
    )
