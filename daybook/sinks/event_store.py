"""Store the latest version of each event and incrementally update downstream tables."""

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when
from pyspark.sql.types import DateType, StringType

from daybook.dates import Dates
from daybook.functions.columns import null_safe_isin
from daybook.operators.consolidate import (
    VERSION_ORDER,
    latest_events,
    latest_version_agg,
)
from daybook.operators.extract import filter_by_business_dates
from daybook.operators.joins import prefilter_by_ids, split_by_ids
from daybook.operators.normalize import typed
from daybook.operators.sizing import (
    RANGE_ID_COLUMN,
    estimate_row_count,
    repartition_by_range,
    get_partition_count,
)
from daybook.operators.skew import SkewAwareGroups
from daybook.schema import FEED_SCHEMA, FEED_COLUMNS, build_schema
from daybook.sinks.ledger import Ledger
from daybook.sinks.merge_table import MergeTable, bucket_by_id_block
from daybook.sinks.targets import Targets

# Each row is a change record with its source delivery, the merge action (insert or update), and
# the event's previous business date. For an insert, that equals the current business date.
_SCHEMA = build_schema(
    FEED_SCHEMA,
    delivery=StringType(),
    merge_action=StringType(),
    former_date=DateType(),
)
_IS_UPDATE = "merge_action = 'updated'"


class EventStore:
    """Events deduplicated by id. Stale versions and replays never overwrite a newer version.

    A merge shuffles only stored events whose ids are close to the incoming ids, and writes only
    the events that changed.

    The store also keeps `targets` in sync, which is not possible from deliveries alone: when a
    correction moves an event to another order or date, the previous order and date fall back to an
    event that is no longer in the detail table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        targets: Targets | None = None,
        bucket: Column | None = None,
    ) -> None:
        self._bucket = bucket_by_id_block("event_id") if bucket is None else bucket
        date_columns = ["business_date", "former_date"]
        self._table = MergeTable(
            spark, path, _SCHEMA, self._bucket, latest_events, date_columns
        )
        self._targets = targets
        self._published = Ledger(spark, f"{path}/_published")

    def merge(self, feed_df: DataFrame, delivery: str) -> None:
        """Upsert a delivery and recompute only the affected dates in the target tables.

        The first delivery is usually a full historical load. If the previous merge was interrupted
        before updating the targets, that update is completed first.
        """
        is_new = not self._table.has(delivery)
        self._publish_last_merge()
        if is_new:
            self._store(typed(feed_df).select(*FEED_COLUMNS), delivery)
            self._publish_last_merge()

    def events(self, dates: Dates | None = None) -> DataFrame:
        """Return the current events, optionally filtered by business date with bucket pruning."""
        if dates is None:
            return _get_current_versions(self._table.stored()).select(*FEED_COLUMNS)
        date_filter = null_safe_isin("business_date", dates)
        # Include updates, since only an update can move an event out of the requested dates.
        versions_df = self._table.stored_around(dates).filter(
            date_filter | expr(_IS_UPDATE)
        )
        return (
            _get_current_versions(versions_df).filter(date_filter).select(*FEED_COLUMNS)
        )

    def outcome(self, delivery: str) -> DataFrame:
        """Return the current events with the `merge_action` the latest delivery applied to each."""
        action = when(col("delivery") == delivery, col("merge_action")).otherwise(
            "unchanged"
        )
        return _get_current_versions(self._table.stored()).select(
            *FEED_COLUMNS, action.alias("merge_action")
        )

    def _store(self, incoming_df: DataFrame, delivery: str) -> None:
        """Write the inserts and updates from `incoming_df` to the table."""
        delivery_metadata = {"delivery": lit(delivery)}
        if self._table.last_merge()[0] is None:
            insert_metadata = {
                "merge_action": lit("inserted"),
                "former_date": col("business_date"),
            }
            self._store_first(
                incoming_df, delivery, insert_metadata | delivery_metadata
            )
            return
        changes_df = self._changes(incoming_df).persist(StorageLevel.DISK_ONLY)
        try:
            self._table.merge(
                changes_df.withColumns(delivery_metadata), delivery, is_combined=True
            )
        finally:
            changes_df.unpersist()

    def _store_first(
        self, incoming_df: DataFrame, delivery: str, metadata: dict[str, Column]
    ) -> None:
        """Run the initial load: write the latest version of each event with `metadata` columns.

        A large delivery is range-partitioned by bucket and id in a single shuffle, into partitions
        small enough to sort in memory. This colocates adjacent events, so they compress well here
        and downstream. Planning the shuffle takes one scan of the ids.
        """

        def deduplicate_by_range(df: DataFrame) -> DataFrame:
            key_columns = ["bucket", "event_id"]
            df = df.withColumn("bucket", self._bucket)
            groups = SkewAwareGroups(df, key_columns, keep_sample=True)
            candidates_df = groups.thinned(df, latest_events)
            partitioned_df = repartition_by_range(
                candidates_df, key_columns, groups.population_rows, groups.light_marks()
            )
            return (
                latest_events(partitioned_df, ["bucket", RANGE_ID_COLUMN])
                .select(*FEED_COLUMNS)
                .withColumns(metadata)
            )

        is_large = (
            get_partition_count(
                incoming_df.sparkSession, estimate_row_count(incoming_df)
            )
            > 1
        )
        combine = deduplicate_by_range if is_large else None
        self._table.merge(
            incoming_df.withColumns(metadata), delivery, combine_by_bucket=combine
        )

    def _changes(self, incoming_df: DataFrame) -> DataFrame:
        """Return the incoming rows that are new events or supersede the stored version."""
        existing_df = prefilter_by_ids(
            self._table.stored_beside(incoming_df), incoming_df, "event_id"
        )
        # Break ties in favour of the stored row so that a replay is a no-op.
        latest_df = (
            existing_df.selectExpr(*FEED_COLUMNS, "true AS is_stored")
            .unionByName(incoming_df.withColumn("is_stored", lit(False)))
            .groupBy("event_id")
            .agg(
                latest_version_agg("is_stored").alias("winner"),
                F.max(when(col("is_stored"), struct(*VERSION_ORDER))).alias("stored"),
            )
        )
        return latest_df.filter("NOT winner.is_stored").selectExpr(
            "event_id",
            *(f"winner.{column}" for column in VERSION_ORDER),
            "if(stored IS NULL, 'inserted', 'updated') AS merge_action",
            "if(stored IS NULL, winner.business_date, stored.business_date) AS former_date",
        )

    def _publish_last_merge(self) -> None:
        delivery, changed_dates = self._table.last_merge()
        if not self._targets or delivery is None or delivery in self._published:
            return
        self._targets.create()
        if changed_dates:
            versions_df = filter_by_business_dates(
                self._table.stored_around(changed_dates), changed_dates
            )
            self._targets.replace_from_events(
                self.events(changed_dates), versions_df, changed_dates
            )
        self._published.record(delivery)


def _get_current_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest version of each event, shuffling only events that have been updated."""
    updated_df, insert_only_df = split_by_ids(
        versions_df, versions_df.filter(_IS_UPDATE), "event_id"
    )
    return insert_only_df.unionByName(latest_events(updated_df))
