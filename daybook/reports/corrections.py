"""Audit reports on resends and corrections: what they changed and what deduplication dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    datediff,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from daybook.functions.arrival import seconds_between
from daybook.functions.columns import is_distinct_from
from daybook.operators.consolidate import (
    EVENT_ORDER,
    VERSION_ORDER,
    keep_top_row_per_key,
    latest_events,
    latest_event_agg,
    latest_version_agg,
)
from daybook.operators.graph import connected_components, resolve_pointers
from daybook.operators.normalize import typed
from daybook.operators.skew import SkewAwareGroups, join_lookup
from daybook.schema import DETAIL_KEY, FEED_COLUMNS
from daybook.storage import checkpoint

_CONTENT_COLUMNS = ("order_id", "customer_id", "status", "amount", "business_date")


def deduplicate_with_delivery_count(feed_df: DataFrame) -> DataFrame:
    """Return the latest version of each event, with its delivery count in `deliveries`."""
    return (
        typed(feed_df)
        .groupBy("event_id")
        .agg(latest_version_agg().alias("winner"), count("*").alias("deliveries"))
        .select("event_id", "winner.*", "deliveries")
        .select(*FEED_COLUMNS, "deliveries")
    )


def find_redated_events(feed_df: DataFrame) -> DataFrame:
    """Find events whose business date changed, pairing each former date with the final one.

    The collected set is bounded by the number of calendar dates, however often an event is resent.
    """
    return (
        typed(feed_df.filter("event_id IS NOT NULL"))
        .groupBy("event_id")
        .agg(
            latest_version_agg().alias("winner"),
            collect_set("business_date").alias("dates"),
        )
        .select(
            "event_id",
            explode("dates").alias("former_date"),
            col("winner.business_date").alias("final_date"),
            "winner.order_id",
            col("winner.ingested_at").alias("corrected_at"),
        )
        .filter(is_distinct_from("former_date", "final_date"))
        .withColumn("days_moved", datediff("final_date", "former_date"))
    )


def find_resend_conflicts(feed_df: DataFrame) -> DataFrame:
    """Find events with conflicting versions, list the changed columns and flag ties for latest."""
    variants_df = (
        typed(feed_df.filter("event_id IS NOT NULL"))
        .groupBy("event_id", *_CONTENT_COLUMNS)
        .agg(count("*").alias("deliveries"), F.max("ingested_at").alias("last_sent"))
    )
    changed_columns = concat_ws(
        ",", *(when(_has_multiple_values(name), name) for name in _CONTENT_COLUMNS)
    )
    return (
        variants_df.groupBy("event_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count("*").alias("variants"),
            changed_columns.alias("changed_columns"),
            _has_latest_version_tie().alias("undecided"),
        )
        .filter("variants > 1")
    )


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate that checks for multiple distinct values, counting null as a value."""
    return (F.min(column) != F.max(column)) | count(column).between(1, count("*") - 1)


def _has_latest_version_tie() -> Column:
    """Return an aggregate that checks whether different variants share the latest `last_sent`."""
    content = struct(*_CONTENT_COLUMNS).alias("content")
    age_seconds = seconds_between(
        "last_sent", expr("TIMESTAMP_NTZ '2000-01-01 00:00:00'")
    )
    max_latest_variant = F.max(struct("last_sent", content))
    min_latest_variant = F.min(struct(isnull("last_sent"), age_seconds, content))
    return max_latest_variant["content"] != min_latest_variant["content"]


def find_superseded_rows(feed_df: DataFrame) -> DataFrame:
    """Return each row dropped by deduplication, with the `reason` and the row superseding it."""
    typed_df = typed(feed_df)
    versions_df = SkewAwareGroups(typed_df, ["event_id"], VERSION_ORDER).in_sequence(
        typed_df, carry=EVENT_ORDER
    )
    latest_events_df = versions_df.filter("following IS NULL").select(*FEED_COLUMNS)
    states_df = SkewAwareGroups(typed_df, DETAIL_KEY, EVENT_ORDER).in_sequence(
        latest_events_df
    )
    return _select_superseded(versions_df, "resend").unionByName(
        _select_superseded(states_df, "superseded")
    )


def _select_superseded(sequenced_df: DataFrame, reason: str) -> DataFrame:
    return sequenced_df.filter("following IS NOT NULL").select(
        *FEED_COLUMNS,
        lit(reason).alias("reason"),
        col("final.event_id").alias("winner_event_id"),
        col("final.ingested_at").alias("winner_ingested_at"),
    )


def find_out_of_order_states(feed_df: DataFrame) -> DataFrame:
    """Find order states where the last ingested event and the highest-ID event differ in status."""
    return (
        latest_events(feed_df)
        .dropna(subset=DETAIL_KEY)
        .groupBy(*DETAIL_KEY)
        .agg(
            latest_event_agg("status").alias("kept"),
            F.max(struct("event_id", "status")).alias("highest"),
        )
        .filter(
            isnotnull("kept.event_id")
            & is_distinct_from("kept.status", "highest.status")
        )
        .selectExpr(
            *DETAIL_KEY,
            "kept.event_id AS kept_event_id",
            "kept.status AS kept_status",
            "highest.event_id AS highest_event_id",
            "highest.status AS highest_status",
        )
    )


def find_linked_order_groups(feed_df: DataFrame) -> DataFrame:
    """Group orders linked by shared events into connected components.

    Each order is returned with its component's minimum order ID and size.
    """
    edges_df = _get_rebooked_rows(feed_df).selectExpr(
        "order_id AS node", "least_order_id AS other"
    )
    components_df = connected_components(edges_df).toDF("order_id", "group_id")
    return SkewAwareGroups(components_df, ["group_id"]).with_totals(
        components_df, group_size=count("*")
    )


def resolve_order_ids(feed_df: DataFrame) -> DataFrame:
    """Resolve the final order ID for each order that had an event rebooked to another order."""
    rebooked_df = checkpoint(typed(_get_rebooked_rows(feed_df)))
    redirects_df = (
        SkewAwareGroups(rebooked_df, ["event_id"])
        .with_totals(rebooked_df, winner=latest_version_agg())
        .filter("order_id != winner.order_id")
        .select("order_id", "winner.order_id", "winner.ingested_at", "event_id")
        .toDF("node", "target", *EVENT_ORDER)
    )
    return resolve_pointers(
        keep_top_row_per_key(redirects_df, ["node"], EVENT_ORDER)
    ).selectExpr(
        "node AS order_id",
        "target AS final_order_id",
        "int(hops) AS hops",
        "target IS NULL AS circular",
    )


def _get_rebooked_rows(feed_df: DataFrame) -> DataFrame:
    """Return all rows of events with multiple order IDs, with the minimum as `least_order_id`."""
    rebooked_events_df = (
        feed_df.filter("event_id IS NOT NULL")
        .groupBy("event_id")
        .agg(
            F.min("order_id").alias("least_order_id"),
            F.max("order_id").alias("greatest"),
        )
        .filter("least_order_id < greatest")
        .drop("greatest")
    )
    return join_lookup(feed_df, rebooked_events_df, ["event_id"])
