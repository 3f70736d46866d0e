"""Two-stage deduplication of feed rows into order states.

Stage 1 keeps the latest version of each event. Stage 2 keeps the latest event per order and
business date. The stages cannot be merged or swapped: a correction that moves an event to another
date or order must remove it from the ranking for its previous key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, row_number, struct

from daybook.operators.normalize import typed
from daybook.schema import DETAIL_KEY

# Rows are ranked descending, nulls last. Ingestion time comes first; the other columns only break
# ties, so the result is deterministic regardless of the order in which rows are read.
VERSION_ORDER = (
    "ingested_at",
    "source_file",
    "order_id",
    "customer_id",
    "status",
    "amount",
    "business_date",
)
EVENT_ORDER = ("ingested_at", "event_id")


def keep_top_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key in descending `order_by` order. Null keys form their own group.

    Spark applies a limit on `row_number` in every map task before the shuffle, so even a heavily
    skewed key shuffles only one row per task. The sorts are fastest if the key starts with its
    most selective column.
    """
    window_spec = Window.partitionBy(*key).orderBy(*map(desc_nulls_last, order_by))
    ranked = df.withColumn("_rank", row_number().over(window_spec))
    return ranked.filter("_rank = 1").drop("_rank")


def latest_events(feed: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return each event's latest version, separately for each `within` group (stage 1)."""
    return keep_top_row_per_key(typed(feed), ["event_id", *within], VERSION_ORDER)


def order_states(events: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest of the deduplicated events per order and business date (stage 2)."""
    return keep_top_row_per_key(events, [*DETAIL_KEY, *within], EVENT_ORDER)


def latest_orders(feed: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Run both stages to produce one detail row per order and business date."""
    return order_states(latest_events(feed, within), within)


def latest_version_agg(*extra_columns: str) -> Column:
    """Aggregate to a struct of the latest version (stage 1), for use alongside other aggregates."""
    return F.max(struct(*VERSION_ORDER, *extra_columns))


def latest_event_agg(*extra_columns: str) -> Column:
    """Aggregate to a struct of the latest event's ingestion time, id and `extra_columns`."""
    return F.max(struct(*EVENT_ORDER, *extra_columns))


def earliest_event_agg(*extra_columns: str) -> Column:
    """Aggregate to a struct of the earliest event's ingestion time, id and `extra_columns`."""
    return F.min(struct(*EVENT_ORDER, *extra_columns))


def get_order_events(feed: DataFrame) -> DataFrame:
    """Return the deduplicated events that have both an order id and an ingestion time."""
    return latest_events(feed).filter(
        "order_id IS NOT NULL AND ingested_at IS NOT NULL"
    )
