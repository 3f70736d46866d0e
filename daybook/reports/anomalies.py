"""Anomaly detection for orders that are well-formed but likely incorrect."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, when

from daybook.functions import money
from daybook.functions.arrival import seconds_between
from daybook.operators.consolidate import (
    latest_orders,
    earliest_event_agg,
    get_order_events,
)
from daybook.operators.normalize import typed
from daybook.operators.skew import SkewAwareGroups
from daybook.schema import DETAIL_KEY

_PURCHASE_KEY = ("customer_id", "amount", "business_date")


def find_double_orders(feed_df: DataFrame, max_gap_seconds: int = 600) -> DataFrame:
    """Find orders that duplicate another's customer, amount and date within `max_gap_seconds`.

    Each order is compared only with its immediate predecessor, not with all matching orders.
    """
    orders_df = (
        get_order_events(feed_df)
        .groupBy("order_id")
        .agg(earliest_event_agg(*_PURCHASE_KEY).alias("first"))
        .select("order_id", "first.*")
        .dropna(subset=_PURCHASE_KEY)
    )
    return (
        SkewAwareGroups(typed(feed_df), _PURCHASE_KEY, ["ingested_at", "order_id"])
        .in_sequence(orders_df)
        .select(
            "order_id",
            col("previous.order_id").alias("previous_order_id"),
            *_PURCHASE_KEY,
            seconds_between("previous.ingested_at", "ingested_at").alias(
                "seconds_apart"
            ),
        )
        .filter(col("seconds_apart") <= max_gap_seconds)
    )


def find_amount_outliers(
    feed_df: DataFrame, factor: int = 10, min_orders: int = 5
) -> DataFrame:
    """Find latest order states whose amount exceeds `factor` times the customer's exact median."""
    customer_groups = SkewAwareGroups(
        _filter_priced_rows(typed(feed_df)), ["customer_id"], ["cents"]
    )
    # The upper half of a customer's orders contains both the median rows and the outliers.
    upper_half_df = (
        customer_groups.in_sequence(_filter_priced_rows(latest_orders(feed_df)))
        .filter(col("group_rows") >= min_orders)
        .filter("position * 2 >= group_rows")
        .selectExpr(
            *DETAIL_KEY,
            "customer_id",
            "cents",
            "position * 2 <= group_rows + 2 AS middle",
        )
    )
    return (
        customer_groups.with_totals(
            upper_half_df, median=avg(when(col("middle"), col("cents")))
        )
        .filter(col("cents") > col("median") * factor)
        .selectExpr(
            *DETAIL_KEY,
            "customer_id",
            "cents / 100 AS amount",
            "median / 100 AS median_amount",
        )
    )


def _filter_priced_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null customer ID and a positive amount when rounded to `cents`."""
    return df.filter("customer_id IS NOT NULL AND amount >= 0.005").select(
        *DETAIL_KEY, "customer_id", money.to_cents().alias("cents")
    )
