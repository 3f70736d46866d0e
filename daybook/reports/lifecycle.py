"""Reports on order status changes over time, across business dates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    least,
    sequence,
    when,
)

from daybook.dates import DEFAULT_LOOKBACK_DAYS, DateRange
from daybook.functions import money
from daybook.functions.arrival import ingestion_date, seconds_between
from daybook.functions.columns import date_literal
from daybook.operators.consolidate import (
    EVENT_ORDER,
    keep_top_row_per_key,
    get_order_events,
)
from daybook.operators.joins import fill_missing_dates
from daybook.operators.normalize import typed
from daybook.operators.skew import SkewAwareGroups


def build_status_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history per order, with `valid_from` and `valid_to` timestamps."""
    order_groups, events = _build_order_timelines(feed)
    changes = events.filter(
        "position = 1 OR status IS DISTINCT FROM previous.status"
    ).selectExpr(
        "order_id",
        *EVENT_ORDER,
        "status",
        "position AS event_no",
        "group_rows AS order_events"
    )
    return order_groups.in_sequence(
        changes, carry=["ingested_at", "event_no"]
    ).selectExpr(
        "order_id",
        "int(position) AS version_no",
        "status",
        "ingested_at AS valid_from",
        "following.ingested_at AS valid_to",
        "coalesce(following.event_no, order_events + 1) - event_no AS event_count",
    )


def compute_status_transitions(feed: DataFrame) -> DataFrame:
    """Return the count, distinct orders and average duration of each status transition."""
    _, events = _build_order_timelines(feed)
    return (
        events.filter("previous IS NOT NULL")
        .groupBy(
            col("previous.status").alias("from_status"),
            col("status").alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("order_id").alias("orders_count"),
            avg(seconds_between("previous.ingested_at", "ingested_at")).alias(
                "avg_seconds"
            ),
        )
    )


def _build_order_timelines(feed: DataFrame) -> tuple[SkewAwareGroups, DataFrame]:
    """Return the grouping by `order_id` and the events with their position within each order."""
    order_groups = SkewAwareGroups(typed(feed), ["order_id"], EVENT_ORDER)
    events = get_order_events(feed).select("order_id", *EVENT_ORDER, "status")
    return order_groups, order_groups.in_sequence(
        events, carry=["ingested_at", "status"]
    )


def compute_time_to_payment(feed: DataFrame) -> DataFrame:
    """Count each day's newly pending orders and those paid, with exact time-to-payment quantiles.

    Quantiles are computed from a histogram of whole seconds, so the number of rows sorted per day
    is bounded by the feed's time span rather than by order volume.
    """

    def quantile_agg(percentile: int) -> Column:
        is_reached = col("paid_so_far") * 100 >= col("paid_in_all") * percentile
        return F.min(when(is_reached, col("wait")))

    day_window = Window.partitionBy("start_date")
    paid_totals = {
        "paid_so_far": F.sum("paid").over(day_window.orderBy("wait")),
        "paid_in_all": F.sum("paid").over(day_window),
    }
    return (
        _compute_payment_waits(feed)
        .groupBy("start_date", "wait")
        .agg(count("*").alias("orders"), count("wait").alias("paid"))
        .withColumns(paid_totals)
        .groupBy("start_date")
        .agg(
            F.sum("orders").alias("pending_orders"),
            F.sum("paid").alias("paid_orders"),
            quantile_agg(50).alias("median_seconds"),
            quantile_agg(90).alias("p90_seconds"),
        )
    )


def _compute_payment_waits(feed: DataFrame) -> DataFrame:
    """Return `start_date` and seconds to payment (`wait`, null if unpaid) per order ever pending."""
    status_times = (
        get_order_events(feed)
        .filter("status IN ('pending', 'paid')")
        .selectExpr(
            "order_id",
            "if(status = 'pending', ingested_at, NULL) AS pending_at",
            "if(status = 'paid', ingested_at, NULL) AS paid_at",
        )
    )
    return (
        SkewAwareGroups(feed, ["order_id"])
        .with_totals(status_times, start=F.min("pending_at"))
        .filter("pending_at = start OR paid_at >= start")
        .groupBy("order_id", "start")
        .agg(seconds_between("start", F.min("paid_at")).alias("wait"))
        .selectExpr("date(start) AS start_date", "wait")
    )


def compute_pending_backlog(
    feed: DataFrame, period: DateRange, stale_after_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Return the count and value of orders pending at the end of each day, and the stale count.

    Only an order's last event of each day is kept, so its timeline is bounded by the date range.
    Orders pending over the same interval are aggregated before being exploded into days.
    """
    events = get_order_events(feed).withColumn("since", ingestion_date())
    next_change = lead("since").over(Window.partitionBy("order_id").orderBy("since"))
    first_day = greatest("since", date_literal(period.first))
    last_day = least(date_sub("next_change", 1), date_literal(period.last))
    is_stale = datediff("as_of_date", "since") > stale_after_days
    daily = (
        keep_top_row_per_key(events, ["order_id", "since"], EVENT_ORDER)
        .withColumn("next_change", next_change)
        .filter((col("status") == "pending") & (first_day <= last_day))
        .groupBy("since", "next_change")
        .agg(count("*").alias("orders"), money.subtotal().alias("subtotal"))
        .withColumn("as_of_date", explode(sequence(first_day, last_day)))
        .groupBy("as_of_date")
        .agg(
            F.sum("orders").alias("pending_orders"),
            money.total_from_subtotals("subtotal").alias("pending_amount"),
            F.sum(when(is_stale, col("orders"))).alias("stale_orders"),
        )
    )
    return fill_missing_dates(daily, "as_of_date", period)
