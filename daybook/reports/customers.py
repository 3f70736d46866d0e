"""Customer and cohort reports built from the order detail."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    desc,
    row_number,
    trunc,
    try_divide,
    when,
)

from daybook.functions import money
from daybook.operators.consolidate import (
    EVENT_ORDER,
    keep_top_row_per_key,
    latest_event_agg,
)


def summarize_customer_orders(detail_df: DataFrame) -> DataFrame:
    """Summarize orders per customer, counting each order once in its latest state."""
    is_paid = col("status") == "paid"
    return (
        keep_top_row_per_key(
            detail_df.filter("order_id IS NOT NULL"), ["order_id"], EVENT_ORDER
        )
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders_count"),
            count_if(is_paid).alias("paid_orders"),
            count_if(col("status") == "cancelled").alias("cancelled_orders"),
            money.total(when(is_paid, col("amount"))).alias("paid_amount"),
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
            latest_event_agg("status")["status"].alias("last_status"),
        )
        .fillna({"paid_amount": 0})
    )


def rank_top_customers_monthly(detail_df: DataFrame, count: int = 10) -> DataFrame:
    """Return each month's top `count` customers by paid revenue, with their revenue share.

    Monthly totals use a separate aggregation because a window function would prevent Spark from
    limiting each task to its top `count` customers before the ranking shuffle.
    """
    revenue_df = (
        _filter_paid_orders(detail_df)
        .filter("amount IS NOT NULL")
        .groupBy(trunc("business_date", "month").alias("month_start"), "customer_id")
        .agg(money.total().alias("paid_amount"))
    )
    monthly_totals_df = revenue_df.groupBy("month_start").agg(
        money.total("paid_amount").alias("month_amount")
    )
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("paid_amount"), "customer_id"
    )
    share = try_divide("paid_amount", "month_amount")
    return (
        revenue_df.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= count)
        .join(monthly_totals_df, "month_start")
        .select(
            "month_start",
            "place",
            "customer_id",
            "paid_amount",
            share.alias("revenue_share"),
        )
    )


def compute_cohort_retention(detail_df: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by the week of first payment.

    Payments are first deduplicated by customer and week, so the partitions of both windows are
    bounded by the number of weeks. Every customer is active in their cohort's first week, so the
    cohort size equals its maximum active customer count.
    """
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    customer_window = Window.partitionBy("customer_id")
    cohort_window = Window.partitionBy("cohort_week")
    return (
        _filter_paid_orders(detail_df)
        .select("customer_id", trunc("business_date", "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(customer_window))
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", F.max("active_customers").over(cohort_window))
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def _filter_paid_orders(detail_df: DataFrame) -> DataFrame:
    return detail_df.filter(
        "status = 'paid' AND customer_id IS NOT NULL AND business_date IS NOT NULL"
    )
