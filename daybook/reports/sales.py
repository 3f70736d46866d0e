"""Order and revenue reports by day and over longer periods, built from the order detail."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    isnotnull,
    isnull,
    lag,
    try_divide,
    when,
)

from daybook.dates import DateRange
from daybook.functions import money
from daybook.functions.periods import explode_periods
from daybook.operators.joins import fill_missing_dates
from daybook.operators.sizing import estimate_row_count, repartition_by_key
from daybook.schema import MAIN_STATUSES, SUMMARY_KEY


def compute_daily_status_rates(detail: DataFrame, period: DateRange) -> DataFrame:
    """Return one row per day with order counts by status, paid revenue and cancellation rate."""
    status = col("status")
    daily = (
        detail.filter(isnotnull("order_id") & period.covers("business_date"))
        .groupBy("business_date")
        .agg(
            count("*").alias("orders"),
            *(
                count_if(status == name).alias(f"{name}_orders")
                for name in MAIN_STATUSES
            ),
            count_if(status.isNull() | ~status.isin(*MAIN_STATUSES)).alias(
                "other_orders"
            ),
            money.total(when(status == "paid", col("amount"))).alias("paid_amount"),
        )
    )
    return (
        fill_missing_dates(daily, "business_date", period)
        .withColumn("cancel_rate", try_divide("cancelled_orders", "orders"))
        .drop("orders")
    )


def compute_period_rollup(detail: DataFrame) -> DataFrame:
    """Compute revenue and exact distinct orders and customers per week, month and all time.

    Each period has one row per status, plus a total row with a null `status`.
    """
    status_window = Window.partitionBy("id", "kind", "status").orderBy("business_date")
    return (
        _get_id_occurrences(detail.dropna(subset=SUMMARY_KEY))
        .withColumn("last_seen_so", lag("business_date").over(status_window))
        .transform(_count_occurrences)
        .selectExpr(
            "* EXCEPT (status, last_seen)",
            "stack(2, status, last_seen_so, NULL, last_seen) AS (status, last_seen)",
        )
        .select("*", explode_periods("business_date", ["week", "month", "all"]))
        .groupBy("grain", "period_start", "status")
        .agg(*_period_metric_aggs(col("period_start")))
    )


def compute_rolling_summary(
    detail: DataFrame, period: DateRange, days: int = 7
) -> DataFrame:
    """Compute distinct paid orders, payers and revenue over the trailing `days` per `end_date`."""
    in_range = period.reaching_back(days - 1).covers("business_date")
    end_dates = array(*(date_add("business_date", offset) for offset in range(days)))
    daily = (
        _get_id_occurrences(detail.filter((col("status") == "paid") & in_range))
        .transform(_count_occurrences)
        .withColumn("end_date", explode(end_dates))
        .groupBy("end_date")
        .agg(*_period_metric_aggs(date_sub("end_date", days - 1)))
    )
    return fill_missing_dates(daily, "end_date", period)


def _get_id_occurrences(detail: DataFrame) -> DataFrame:
    """Return each order and customer once per date and status, with its prior date as `last_seen`.

    An id is counted only on its first occurrence in a period, when `last_seen` is null or precedes
    the period. This turns distinct counts into sums and avoids reshuffling ids for every grain.
    Amounts are carried on the order rows as `subtotal`.
    """
    unpivot_expr = """stack(2,
        'order', order_id, amount,
        'customer', customer_id, NULL) AS (kind, id, amount)"""
    key = ["id", "kind"]
    row_count = 2 * estimate_row_count(detail)
    daily = (
        repartition_by_key(
            detail.selectExpr(*SUMMARY_KEY, unpivot_expr),
            [*key, *SUMMARY_KEY],
            row_count,
        )
        .groupBy(*key, *SUMMARY_KEY)
        .agg(money.subtotal().alias("subtotal"))
    )
    last_seen = lag("business_date").over(
        Window.partitionBy(*key).orderBy("business_date")
    )
    return repartition_by_key(daily, key, row_count).withColumn("last_seen", last_seen)


def _count_occurrences(occurrences: DataFrame) -> DataFrame:
    """Pre-aggregate occurrences that differ only by id, before they are exploded into periods."""
    group_cols = [
        column
        for column in occurrences.columns
        if column not in ("kind", "id", "subtotal")
    ]
    return occurrences.groupBy(*group_cols).agg(
        count(when(col("kind") == "order", col("id"))).alias("orders"),
        count(when(col("kind") == "customer", col("id"))).alias("customers"),
        money.merge_subtotals("subtotal").alias("subtotal"),
    )


def _period_metric_aggs(period_start: Column) -> list[Column]:
    is_first = (isnull("last_seen") | (col("last_seen") < period_start)).cast("int")
    return [
        F.sum(is_first * col("orders")).alias("orders_count"),
        F.sum(is_first * col("customers")).alias("customers_count"),
        money.total_from_subtotals("subtotal").alias("total_amount"),
    ]
