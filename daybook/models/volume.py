"""Order volume nowcasts for dates still awaiting late rows, and forecasts for future dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    pmod,
    regr_sxx,
    regr_sxy,
    sequence,
    try_divide,
    when,
)

from daybook.dates import ONE_DAY, DateRange
from daybook.functions.arrival import lag_days
from daybook.functions.columns import date_literal
from daybook.operators.extract import filter_by_business_window, filter_ingested_before
from daybook.operators.joins import fill_missing_dates
from daybook.schema import DETAIL_KEY, MAIN_STATUSES, SUMMARY_KEY


def nowcast(
    feed: DataFrame, history_start: date, today: date, settle_days: int = 14
) -> DataFrame:
    """Estimate the final order count, including late arrivals, for the last `settle_days` dates.

    The settled dates since `history_start` give the fraction of a date's orders that has arrived
    at each age. A recent date's count so far is divided by that `completeness`.
    """
    recent = DateRange.lookback(today, settle_days - 1)
    age = datediff(date_literal(today), "business_date")
    is_settled = ~recent.covers("booked_on")

    def sum_orders_if(condition: Column) -> Column:
        return F.sum(when(condition, col("orders")))

    arrivals = (
        filter_by_business_window(
            filter_ingested_before(feed, today + ONE_DAY),
            DateRange(history_start, today),
        )
        .filter("order_id IS NOT NULL")
        .groupBy(*DETAIL_KEY)
        .agg(F.min(lag_days()).alias("delay"))
        .groupBy(col("business_date").alias("booked_on"), "delay")
        .agg(count("*").alias("orders"))
    )
    daily_counts = (
        arrivals.withColumn(
            "business_date", explode(array(*map(date_literal, recent.days())))
        )
        .groupBy("business_date")
        .agg(
            sum_orders_if(col("booked_on") == col("business_date")).alias(
                "seen_orders"
            ),
            sum_orders_if(is_settled & (col("delay") <= age)).alias("by_age"),
            sum_orders_if(is_settled & (col("delay") <= settle_days)).alias("in_all"),
        )
    )
    completeness = try_divide("by_age", "in_all")
    return fill_missing_dates(daily_counts, "business_date", recent).select(
        "business_date",
        age.alias("age_days"),
        "seen_orders",
        completeness.alias("completeness"),
        try_divide("seen_orders", completeness).alias("expected_orders"),
    )


def forecast(
    detail: DataFrame,
    history: DateRange,
    horizon_days: int = 7,
    statuses: Sequence[str] = MAIN_STATUSES,
) -> DataFrame:
    """Forecast daily order counts per status after `history`, which must exceed a week.

    The model is a least-squares fit with one intercept per weekday and a shared linear trend. It
    has a closed form: the slope pools the within-weekday regressions, and each weekday's line
    passes through its own means.
    """
    if len(history) <= 7:
        raise ValueError(
            "a trend and a weekday pattern need more than seven days of history"
        )
    weekday_stats = (
        _build_daily_series(detail, history, statuses)
        .groupBy("status", pmod("day", 7).alias("weekday"))
        .agg(
            avg("day").alias("mean_day"),
            avg("orders").alias("mean_orders"),
            regr_sxy("orders", "day").alias("products"),
            regr_sxx("orders", "day").alias("squares"),
        )
    )
    by_status = Window.partitionBy("status")
    return (
        weekday_stats.withColumn(
            "trend",
            F.sum("products").over(by_status) / F.sum("squares").over(by_status),
        )
        .withColumn("day", explode(sequence(lit(1), lit(horizon_days))))
        .filter("pmod(day, 7) = weekday")
        .select(
            "status",
            date_add(date_literal(history.last), col("day")).alias("forecast_date"),
            expr("mean_orders + trend * (day - mean_day)").alias("expected_orders"),
        )
    )


def _build_daily_series(
    detail: DataFrame, history: DateRange, statuses: Sequence[str]
) -> DataFrame:
    """Count `orders` for every `status` and `day`, where the last day of the history is day 0."""
    counts = (
        detail.filter(history.covers("business_date"))
        .groupBy(*SUMMARY_KEY)
        .agg(count("order_id").alias("orders"))
    )
    return (
        history.calendar(detail.sparkSession, "business_date")
        .withColumn("status", explode(lit(list(statuses))))
        .join(counts, list(SUMMARY_KEY), "left")
        .fillna({"orders": 0})
        .withColumn("day", datediff("business_date", date_literal(history.last)))
    )
