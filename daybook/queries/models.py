"""Forecasts, risk scores and customer segments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.models import cancellation, segments, volume
from daybook.queries import dataset, sql
from daybook.queries.dataset import PERIOD

TRAINING_CUTOFF = date(2026, 4, 1)


def late_orders_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate final daily order counts for the last two weeks, adjusted for late-arriving rows."""
    return volume.nowcast(
        dataset.feed(spark, data_dir), PERIOD.first, today=PERIOD.last
    )


LATE_ORDERS_NOWCAST_SQL = f"""{sql.WITH_FEED},
    known AS (SELECT business_date AS booked, min(ingested_at)::DATE - business_date AS delay
        FROM feed WHERE order_id IS NOT NULL AND ingested_at::DATE <= DATE '{PERIOD.last}'
        GROUP BY order_id, business_date),
    settled AS (FROM known
        WHERE booked BETWEEN DATE '{PERIOD.first}' AND DATE '{PERIOD.last}' - 14),
    ages AS (SELECT DATE '{PERIOD.last}' - range::INTEGER AS business_date,
        range::INTEGER AS age_days FROM range(14)),
    rated AS (SELECT *, (SELECT count(*) FROM known WHERE booked = business_date) AS seen_orders,
        (SELECT count(*) FROM settled WHERE delay <= age_days)
            / (SELECT nullif(count(*), 0) FROM settled WHERE delay <= 14) AS completeness FROM ages)
    SELECT *, seen_orders / nullif(completeness, 0) AS expected_orders FROM rated"""


def daily_orders_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's orders per status from the period's trend and weekly seasonality."""
    return volume.forecast(dataset.detail(spark, data_dir), PERIOD)


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cancellation risk for recent pending orders with a model trained on earlier ones."""
    return cancellation.predict_cancellation_risk(
        dataset.feed(spark, data_dir), TRAINING_CUTOFF
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group paying customers into four segments by order frequency and value."""
    return segments.segment_customers(dataset.detail(spark, data_dir))
