"""Reports on the order lifecycle and status transitions."""

from pyspark.sql import DataFrame, SparkSession

from daybook.queries import dataset, sql
from daybook.queries.dataset import PERIOD
from daybook.reports import lifecycle


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each order's status for point-in-time queries."""
    return lifecycle.build_status_history(dataset.feed(spark, data_dir))


ORDER_STATUS_HISTORY_SQL = f"""{sql.WITH_FEED},
    marked AS (SELECT *, [status] IS DISTINCT FROM lag([status]) OVER {sql.ORDER_TIMELINE_WINDOW} AS changes
        FROM timeline),
    numbered AS (SELECT *, count_if(changes) OVER {sql.ORDER_TIMELINE_WINDOW}::INTEGER AS version_no
        FROM marked)
    SELECT order_id, version_no, status, min(ingested_at) AS valid_from,
        lead(valid_from) OVER (PARTITION BY order_id ORDER BY version_no) AS valid_to,
        count(*) AS event_count
    FROM numbered GROUP BY order_id, version_no, status"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and average duration of each status transition."""
    return lifecycle.compute_status_transitions(dataset.feed(spark, data_dir))


STATUS_TRANSITIONS_SQL = f"""{sql.WITH_FEED},
    moves AS (SELECT order_id, status AS to_status,
            lag(status) OVER {sql.ORDER_TIMELINE_WINDOW} AS from_status,
            date_diff('second', lag(ingested_at) OVER {sql.ORDER_TIMELINE_WINDOW}, ingested_at) AS took
        FROM timeline QUALIFY took IS NOT NULL)
    SELECT from_status, to_status, count(*) AS transitions,
        count(DISTINCT order_id) AS orders_count, avg(took) AS avg_seconds
    FROM moves GROUP BY ALL"""


def time_to_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute paid counts and time-to-payment percentiles for daily cohorts of pending orders."""
    return lifecycle.compute_time_to_payment(dataset.feed(spark, data_dir))


TIME_TO_PAYMENT_SQL = f"""{sql.WITH_FEED},
    starts AS (SELECT order_id AS id, min(ingested_at) AS start FROM timeline
        WHERE status = 'pending' GROUP BY ALL),
    waits AS (SELECT start, date_diff('second', start, (SELECT min(ingested_at) FROM timeline
        WHERE order_id = id AND status = 'paid' AND ingested_at >= start)) AS wait FROM starts)
    SELECT start::DATE AS start_date, count(*) AS pending_orders, count(wait) AS paid_orders,
        list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_seconds,
        list(wait ORDER BY wait NULLS LAST)[(count(wait) * 9 + 9) // 10] AS p90_seconds
    FROM waits GROUP BY start_date"""


def pending_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day pending backlog and count pending orders older than the lookback."""
    return lifecycle.compute_pending_backlog(dataset.feed(spark, data_dir), PERIOD)


PENDING_BACKLOG_DAILY_SQL = f"""{sql.WITH_FEED},
    states AS (SELECT *, lead(ingested_at) OVER {sql.ORDER_TIMELINE_WINDOW} AS replaced_at FROM timeline)
    SELECT day AS as_of_date, count(order_id) AS pending_orders,
        coalesce({sql.total()}, 0) AS pending_amount,
        count(*) FILTER (day - ingested_at::DATE > 2) AS stale_orders
    FROM calendar LEFT JOIN (FROM states WHERE status = 'pending')
        ON ingested_at::DATE <= day AND coalesce(replaced_at::DATE, DATE 'infinity') > day
    GROUP BY day"""
