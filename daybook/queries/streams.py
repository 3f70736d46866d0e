"""Queries that run the streaming jobs by replaying a full table in batches."""

from pyspark.sql import DataFrame, SparkSession

from daybook.queries import dataset, sql
from daybook.storage import new_scratch_path
from daybook.streaming.ingestion import HourlyIngestion, LateDateTracker
from daybook.streaming.job import StreamJob
from daybook.streaming.landing import MessageLanding
from daybook.streaming.orders import EventDedup, LiveDetail, LiveSummary
from daybook.streaming.payments import PaymentTimeouts
from daybook.streaming.sessions import DeliverySessions


def _replay_stream(
    job_cls: type[StreamJob], df: DataFrame, arrival_col: str
) -> DataFrame:
    """Append `df` to the input directory in batches, restarting the job to process each one."""
    spark = df.sparkSession
    root = new_scratch_path(spark, "stream")
    for batch_df in dataset.split_into_deliveries(df, arrival_col):
        batch_df.write.mode("append").parquet(f"{root}/inbox")
        job_cls(spark, root).drain(f"{root}/inbox")
    return job_cls(spark, root).result()


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a deduplicated table holding the latest version of each event."""
    return _replay_stream(EventDedup, dataset.feed(spark, data_dir), "ingested_at")


STREAM_EVENT_DEDUP_SQL = f"{sql.WITH_FEED} SELECT * FROM deduplicated"


def stream_orders_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the summary table, recomputing past dates as needed."""
    return _replay_stream(LiveSummary, dataset.feed(spark, data_dir), "ingested_at")


STREAM_ORDERS_ANALYTICS_SQL = f"{sql.WITH_FEED} SELECT * FROM {sql.summary('feed')}"


def stream_hourly_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into hourly row counts, late row counts and total amounts by status."""
    return _replay_stream(HourlyIngestion, dataset.feed(spark, data_dir), "ingested_at")


STREAM_HOURLY_INGESTION_SQL = f"""{sql.WITH_FEED}
    SELECT date_trunc('hour', ingested_at) AS hour_start, status, count(*) AS row_count,
        count(*) FILTER (business_date < ingested_at::DATE) AS late_rows,
        {sql.total()} AS total_amount
    FROM feed WHERE ingested_at IS NOT NULL GROUP BY ALL"""


def stream_late_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and track business dates with rows arriving after the lookback window."""
    return _replay_stream(LateDateTracker, dataset.feed(spark, data_dir), "ingested_at")


STREAM_LATE_DATES_SQL = f"""{sql.WITH_FEED}
    SELECT business_date, count(*) AS late_rows, count(DISTINCT event_id) AS late_events,
        min(ingested_at) AS first_arrival, max(ingested_at) AS last_arrival
    FROM feed WHERE ingested_at::DATE - business_date > 2 GROUP BY ALL"""


def stream_payment_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and report whether each pending order was paid within 24 hours."""
    return _replay_stream(PaymentTimeouts, dataset.feed(spark, data_dir), "ingested_at")


STREAM_PAYMENT_TIMEOUTS_SQL = f"""{sql.WITH_FEED},
    counted AS (FROM feed WHERE order_id IS NOT NULL AND ingested_at IS NOT NULL),
    starts AS (SELECT order_id AS id, min(ingested_at) AS pending_at,
        pending_at + INTERVAL 24 HOUR AS deadline
        FROM counted WHERE status = 'pending' GROUP BY id),
    matched AS (SELECT *, (SELECT min(ingested_at) FROM counted WHERE order_id = id
        AND status = 'paid' AND ingested_at BETWEEN pending_at AND deadline) AS paid_at FROM starts)
    SELECT id AS order_id, pending_at, paid_at,
        CASE WHEN paid_at IS NOT NULL THEN 'paid'
            WHEN (SELECT max(ingested_at) FROM counted) > deadline THEN 'timed_out'
            ELSE 'open' END AS outcome
    FROM matched"""


def stream_delivery_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and sessionize each source file's rows by ingestion time."""
    return _replay_stream(
        DeliverySessions, dataset.feed(spark, data_dir), "ingested_at"
    )


STREAM_DELIVERY_SESSIONS_SQL = f"""{sql.WITH_FEED},
    marked AS (SELECT source_file, ingested_at, ingested_at - INTERVAL 30 MINUTE
            > lag(ingested_at) OVER (PARTITION BY source_file ORDER BY ingested_at) AS after_gap
        FROM feed WHERE source_file IS NOT NULL AND ingested_at IS NOT NULL),
    numbered AS (SELECT *, count(*) FILTER (after_gap)
        OVER (PARTITION BY source_file ORDER BY ingested_at) AS burst FROM marked)
    SELECT source_file, min(ingested_at) AS first_at, max(ingested_at) AS last_at,
        count(*) AS row_count
    FROM numbered GROUP BY source_file, burst"""


def _json_field_sql(name: str, *extra_types: str) -> str:
    allowed_types = ", ".join(
        f"'{json_type}'" for json_type in ("VARCHAR", *extra_types)
    )
    return f"if(json_type(body, '$.{name}') IN ({allowed_types}), body ->> '$.{name}', NULL)"


_WITH_DECODED = f"""{sql.WITH_MESSAGES},
    decoded AS (SELECT message_id, enqueued_at, body IS NULL AS dead_letter,
        {sql.to_integer(_json_field_sql("event_id", "BIGINT", "UBIGINT"))} AS event_id,
        {sql.to_integer(_json_field_sql("order_id", "BIGINT", "UBIGINT"))} AS order_id,
        {sql.to_integer(_json_field_sql("customer_id", "BIGINT", "UBIGINT"))} AS customer_id,
        {_json_field_sql("status")} AS status,
        {sql.to_number(_json_field_sql("amount", "BIGINT", "UBIGINT", "DOUBLE"), exponent=True)} AS amount,
        {sql.to_date(_json_field_sql("business_date"))} AS business_date,
        {sql.to_timestamp(_json_field_sql("ingested_at"))} AS ingested_at,
        {_json_field_sql("source_file")} AS source_file
        FROM messages)"""


def stream_message_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each queue message exactly once to either the feed or the dead-letter directory."""
    return _replay_stream(
        MessageLanding, dataset.messages(spark, data_dir), "enqueued_at"
    )


STREAM_MESSAGE_LANDING_SQL = f"{_WITH_DECODED} SELECT * FROM decoded"


def stream_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream queue messages into the table of latest order states."""
    return _replay_stream(LiveDetail, dataset.messages(spark, data_dir), "enqueued_at")


STREAM_LATEST_ORDERS_SQL = f"""{_WITH_DECODED},
    readable AS (SELECT {sql.COLUMNS} FROM decoded WHERE NOT dead_letter)
    SELECT * FROM {sql.select_latest_orders("readable")}"""
