"""Reports on data quality and order anomalies."""

from pyspark.sql import DataFrame, SparkSession

from daybook.queries import dataset, sql
from daybook.reports import anomalies, quality
from daybook.schema import FEED_COLUMNS


def blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank and invalid values in each column of the raw feed."""
    return quality.profile_missing_values(dataset.feed(spark, data_dir))


_UNREADABLE = {
    "amount": "NOT isfinite(amount)",
    "business_date": f"trim(business_date, ' ') != '' AND {sql.to_date('business_date')} IS NULL",
    "ingested_at": f"trim(ingested_at, ' ') != '' AND {sql.to_timestamp('ingested_at')} IS NULL",
}
BLANK_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS total_rows,
        count(*) - count({column}) AS null_rows,
        count(*) FILTER (trim({column}::VARCHAR, ' ') = '') AS blank_rows,
        count(*) FILTER ({_UNREADABLE.get(column, "false")}) AS unreadable_rows
    FROM orders_raw""" for column in FEED_COLUMNS
)


def source_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scorecard of total, late, incomplete and resent rows for each source file."""
    return quality.build_file_scorecard(dataset.feed(spark, data_dir))


SOURCE_FILE_QUALITY_SQL = f"""{sql.WITH_FEED},
    marked AS (SELECT *, EXISTS (FROM feed earlier WHERE earlier.event_id = feed.event_id
        AND earlier.ingested_at < feed.ingested_at) AS resent FROM feed)
    SELECT source_file, count(*) AS row_count, count(DISTINCT event_id) AS event_count,
        count(*) FILTER (ingested_at::DATE - business_date > 2) AS late_rows,
        count(*) FILTER (event_id IS NULL OR order_id IS NULL OR customer_id IS NULL
            OR status IS NULL OR amount IS NULL OR business_date IS NULL OR ingested_at IS NULL)
            AS incomplete_rows,
        count(*) FILTER (resent) AS resent_rows,
        min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
    FROM marked GROUP BY ALL"""


def replayed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of source files whose event IDs have a Jaccard similarity of at least 0.8."""
    return quality.find_replayed_files(dataset.feed(spark, data_dir))


REPLAYED_FILES_SQL = """WITH
    members AS (SELECT source_file, event_id, count(*) OVER (PARTITION BY source_file) AS size
        FROM orders_raw WHERE source_file IS NOT NULL AND event_id IS NOT NULL
        GROUP BY source_file, event_id)
    SELECT a.source_file AS file_a, b.source_file AS file_b, a.size AS events_a, b.size AS events_b,
        count(*) AS shared_events, count(*) / (a.size + b.size - count(*)) AS overlap
    FROM members a JOIN members b ON a.event_id = b.event_id AND a.source_file < b.source_file
    GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2 AND 5 * count(*) >= 4 * (a.size + b.size - count(*))"""


def event_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the event ID sequence, which may indicate lost events."""
    return quality.find_event_id_gaps(dataset.feed(spark, data_dir))


EVENT_ID_GAPS_SQL = """WITH
    ids AS (SELECT event_id, lag(event_id) OVER (ORDER BY event_id) AS below FROM orders_raw
        WHERE event_id IS NOT NULL GROUP BY event_id)
    SELECT below + 1 AS first_missing, event_id - 1 AS last_missing,
        event_id - 1 - below AS missing_ids
    FROM ids WHERE below + 1 < event_id"""


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in queue messages, with first and last seen times."""
    return quality.detect_schema_drift(dataset.messages(spark, data_dir))


MESSAGE_SCHEMA_DRIFT_SQL = f"""{sql.WITH_MESSAGES},
    members AS (SELECT enqueued_at, unnest(json_keys(body)) AS field_name,
        unnest(json_type(body, '$.*')) AS kind FROM messages)
    SELECT field_name,
        CASE WHEN kind IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(kind)
            WHEN kind = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
        count(*) AS messages, min(enqueued_at) AS first_seen, max(enqueued_at) AS last_seen,
        field_name IN {FEED_COLUMNS} AS declared
    FROM members GROUP BY ALL"""


def suspected_double_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate purchases submitted under different order IDs."""
    return anomalies.find_double_orders(dataset.feed(spark, data_dir))


SUSPECTED_DOUBLE_ORDERS_SQL = f"""{sql.WITH_FEED},
    firsts AS (FROM timeline QUALIFY row_number() OVER {sql.ORDER_TIMELINE_WINDOW} = 1)
    SELECT order_id, lag(order_id) OVER alike AS previous_order_id, customer_id, amount,
        business_date,
        date_diff('second', lag(ingested_at) OVER alike, ingested_at) AS seconds_apart
    FROM firsts WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND business_date IS NOT NULL
    WINDOW alike AS (PARTITION BY customer_id, amount, business_date ORDER BY ingested_at, order_id)
    QUALIFY seconds_apart <= 600"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose amount is more than ten times the customer's median."""
    return anomalies.find_amount_outliers(dataset.feed(spark, data_dir))


AMOUNT_OUTLIERS_SQL = f"""{sql.WITH_FEED},
    priced AS (SELECT *, (round(amount::DECIMAL(38, 8), 2) * 100)::BIGINT AS cents FROM detail
        WHERE customer_id IS NOT NULL AND cents > 0),
    usual AS (SELECT customer_id, median(cents) AS middle FROM priced
        GROUP BY ALL HAVING count(*) >= 5)
    SELECT order_id, business_date, customer_id, cents / 100 AS amount,
        middle / 100 AS median_amount
    FROM priced JOIN usual USING (customer_id) WHERE cents > 10 * middle"""
