"""Monitoring reports on job runs and ingestion."""

from pyspark.sql import DataFrame, SparkSession

from daybook.queries import dataset, sql
from daybook.reports import monitoring

_RUN_TAKES_ROW = """run_state = 'success' AND (
    run_date - business_date BETWEEN 0 AND coalesce(lookback_days, 2)
    OR run_date - ingested_at::DATE BETWEEN 0 AND coalesce(lookback_days, 2))"""


def run_funnel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each successful run's rows after extraction and after each deduplication stage."""
    return monitoring.compute_run_funnel(
        dataset.feed(spark, data_dir), dataset.run_log(spark, data_dir)
    )


RUN_FUNNEL_METRICS_SQL = f"""{sql.WITH_FEED},
    taken AS (SELECT attempt_id AS run, feed.*,
            run_date - business_date > coalesce(lookback_days, 2) AS late
        FROM scheduler_runs JOIN feed ON {_RUN_TAKES_ROW}
        WHERE ingested_at IS NULL OR ingested_at <= started_at)
    SELECT attempt_id, run_date,
        (SELECT count(*) FROM taken WHERE run = attempt_id) AS extracted_rows,
        (SELECT count(*) FROM taken WHERE run = attempt_id AND late) AS late_rows,
        (SELECT count(*) FROM {sql.events("taken", "run,")} WHERE run = attempt_id) AS event_rows,
        (SELECT count(*) FROM {sql.select_latest_orders("taken", "run,")} WHERE run = attempt_id) AS latest_rows
    FROM scheduler_runs WHERE run_state = 'success'"""


def first_pickup_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily latency from ingestion to the first successful run, and count missed rows."""
    return monitoring.compute_pickup_delay(
        dataset.feed(spark, data_dir), dataset.run_log(spark, data_dir)
    )


FIRST_PICKUP_DELAY_SQL = f"""{sql.WITH_FEED},
    picked AS (SELECT ingested_at, (SELECT min(ended_at) FROM scheduler_runs
            WHERE {_RUN_TAKES_ROW} AND started_at >= ingested_at) AS published_at
        FROM feed WHERE ingested_at IS NOT NULL),
    delays AS (SELECT *, floor(date_diff('microsecond', ingested_at, published_at) / 1e6)::BIGINT
        AS delay FROM picked)
    SELECT ingested_at::DATE AS ingestion_date, count(*) AS row_count,
        count(*) - count(delay) AS missed_rows, avg(delay) AS avg_delay_seconds,
        max(delay) AS max_delay_seconds
    FROM delays GROUP BY ALL"""


def ingestion_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ingestion gaps of more than two hours for each channel."""
    return monitoring.detect_outages(dataset.feed(spark, data_dir))


INGESTION_OUTAGES_SQL = f"""{sql.WITH_FEED},
    arrivals AS (SELECT DISTINCT split_part(source_file, '-', 1) AS channel, ingested_at FROM feed
        WHERE ingested_at IS NOT NULL AND source_file != '')
    SELECT channel,
        lag(ingested_at) OVER (PARTITION BY channel ORDER BY ingested_at) AS silent_from,
        ingested_at AS silent_until, date_diff('second', silent_from, ingested_at) AS silent_seconds
    FROM arrivals QUALIFY silent_seconds > 7200"""


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ingestion volume, flagging days that are empty or far from the 7-day median."""
    return monitoring.compute_volume_alerts(dataset.feed(spark, data_dir))


DAILY_VOLUME_ALERTS_SQL = f"""{sql.WITH_FEED},
    days AS (SELECT unnest(generate_series(min(ingested_at)::DATE, max(ingested_at)::DATE,
        INTERVAL 1 DAY))::DATE AS ingestion_date FROM feed),
    volumes AS (SELECT ingestion_date, count(ingested_at) AS row_count
        FROM days LEFT JOIN feed ON ingested_at::DATE = ingestion_date GROUP BY ALL)
    SELECT *, if(count(*) OVER week = 7, median(row_count) OVER week, NULL)::BIGINT AS baseline,
        CASE WHEN row_count = 0 THEN 'empty' WHEN row_count < baseline / 2 THEN 'low'
            WHEN row_count > baseline * 2 THEN 'high' ELSE 'none' END AS alert
    FROM volumes
    WINDOW week AS (ORDER BY ingestion_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"""
