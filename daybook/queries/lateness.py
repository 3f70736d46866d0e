"""Reports on late-arriving data and its effect on the metrics."""

from pyspark.sql import DataFrame, SparkSession

from daybook.queries import dataset, sql
from daybook.queries.dataset import PERIOD, WINDOW
from daybook.reports import lateness


def ingestion_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the lag in days from business date to ingestion."""
    return lateness.compute_lag_histogram(dataset.feed(spark, data_dir))


INGESTION_LAG_HISTOGRAM_SQL = f"""{sql.WITH_FEED},
    lags AS (SELECT (ingested_at::DATE - business_date)::INTEGER AS lag_days FROM feed)
    SELECT lag_days, count(*) AS row_count,
        if(lag_days IS NULL, NULL, sum(count(lag_days)) OVER (ORDER BY lag_days)
            / sum(count(lag_days)) OVER ()) AS cumulative_share
    FROM lags GROUP BY lag_days"""


def lookback_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare late-data coverage with total rows read for lookbacks of up to two weeks."""
    return lateness.compute_lookback_tradeoff(dataset.feed(spark, data_dir), PERIOD)


LOOKBACK_TRADEOFF_SQL = f"""{sql.WITH_FEED},
    pairs AS (SELECT business_date AS booked, ingested_at::DATE AS arrived, count(*) AS n
        FROM feed GROUP BY ALL),
    candidates AS (SELECT range::INTEGER AS back FROM range(15))
    SELECT back AS lookback_days,
        (SELECT coalesce(sum(n), 0) FROM pairs WHERE arrived - booked <= back)::BIGINT
            AS covered_rows,
        (SELECT coalesce(sum(n), 0) FROM pairs WHERE arrived - booked > back)::BIGINT
            AS too_late_rows,
        (SELECT coalesce(sum(n), 0) FROM pairs JOIN calendar
            ON booked BETWEEN day - back AND day OR arrived BETWEEN day - back AND day)::BIGINT
            AS rows_read
    FROM candidates"""


def window_vs_full_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find summary rows that differ between a window-only run and a full recomputation."""
    return lateness.find_window_drift(dataset.feed(spark, data_dir), WINDOW)


WINDOW_VS_FULL_DRIFT_SQL = f"""{sql.WITH_FEED},
    w AS {sql.summary("window_rows")},
    f AS (FROM {sql.summary("feed")}
        WHERE {sql.BOOKED_IN_WINDOW} OR business_date IN (SELECT business_date FROM w))
    SELECT business_date, status, w.orders_count AS window_orders, f.orders_count AS full_orders,
        w.customers_count AS window_customers, f.customers_count AS full_customers,
        w.total_amount AS window_amount, f.total_amount AS full_amount
    FROM w FULL JOIN f USING (business_date, status) WHERE w IS DISTINCT FROM f"""


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the run's summary rows that contain a null or duplicate a previously loaded key."""
    return lateness.find_load_conflicts(dataset.feed(spark, data_dir), WINDOW)


CONSTRAINT_VIOLATIONS_SQL = f"""{sql.WITH_FEED},
    loaded AS {sql.summary(sql.before(WINDOW.first))},
    candidates AS (SELECT business_date, status, count(*) AS detail_rows, count(amount) AS amounts
        FROM {sql.select_latest_orders("window_rows")} GROUP BY ALL),
    checked AS (SELECT business_date, status, unnest([
            if(business_date IS NULL, 'null_business_date', NULL),
            if(status IS NULL, 'null_status', NULL),
            if(amounts = 0, 'null_total_amount', NULL),
            if(orders_count IS NOT NULL AND NOT {sql.BOOKED_IN_WINDOW},
                'duplicate_key', NULL)]) AS violation, detail_rows
        FROM candidates LEFT JOIN loaded USING (business_date, status))
    SELECT * FROM checked WHERE violation IS NOT NULL"""


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's paid orders and revenue as of 0, 1, 2, 7 and 30 days later."""
    return lateness.compute_revenue_restatements(dataset.feed(spark, data_dir), PERIOD)


REVENUE_RESTATEMENTS_SQL = f"""{sql.WITH_FEED},
    cells AS (SELECT day, unnest([0, 1, 2, 7, 30]) AS age FROM calendar),
    booked AS (SELECT DISTINCT business_date AS day, event_id AS id FROM feed),
    seen AS (SELECT day, age, feed.* FROM cells JOIN booked USING (day)
        JOIN feed ON event_id IS NOT DISTINCT FROM id AND ingested_at::DATE <= day + age),
    paid AS (FROM {sql.select_latest_orders("seen", per="day, age,")}
        WHERE business_date = day AND status = 'paid')
    SELECT day AS business_date, age AS age_days, count(DISTINCT order_id) AS paid_orders,
        coalesce({sql.total()}, 0) AS paid_amount
    FROM cells LEFT JOIN paid USING (day, age) GROUP BY day, age"""
