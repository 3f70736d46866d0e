"""Reports on sales by day, period and customer."""

from pyspark.sql import DataFrame, SparkSession

from daybook.queries import dataset, sql
from daybook.queries.dataset import PERIOD
from daybook.reports import customers, sales


def daily_status_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order counts by status, paid revenue and cancellation rate per calendar day."""
    return sales.compute_daily_status_rates(dataset.detail(spark, data_dir), PERIOD)


DAILY_STATUS_RATES_SQL = f"""{sql.WITH_FEED}
    SELECT day AS business_date, count(*) FILTER (status = 'paid') AS paid_orders,
        count(*) FILTER (status = 'pending') AS pending_orders,
        count(*) FILTER (status = 'cancelled') AS cancelled_orders,
        count(order_id) - paid_orders - pending_orders - cancelled_orders AS other_orders,
        coalesce({sql.total("if(status = 'paid', amount, NULL)")}, 0) AS paid_amount,
        cancelled_orders / nullif(count(order_id), 0) AS cancel_rate
    FROM calendar LEFT JOIN detail ON detail.business_date = day AND order_id IS NOT NULL
    GROUP BY day"""


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders by week, month and all time, with exact distinct counts."""
    return sales.compute_period_rollup(dataset.detail(spark, data_dir))


PERIOD_ROLLUP_SQL = f"""{sql.WITH_FEED},
    periods AS (SELECT *, unnest(['week', 'month', 'all']) AS grain,
            unnest([date_trunc('week', business_date), date_trunc('month', business_date), NULL])
                ::DATE AS period_start
        FROM detail WHERE business_date IS NOT NULL AND status IS NOT NULL)
    SELECT grain, period_start, status, count(DISTINCT order_id) AS orders_count,
        count(DISTINCT customer_id) AS customers_count, {sql.total()} AS total_amount
    FROM periods GROUP BY grain, period_start, ROLLUP (status)"""


def rolling_week_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute paid orders, paying customers and revenue over a trailing seven-day window."""
    return sales.compute_rolling_summary(dataset.detail(spark, data_dir), PERIOD)


ROLLING_WEEK_SUMMARY_SQL = f"""{sql.WITH_FEED}
    SELECT day AS end_date, count(DISTINCT order_id) AS orders_count,
        count(DISTINCT customer_id) AS customers_count, coalesce({sql.total()}, 0) AS total_amount
    FROM calendar LEFT JOIN (FROM detail WHERE status = 'paid')
        ON business_date BETWEEN day - 6 AND day
    GROUP BY day"""


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders per customer, deduplicating orders across business dates."""
    return customers.summarize_customer_orders(dataset.detail(spark, data_dir))


CUSTOMER_ORDER_SUMMARY_SQL = f"""{sql.WITH_FEED},
    newest AS (FROM detail WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {sql.NEWEST_EVENT_FIRST}) = 1)
    SELECT customer_id, count(*) AS orders_count, count(*) FILTER (status = 'paid') AS paid_orders,
        count(*) FILTER (status = 'cancelled') AS cancelled_orders,
        coalesce({sql.total("if(status = 'paid', amount, NULL)")}, 0) AS paid_amount,
        min(business_date) AS first_date, max(business_date) AS last_date,
        first(status ORDER BY {sql.NEWEST_EVENT_FIRST}) AS last_status
    FROM newest WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def top_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten customers by paid revenue, with their revenue share."""
    return customers.rank_top_customers_monthly(dataset.detail(spark, data_dir))


TOP_CUSTOMERS_MONTHLY_SQL = f"""{sql.WITH_FEED},
    revenue AS (SELECT date_trunc('month', business_date)::DATE AS month_start, customer_id,
            {sql.total()} AS paid_amount
        FROM detail WHERE status = 'paid' AND customer_id IS NOT NULL
            AND business_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
    months AS (SELECT month_start, {sql.total("paid_amount")} AS whole FROM revenue GROUP BY ALL)
    SELECT month_start, row_number() OVER (PARTITION BY month_start
            ORDER BY paid_amount DESC, customer_id)::INTEGER AS place,
        customer_id, paid_amount, paid_amount / nullif(whole, 0) AS revenue_share
    FROM revenue JOIN months USING (month_start) QUALIFY place <= 10"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by the week of first payment."""
    return customers.compute_cohort_retention(dataset.detail(spark, data_dir))


CUSTOMER_COHORT_RETENTION_SQL = f"""{sql.WITH_FEED},
    paid AS (SELECT customer_id, date_trunc('week', business_date)::DATE AS week FROM detail
        WHERE status = 'paid' AND customer_id IS NOT NULL AND business_date IS NOT NULL),
    members AS (SELECT customer_id, min(week) AS cohort_week,
        count(*) OVER (PARTITION BY min(week)) AS cohort_size FROM paid GROUP BY customer_id)
    SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later,
        count(DISTINCT customer_id) AS active_customers, cohort_size,
        active_customers / cohort_size AS retention
    FROM paid JOIN members USING (customer_id) GROUP BY cohort_week, weeks_later, cohort_size"""
