"""Data quality checks on the latest order states."""

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.consolidate import latest_events
from daybook.queries import dataset, sql
from daybook.reports import sampling, validation
from daybook.schema import FEED_COLUMNS
from daybook.sinks.targets import DetailTable
from daybook.storage import new_scratch_path


def detail_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the detail table, read it back and run the six standard validation checks."""
    detail_table = DetailTable(spark, new_scratch_path(spark, "detail"))
    detail_table.replace(dataset.detail(spark, data_dir))
    return validation.build_validation_report(detail_table.read())


DETAIL_VALIDATION_REPORT_SQL = f"""{sql.WITH_FEED}
    SELECT check_name, item, row_count, total_amount, avg_amount, min_date, max_date FROM (
        SELECT 'total' AS check_name, count(*) AS row_count FROM detail
        UNION ALL BY NAME SELECT 'date_range' AS check_name, min(business_date) AS min_date,
            max(business_date) AS max_date FROM detail
        UNION ALL BY NAME SELECT 'by_date' AS check_name, business_date::VARCHAR AS item,
            count(*) AS row_count FROM detail GROUP BY business_date
        UNION ALL BY NAME SELECT 'by_status' AS check_name, status AS item,
            count(*) AS row_count FROM detail GROUP BY status
        UNION ALL BY NAME SELECT 'amount_by_date' AS check_name, business_date::VARCHAR AS item,
            {sql.EXACT_SUM} AS total_amount, total_amount / count(amount) AS avg_amount
            FROM detail GROUP BY business_date
        UNION ALL BY NAME SELECT 'duplicate_order' AS check_name, order_id::VARCHAR AS item,
            count(*) AS row_count FROM detail GROUP BY order_id HAVING count(*) > 1)"""


def count_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detail rows per business date."""
    return validation.count_by(dataset.detail(spark, data_dir), "business_date")


COUNT_BY_DATE_SQL = f"""{sql.WITH_FEED}
    SELECT business_date, count(*) AS row_count FROM detail GROUP BY ALL"""


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest business dates in the order detail."""
    return validation.date_range(dataset.detail(spark, data_dir))


DATE_RANGE_SQL = f"""{sql.WITH_FEED}
    SELECT min(business_date) AS min_date, max(business_date) AS max_date FROM detail"""


def totals_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detail row count, total amount and average amount per business date."""
    return validation.compute_totals_by_date(dataset.detail(spark, data_dir))


TOTALS_BY_DATE_SQL = f"""{sql.WITH_FEED}
    SELECT business_date, count(*) AS row_count, {sql.EXACT_SUM} AS total_amount,
        total_amount / count(amount) AS avg_amount
    FROM detail GROUP BY ALL"""


def count_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the statuses in the order detail by frequency, including nonstandard spellings."""
    return validation.rank_statuses(dataset.detail(spark, data_dir))


COUNT_BY_STATUS_SQL = f"""{sql.WITH_FEED}
    SELECT status, count(*) AS row_count,
        row_number() OVER (ORDER BY count(*) DESC, status NULLS FIRST)::INTEGER AS place
    FROM detail GROUP BY status"""


def count_by_date_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detail rows per date and status, including groups excluded from the summary."""
    return validation.count_by(
        dataset.detail(spark, data_dir), "business_date", "status"
    )


COUNT_BY_DATE_STATUS_SQL = f"""{sql.WITH_FEED}
    SELECT business_date, status, count(*) AS row_count FROM detail GROUP BY ALL"""


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that appear on multiple business dates."""
    return validation.find_duplicate_orders(dataset.detail(spark, data_dir))


DUPLICATE_ORDERS_SQL = f"""{sql.WITH_FEED}
    SELECT order_id, count(*) AS row_count, min(business_date) AS first_date,
        max(business_date) AS last_date, {sql.total()} AS total_amount
    FROM detail GROUP BY ALL HAVING count(*) > 1"""


def duplicate_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with multiple events on the same business date after event deduplication."""
    return validation.find_duplicate_keys(latest_events(dataset.feed(spark, data_dir)))


DUPLICATE_ORDER_DATES_SQL = f"""{sql.WITH_FEED}
    SELECT order_id, business_date, count(*) AS event_count, count(DISTINCT status) AS status_count
    FROM deduplicated GROUP BY ALL HAVING count(*) > 1"""


def distinct_vs_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the total detail row count with the distinct order count."""
    return validation.count_distinct_vs_total(dataset.detail(spark, data_dir))


DISTINCT_VS_TOTAL_SQL = f"""{sql.WITH_FEED}
    SELECT count(*) AS total_rows, count(DISTINCT [order_id]) AS distinct_orders,
        total_rows - distinct_orders AS surplus_rows
    FROM detail"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the order detail."""
    return validation.count_nulls(dataset.detail(spark, data_dir))


NULL_PROFILE_SQL = sql.WITH_FEED + " UNION ALL ".join(
    f""" SELECT '{name}' AS column_name, count(*) - count({name}) AS null_rows,
        count(*) AS total_rows FROM detail""" for name in FEED_COLUMNS
)


def top_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten detail rows by amount."""
    return validation.get_top_orders(dataset.detail(spark, data_dir))


TOP_ORDERS_SQL = f"""{sql.WITH_FEED}
    SELECT row_number() OVER (ORDER BY amount DESC NULLS LAST, order_id NULLS LAST,
        business_date NULLS LAST)::INTEGER AS place, *
    FROM detail QUALIFY place <= 10"""


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample of twenty detail rows per date and status."""
    return sampling.draw_audit_sample(dataset.detail(spark, data_dir))
