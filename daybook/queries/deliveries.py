"""Ingestion queries: merges, archiving, batch file loads and schema evolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, to_json

from daybook.functions import money
from daybook.operators.summary import build_change_log
from daybook.plans.source_setup import load_batch_files
from daybook.queries import dataset, sql
from daybook.schema import FEED_COLUMNS
from daybook.sinks.append_only import FeedArchive
from daybook.sinks.event_store import EventStore
from daybook.sinks.evolving import EvolvingFeedTable
from daybook.sinks.targets import DetailTable, SummaryTable, Targets
from daybook.sources.batch_files import find_line_errors
from daybook.storage import checkpoint, new_scratch_path

HISTORY, INCOMING = "history", "incoming"


def _create_loaded_store(
    spark: SparkSession, data_dir: str, targets: Targets | None = None
) -> EventStore:
    store = EventStore(spark, new_scratch_path(spark, "events"), targets)
    store.merge(dataset.feed(spark, data_dir), HISTORY)
    return store


def merge_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event store, upsert the incoming delivery and report each event's merge action."""
    store = _create_loaded_store(spark, data_dir)
    store.merge(dataset.incoming(spark, data_dir), INCOMING)
    return store.outcome(INCOMING)


MERGE_EVENT_STORE_SQL = f"""{sql.WITH_FEED},
    merged AS {sql.events(sql.FEED_AND_DELIVERY)},
    changed AS (FROM merged EXCEPT FROM deduplicated)
    SELECT *, 'unchanged' AS merge_action FROM (FROM merged INTERSECT FROM deduplicated)
    UNION ALL
    SELECT *, if(EXISTS (FROM feed WHERE feed.event_id IS NOT DISTINCT FROM changed.event_id),
        'updated', 'inserted') FROM changed"""


def merge_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the detail table from the feed, merge the incoming delivery and return the table."""
    detail = DetailTable(spark, new_scratch_path(spark, "detail"))
    store = _create_loaded_store(spark, data_dir, Targets(detail=detail))
    store.merge(dataset.incoming(spark, data_dir), INCOMING)
    return detail.read()


MERGE_LATEST_ORDERS_SQL = (
    f"{sql.WITH_FEED} SELECT * FROM {sql.select_latest_orders(sql.FEED_AND_DELIVERY)}"
)


def merge_summary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the summary from the feed, merge the incoming delivery and return the change log."""
    summary = SummaryTable(spark, new_scratch_path(spark, "summary"))
    store = _create_loaded_store(spark, data_dir, Targets(summary=summary))
    pre_merge_summary = checkpoint(summary.read())
    store.merge(dataset.incoming(spark, data_dir), INCOMING)
    return build_change_log(pre_merge_summary, summary.read())


MERGE_SUMMARY_CHANGES_SQL = f"""{sql.WITH_FEED}
    SELECT business_date, status,
        CASE WHEN o.status IS NULL THEN 'inserted' WHEN n.status IS NULL THEN 'deleted'
            ELSE 'updated' END AS merge_action,
        o.orders_count AS old_orders_count, n.orders_count AS new_orders_count,
        o.customers_count AS old_customers_count, n.customers_count AS new_customers_count,
        o.total_amount AS old_total_amount, n.total_amount AS new_total_amount
    FROM {sql.summary("feed")} o
    FULL JOIN {sql.summary(sql.FEED_AND_DELIVERY)} n USING (business_date, status)
    WHERE o IS DISTINCT FROM n"""


def feed_archive_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed, submit the incoming delivery twice and return stats per ingestion date."""
    archive = FeedArchive(spark, new_scratch_path(spark, "archive"))
    archive.append(dataset.feed(spark, data_dir), HISTORY)
    incoming = dataset.incoming(spark, data_dir)
    for _attempt in range(2):
        archive.append(incoming, INCOMING)
    return (
        archive.read()
        .groupBy("ingestion_date")
        .agg(
            count_if(col("delivery") == HISTORY).alias("history_rows"),
            count_if(col("delivery") == INCOMING).alias("appended_rows"),
            count_distinct("source_file").alias("source_files"),
            money.total().alias("total_amount"),
        )
    )


FEED_ARCHIVE_APPEND_SQL = f"""{sql.WITH_FEED}
    SELECT ingested_at::DATE AS ingestion_date, count(*) FILTER (known) AS history_rows,
        count(*) FILTER (NOT known) AS appended_rows, count(DISTINCT source_file) AS source_files,
        {sql.total()} AS total_amount
    FROM (SELECT *, true AS known FROM feed
        UNION ALL SELECT *, false FROM {sql.cast_feed("orders_incoming")})
    GROUP BY ALL"""


def evolving_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load messages one delivery at a time, evolving the table schema as new fields appear."""
    table = EvolvingFeedTable(spark, new_scratch_path(spark, "messages"))
    deliveries = dataset.split_into_deliveries(
        dataset.messages(spark, data_dir), "enqueued_at"
    )
    for delivery_number, messages in enumerate(deliveries, start=1):
        table.load(messages, f"part-{delivery_number}")
    return table.read().withColumn("extra", to_json("extra"))


def batch_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the source table from the batch files, quarantining malformed lines."""
    lines = dataset.batch_lines(spark, data_dir)
    base_path = new_scratch_path(spark, "source")
    return load_batch_files(lines, f"{base_path}/feed", f"{base_path}/malformed")


def batch_file_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed lines and unparseable fields in the batch files."""
    return find_line_errors(dataset.batch_lines(spark, data_dir))


_WITH_LINES = f"""WITH
    lines AS (SELECT DISTINCT *, string_split(line_text, ',') AS f FROM batch_lines
        WHERE NOT regexp_matches(line_text, '^( *$|#|event_id,)')),
    parsed AS (SELECT file_name, line_no, f,
        {sql.to_integer("trim(f[1], ' ')")} AS event_id,
        {sql.to_integer("trim(f[2], ' ')")} AS order_id,
        {sql.to_integer("trim(f[3], ' ')")} AS customer_id,
        nullif(f[4], '') AS status,
        {sql.to_number("trim(f[5], ' ')", exponent=False)} AS amount,
        {sql.to_date("f[6]")} AS business_date,
        {sql.to_timestamp("f[7]")} AS ingested_at
        FROM lines WHERE len(f) = 7)"""

BATCH_FILE_LOAD_SQL = f"""{_WITH_LINES}
    SELECT * EXCLUDE (file_name, line_no, f), file_name AS source_file, line_no FROM parsed"""

BATCH_FILE_ERRORS_SQL = f"""{_WITH_LINES}
    SELECT file_name, line_no, 'field_count' AS problem, line_text AS bad_text
    FROM lines WHERE len(f) != 7""" + "".join(
    f""" UNION ALL SELECT file_name, line_no, '{column}', trim(f[{position}], ' ') AS bad_text
    FROM parsed WHERE {column} IS NULL AND bad_text != ''"""
    for position, column in enumerate(FEED_COLUMNS[:7], start=1)
)
