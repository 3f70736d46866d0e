"""Table maintenance: catalog publishing and file compaction."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from daybook.functions import money
from daybook.functions.columns import date_literal, is_true
from daybook.operators.joins import join_null_safe
from daybook.plans import compaction
from daybook.queries import dataset, sql
from daybook.queries.dataset import WINDOW
from daybook.schema import FEED_SCHEMA
from daybook.sinks import catalog
from daybook.sinks.event_store import EventStore
from daybook.sinks.partitioned import PartitionedTable
from daybook.sinks.targets import Targets
from daybook.storage import checkpoint, new_scratch_path


def catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both tables before and after merging a batch, and count rows per table and date."""
    root = new_scratch_path(spark, "published")
    database = f"orders_{uuid.uuid4().hex}"
    store = EventStore(spark, f"{root}/events", Targets.under(spark, root))
    count_dfs = []
    for phase, read_batch in (("before", dataset.feed), ("after", dataset.incoming)):
        store.merge(read_batch(spark, data_dir), phase)
        for table in catalog.publish(spark, root, database):
            label_cols = {"table_name": lit(table.name), "time": lit(f"rows_{phase}")}
            count_dfs.append(checkpoint(table.row_counts().withColumns(label_cols)))
    grouped_counts = reduce(DataFrame.union, count_dfs).groupBy(
        "table_name", "business_date"
    )
    return grouped_counts.pivot("time", ["rows_before", "rows_after"]).sum("row_count")


CATALOG_PUBLISH_SQL = f"""{sql.WITH_FEED}
    SELECT table_name, business_date, nullif(count(*) FILTER (NOT later), 0) AS rows_before,
        nullif(count(*) FILTER (later), 0) AS rows_after
    FROM (SELECT 'latest_orders' AS table_name, business_date, false AS later FROM detail
        UNION ALL SELECT 'orders_analytics', business_date, false FROM {sql.summary("feed")}
        UNION ALL SELECT 'latest_orders', business_date, true
            FROM {sql.select_latest_orders(sql.FEED_AND_DELIVERY)}
        UNION ALL SELECT 'orders_analytics', business_date, true
            FROM {sql.summary(sql.FEED_AND_DELIVERY)})
    GROUP BY ALL"""


def partition_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed by day, compact partitions before the window, and return partition stats."""
    table = PartitionedTable(spark, new_scratch_path(spark, "feed"), FEED_SCHEMA)
    compaction.append_by_ingestion_date(dataset.feed(spark, data_dir), table)
    file_count = count_distinct("file")
    before_df = (
        compaction.with_file_path(table.read())
        .groupBy("business_date")
        .agg(file_count.alias("files"))
    )
    before_df = checkpoint(before_df)

    compaction.compact(table, before=WINDOW.first)
    after_df = (
        compaction.with_file_path(table.read())
        .groupBy("business_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("event_id").alias("event_count"),
            money.total().alias("total_amount"),
            file_count.alias("files_after"),
        )
    )
    return join_null_safe(after_df, before_df, ["business_date"]).select(
        "business_date",
        is_true(col("business_date") < date_literal(WINDOW.first)).alias("compacted"),
        "row_count",
        "event_count",
        "total_amount",
        col("files").alias("files_before"),
        "files_after",
    )
