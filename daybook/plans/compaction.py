"""Compact the small files that daily appends and late rows create in a date-partitioned table."""

import logging
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    pmod,
)

from daybook.functions.arrival import ingestion_date
from daybook.functions.columns import date_literal
from daybook.operators.normalize import typed
from daybook.sinks.ledger import Journal
from daybook.sinks.partitioned import PartitionedTable, overwrite_partitions
from daybook.storage import checkpoint, new_scratch_path

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000


def append_by_ingestion_date(feed: DataFrame, table: PartitionedTable) -> None:
    """Append many days of typed rows in one job, with the file layout of separate daily appends."""
    df = typed(feed)
    day = coalesce(ingestion_date().cast("string"), lit(""))
    files_per_day = df.groupBy(day).agg(_target_file_count(count("*"))).collect()
    table.create()
    if files_per_day:
        # Give each ingestion date its own shuffle partitions, in proportion to its row count.
        days, partition_counts = map(list, zip(*files_per_day))
        day_index = array_position(lit(days), day) - 1
        partition_offset = lit(list(accumulate(partition_counts, initial=0)))[day_index]
        partition_id = partition_offset + pmod(
            F.hash(*df.columns), lit(partition_counts)[day_index]
        )
        table.append(
            df.repartitionById(sum(partition_counts), partition_id.cast("int"))
        )


def with_file_path(df: DataFrame) -> DataFrame:
    """Add each row's source file name as `file`. `df` must be read directly from a table."""
    return df.withColumn("file", col("_metadata.file_name"))


def compact(
    table: PartitionedTable, before: date, rows_per_file: int = ROWS_PER_FILE
) -> list[date]:
    """Rewrite date partitions earlier than `before` that have too many files for their row count.

    Overwriting a partition in place is not crash-safe, so its rows are first backed up to the shared
    folder and the backup is recorded in the table's journal. The next call restores any rows lost
    in an interruption. Returns the compacted dates, which must have no concurrent writers.
    """
    spark = table.spark
    partition_column = table.partition_column
    journal = Journal(spark, f"{table.path}/_compactions")
    if interrupted := journal.last():
        _restore_missing_rows(
            table,
            interrupted["copy"],
            list(map(date.fromisoformat, interrupted["dates"])),
        )
        journal.append({})

    fragmented = checkpoint(
        with_file_path(table.read())
        .filter(col(partition_column) < date_literal(before))
        .groupBy(partition_column)
        .agg(count_distinct("file").alias("files"), count("*").alias("rows"))
        .select(
            partition_column,
            "files",
            _target_file_count(col("rows"), rows_per_file).alias("needed"),
        )
        .filter("files > needed")
    )
    dates = sorted(row[0] for row in fragmented.collect())
    if not dates:
        return dates

    backup_path = new_scratch_path(spark, "compaction")
    table.read(dates).write.parquet(backup_path)
    journal.append({"copy": backup_path, "dates": list(map(str, dates))})
    df = spark.read.parquet(backup_path).join(broadcast(fragmented), partition_column)
    file_index = pmod(F.hash(*table.schema.names), "needed")
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = df.repartition(num_partitions, partition_column, file_index).select(
        *table.schema.names
    )
    overwrite_partitions(df, table.path, [partition_column])
    journal.append({})
    log.info("compacted %d dates of %s", len(dates), table.path)
    return dates


def _restore_missing_rows(
    table: PartitionedTable, copy: str, dates: list[date]
) -> None:
    """Append backup rows missing from the table, preserving rows added since the interruption."""
    backup_df = table.spark.read.parquet(copy).select(*table.schema.names)
    table.append(backup_df.exceptAll(table.read(dates)))


def _target_file_count(row_count: Column, rows_per_file: int = ROWS_PER_FILE) -> Column:
    return ceil(row_count / rows_per_file)
