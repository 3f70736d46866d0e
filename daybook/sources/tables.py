"""Parquet source readers with schema validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from daybook import schema
from daybook.sources.parquet_files import validate_file_columns, read_merged_schema
from daybook.storage import Folder


def read_with_schema(
    spark: SparkSession, path: str, expected_schema: StructType
) -> DataFrame:
    """Read Parquet with the expected schema, failing if any file does not match it."""
    schema.validate_schema(
        read_merged_schema(spark, path), expected_schema, source=path
    )
    validate_file_columns(spark, path, expected_schema)
    return spark.read.schema(expected_schema).parquet(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw event feed, or one delivery of it, with dates and timestamps as strings."""
    return read_with_schema(spark, path, schema.RAW_FEED_SCHEMA)


def read_any_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw feed, or the feed columns of a typed table such as the archive."""
    stored_schema = read_merged_schema(spark, path)
    if not {field.simpleString() for field in schema.FEED_SCHEMA} <= {
        f.simpleString() for f in stored_schema
    }:
        return read_feed(spark, path)
    validate_file_columns(spark, path, schema.FEED_SCHEMA)
    columns = (*schema.FEED_COLUMNS, schema.ARCHIVE_PARTITION)
    return (
        spark.read.schema(stored_schema)
        .parquet(path)
        .select([c for c in columns if c in stored_schema.names])
    )


def read_detail(spark: SparkSession, path: str) -> DataFrame:
    """Read typed feed rows partitioned by business date. The path must exist but may be empty."""
    df = (
        spark.read.schema(schema.FEED_SCHEMA).parquet(path).select(*schema.FEED_COLUMNS)
    )
    if Folder(spark, path).names():
        # Spark cannot infer the type of an all-null partition column.
        stored_schema = schema.build_schema(
            read_merged_schema(spark, path), business_date=DateType()
        )
        schema.validate_schema(stored_schema, schema.FEED_SCHEMA, source=path)
        validate_file_columns(spark, path, schema.FEED_SCHEMA)
    return df


def read_batch_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered batch files stored as one row per line."""
    return read_with_schema(spark, path, schema.BATCH_LINES_SCHEMA)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read queue messages with their JSON payloads, including redeliveries."""
    return read_with_schema(spark, path, schema.MESSAGES_SCHEMA)


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the scheduler log, which has one row per started attempt of the daily job."""
    return read_with_schema(spark, path, schema.RUN_LOG_SCHEMA)
