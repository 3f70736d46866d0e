"""Schemas and keys for all datasets the library reads and writes."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaMismatchError(ValueError):
    """Raised when a source does not match its declared schema."""


def build_schema(base: StructType | None = None, /, **types: DataType) -> StructType:
    """Build a schema of nullable columns from `base`, overriding or adding columns from `types`."""
    base_types = {field.name: field.dataType for field in base or ()}
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in (base_types | types).items()
        ]
    )


def validate_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise `SchemaMismatchError` unless column names and types match exactly, ignoring order."""
    actual_fields, expected_fields = (
        {field.simpleString() for field in schema} for schema in (actual, expected)
    )
    if actual_fields != expected_fields:
        raise SchemaMismatchError(
            f"{source} does not match its declared schema: "
            f"missing {sorted(expected_fields - actual_fields)}, unexpected {sorted(actual_fields - expected_fields)}"
        )


RAW_FEED_SCHEMA = build_schema(
    event_id=LongType(),
    order_id=LongType(),
    customer_id=LongType(),
    status=StringType(),
    amount=DoubleType(),
    business_date=StringType(),
    ingested_at=StringType(),
    source_file=StringType(),
)
FEED_SCHEMA = build_schema(
    RAW_FEED_SCHEMA, business_date=DateType(), ingested_at=TimestampNTZType()
)
FEED_COLUMNS = tuple(FEED_SCHEMA.names)
# The archive adds the ingestion date to the typed feed as its partition column.
ARCHIVE_PARTITION = "ingestion_date"
DETAIL_KEY = ("order_id", "business_date")
# The common statuses. Sources also send others, which are neither rejected nor normalized.
MAIN_STATUSES = ("paid", "pending", "cancelled")

SUMMARY_SCHEMA = build_schema(
    business_date=DateType(),
    status=StringType(),
    orders_count=LongType(),
    customers_count=LongType(),
    total_amount=DoubleType(),
)
SUMMARY_KEY = ("business_date", "status")
SUMMARY_METRICS = ("orders_count", "customers_count", "total_amount")

BATCH_LINES_SCHEMA = build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

MESSAGES_SCHEMA = build_schema(
    message_id=LongType(), enqueued_at=TimestampNTZType(), payload=StringType()
)

RUN_LOG_SCHEMA = build_schema(
    attempt_id=LongType(),
    run_date=DateType(),
    lookback_days=IntegerType(),
    run_type=StringType(),
    try_number=IntegerType(),
    started_at=TimestampNTZType(),
    ended_at=TimestampNTZType(),
    run_state=StringType(),
)
