"""Source data quality reports: missing values, missing events, replayed files and schema drift."""

import operator
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
)

from daybook.dates import DEFAULT_LOOKBACK_DAYS
from daybook.functions.arrival import lag_days
from daybook.operators.gaps import find_missing_ranges
from daybook.operators.normalize import is_string_column, typed
from daybook.operators.similarity import find_similar_sets
from daybook.operators.skew import SkewAwareGroups
from daybook.schema import FEED_COLUMNS
from daybook.sources.messages import json_type, explode_fields, with_parsed_body


def profile_missing_values(raw_feed: DataFrame) -> DataFrame:
    """Count null, blank and unparseable values per column of the raw feed in a single pass."""

    def profile_column(column: str) -> Column:
        is_null = isnull(f"raw.{column}")
        is_blank = (
            trim(f"raw.{column}") == ""
            if is_string_column(raw_feed, column)
            else lit(False)
        )
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(is_null).alias("null_rows"),
            count_if(is_blank).alias("blank_rows"),
            count_if(isnull(column) & ~(is_null | is_blank)).alias("unreadable_rows"),
        )

    typed_with_raw = typed(raw_feed.withColumn("raw", struct("*")))
    profile = typed_with_raw.agg(
        array(*map(profile_column, FEED_COLUMNS)).alias("columns")
    )
    return profile.select(inline("columns"))


def build_file_scorecard(
    feed: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Report each source file's volume, time range, and late, incomplete and resent row counts."""
    null_checks = (isnull(name) for name in FEED_COLUMNS if name != "source_file")
    deliveries = typed(feed).select(
        "source_file",
        "event_id",
        "ingested_at",
        (lag_days() > lookback_days).alias("late"),
        reduce(operator.or_, null_checks).alias("incomplete"),
    )
    is_resent = isnotnull("event_id") & (col("ingested_at") > col("first_sent"))
    return (
        SkewAwareGroups(feed, ["event_id"])
        .with_totals(deliveries, first_sent=F.min("ingested_at"))
        .groupBy("source_file")
        .agg(
            count("*").alias("row_count"),
            count_distinct("event_id").alias("event_count"),
            count_if("late").alias("late_rows"),
            count_if("incomplete").alias("incomplete_rows"),
            count_if(is_resent).alias("resent_rows"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def find_replayed_files(
    feed: DataFrame, min_overlap: Fraction = Fraction(4, 5), min_shared: int = 2
) -> DataFrame:
    """Find replayed batches: pairs of source files whose event ids have high Jaccard similarity."""
    file_events = feed.selectExpr("source_file AS name", "event_id AS item").dropna()
    return find_similar_sets(file_events, min_overlap, min_shared).selectExpr(
        "name_a AS file_a",
        "name_b AS file_b",
        "size_a AS events_a",
        "size_b AS events_b",
        "shared AS shared_events",
        "shared / (size_a + size_b - shared) AS overlap",
    )


def find_event_id_gaps(feed: DataFrame) -> DataFrame:
    """Find ranges of missing event ids between the minimum and maximum id."""
    return find_missing_ranges(feed, "event_id").selectExpr(
        "first_missing",
        "last_missing",
        "try_subtract(last_missing, first_missing - 1) AS missing_ids",
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """List each message field and JSON type, when it was seen, and whether the field is declared."""
    return (
        explode_fields(with_parsed_body(messages.distinct()))
        .groupBy("field_name", json_type("value").alias("json_type"))
        .agg(
            count("*").alias("messages"),
            F.min("enqueued_at").alias("first_seen"),
            F.max("enqueued_at").alias("last_seen"),
        )
        .withColumn("declared", col("field_name").isin(*FEED_COLUMNS))
    )
