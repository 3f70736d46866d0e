"""Approximate dashboard metrics, using bounded-size sketches that are merged before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)
from pyspark.sql.types import BinaryType, DateType

from daybook.functions.arrival import channel, seconds_between
from daybook.functions.periods import explode_periods
from daybook.operators.normalize import typed
from daybook.schema import SUMMARY_KEY, build_schema

CUSTOMER_SKETCH_SCHEMA = build_schema(business_date=DateType(), digest=BinaryType())
PERCENTILES = (50, 90, 99)

# Theta sketches of 2**13 hashes use at most 64 KiB and are exact up to that many customers, with
# about 1.1% error beyond that. Unlike Spark's HyperLogLog, the estimate is independent of row order.
_SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000

_ID_COLUMNS = ("event_id", "order_id", "customer_id")
_MERGE_BUCKETS = 256


def _customer_sketch_agg() -> Column:
    return theta_sketch_agg("customer_id", _SKETCH_BITS)


def estimate_daily_customers(detail: DataFrame) -> DataFrame:
    """Return exact order counts and approximate distinct customers per business date and status."""
    return (
        detail.dropna(subset=SUMMARY_KEY)
        .groupBy(*SUMMARY_KEY)
        .agg(
            count("order_id").alias("orders_count"),
            theta_sketch_estimate(_customer_sketch_agg()).alias("approx_customers"),
        )
    )


def build_customer_sketches(detail: DataFrame) -> DataFrame:
    """Build a mergeable customer sketch (`digest`) for each business date."""
    return (
        detail.filter("business_date IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy("business_date")
        .agg(_customer_sketch_agg().alias("digest"))
    )


def estimate_period_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, week, month and all time by merging daily sketches."""
    approx_customers = theta_sketch_estimate(theta_union_agg("digest", _SKETCH_BITS))
    periods = explode_periods("business_date", ["day", "week", "month", "all"])
    return (
        sketches.select("digest", periods)
        .groupBy("grain", "period_start")
        .agg(
            count("*").alias("active_days"), approx_customers.alias("approx_customers")
        )
    )


def estimate_lag_quantiles(
    feed: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate ingestion lag quantiles per channel, in seconds since the business date began."""
    lag = seconds_between(col("business_date").cast("timestamp_ntz"), "ingested_at")
    lags = typed(feed).select(channel().alias("channel"), lag.alias("lag_seconds"))
    return _estimate_quantiles(lags, "channel", "lag_seconds", percentiles)


def estimate_amount_quantiles(
    detail: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate quantiles of paid amounts per business date."""
    paid = detail.filter("status = 'paid' AND business_date IS NOT NULL")
    amounts = paid.selectExpr("business_date", "amount AS approx_amount")
    return _estimate_quantiles(amounts, "business_date", "approx_amount", percentiles)


def _estimate_quantiles(
    df: DataFrame, key: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    estimates = percentile_approx(
        value_col, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    per_percentile = explode(map_from_arrays(lit(list(percentiles)), "estimates"))
    return (
        df.groupBy(key)
        .agg(count(value_col).alias("row_count"), estimates.alias("estimates"))
        .filter("row_count > 0")
        .select(key, "row_count", per_percentile.alias("pct", value_col))
        .select(key, "pct", "row_count", value_col)
    )


def find_hot_keys(feed: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find event, order and customer ids that account for at least `min_share` of all rows.

    Ids below half of `min_share` are never returned. Frequent-item sketches are built in one pass,
    so the many rare ids are never shuffled. Sketches are merged in parallel buckets, and each id's
    estimates are summed across buckets. A bucket only omits ids below `min_share / 8`, and its
    sketch error is smaller still, so the total error is under `min_share / 4`, which is the margin
    on either side of the threshold.
    """
    total_rows = feed.count()
    top_k = round(8 / min_share)
    sketches = (
        f"approx_top_k({column}, {top_k}, {top_k * 4}) AS {column}"
        for column in _ID_COLUMNS
    )
    return (
        feed.select(*_ID_COLUMNS, (spark_partition_id() % _MERGE_BUCKETS).alias("lane"))
        .groupBy("lane")
        .agg(*map(expr, sketches))
        .unpivot("lane", list(_ID_COLUMNS), "key_column", "frequent")
        .selectExpr("key_column", "inline(frequent) AS (key_value, estimate)")
        .groupBy("key_column", "key_value")
        .agg(F.sum("estimate").alias("approx_rows"))
        .filter(
            isnotnull("key_value")
            & (col("approx_rows") >= 0.75 * min_share * total_rows)
        )
        .withColumn("total_rows", lit(total_rows).cast("long"))
    )
