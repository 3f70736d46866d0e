"""Reports on late-arriving data and its effect on run results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from daybook.dates import DateRange, collect_distinct_dates
from daybook.functions import money
from daybook.functions.arrival import ingestion_date, lag_days
from daybook.functions.columns import date_literal, is_true
from daybook.operators import constraints
from daybook.operators.closure import detail_of_dates
from daybook.operators.consolidate import EVENT_ORDER, latest_events, latest_orders
from daybook.operators.extract import extract_window, filter_ingested_before
from daybook.operators.normalize import typed
from daybook.operators.summary import compare_summaries, summarize
from daybook.schema import DETAIL_KEY, SUMMARY_KEY
from daybook.storage import checkpoint


def compute_lag_histogram(feed: DataFrame) -> DataFrame:
    """Return the row count and cumulative share of rows for each ingestion lag in days.

    The running total is computed over distinct lags, so its input is bounded by the date range.
    """
    counts = (
        typed(feed)
        .groupBy(lag_days().alias("lag_days"))
        .agg(count("*").alias("row_count"))
    )
    rows_with_lag = F.sum(when(isnotnull("lag_days"), col("row_count")))
    share = rows_with_lag.over(Window.orderBy("lag_days")) / rows_with_lag.over(
        Window.partitionBy()
    )
    return counts.withColumn("cumulative_share", share)


def compute_lookback_tradeoff(
    feed: DataFrame, run_dates: DateRange, longest: int = 14
) -> DataFrame:
    """Count the rows covered, missed and read across runs for each lookback up to `longest` days.

    Rows with the same business and ingestion dates are equivalent here, so the feed is
    pre-aggregated by date pair before the candidate lookbacks are evaluated.
    """
    business_day = col("business_date")
    ingestion_day = col("ingestion_date")
    row_count = col("count")
    lookback = col("lookback_days")
    lag = datediff(ingestion_day, business_day)

    def count_covering_runs(start: Column, end: Column) -> Column:
        first_run = greatest(end, date_literal(run_dates.first))
        last_run = least(date_add(start, lookback), date_literal(run_dates.last))
        has_runs = (start <= end) & (first_run <= last_run)
        return when(has_runs, datediff(last_run, first_run) + 1).otherwise(0)

    overlap = greatest(
        count_covering_runs(business_day, ingestion_day),
        count_covering_runs(ingestion_day, business_day),
    )
    run_count = (
        count_covering_runs(business_day, business_day)
        + count_covering_runs(ingestion_day, ingestion_day)
        - overlap
    )
    metrics = (
        typed(feed)
        .groupBy(business_day, ingestion_date().alias("ingestion_date"))
        .count()
        .withColumn("lookback_days", explode(sequence(lit(0), lit(longest))))
        .groupBy("lookback_days")
        .agg(
            F.sum(when(lag <= lookback, row_count)).alias("covered_rows"),
            F.sum(when(lag > lookback, row_count)).alias("too_late_rows"),
            F.sum(row_count * run_count).alias("rows_read"),
        )
    )
    candidates = feed.sparkSession.range(longest + 1).selectExpr(
        "int(id) AS lookback_days"
    )
    return candidates.join(metrics, "lookback_days", "left").fillna(0)


def find_window_drift(feed: DataFrame, window: DateRange) -> DataFrame:
    """Find differences between the window-only and full-feed summaries for the same dates."""
    orders = latest_orders(extract_window(feed, window))
    window_summary = checkpoint(constraints.filter_valid_rows(summarize(orders)))
    dates = {*window.days(), *collect_distinct_dates(window_summary)}
    full_summary = constraints.filter_valid_rows(
        summarize(detail_of_dates(feed, dates))
    )
    return compare_summaries(window=window_summary, full=full_summary)


def find_load_conflicts(feed: DataFrame, window: DateRange) -> DataFrame:
    """Find summary groups that would fail a plain delete-and-insert load of the window.

    A group fails if it violates a NOT NULL constraint, or if it falls outside the window and its
    key already exists in the table from earlier rows.
    """
    orders = latest_orders(extract_window(feed, window))
    candidates = checkpoint(summarize(orders, detail_rows=count("*")))
    late_dates = collect_distinct_dates(candidates) - {None, *window.days()}
    prior_detail = detail_of_dates(
        filter_ingested_before(feed, window.first), late_dates
    )
    stored_keys = (
        prior_detail.filter("amount IS NOT NULL").select(*SUMMARY_KEY).distinct()
    )
    collisions = candidates.join(stored_keys, list(SUMMARY_KEY), "left_semi")
    return (
        candidates.withColumn("violation", explode(constraints.null_violations()))
        .unionByName(collisions.withColumn("violation", lit("duplicate_key")))
        .select(*SUMMARY_KEY, "violation", "detail_rows")
    )


def compute_revenue_restatements(
    feed: DataFrame, period: DateRange, ages: Sequence[int] = (0, 1, 2, 7, 30)
) -> DataFrame:
    """Return each business date's paid orders and revenue as of each of `ages` days later.

    The feed is deduplicated once rather than once per cutoff: the latest version of an event on
    an ingestion date is valid until the next date on which that event is delivered.
    """
    ingested = (
        typed(feed)
        .filter("ingested_at IS NOT NULL")
        .withColumn("since", ingestion_date())
    )
    next_delivery = lead("since").over(Window.partitionBy("event_id").orderBy("since"))
    metrics = (
        latest_events(ingested, within=["since"])
        .withColumn("until", next_delivery)
        .filter(period.covers("business_date"))
        .groupBy(*DETAIL_KEY)
        .agg(array(*map(_state_as_of, ages)).alias("states"))
        .select(*DETAIL_KEY, inline("states"))
        .filter("state.paid")
        .groupBy("business_date", "age_days")
        .agg(
            count("order_id").alias("paid_orders"),
            money.total("state.amount").alias("paid_amount"),
        )
    )
    exploded_ages = explode(lit(list(ages)))
    date_spine = period.calendar(feed.sparkSession, "business_date").withColumn(
        "age_days", exploded_ages
    )
    return date_spine.join(metrics, ["business_date", "age_days"], "left").fillna(0)


def _state_as_of(age_days: int) -> Column:
    """Build an aggregate that selects the latest version valid `age_days` after its business date."""
    as_of_date = date_add("business_date", age_days)
    is_valid = (col("since") <= as_of_date) & ~is_true(col("until") <= as_of_date)
    version = struct(*EVENT_ORDER, (col("status") == "paid").alias("paid"), "amount")
    return struct(
        lit(age_days).alias("age_days"), F.max(when(is_valid, version)).alias("state")
    )
