"""Monitoring reports for pipeline runs and feed ingestion."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    size,
    sort_array,
    when,
)

from daybook.dates import DEFAULT_LOOKBACK_DAYS
from daybook.functions.arrival import (
    channel,
    ingestion_date,
    seconds_between,
    time_bucket_start,
)
from daybook.functions.columns import date_literal
from daybook.operators.joins import broadcast_if_small
from daybook.operators.normalize import typed
from daybook.operators.runs import RunExtracts, explode_window_days, explode_event_dates

_BASELINE_DAYS = 7


def compute_run_funnel(feed: DataFrame, run_log: DataFrame) -> DataFrame:
    """Count the rows extracted and the rows remaining after each stage, per successful attempt."""
    runs = _get_successful_runs(run_log)
    is_late = col("business_date") < col("window_start")
    extracted_counts = (
        _extract_rows_per_run(feed, runs)
        .groupBy("attempt_id")
        .agg(count("*").alias("extracted_rows"), count_if(is_late).alias("late_rows"))
    )
    extracts = RunExtracts(feed, runs, "attempt_id")
    outcomes = (
        extracts.events()
        .groupBy("block", "runs", "won")
        .agg(F.sum("alike").alias("events"), count("*").alias("contenders"))
    )
    deduplicated_counts = (
        extracts.per_run(outcomes)
        .groupBy("attempt_id")
        .agg(
            F.sum("events").alias("event_rows"),
            F.sum(expr("if((won & bit) != 0, contenders, 0)")).alias("latest_rows"),
        )
    )
    funnel = extracted_counts.join(deduplicated_counts, "attempt_id")
    return (
        runs.select("attempt_id", "run_date")
        .join(funnel, "attempt_id", "left")
        .fillna(0)
    )


def _extract_rows_per_run(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each typed row once for every run that extracted it."""
    # A row can match a run on business or ingestion date. Prefer business date to avoid duplicates.
    return (
        explode_event_dates(feed)
        .join(broadcast_if_small(explode_window_days(runs)), "day")
        .withColumn("booked", expr("business_date BETWEEN window_start AND run_date"))
        .filter("day = business_date OR booked IS NOT TRUE")
        .filter("(ingested_at > started_at) IS NOT TRUE")
    )


def compute_pickup_delay(feed: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return the publication delay and the number of unpublished rows per ingestion date.

    The runs covering a date split time into disjoint intervals, each mapped to the first run to
    publish its rows. A row matches at most one interval for each of its business and ingestion
    dates, so the joins do not fan out.
    """
    run_window = Window.partitionBy("day").orderBy("started_at", "ended_at")
    forward_window = run_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    intervals = broadcast_if_small(
        explode_window_days(
            _get_successful_runs(run_log).filter("ended_at IS NOT NULL")
        ).select(
            "day",
            lag("started_at").over(run_window).alias("after"),
            col("started_at").alias("until"),
            F.min("ended_at").over(forward_window).alias("ended_at"),
        )
    )
    df = (
        typed(feed)
        .filter("ingested_at IS NOT NULL")
        .select(
            "business_date", "ingested_at", ingestion_date().alias("ingestion_date")
        )
    )
    in_interval = expr("ingested_at <= until AND (ingested_at > after) IS NOT FALSE")
    for column in ("business_date", "ingestion_date"):
        joined = df.join(intervals, (col("day") == col(column)) & in_interval, "left")
        df = joined.select(*df.columns, col("ended_at").alias(f"by_{column}"))
    delay = least("by_business_date", "by_ingestion_date") - col("ingested_at")
    return (
        df.withColumn("delay", floor(delay.cast("decimal(18, 6)")).cast("long"))
        .groupBy("ingestion_date")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("delay")).alias("missed_rows"),
            avg("delay").alias("avg_delay_seconds"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def _get_successful_runs(run_log: DataFrame) -> DataFrame:
    """Return successful attempts, with the first date of their window as `window_start`."""
    lookback = coalesce("lookback_days", lit(DEFAULT_LOOKBACK_DAYS))
    max_lookback = datediff("run_date", date_literal(date.min))
    window_start = date_sub(
        "run_date", greatest(least(lookback, max_lookback), lit(-1))
    )
    return run_log.filter("run_state = 'success'").select(
        "attempt_id",
        "run_date",
        window_start.alias("window_start"),
        "started_at",
        "ended_at",
    )


def detect_outages(feed: DataFrame, max_gap_minutes: int = 120) -> DataFrame:
    """Find gaps longer than `max_gap_minutes` in which a channel delivered no rows.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    arrivals are sorted. The work per channel scales with the time range rather than row volume.
    """
    previous_arrival = lag("last_at").over(
        Window.partitionBy("channel").orderBy("first_at")
    )
    return (
        typed(feed)
        .filter("ingested_at IS NOT NULL AND source_file != ''")
        .groupBy(
            channel().alias("channel"),
            time_bucket_start("ingested_at", max_gap_minutes),
        )
        .agg(
            F.min("ingested_at").alias("first_at"),
            F.max("ingested_at").alias("last_at"),
        )
        .select("channel", previous_arrival, "first_at")
        .toDF("channel", "silent_from", "silent_until")
        .withColumn("silent_seconds", seconds_between("silent_from", "silent_until"))
        .filter(col("silent_seconds") > max_gap_minutes * 60)
    )


def compute_volume_alerts(feed: DataFrame) -> DataFrame:
    """Compare daily volume with the median of the preceding week and flag anomalies in `alert`.

    All steps after the count operate on one row per calendar date.
    """
    baseline_window = Window.orderBy("ingestion_date").rowsBetween(-_BASELINE_DAYS, -1)
    median = when(size("week") == _BASELINE_DAYS, get("week", _BASELINE_DAYS // 2))
    volume = col("row_count")
    baseline = col("baseline")
    alert = (
        when(volume == 0, "empty")
        .when(volume * 2 < baseline, "low")
        .when(volume > baseline * 2, "high")
        .otherwise("none")
    )
    return (
        _compute_daily_volume(feed)
        .withColumn("week", sort_array(collect_list(volume).over(baseline_window)))
        .select("ingestion_date", volume, median.alias("baseline"))
        .withColumn("alert", alert)
    )


def _compute_daily_volume(feed: DataFrame) -> DataFrame:
    """Return `row_count` per `ingestion_date` from first to last arrival, filling gaps with zero."""
    gap_end = coalesce(date_sub(lead("day").over(Window.orderBy("day")), 1), "day")
    return (
        typed(feed)
        .groupBy(ingestion_date().alias("day"))
        .agg(count("ingested_at").alias("arrivals"))
        .filter("arrivals > 0")
        .withColumn("until", gap_end)
        .withColumn("ingestion_date", explode(sequence("day", "until")))
        .selectExpr(
            "ingestion_date", "if(ingestion_date = day, arrivals, 0) AS row_count"
        )
    )
