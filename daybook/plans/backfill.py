"""Backfill long date ranges in a single job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, count, count_if, date_sub, lit, trunc

from daybook.dates import DEFAULT_LOOKBACK_DAYS, DateRange
from daybook.operators import constraints
from daybook.operators.runs import RunExtracts
from daybook.operators.sizing import repartition_by_key
from daybook.operators.summary import summarize
from daybook.schema import SUMMARY_KEY
from daybook.sinks.targets import SummaryTable
from daybook.storage import checkpoint


def build_run_summaries(
    feed: DataFrame, run_dates: DateRange, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Build a summary for each `run_date` from that run's lookback window only.

    All runs share one set of shuffles, and rows are expanded per run only after the last shuffle.
    """
    runs = run_dates.calendar(feed.sparkSession, "run_date").withColumns(
        {
            "window_start": date_sub("run_date", lookback_days),
            "started_at": lit(None).cast("timestamp_ntz"),
        }
    )
    extracts = RunExtracts(
        feed, runs, "run_date", run_dates.reaching_back(lookback_days)
    )
    orders = repartition_by_key(
        extracts.latest_orders(), ["customer_id", *SUMMARY_KEY], extracts.feed_rows
    )
    return constraints.filter_valid_rows(
        summarize(extracts.per_run(orders), within=["run_date"])
    )


def load_by_week(summary: DataFrame, table: SummaryTable) -> DataFrame:
    """Validate summary rows in weekly batches and load only weeks with no constraint violations.

    A rejected week keeps its existing rows. Returns the validation result for each `week_start`.
    All weeks are validated in one pass, then the accepted ones are loaded in a single write.
    """
    summary = checkpoint(summary.filter("business_date IS NOT NULL"))
    validation_results = summary.groupBy(
        trunc("business_date", "week").alias("week_start")
    ).agg(
        count("*").alias("offered_rows"),
        count_if(~constraints.satisfies_not_null()).alias("violating_rows"),
        bool_and(constraints.satisfies_not_null()).alias("accepted"),
    )
    accepted_weeks = [
        row.week_start for row in validation_results.filter("accepted").collect()
    ]
    table.replace(
        summary,
        [
            day
            for week_start in accepted_weeks
            for day in DateRange.week(week_start).days()
        ],
    )
    return validation_results
