"""Recovery scenarios: catch-up, retry after failure, resume from the run log and reconciliation."""

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from daybook.dates import ONE_DAY, DateRange, Dates
from daybook.operators.extract import filter_ingested_before
from daybook.plans import daily, recovery
from daybook.queries import dataset, sql
from daybook.queries.dataset import RUN_DATE, WINDOW
from daybook.reports.validation import reconcile_summary, summarize_targets_by_date
from daybook.sinks.ledger import Journal, Ledger
from daybook.sinks.targets import LoadResult, SummaryTable, Targets
from daybook.storage import checkpoint, new_scratch_path

PREVIOUS_WINDOW = DateRange.lookback(WINDOW.first - ONE_DAY)


def catchup_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up on three missed runs and return a snapshot of the summary table after each."""
    feed_df = dataset.feed(spark, data_dir)
    targets = Targets(summary=SummaryTable(spark, new_scratch_path(spark, "summary")))
    daily.rebuild(filter_ingested_before(feed_df, WINDOW.first), targets)
    snapshots = []

    def take_snapshot(run_date: date) -> None:
        snapshot_df = targets.summary.read().selectExpr(
            f"DATE '{run_date}' AS run_date", "*"
        )
        snapshots.append(checkpoint(snapshot_df))

    recovery.catch_up_runs(feed_df, targets, run_dates=WINDOW, after_run=take_snapshot)
    return reduce(DataFrame.union, snapshots)


CATCHUP_DAILY_RUNS_SQL = sql.WITH_FEED + " UNION ALL ".join(
    f" SELECT DATE '{day}' AS run_date, * FROM {sql.summary(sql.before(day + ONE_DAY))}"
    for day in WINDOW.days()
)


class _FailOnceSummaryTable(SummaryTable):
    """Summary table whose first write fails, aborting a run after the detail table is written."""

    _was_down = False

    def replace(self, summary_df: DataFrame, dates: Dates | None = None) -> LoadResult:
        if not self._was_down:
            self._was_down = True
            raise ConnectionError("restart drill: the summary table is unreachable")
        return super().replace(summary_df, dates)


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a run between its two writes, retry it, and summarize both target tables by date."""
    feed_df = dataset.feed(spark, data_dir)
    root = new_scratch_path(spark, "restart")
    targets = Targets.under(spark, root)
    daily.rebuild(filter_ingested_before(feed_df, RUN_DATE), targets)

    input_df = filter_ingested_before(feed_df, RUN_DATE + ONE_DAY)
    flaky_targets = replace(
        targets, summary=_FailOnceSummaryTable(spark, targets.summary.path)
    )
    journal = Journal(spark, f"{root}/progress")
    recovery.run_with_retries(
        lambda: recovery.run_with_checkpoint(
            input_df, flaky_targets, RUN_DATE, journal
        ),
        pause_seconds=0,
    )
    return summarize_targets_by_date(targets.detail.read(), targets.summary.read())


DAILY_RUN_RESTART_SQL = f"""{sql.WITH_FEED},
    seen AS {sql.before(RUN_DATE + ONE_DAY)},
    d AS (SELECT business_date, count(*) AS detail_rows FROM {sql.select_latest_orders("seen")} GROUP BY ALL)
    SELECT business_date, detail_rows, count(status) AS summary_rows,
        coalesce(sum(orders_count), 0)::BIGINT AS summary_orders,
        coalesce({sql.total("total_amount")}, 0) AS summary_amount
    FROM d LEFT JOIN {sql.summary("seen")} USING (business_date) GROUP BY ALL"""


def resume_unfinished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lookback windows of run dates that never succeeded into an empty summary table."""
    root = new_scratch_path(spark, "resume")
    summary_table = SummaryTable(spark, f"{root}/summary")
    summary_table.create()
    recovery.resume_runs(
        dataset.feed(spark, data_dir),
        dataset.run_log(spark, data_dir),
        Targets(summary=summary_table),
        finished=Ledger(spark, f"{root}/finished_runs"),
    )
    return summary_table.read()


RESUME_UNFINISHED_RUNS_SQL = f"""{sql.WITH_FEED},
    open AS (
        SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS day
        FROM scheduler_runs
        EXCEPT SELECT run_date FROM scheduler_runs WHERE run_state = 'success')
    SELECT * FROM {sql.summary("feed")}
    WHERE EXISTS (FROM open WHERE business_date BETWEEN day - 2 AND day)"""


def target_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two window-only loads and return mismatches between the summary and detail tables."""
    feed_df = dataset.feed(spark, data_dir)
    targets = Targets.under(spark, new_scratch_path(spark, "daily"))
    targets.create()
    for run_date in (PREVIOUS_WINDOW.last, RUN_DATE):
        daily.run_window(feed_df, targets, run_date)
    return reconcile_summary(targets.detail.read(), targets.summary.read())


def _build_upsert_sql(target: str, source: str, key: str) -> str:
    return f"""(FROM {source} UNION ALL FROM {target} o WHERE {sql.BOOKED_IN_WINDOW} IS NOT TRUE
        AND NOT EXISTS (FROM {source} n WHERE n.business_date IS NOT DISTINCT FROM o.business_date
            AND n.{key} IS NOT DISTINCT FROM o.{key}))"""


TARGET_RECONCILIATION_SQL = f"""{sql.WITH_FEED},
    earlier AS (FROM feed WHERE {sql.in_date_range("business_date", PREVIOUS_WINDOW)}
        OR {sql.in_date_range("ingested_at::DATE", PREVIOUS_WINDOW)}),
    s AS {_build_upsert_sql(sql.summary("earlier"), sql.summary("window_rows"), "status")},
    d AS {sql.summarize_orders(_build_upsert_sql(sql.select_latest_orders("earlier"), sql.select_latest_orders("window_rows"), "order_id"))}
    SELECT business_date, status, s.orders_count AS summary_orders, d.orders_count AS detail_orders,
        s.customers_count AS summary_customers, d.customers_count AS detail_customers,
        s.total_amount AS summary_amount, d.total_amount AS detail_amount
    FROM s FULL JOIN d USING (business_date, status) WHERE s IS DISTINCT FROM d"""
