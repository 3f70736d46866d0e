"""Tests for the number of input scans per load. All feeds are synthetic."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, lit, sort_array, spark_partition_id

from daybook.operators.consolidate import latest_events, latest_orders
from daybook.operators.constraints import filter_valid_rows
from daybook.operators.key_sample import KeySample
from daybook.operators.sizing import TASK_ROWS_SETTING, repartition_by_range
from daybook.operators.skew import MIN_SLICE_ROWS_SETTING, SkewAwareGroups
from daybook.operators.summary import summarize
from daybook.sinks.event_store import EventStore
from daybook.sinks.targets import SummaryTable, Targets
from tests.helpers import (
    list_parquet_files,
    make_event,
    make_feed,
    date_fields,
    get_physical_plan,
    settings,
    values,
)

ROWS = 12_000
HISTORY = [make_event(n, customer_id=n, **date_fields(1 + n % 10)) for n in range(ROWS)]


@pytest.fixture(autouse=True)
def large_loads(spark) -> Iterator[None]:
    """Split a few thousand rows across several tasks, with range bounds from a 50% key sample."""
    with settings(spark, {TASK_ROWS_SETTING: "2000", MIN_SLICE_ROWS_SETTING: "160"}):
        yield


def stored(df: DataFrame, path: Path) -> DataFrame:
    """Write the DataFrame to Parquet and read it back."""
    df.write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of rows `read` and `shuffled` by the block's jobs, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    for stage in map(status_store.lastStageAttempt, stage_ids):
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


def assert_targets_match_feed(targets: Targets, feed: DataFrame) -> None:
    assert values(targets.detail.read()) == values(latest_orders(feed))
    assert values(targets.summary.read()) == values(
        filter_valid_rows(summarize(latest_orders(feed)))
    )


def make_large_feed(spark: SparkSession, row_count: int) -> DataFrame:
    """Generate `row_count` events, one per order, distributed over April 1-9."""
    defaults_df = make_feed(spark, make_event(0)).drop(
        "event_id", "order_id", "business_date"
    )
    date_expr = "concat('2026-04-0', 1 + id % 9) AS business_date"
    return (
        spark.range(row_count)
        .selectExpr("id AS event_id", "id AS order_id", date_expr)
        .crossJoin(defaults_df)
    )


@pytest.fixture
def sparse_sample(spark) -> Iterator[None]:
    """Sample 2% of rows so that reading the sample is negligible compared with a full scan."""
    with settings(spark, {TASK_ROWS_SETTING: "30000", MIN_SLICE_ROWS_SETTING: "4000"}):
        yield


@pytest.mark.usefixtures("sparse_sample")
def test_large_summary_scans_once_to_plan_and_once_to_load(spark, tmp_path):
    events = stored(latest_events(make_large_feed(spark, 180_000)), tmp_path / "events")
    summary = SummaryTable(spark, f"{tmp_path}/summary")
    with counting_rows(spark) as metrics:
        Targets(summary=summary).replace_from_events(events, events)
    assert 2 <= metrics["read"] / 180_000 < 2.2
    assert metrics["shuffled"] / 180_000 < 1.1
    assert values(summary.read(), "orders_count", "total_amount") == {
        (20_000, 200_000.0): 9
    }


@pytest.mark.usefixtures("sparse_sample")
def test_large_history_merge_scans_three_times_and_writes_bounded_sorted_files(
    spark, tmp_path
):
    feed = stored(make_large_feed(spark, 180_000), tmp_path / "feed")
    with counting_rows(spark) as metrics:
        EventStore(spark, f"{tmp_path}/events").merge(feed, "history")
    assert 3 <= metrics["read"] / 180_000 < 3.2
    assert metrics["shuffled"] / 180_000 < 1.1
    files = list_parquet_files(tmp_path / "events")
    ids_per_file = sorted(pq.read_table(file)["event_id"].to_pylist() for file in files)
    assert max(map(len, ids_per_file)) <= 35_000
    assert [event_id for ids in ids_per_file for event_id in ids] == list(
        range(180_000)
    )


def test_merge_keeps_latest_version_of_sparse_duplicate_and_null_ids(spark, tmp_path):
    history = [
        row | {"event_id": (row["event_id"] - ROWS // 2) * 10**5} for row in HISTORY
    ]
    history += [row | date_fields(11) for row in history[::5]]
    for event_id, copies in ((None, ROWS), (-(2**63), 3), (2**63 - 1, 3)):
        history += [row | {"event_id": event_id} for row in HISTORY[:copies]]
    feed = make_feed(spark, *history, *history[::9])
    store = EventStore(spark, str(tmp_path))
    store.merge(feed, "history")
    assert values(store.events()) == values(latest_events(feed))


@pytest.mark.parametrize("row_count", [0, 1, 5000])
def test_sampling_counts_every_row_even_if_all_are_null(spark, row_count):
    df = spark.range(row_count).select(lit(None).cast("long").alias("id"))
    sample = KeySample(df, 0.5)
    assert sample.row_count == row_count
    assert sample.keys.count() == pytest.approx(row_count / 2, rel=0.1, abs=1)


def test_retained_sample_detects_hot_key_and_excludes_it_from_range_bounds(spark):
    df = spark.range(ROWS).selectExpr("if(id % 3 = 0, NULL, id) AS id")
    groups = SkewAwareGroups(df, ["id"], keep_sample=True)
    assert (
        groups.thinned(df, lambda hot_df: hot_df.distinct()).count()
        == 2 * ROWS // 3 + 1
    )
    assert min(groups.light_marks()) > (0,)


def test_sampled_range_partitions_are_bounded_and_cover_unsampled_keys(spark):
    date_expr = (
        "if(id < -3000, NULL, date_add(DATE '2026-04-10', int(id DIV 2500))) AS day"
    )
    df = spark.range(-ROWS // 2, ROWS // 2).selectExpr(date_expr, "id * id * id AS id")
    partitioned_df = repartition_by_range(
        df, df.columns, ROWS, KeySample(df, 0.5).marks
    )
    assert "rangepartitioning" not in get_physical_plan(partitioned_df)
    by_partition = partitioned_df.groupBy(spark_partition_id())
    ids_per_partition = sorted(
        ids for _, ids in by_partition.agg(sort_array(collect_list("id"))).collect()
    )
    assert max(map(len, ids_per_partition)) <= 2000
    assert [row_id for ids in ids_per_partition for row_id in ids] == sorted(
        values(df, "id")
    )


def test_large_merges_handle_null_keys_duplicate_ids_and_edge_case_dates(
    spark, tmp_path
):
    hot_key_rows = [row | {"order_id": 7} | date_fields(1) for row in HISTORY[:6000]]
    edge_case_rows = [row | {"event_id": None} for row in HISTORY[:7000]]
    for offset, day in enumerate((None, "", str(date.min), str(date.max))):
        overrides = {"business_date": day, "order_id": None, "source_file": "web-b.csv"}
        edge_case_rows += [row | overrides for row in HISTORY[6000 + offset :: 20]]
    history = [
        *hot_key_rows,
        *HISTORY[6000:],
        *edge_case_rows,
        *hot_key_rows[::2],
        make_event(-1, status=None, amount=None),
    ]
    corrections = [row | date_fields(11) for row in HISTORY[::7]]

    targets = Targets.under(spark, str(tmp_path))
    store = EventStore(spark, f"{tmp_path}/events", targets)
    ingested_rows = []
    for name, batch in (
        ("history", history),
        ("nothing", []),
        ("corrections", corrections),
    ):
        store.merge(make_feed(spark, *batch), name)
        ingested_rows += batch
        assert_targets_match_feed(targets, make_feed(spark, *ingested_rows))
    assert values(store.events()) == values(
        latest_events(make_feed(spark, *ingested_rows))
    )
