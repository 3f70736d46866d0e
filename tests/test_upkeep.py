"""Tests for catalog publishing and partition compaction."""

import math
import uuid

import pytest

from daybook.operators.normalize import typed
from daybook.plans import compaction, daily
from daybook.queries import sql, upkeep
from daybook.queries.dataset import WINDOW
from daybook.schema import FEED_SCHEMA
from daybook.sinks import catalog
from daybook.sinks.partitioned import PartitionedTable, overwrite_partitions
from daybook.sinks.targets import Targets
from tests.helpers import (
    Outage,
    april,
    assert_matches_sql,
    row_multiset,
    list_parquet_files,
    make_event,
    make_feed,
    date_fields,
    values,
)

LATE_ROWS = [
    make_event(day, **date_fields(business_day, arriving=day))
    for business_day in (1, 2, 9)
    for day in (9, 10, 11)
]


def test_publish_registers_only_non_empty_partitions(spark, tmp_path):
    root = f"{tmp_path}/it's here"
    database = f"orders_{uuid.uuid4().hex}"
    targets = Targets.under(spark, root)
    daily.rebuild(
        make_feed(
            spark, make_event(1, **date_fields(1)), make_event(2, business_date=None)
        ),
        targets,
    )
    detail, summary = catalog.publish(spark, root, database)
    assert values(detail.row_counts()) == row_multiset((april(1), 1), (None, 1))

    daily.rebuild(
        make_feed(
            spark, make_event(1, **date_fields(2)), make_event(2, **date_fields(2))
        ),
        targets,
    )
    files = list_parquet_files(tmp_path)
    for _ in range(2):
        catalog.publish(spark, root, database)
        assert values(detail.row_counts()) == row_multiset((april(2), 2))
        assert values(summary.row_counts()) == row_multiset((april(2), 1))
    assert values(
        spark.table(f"{database}.orders_analytics"), "total_amount"
    ) == row_multiset(20.0)
    assert list_parquet_files(tmp_path) == files


@pytest.fixture
def fragmented(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), FEED_SCHEMA)
    compaction.append_by_ingestion_date(make_feed(spark, *LATE_ROWS, *LATE_ROWS), table)
    return table


def test_compaction_is_idempotent_and_skips_recent_partitions(tmp_path, fragmented):
    original_rows = values(fragmented.read())
    recent_files = list_parquet_files(tmp_path / "business_date=2026-04-09")
    assert len(list_parquet_files(tmp_path)) == 9

    assert compaction.compact(fragmented, before=april(9)) == [april(1), april(2)]
    files = list_parquet_files(tmp_path)
    assert (
        len(files) == 5
        and recent_files <= files
        and values(fragmented.read()) == original_rows
    )
    assert compaction.compact(fragmented, before=april(9)) == []
    assert list_parquet_files(tmp_path) == files


def test_compaction_retry_restores_lost_rows_exactly_once(
    spark, monkeypatch, fragmented
):
    def fail_after_partial_write(df, path, partition_by):
        overwrite_partitions(df.distinct().filter("event_id = 9"), path, partition_by)
        raise Outage

    original_rows = values(fragmented.read())
    appended_df = typed(make_feed(spark, make_event(99, **date_fields(1))))
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(compaction, "overwrite_partitions", fail_after_partial_write)
        compaction.compact(fragmented, before=april(9))
    fragmented.append(appended_df)

    compaction.compact(fragmented, before=april(9))
    assert values(fragmented.read()) == original_rows + values(appended_df)


def test_compaction_query_preserves_all_rows(spark, hostile_dir, empty_dir):
    expected_sql = f"""{sql.WITH_FEED}
        SELECT business_date, coalesce(business_date < DATE '{WINDOW.first}', false) AS compacted,
            count(*) AS row_count, count(DISTINCT event_id) AS event_count,
            {sql.total()} AS total_amount
        FROM feed GROUP BY ALL"""
    for data_dir in (hostile_dir, empty_dir):
        report_df = upkeep.partition_compaction(spark, str(data_dir))
        assert_matches_sql(
            report_df.drop("files_before", "files_after"), expected_sql, data_dir
        )
        for partition in report_df.collect():
            target_file_count = math.ceil(
                partition.row_count / compaction.ROWS_PER_FILE
            )
            assert partition.files_after == (
                target_file_count if partition.compacted else partition.files_before
            )
