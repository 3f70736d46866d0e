"""Tests for table sinks: partition overwrites, merges and failure recovery."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from daybook.operators.consolidate import latest_orders
from daybook.operators.constraints import ConstraintError
from daybook.operators.normalize import typed
from daybook.schema import SUMMARY_SCHEMA
from daybook.sinks.append_only import FeedArchive
from daybook.sinks.event_store import EventStore
from daybook.sinks.ledger import Journal, Ledger
from daybook.sinks.merge_table import MAX_PARTS, MergeTable, bucket_by_id_block
from daybook.sinks.targets import DetailTable, SummaryTable, Targets
from daybook.storage import Folder
from tests.helpers import (
    Outage,
    april,
    row_multiset,
    list_parquet_files,
    make_event,
    fail_once,
    make_feed,
    date_fields,
    make_df,
    values,
)


def make_summary(spark, *keys, amount=1.0):
    return make_df(
        spark, SUMMARY_SCHEMA, [(day, status, 1, 1, amount) for day, status in keys]
    )


def test_detail_round_trip_preserves_values_and_types(spark, tmp_path):
    dates = [None, str(date.min), "1582-10-10", str(date.max)]
    rows = (
        make_event(n, business_date=day, status="", amount=-0.1)
        for n, day in enumerate(dates)
    )
    orders = typed(
        make_feed(spark, *rows, make_event(9, ingested_at="2026-03-08 02:30:00"))
    )
    table = DetailTable(spark, f"{tmp_path}/detail")
    table.replace(orders)
    assert table.read().dtypes == orders.dtypes
    assert values(table.read()) == values(orders)


def test_replace_clears_emptied_partitions_and_preserves_unselected_ones(
    spark, tmp_path
):
    table = DetailTable(spark, str(tmp_path))
    table.replace(
        typed(
            make_feed(
                spark,
                make_event(1, **date_fields(1)),
                make_event(2, **date_fields(2)),
                make_event(3, **date_fields(3)),
            )
        )
    )
    untouched_files = list_parquet_files(tmp_path / "business_date=2026-04-01")

    for _ in range(2):
        incoming_df = typed(
            make_feed(
                spark, make_event(4, **date_fields(1)), make_event(5, **date_fields(2))
            )
        )
        table.replace(incoming_df, [april(2), april(3)])
        assert values(table.read(), "event_id") == row_multiset(1, 5)
    assert list_parquet_files(tmp_path / "business_date=2026-04-01") == untouched_files


def test_empty_partition_is_not_rewritten_until_it_has_rows(spark, tmp_path):
    table = DetailTable(spark, str(tmp_path))
    df = typed(make_feed(spark, make_event(1)))
    table.replace(df)
    table.replace(df.limit(0))
    files = list_parquet_files(tmp_path)
    table.replace(df.limit(0))
    assert list_parquet_files(tmp_path) == files and table.dates() == set()
    table.append(df)
    assert table.dates() == {april(10)}


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    table = DetailTable(spark, f"{tmp_path}/detail")
    table.replace(typed(make_feed(spark, make_event(1))))
    failing_df = table.read().withColumn("amount", expr("amount / (event_id - 1)"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df)
    assert values(table.read(), "amount") == row_multiset(10.0)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        DetailTable(spark, f"{tmp_path}/absent").read()


def test_summary_quarantines_nulls_until_partition_is_reloaded_without_them(
    spark, tmp_path
):
    table = SummaryTable(spark, f"{tmp_path}/summary")
    table.replace(
        make_summary(spark, (april(1), "paid"), (april(1), None), (None, "paid"))
    )
    assert values(table.read(), "business_date", "status") == row_multiset(
        (april(1), "paid")
    )
    assert values(table.read_rejected(), "business_date") == row_multiset(
        april(1), None
    )

    table.replace(make_summary(spark, (april(1), "paid")), [april(1)])
    assert values(table.read_rejected(), "business_date") == row_multiset(None)


def test_rejects_duplicate_key_before_writing(spark, tmp_path):
    table = SummaryTable(spark, f"{tmp_path}/summary")
    table.replace(make_summary(spark, (april(1), "paid")))
    files = list_parquet_files(tmp_path)
    with pytest.raises(ConstraintError):
        table.replace(
            make_summary(spark, (april(1), "paid"), (april(1), "paid"), (None, None))
        )
    assert list_parquet_files(tmp_path) == files


def test_append_is_idempotent_after_failure(spark, tmp_path, monkeypatch):
    archive = FeedArchive(spark, str(tmp_path))
    assert archive.append(make_feed(spark, make_event(1), make_event(1)), "first")

    fail_once(monkeypatch, Ledger, "record")
    batch_df = make_feed(spark, make_event(1), make_event(2, ingested_at=None))
    with pytest.raises(Outage):
        archive.append(batch_df, "second")
    assert archive.append(batch_df, "second")
    assert not archive.append(batch_df, "second")
    assert values(archive.read(), "event_id", "ingestion_date") == {
        (1, april(10)): 3,
        (2, None): 1,
    }


@pytest.mark.parametrize("name", ["", "../up", "a/b", "_hidden"])
def test_ledger_rejects_unsafe_or_hidden_batch_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="not a name"):
        Ledger(spark, str(tmp_path)).record(name)


def test_journal_finds_latest_entry_without_listing_directory(
    spark, tmp_path, monkeypatch
):
    fail_once(monkeypatch, Folder, "names")
    journal = Journal(spark, str(tmp_path))
    assert journal.last() == {}
    for number in range(10):
        journal.append({"number": number})
        assert journal.last() == {"number": number}


class TestMergeTable:
    """Test merges using additive counts, so that a batch applied twice is detectable."""

    SCHEMA = "id long, count long"

    @pytest.fixture
    def table(self, spark, tmp_path):
        def sum_counts(df):
            return df.groupBy("id").agg(F.sum("count").alias("count"))

        schema = StructType.fromDDL(self.SCHEMA)
        bucket = bucket_by_id_block("id", block_bits=4)
        return MergeTable(spark, str(tmp_path), schema, bucket, sum_counts)

    def ones(self, spark, *ids):
        return make_df(spark, self.SCHEMA, [(row_id, 1) for row_id in ids])

    def test_merge_only_appends_files_to_affected_buckets(self, spark, tmp_path, table):
        table.merge(self.ones(spark, 1, 100, None), "a")
        initial_files = list_parquet_files(tmp_path)
        untouched_files = list_parquet_files(tmp_path / "bucket=0")
        table.merge(self.ones(spark, 100, None), "b")
        table.merge(self.ones(spark, 1, 100, None), "a")
        assert values(table.read()) == row_multiset((1, 1), (100, 2), (None, 2))
        assert (
            untouched_files
            and list_parquet_files(tmp_path / "bucket=0") == untouched_files
        )
        assert initial_files < list_parquet_files(tmp_path)

    def test_compacts_small_parts_without_rewriting_large_part(
        self, spark, tmp_path, table
    ):
        table.merge(self.ones(spark, *[1] * 100), "large")
        large_part_files = list_parquet_files(tmp_path)
        for number in range(2 * MAX_PARTS):
            table.merge(self.ones(spark, 1, 2), f"small-{number}")
        assert values(table.read()) == row_multiset(
            (1, 100 + 2 * MAX_PARTS), (2, 2 * MAX_PARTS)
        )
        assert large_part_files < list_parquet_files(tmp_path)
        assert len(list(tmp_path.glob("bucket=0/part=*"))) <= MAX_PARTS + 1

    @pytest.mark.parametrize("stopped_merge", [1, 2, 3])
    def test_retry_after_failure_merges_exactly_once(
        self, spark, monkeypatch, table, stopped_merge
    ):
        def merge_all():
            for name in "abc":
                table.merge(self.ones(spark, 1, 100), name)

        fail_once(monkeypatch, Journal, "append", call=stopped_merge)
        with pytest.raises(Outage):
            merge_all()
        assert set(values(table.read(), "count")) == {stopped_merge - 1} - {0}
        merge_all()
        assert values(table.read()) == row_multiset((1, 3), (100, 3))

    def test_abandoned_merge_is_not_visible(self, spark, monkeypatch, table):
        table.merge(self.ones(spark, 1, 100), "a")
        fail_once(monkeypatch, Ledger, "record")
        with pytest.raises(Outage):
            table.merge(self.ones(spark, 1, 100, 200), "given-up")
        table.merge(self.ones(spark, 2), "b")
        assert values(table.read()) == row_multiset((1, 1), (2, 1), (100, 1))


def test_event_store_upserts_newer_versions_and_reports_merge_actions(spark, tmp_path):
    store = EventStore(spark, str(tmp_path))
    store.merge(
        make_feed(spark, make_event(1), make_event(2), make_event(3), make_event(None)),
        "history",
    )
    stale = make_event(1, **date_fields(9))
    replay = make_event(2)
    newer = make_event(3, **date_fields(11))
    store.merge(
        make_feed(
            spark,
            stale,
            replay,
            newer,
            make_event(4),
            make_event(None, **date_fields(11)),
        ),
        "next",
    )
    assert values(
        store.outcome("next"), "event_id", "business_date", "merge_action"
    ) == row_multiset(
        (1, april(10), "unchanged"),
        (2, april(10), "unchanged"),
        (3, april(11), "updated"),
        (4, april(10), "inserted"),
        (None, april(11), "updated"),
    )


def test_small_batch_writes_only_changes_and_reads_only_affected_buckets(
    spark, tmp_path
):
    history = [
        make_event(day * 10**9 + n, **date_fields(day))
        for day in range(1, 6)
        for n in range(20)
    ]
    targets = Targets(detail=DetailTable(spark, f"{tmp_path}/detail"))
    store = EventStore(spark, f"{tmp_path}/events", targets)
    store.merge(make_feed(spark, *history), "history")
    initial_files = list_parquet_files(tmp_path / "events")
    # Corrupt the four unaffected buckets so that reading any of them fails.
    for file in sorted(
        initial_files, key=lambda path: int(path.parts[-3].removeprefix("bucket="))
    )[:4]:
        file.write_text("made unreadable for this test")

    redated_event = history[-1] | date_fields(6)
    replays = history[-9:-1]
    store.merge(make_feed(spark, redated_event, *replays), "small")
    [new_file] = list_parquet_files(tmp_path / "events") - initial_files
    assert (
        initial_files < list_parquet_files(tmp_path)
        and spark.read.parquet(str(new_file)).count() == 1
    )
    counts_by_date = values(targets.detail.read(), "business_date")
    assert (
        counts_by_date[april(4)],
        counts_by_date[april(5)],
        counts_by_date[april(6)],
    ) == (20, 19, 1)


def test_rejects_invalid_batch_name_before_writing(spark, tmp_path):
    store = EventStore(spark, f"{tmp_path}/events", Targets.under(spark, str(tmp_path)))
    with pytest.raises(ValueError, match="not a name"):
        store.merge(make_feed(spark, make_event(1)), "_mon")
    assert not list(tmp_path.iterdir())
    store.merge(make_feed(spark, make_event(2)), "tuesday")
    assert values(store.events(), "event_id") == row_multiset(2)


def test_rekeying_event_reverts_old_order_to_previous_event_or_deletes_it(
    spark, tmp_path
):
    history = [
        make_event(1, order_id=7, **date_fields(1)),
        make_event(2, order_id=7, **date_fields(1, arriving=2)),
    ]
    history += [make_event(3, **date_fields(3)), make_event(4, **date_fields(4))]
    corrections = [
        make_event(2, order_id=8, **date_fields(10)),
        make_event(3, **date_fields(10)),
    ]
    targets = Targets.under(spark, str(tmp_path))
    store = EventStore(spark, f"{tmp_path}/events", targets)
    store.merge(make_feed(spark, *history), "history")
    untouched_files = list_parquet_files(tmp_path / "detail/business_date=2026-04-04")

    store.merge(make_feed(spark, *corrections), "corrections")
    expected = latest_orders(make_feed(spark, *history, *corrections))
    assert values(targets.detail.read()) == values(expected)
    assert values(targets.summary.read(), "business_date") == row_multiset(
        april(1), april(4), april(10)
    )
    assert (
        list_parquet_files(tmp_path / "detail/business_date=2026-04-04")
        == untouched_files
    )


def test_next_merge_recovers_failed_target_update(spark, tmp_path, monkeypatch):
    targets = Targets(detail=DetailTable(spark, f"{tmp_path}/detail"))
    store = EventStore(spark, f"{tmp_path}/events", targets)
    store.merge(make_feed(spark, make_event(1, **date_fields(1))), "history")
    fail_once(monkeypatch, DetailTable, "replace")
    with pytest.raises(Outage):
        store.merge(make_feed(spark, make_event(1, **date_fields(2))), "monday")
    store.merge(make_feed(spark, make_event(1, **date_fields(3))), "tuesday")
    assert values(targets.detail.read(), "business_date") == row_multiset(april(3))
