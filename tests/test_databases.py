"""Test database sources and sinks with SQLite and, over JDBC, the embedded Derby bundled with Spark."""

import sqlite3
import uuid
from contextlib import closing

import pytest
from pyspark.sql.functions import spark_partition_id

from daybook.databases.jdbc import JdbcDatabase
from daybook.databases.sqlite import SqliteDatabase
from daybook.dates import DateRange
from daybook.operators.constraints import ConstraintError
from daybook.operators.extract import extract_window
from daybook.schema import RAW_FEED_SCHEMA, SUMMARY_SCHEMA, SchemaMismatchError
from daybook.sinks.database import DatabaseSummaryTable
from daybook.sources.database import FEED_TABLE, read_window
from tests.helpers import (
    april,
    row_multiset,
    make_event,
    make_feed,
    date_fields,
    make_df,
    values,
)
from tests.hostile_tables import feed_rows

WINDOW = DateRange.lookback(april(11))


@pytest.fixture(params=["sqlite", "jdbc"])
def database(request, spark, tmp_path):
    if request.param == "sqlite":
        return SqliteDatabase(spark, f"{tmp_path}/a file.db")
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{tmp_path}/derby.log"
    )
    return JdbcDatabase(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3
    )


def make_summary(spark, *rows):
    summary_rows = [(april(day), status, 1, 1, total) for day, status, total in rows]
    return make_df(spark, SUMMARY_SCHEMA, summary_rows)


@pytest.fixture
def summary(spark, database):
    table = DatabaseSummaryTable(database)
    table.replace(
        make_summary(spark, (1, "paid", 1.0), (1, "open", 1.0), (10, "open", 1.0))
    )
    return table


def test_read_window_is_partitioned_and_matches_extract_window(spark, database):
    feed = make_feed(spark, *(row | {"amount": 1.5} for row in feed_rows(200, seed=3)))
    database.create_from(feed, FEED_TABLE)
    window_df = read_window(database, WINDOW)
    assert values(window_df) == values(extract_window(feed, WINDOW))
    assert window_df.rdd.getNumPartitions() > 1


def test_read_window_balances_partitions_for_table_in_ingestion_order(spark, database):
    rows = [make_event(6 * i, **date_fields(1 + i // 60)) for i in range(660)]
    database.create_from(
        make_feed(spark, *rows, make_event(10**15)).coalesce(1), FEED_TABLE
    )
    window_df = read_window(database, WINDOW)
    partition_sizes = values(window_df.select(spark_partition_id()))
    assert partition_sizes.total() == 181 and len(partition_sizes) > 1
    assert max(partition_sizes.values()) <= 1.2 * 181 / window_df.rdd.getNumPartitions()


def test_long_status_is_rejected_or_stored_without_truncation(spark, database, summary):
    df = make_summary(spark, (11, "x" * 4001, 1.0))
    if database.max_key_length:
        with pytest.raises(ConstraintError, match="longer"):
            summary.upsert(df, WINDOW.days())
        assert summary.read().count() == 3
    else:
        summary.upsert(df, WINDOW.days())
        assert "x" * 4001 in values(summary.read(), "status")


def test_missing_column_raises_schema_mismatch(spark, database):
    database.create_from(make_feed(spark, make_event(1)).drop("amount"), FEED_TABLE)
    with pytest.raises(SchemaMismatchError, match="amount"):
        read_window(database, WINDOW)


def test_replace_changes_only_the_given_dates(spark, summary):
    summary.replace(
        make_summary(spark, (1, "paid", 2.0), (11, "paid", 2.0)), WINDOW.days()
    )
    expected = make_summary(
        spark, (1, "paid", 1.0), (1, "open", 1.0), (11, "paid", 2.0)
    )
    assert values(summary.read()) == values(expected)


def test_upsert_also_updates_matching_keys_outside_window(spark, summary):
    summary.upsert(
        make_summary(spark, (1, "paid", 2.0), (11, "paid", 2.0)), WINDOW.days()
    )
    expected = make_summary(
        spark, (1, "paid", 2.0), (1, "open", 1.0), (11, "paid", 2.0)
    )
    assert values(summary.read()) == values(expected)


@pytest.mark.parametrize(
    "bad_row", [(11, "paid", 3.0), (11, None, 3.0), (11, "open", None)]
)
def test_constraint_violation_rolls_back_insert_and_delete(spark, summary, bad_row):
    before = values(summary.read())
    with pytest.raises(ConstraintError):
        summary.replace(make_summary(spark, (11, "paid", 2.0), bad_row), WINDOW.days())
    assert values(summary.read()) == before


def test_sqlite_read_tolerates_type_mismatches(spark, tmp_path):
    with closing(sqlite3.connect(tmp_path / "source.db")) as connection, connection:
        connection.execute(
            f"CREATE TABLE feed ({', '.join(RAW_FEED_SCHEMA.names)}, extra)"
        )
        # Synthetic row with numbers in text columns and text in numeric columns.
        connection.execute(
            "INSERT INTO feed VALUES (1, 'x', 2.5, 7, 8, NULL, NULL, '', 0)"
        )
    df = SqliteDatabase(spark, f"{tmp_path}/source.db").read("feed", RAW_FEED_SCHEMA)
    assert values(df) == row_multiset((1, None, None, "7", 8.0, None, None, ""))


def write_numbered_file(path, row_ids):
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute("CREATE TABLE numbers (id INTEGER PRIMARY KEY)")
        connection.executemany("INSERT INTO numbers VALUES (?)", ([n] for n in row_ids))
    return str(path)


def test_sqlite_plans_read_without_full_table_scan(spark, tmp_path, monkeypatch):
    row_count = 200_000
    vm_steps = []
    original_connect = sqlite3.connect
    path = write_numbered_file(tmp_path / "source.db", range(row_count))

    def counting_connect(*args, **kwargs):
        connection = original_connect(*args, **kwargs)
        connection.set_progress_handler(lambda: vm_steps.append(1), 1)
        return connection

    monkeypatch.setattr(sqlite3, "connect", counting_connect)
    df = SqliteDatabase(spark, path).read("numbers", spark.range(0).schema)
    assert 0 < sum(vm_steps) < row_count
    assert df.selectExpr("count(*)", "count(DISTINCT id)").first() == (
        row_count,
        row_count,
    )


@pytest.mark.parametrize(
    "row_ids", [[], [7], [-(2**63), *range(-5000, 5000, 2), 2**63 - 1]]
)
def test_sqlite_reads_each_row_once_in_balanced_partitions_with_sparse_ids(
    spark, tmp_path, row_ids
):
    path = write_numbered_file(tmp_path / "source.db", row_ids)
    df = SqliteDatabase(spark, path).read("numbers", spark.range(0).schema)
    assert sorted(row.id for row in df.collect()) == row_ids
    rows_per_partition = len(row_ids) / spark.sparkContext.defaultParallelism
    assert all(
        n <= 1.2 * rows_per_partition + 1
        for n in values(df.select(spark_partition_id())).values()
    )


def test_sqlite_rejects_missing_file_and_non_local_path(spark, tmp_path):
    with pytest.raises(sqlite3.OperationalError):
        read_window(SqliteDatabase(spark, f"{tmp_path}/absent.db"), WINDOW)
    with pytest.raises(ValueError, match="mounted"):
        SqliteDatabase(spark, "hdfs://cluster/source.db")
