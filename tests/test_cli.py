"""Test each CLI command end to end, from argument parsing to output tables."""

import uuid

import pytest
from pyspark.errors import AnalysisException

from daybook.cli import main
from daybook.databases.sqlite import SqliteDatabase
from daybook.schema import SchemaMismatchError
from daybook.sinks.database import DatabaseSummaryTable
from daybook.sources.database import FEED_TABLE
from tests.helpers import (
    april,
    row_multiset,
    list_parquet_files,
    make_event,
    make_feed,
    date_fields,
    values,
)

ROWS = [
    make_event(1, **date_fields(1)),
    make_event(2, **date_fields(1, arriving=10)),
    make_event(3, **date_fields(11)),
    make_event(4, **date_fields(2)),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `~` to a temporary directory containing the `feed` table."""
    make_feed(spark, *ROWS).write.parquet(f"{tmp_path}/feed")
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda table, *columns: values(
        spark.read.parquet(f"{tmp_path}/{table}"), *columns
    )


@pytest.mark.parametrize(
    ("line", "orders_by_day"),
    [
        ("run --feed ~/feed --date 2026-04-11", {1: 2, 11: 1}),
        ("run --feed ~/feed --date 2026-04-11 --window-only", {1: 1, 11: 1}),
        ("run --feed ~/feed --date 2026-04-11 --lookback 0", {11: 1}),
        ("rebuild --feed ~/feed", {1: 2, 2: 1, 11: 1}),
        ("catch-up --feed ~/feed --first 2026-04-01 --last 2026-04-02", {1: 1, 2: 1}),
        ("merge --feed ~/feed --delivery history", {1: 2, 2: 1, 11: 1}),
        ("stream summary --inbox ~/feed", {1: 2, 2: 1, 11: 1}),
    ],
)
def test_load_commands_write_expected_summary(run, stored, line, orders_by_day):
    run(f"{line} --root ~")
    expected = row_multiset(
        *((april(day), orders) for day, orders in orders_by_day.items())
    )
    assert stored("summary", "business_date", "orders_count") == expected


def test_resume_reads_run_log(run, stored, hostile_dir):
    run(f"resume --feed ~/feed --run-log {hostile_dir}/scheduler_runs.parquet --root ~")
    assert (april(1), 2) in stored("summary", "business_date", "orders_count")


@pytest.mark.parametrize(
    ("line", "late_orders"),
    [
        ("run-from-db --date 2026-04-11", 2),
        ("run-from-db --date 2026-04-11 --window-only", 1),
        ("catch-up --first 2026-04-10 --last 2026-04-11", 2),
    ],
)
def test_database_runs_recompute_late_dates_unless_window_only(
    spark, tmp_path, run, line, late_orders
):
    SqliteDatabase(spark, f"{tmp_path}/source.db").create_from(
        make_feed(spark, *ROWS), FEED_TABLE
    )
    for command in ("rebuild", line):
        run(f"{command} --source-db ~/source.db --summary-db ~/target.db --root ~")
    summary = DatabaseSummaryTable(
        SqliteDatabase(spark, f"{tmp_path}/target.db")
    ).read()
    expected = row_multiset((april(1), late_orders), (april(2), 1), (april(11), 1))
    assert values(summary, "business_date", "orders_count") == expected


def test_validate_runs_all_checks_on_stored_detail_and_prints_all_dates(
    spark, tmp_path, run, stored, capsys
):
    days = [f"2026-{month:02}-{day:02}" for month in (1, 2) for day in range(1, 19)]
    rows = (make_event(n, order_id=1, business_date=day) for n, day in enumerate(days))
    make_feed(spark, *rows).write.parquet(f"{tmp_path}/long")
    run("rebuild --feed ~/long --root ~")
    run("validate --detail ~/detail")
    assert "|2026-02-18|        1|" in capsys.readouterr().out

    run("validate --detail ~/detail --out ~/report")
    assert len(stored("report", "check_name")) == 10
    assert ("distinct", "keys", 36) in stored(
        "report", "check_name", "item", "row_count"
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run("validate --detail ~/absent")
    with pytest.raises(SchemaMismatchError):
        run("validate --detail ~/summary")


def test_compact_and_publish(spark, tmp_path, run):
    run("rebuild --feed ~/feed --root ~")
    writer = spark.read.parquet(f"{tmp_path}/detail").write.partitionBy("business_date")
    writer.mode("append").parquet(f"{tmp_path}/detail")
    run("compact --detail ~/detail --before 2026-04-09")
    assert len(list_parquet_files(tmp_path / "detail")) == 4

    database = f"orders_{uuid.uuid4().hex}"
    run(f"publish --root ~ --database {database}")
    assert spark.table(f"{database}.latest_orders").count() == 8


def test_reconcile_fails_on_partial_aggregate_until_recomputed(run):
    run("rebuild --feed ~/feed --root ~")
    run("run --feed ~/feed --root ~ --date 2026-04-11 --window-only")
    with pytest.raises(SystemExit, match="disagree on 1 keys"):
        run("reconcile --root ~")
    run("run --feed ~/feed --root ~ --date 2026-04-11")
    run("reconcile --root ~")


def test_archive_is_idempotent_and_readable_as_feed(run, stored):
    for _ in range(2):
        run("archive --feed ~/feed --delivery monday --root ~")
    assert stored("archive", "event_id") == row_multiset(1, 2, 3, 4)
    run("run --feed ~/archive --date 2026-04-11 --root ~")
    assert stored("detail", "event_id") == row_multiset(1, 2, 3)


def test_load_files_reads_text_files(tmp_path, run, stored):
    (tmp_path / "files").mkdir()
    # Synthetic file with a truncated last line.
    (tmp_path / "files/web.csv").write_text(
        "# today\n1,2,3,paid,4.5,2026-04-10,\ncut\n"
    )
    run("load-files --files ~/files --root ~/source")
    assert stored("source/feed", "source_file", "line_no", "amount") == row_multiset(
        ("web.csv", 2, 4.5)
    )
    assert stored("source/malformed") == row_multiset(("web.csv", 3, "cut"))


def test_backfill_writes_a_summary_per_run(run, stored):
    run("backfill --feed ~/feed --first 2026-04-04 --last 2026-04-10 --out ~/runs")
    expected = row_multiset((april(4), april(2)), (april(10), april(1)))
    assert stored("runs", "run_date", "business_date") == expected


def test_query_prints_result(run, hostile_dir, capsys):
    run(f"query date_range --data {hostile_dir}")
    assert "9999-12-31" in capsys.readouterr().out


def test_invalid_date_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--feed", "f", "--root", "r", "--date", "2026-02-30"])
    assert "2026-02-30" in capsys.readouterr().err
