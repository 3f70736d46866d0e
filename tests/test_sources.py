"""Tests for table, batch file and message sources. Corrupt lines and payloads are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from daybook.operators.normalize import typed
from daybook.plans.source_setup import load_batch_files
from daybook.reports.quality import detect_schema_drift
from daybook.schema import (
    BATCH_LINES_SCHEMA,
    FEED_COLUMNS,
    MESSAGES_SCHEMA,
    SchemaMismatchError,
)
from daybook.sources import batch_files, tables
from daybook.sources.messages import decode
from daybook.streaming.landing import MessageLanding
from daybook.streaming.orders import EventDedup, LiveDetail
from daybook.streaming.payments import PaymentTimeouts
from tests.helpers import (
    april,
    row_multiset,
    list_parquet_files,
    make_event,
    make_feed,
    settings,
    make_df,
    values,
)

NOON = datetime(2026, 4, 10, 12)
LINES = [
    "event_id,order_id,customer_id,status,amount,business_date,ingested_at",
    " 1 ,2,, Paid ,3.50,2026-04-10,2026-04-10 12:00:00",
    "# a comment, with, commas",
    "2,two,3,,4,2026-02-30,",
    "3,4,5,paid,6,50,2026-04-10,2026-04-10 12:00:00",
    "",
]


@pytest.fixture
def lines(spark):
    numbered_lines = [
        ("a.csv", line_no, text) for line_no, text in enumerate(LINES, start=1)
    ]
    return make_df(spark, BATCH_LINES_SCHEMA, numbered_lines * 2)


@pytest.mark.parametrize(
    "change",
    [
        lambda feed: feed.drop("amount"),
        lambda feed: feed.withColumn("extra", lit(1)),
        lambda feed: feed.withColumn("order_id", lit("1")),
    ],
    ids=["missing", "unexpected", "retyped"],
)
def test_rejects_feed_with_schema_mismatch(spark, tmp_path, change):
    change(make_feed(spark, make_event(1))).write.parquet(f"{tmp_path}/feed")
    with pytest.raises(SchemaMismatchError):
        tables.read_feed(spark, f"{tmp_path}/feed")


SCHEMA_VIOLATIONS = {
    "renamed": lambda feed: feed.withColumnRenamed("event_id", "eventId"),
    "missing": lambda feed: feed.drop("ingested_at"),
    "missing double": lambda feed: feed.drop("amount"),
    "retyped": lambda feed: feed.withColumn("order_id", lit("1")),
}


@pytest.mark.parametrize("fault", SCHEMA_VIOLATIONS)
@pytest.mark.parametrize("form", [typed, lambda feed: feed], ids=["typed", "raw"])
def test_rejects_feed_when_one_file_has_schema_mismatch(spark, tmp_path, form, fault):
    feed = form(make_feed(spark, make_event(1), dict.fromkeys(FEED_COLUMNS)))
    feed.write.parquet(f"{tmp_path}/feed")
    assert values(tables.read_any_feed(spark, f"{tmp_path}/feed")) == values(feed)
    SCHEMA_VIOLATIONS[fault](feed).write.mode("append").parquet(f"{tmp_path}/feed")
    with pytest.raises(SchemaMismatchError):
        tables.read_any_feed(spark, f"{tmp_path}/feed")


@pytest.mark.parametrize("fault", SCHEMA_VIOLATIONS)
@pytest.mark.parametrize("job_type", [EventDedup, PaymentTimeouts])
def test_stream_writes_nothing_for_batch_with_schema_mismatch(
    spark, tmp_path, job_type, fault
):
    feed = make_feed(spark, make_event(1), make_event(2))
    for df in (feed, SCHEMA_VIOLATIONS[fault](feed)):
        df.write.mode("append").parquet(f"{tmp_path}/inbox")
    with pytest.raises(SchemaMismatchError):
        job_type(spark, f"{tmp_path}/job").drain(f"{tmp_path}/inbox")
    assert not list_parquet_files(tmp_path / "job")


def test_read_feed_ignores_column_order(spark, tmp_path):
    feed = make_feed(spark, make_event(1))
    feed.select(*reversed(FEED_COLUMNS)).write.parquet(f"{tmp_path}/feed")
    assert values(tables.read_feed(spark, f"{tmp_path}/feed")) == values(feed)


def test_load_is_idempotent_and_quarantines_malformed_lines(spark, tmp_path, lines):
    for _ in range(2):
        table = load_batch_files(lines, f"{tmp_path}/feed", f"{tmp_path}/malformed")
    assert values(table) == row_multiset(
        (1, 2, None, " Paid ", 3.5, april(10), NOON, "a.csv", 2),
        (2, None, 3, None, 4.0, None, None, "a.csv", 4),
    )
    assert values(spark.read.parquet(f"{tmp_path}/malformed")) == row_multiset(
        ("a.csv", 5, LINES[4])
    )


def test_load_does_not_overwrite_unrelated_data(spark, tmp_path, lines):
    make_feed(spark, make_event(1)).write.parquet(f"{tmp_path}/other")
    files = list_parquet_files(tmp_path)
    for wrong_path in (f"{tmp_path}/other", str(tmp_path)):
        with pytest.raises(ValueError):
            load_batch_files(lines, wrong_path, f"{tmp_path}/malformed")
    assert list_parquet_files(tmp_path) == files


def test_parse_errors_include_line_number_and_field(lines):
    assert values(
        batch_files.find_line_errors(lines), "line_no", "problem", "bad_text"
    ) == row_multiset(
        (4, "order_id", "two"),
        (4, "business_date", "2026-02-30"),
        (5, "field_count", LINES[4]),
    )


def test_preserves_line_numbers_across_file_splits(spark, tmp_path):
    files = {"a.csv": [f"line {n}" * (n % 4) for n in range(1, 300)], "b.csv": ["only"]}
    for name, file_lines in files.items():
        (tmp_path / name).write_text("\n".join(file_lines))
    expected = [
        (name, *line) for name in files for line in enumerate(files[name], start=1)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert values(batch_files.read_lines(spark, str(tmp_path))) == row_multiset(
            *expected
        )


def decode_payloads(spark, payloads):
    messages = make_df(
        spark, MESSAGES_SCHEMA, [(1, NOON, payload) for payload in payloads]
    )
    return decode(messages)


def test_payload_must_be_single_json_object_with_unique_keys(spark):
    invalid_payloads = [
        None,
        "",
        "null",
        "[{}]",
        '{"a": 1',
        "{} x",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid_payloads += ['{"event_id": 1, "event_id": 1}']
    expected = dict.fromkeys(invalid_payloads, True) | {
        "{}": False,
        ' \n{"a": [1]} ': False,
    }
    messages = decode_payloads(spark, expected)
    assert dict(messages.select("payload", "dead_letter").collect()) == expected
    assert set(values(messages, *FEED_COLUMNS)) == {(None,) * 8}


def test_parses_fields_independently_and_accepts_quoted_numbers(spark):
    payloads = [
        '{"event_id": "1", "order_id": 2.5, "Customer_id": 3, "status": 4, "amount": "5.5"}',
        '{"event_id": 2, "order_id": [2], "status": "4", "amount": 1e2, "business_date": 20260410}',
        '{"event_id": 3, "order_id": " 2", "amount": 1e999, "business_date": "2026-04-10 "}',
    ]
    assert values(decode_payloads(spark, payloads), *FEED_COLUMNS[:6]) == row_multiset(
        (1, None, None, None, 5.5, None),
        (2, None, None, "4", 100.0, None),
        (3, None, None, None, None, april(10)),
    )


def test_unknown_fields_do_not_invalidate_message(spark, tmp_path):
    edge_cases = ["9" * 5000, '{"a": 1, "a": 2}', "[" * 1100 + "]" * 1100]
    payloads = [
        f'{{"event_id": {n}, "order_id": {n}, "status": "é", "source_file": 7, "note": {value}}}'
        for n, value in enumerate(edge_cases)
    ]
    payloads += [
        f'{{"event_id": 8, "event_id": 8, "note": {edge_cases[1]}}}',
        f"{payloads[1]} {{}}",
    ]
    messages = make_df(
        spark, MESSAGES_SCHEMA, [(n, NOON, text) for n, text in enumerate(payloads)]
    )
    messages.write.parquet(f"{tmp_path}/inbox")
    landing_job = MessageLanding(spark, f"{tmp_path}/a")
    detail_job = LiveDetail(spark, f"{tmp_path}/b")
    for job in (landing_job, detail_job):
        job.drain(f"{tmp_path}/inbox")

    expected = row_multiset(*((n, "é", None) for n in range(3)))
    assert values(detail_job.result(), "event_id", "status", "source_file") == expected
    assert values(landing_job.result(), "event_id") == row_multiset(0, 1, 2, None, None)
    drift_df = detect_schema_drift(messages).filter("field_name = 'note'")
    assert values(drift_df, "json_type", "messages") == row_multiset(
        ("number", 1), ("object", 1), ("array", 1)
    )
