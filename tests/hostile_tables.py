"""Generators for small tables with a high rate of edge cases and data quality issues.

All content, including the corrupted text, is synthetic. Values have low cardinality, so ties,
duplicates, rebookings and null keys are common. Event, order, customer and source file each have
one hot key that accounts for about a third of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from daybook import schema

_SCHEMAS = {
    "orders_raw": schema.RAW_FEED_SCHEMA,
    "orders_incoming": schema.RAW_FEED_SCHEMA,
    "batch_lines": schema.BATCH_LINES_SCHEMA,
    "order_messages": schema.MESSAGES_SCHEMA,
    "scheduler_runs": schema.RUN_LOG_SCHEMA,
}

# 02:30 on 8 March 2026 falls in the DST gap of the test session's time zone.
_DAYS = [
    "2026-01-01",
    "2026-02-28",
    "2026-03-08",
    "2026-04-20",
    "2026-04-30",
    "2026-05-01",
]
_DAYS += [f"2026-04-{day:02}" for day in (5, 6, 8, 9, 10, 11, 12)]
_TIMES = [
    "00:00:00",
    "02:00:00",
    "02:30:00",
    "02:40:00",
    "03:10:01",
    "12:00:00",
    "23:59:59",
]
_EDGE_CASE_DAYS = [
    None,
    "",
    " ",
    "2026-02-30",
    "2026-4-9",
    "10.04.2026",
    " 2026-04-10",
    "2026-04-11  ",
]
_EDGE_CASE_DAYS += ["1970-01-01", "0001-01-01", "9999-12-31"]
_EDGE_CASE_TIMES = [
    None,
    "",
    "soon",
    "2026-04-10",
    "2026-04-10T08:00:00",
    "2026-04-10 24:00:00",
]
_EDGE_CASE_TIMES += [" 2026-04-09 02:30:00", "2026-04-11 23:59:59 "]
_EDGE_CASE_STATUSES = [None, "", "PAID", "paid ", "payé", "\U0001f4b0", "ｐaid"]
_EDGE_CASE_AMOUNTS = [
    None,
    float("nan"),
    float("inf"),
    0.0,
    -10.0,
    0.004,
    1.005,
    2500.0,
]
_EDGE_CASE_FILES = [None, "", "-", "shop", "lojá-1.csv", "x" * 2000]


def feed_rows(count: int, seed: int) -> list[dict[str, object]]:
    """Generate `count` raw feed rows, plus a partial file replay and 10% exact duplicates."""
    rng = random.Random(seed)

    def maybe_corrupt(value: object, edge_cases: list[object]) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.12 else value

    def sample_skewed_key(upper_bound: int) -> int:
        return 0 if rng.random() < 0.38 else rng.randrange(-3, upper_bound)

    def generate_row() -> dict[str, object]:
        business_date = rng.choice(_DAYS)
        ingestion_date = rng.choice([business_date, rng.choice(_DAYS)])
        source_id = sample_skewed_key(9)
        return {
            "event_id": maybe_corrupt(
                sample_skewed_key(count), [None, None, 1 << 20, 1 << 42, 1 << 62]
            ),
            "order_id": maybe_corrupt(sample_skewed_key(count // 5), [None]),
            "customer_id": maybe_corrupt(sample_skewed_key(12), [None]),
            "status": maybe_corrupt(
                rng.choice(schema.MAIN_STATUSES), _EDGE_CASE_STATUSES
            ),
            "amount": maybe_corrupt(
                rng.choice([10.0, 10.0, 19.99, 0.1]), _EDGE_CASE_AMOUNTS
            ),
            "business_date": maybe_corrupt(business_date, _EDGE_CASE_DAYS),
            "ingested_at": maybe_corrupt(
                f"{ingestion_date} {rng.choice(_TIMES)}", _EDGE_CASE_TIMES
            ),
            "source_file": maybe_corrupt(
                f"{('web', 'app')[source_id % 2]}-{source_id}.csv", _EDGE_CASE_FILES
            ),
        }

    rows = [generate_row() for _ in range(count)]
    file_rows = [row for row in rows if row["source_file"] == "app-1.csv"]
    replayed_rows = [row | {"source_file": "app-again.csv"} for row in file_rows[1:]]
    return rows + replayed_rows + rng.choices(rows, k=count // 10)


def _generate_batch_lines(seed: int) -> list[dict[str, object]]:
    def to_csv_line(row: dict[str, object]) -> str:
        return ",".join(
            "" if value is None else str(value) for value in list(row.values())[:7]
        )

    texts = [
        ",".join(schema.FEED_COLUMNS[:7]),
        "",
        "  ",
        "# note",
        " # data",
        "1,2",
        ",,,,,,",
    ]
    texts += [
        " 7 ,+8,9223372036854775808, paid ,1e3,2026-04-10 ,x",
        "1,2,3,paid,4,50,2026-04-10,",
    ]
    texts += map(to_csv_line, feed_rows(60, seed))
    lines = [
        {"file_name": f"web-{line_no % 2}.csv", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, start=1)
    ]
    return lines + lines[:12]


def _generate_messages(seed: int) -> list[dict[str, object]]:
    payloads = [
        None,
        "",
        "[]",
        "7",
        '{"event_id": 1',
        '{"a": 1, "a": 2}',
        "{} {}",
        "{}",
    ]
    payloads += [
        '{"event_id": "5", "order_id": [], "customerId": 4, "amount": "2.5", "status": 1}',
        '{"event_id": 9223372036854775808, "amount": 1e2, "origin": {"build": 1}, "ok": true}',
    ]
    payloads += [
        json.dumps(row | {"amount": str(row["amount"])}) for row in feed_rows(120, seed)
    ]
    start = datetime(2026, 1, 1, 2, 30)
    messages = [
        {
            "message_id": i,
            "enqueued_at": start + timedelta(i * 7 % 120),
            "payload": payload,
        }
        for i, payload in enumerate(payloads)
    ]
    return messages + messages[::5]


def _generate_runs(seed: int) -> list[dict[str, object]]:
    rng = random.Random(seed)

    def generate_attempt(attempt_id: int) -> dict[str, object]:
        run_date = rng.choice(_DAYS)
        start = datetime.fromisoformat(run_date) + timedelta(
            hours=rng.choice([12, 24, 26.5, 96])
        )
        return {
            "attempt_id": attempt_id,
            "run_date": date.fromisoformat(run_date),
            "lookback_days": rng.choice([None, -1, 0, 2, 40]),
            "run_type": "scheduled",
            "try_number": 1,
            "started_at": start,
            "ended_at": rng.choice(
                [None, start + timedelta(seconds=0.5), start + timedelta(5)]
            ),
            "run_state": rng.choice(["success", "success", "success", "failed", None]),
        }

    return [generate_attempt(attempt_id) for attempt_id in range(25)]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> Path:
    """Write all five tables to `data_dir`, populated with edge-case data."""
    return _write(
        data_dir,
        orders_raw=feed_rows(900, seed),
        orders_incoming=feed_rows(120, seed + 1),
        batch_lines=_generate_batch_lines(seed),
        order_messages=_generate_messages(seed),
        scheduler_runs=_generate_runs(seed),
    )


def write_empty_tables(data_dir: Path) -> Path:
    """Write all five tables to `data_dir` with no rows."""
    return _write(data_dir)


def _write(data_dir: Path, **rows_by_table: list[dict[str, object]]) -> Path:
    for name, table_schema in _SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(table_schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return data_dir
