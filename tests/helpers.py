"""Test data builders and order-insensitive result assertions."""

import itertools
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from daybook.schema import RAW_FEED_SCHEMA


def april(day: int) -> date:
    """Return a date in April 2026, the month used by most tests."""
    return date(2026, 4, day)


def make_event(event_id: int | None, **overrides: object) -> dict[str, object]:
    """Build a raw feed row. By default it has its own order, paid and ingested on 10 April."""
    defaults = {
        "event_id": event_id,
        "order_id": event_id,
        "customer_id": 1,
        "status": "paid",
        "amount": 10.0,
        "business_date": "2026-04-10",
        "ingested_at": "2026-04-10 12:00:00",
        "source_file": "web-a.csv",
    }
    return defaults | overrides


def date_fields(day: int, arriving: int | None = None) -> dict[str, str]:
    """Return `make_event` overrides for April `day`, ingested at noon on `arriving` or `day`."""
    return {
        "business_date": str(april(day)),
        "ingested_at": f"{april(arriving or day)} 12:00:00",
    }


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from tuples via Arrow, so jobs need no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_feed(spark: SparkSession, *events: Mapping[str, object]) -> DataFrame:
    """Build a raw feed DataFrame from the given events."""
    return make_df(
        spark,
        RAW_FEED_SCHEMA,
        ([row[name] for name in RAW_FEED_SCHEMA.names] for row in events),
    )


def values(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, or of scalars if exactly one column is given."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(columns) == 1 else tuple(row) for row in rows)


def row_multiset(*rows: object) -> Counter:
    """Build a multiset of expected rows to compare with the result of `values`."""
    return Counter(rows)


def assert_table(df: DataFrame, schema: str, *rows: tuple) -> None:
    """Assert that column names, order and types match `schema` and the data equals `rows`."""
    assert df.schema.simpleString() == StructType.fromDDL(schema).simpleString()
    assert values(df) == row_multiset(*rows)


def list_parquet_files(directory: Path) -> set[Path]:
    """List Parquet files recursively. Spark generates new file names on every write."""
    return set(directory.rglob("*.parquet"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Outage(Exception):
    """A simulated failure injected by a test."""


def fail_once(
    monkeypatch: pytest.MonkeyPatch, target: type, method: str, call: int = 1
) -> None:
    """Patch a method to raise `Outage` instead of running on the nth call (default: the next)."""
    original = getattr(target, method)
    call_counter = itertools.count(1)

    def flaky_method(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise Outage
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method, flaky_method)


def run_sql(sql: str, data_dir: Path) -> list[dict[str, object]]:
    """Run a DuckDB query over the tables in `data_dir` and return the rows as dicts."""
    return _run_sql_to_arrow(sql, data_dir).to_pylist()


def _run_sql_to_arrow(sql: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in data_dir.glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that schema and rows match the SQL result, with doubles to 12 significant digits."""
    result = _run_sql_to_arrow(sql, data_dir)
    sql_schema = from_arrow_schema(
        result.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert (
        df.schema.simpleString() == sql_schema
    ), f"{df.schema.simpleString()}\n{sql_schema}"
    actual = _normalize_rows(row.asDict() for row in df.collect())
    expected = _normalize_rows(result.to_pylist())
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not (
        extra or missing
    ), f"{data_dir}\nsurplus: {extra[:3]}\nmissing: {missing[:3]}"


def _normalize_rows(rows: Iterable[Mapping[str, object]]) -> Counter:
    def round_float(value: object) -> object:
        return float(f"{value:.12g}") if isinstance(value, float) else value

    return Counter(
        tuple((name, round_float(row[name])) for name in sorted(row)) for row in rows
    )
