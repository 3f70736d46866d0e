"""Tests for approximate aggregates and sampling, compared with exact results computed in Python."""

import statistics
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from daybook.operators.normalize import typed
from daybook.queries import dataset
from daybook.queries import estimates as queries
from daybook.reports import estimates
from daybook.reports.sampling import draw_audit_sample
from daybook.schema import FEED_COLUMNS
from tests.helpers import values


@pytest.fixture(scope="module", params=["sample", "hostile", "empty"])
def data_dir(request, data_root, hostile_dir, empty_dir):
    data_dirs = {
        "sample": data_root / "sf0.01",
        "hostile": hostile_dir,
        "empty": empty_dir,
    }
    return str(data_dirs[request.param])


@pytest.fixture(scope="module")
def feed(spark, data_dir):
    return typed(dataset.feed(spark, data_dir)).collect()


@pytest.fixture(scope="module")
def detail(spark, data_dir):
    return dataset.detail(spark, data_dir).collect()


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def distinct(rows, column):
    return len({row[column] for row in rows} - {None})


def assert_quantiles(quantiles_df, groups):
    assert values(quantiles_df, quantiles_df.columns[0], "pct") == Counter(
        (key, pct) for key in groups for pct in estimates.PERCENTILES
    )
    for key, pct, row_count, estimate in quantiles_df.collect():
        exact = groups[key]
        assert row_count == len(exact) and estimate in exact
        assert sum(value <= estimate for value in exact) >= (pct - 0.5) / 100 * len(
            exact
        )
        assert sum(value < estimate for value in exact) <= (pct + 0.5) / 100 * len(
            exact
        )


def test_daily_customers(spark, data_dir, detail):
    groups = group_by_key(((row.business_date, row.status), row) for row in detail)
    expected = Counter(
        (*key, distinct(rows, "order_id"), distinct(rows, "customer_id"))
        for key, rows in groups.items()
        if None not in key
    )
    assert values(queries.approx_daily_customers(spark, data_dir)) == expected


def test_period_customers(spark, data_dir, detail):
    def get_periods(day):
        monday = day - timedelta(days=day.weekday())
        return [
            ("day", day),
            ("week", monday),
            ("month", day.replace(day=1)),
            ("all", None),
        ]

    valid_rows = (
        row for row in detail if row.business_date and row.customer_id is not None
    )
    groups = group_by_key(
        (period, row) for row in valid_rows for period in get_periods(row.business_date)
    )
    expected = Counter(
        (*period, distinct(rows, "business_date"), distinct(rows, "customer_id"))
        for period, rows in groups.items()
    )
    assert values(queries.approx_period_customers(spark, data_dir)) == expected


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    detail_df = spark.range(600_000).selectExpr(
        "DATE '2026-04-06' + int(id % 2) AS business_date", "id DIV 3 AS customer_id"
    )
    sketches_df = estimates.build_customer_sketches(detail_df)
    assert sketches_df.select(F.max(length("digest"))).first()[0] < 70_000
    for row in estimates.estimate_period_customers(sketches_df).collect():
        assert row.approx_customers == pytest.approx(200_000, rel=0.04)


def test_lag_quantiles(spark, data_dir, feed):
    def get_lag_seconds(row):
        return (
            row.ingested_at - datetime.combine(row.business_date, time())
        ).total_seconds()

    dated_rows = (row for row in feed if row.business_date and row.ingested_at)
    groups = group_by_key(
        (row.source_file and row.source_file.split("-")[0], get_lag_seconds(row))
        for row in dated_rows
    )
    assert_quantiles(queries.approx_lag_quantiles(spark, data_dir), groups)


def test_amount_quantiles(spark, data_dir, detail):
    paid_rows = (
        row for row in detail if row.status == "paid" and row.amount is not None
    )
    groups = group_by_key(
        (row.business_date, row.amount) for row in paid_rows if row.business_date
    )
    assert_quantiles(queries.approx_amount_quantiles(spark, data_dir), groups)


def test_heavy_hitter_keys(spark, data_dir, feed):
    columns = ("event_id", "order_id", "customer_id")
    exact = Counter(
        (name, row[name]) for row in feed for name in columns if row[name] is not None
    )
    rows = queries.heavy_feed_keys(spark, data_dir).collect()
    approx_counts = {(row.key_column, row.key_value): row.approx_rows for row in rows}
    assert len(approx_counts) == len(rows) and all(
        row.total_rows == len(feed) for row in rows
    )
    assert {key for key, count in exact.items() if count >= 0.002 * len(feed)} <= set(
        approx_counts
    )
    for key, estimate in approx_counts.items():
        assert exact[key] >= 0.001 * len(feed)
        assert abs(estimate - exact[key]) <= 0.001 * len(feed)


def test_audit_sample_takes_up_to_twenty_rows_per_group_regardless_of_order(
    spark, data_dir, detail
):
    sample_df = draw_audit_sample(dataset.detail(spark, data_dir))
    group_sizes = Counter((row.business_date, row.status) for row in detail)
    expected = {(*key, size): min(size, 20) for key, size in group_sizes.items()}
    assert values(sample_df, "business_date", "status", "group_rows") == expected
    assert values(sample_df, *FEED_COLUMNS) <= Counter(map(tuple, detail))
    assert values(
        draw_audit_sample(dataset.detail(spark, data_dir).repartition(7))
    ) == values(sample_df)


def test_audit_sample_is_not_biased_by_order_id(spark, data_root):
    detail_df = dataset.detail(spark, str(data_root / "sf0.01")).filter(
        "order_id IS NOT NULL"
    )
    groups = group_by_key(
        ((row.business_date, row.status), row.order_id) for row in detail_df.collect()
    )
    medians = {key: statistics.median(ids) for key, ids in groups.items()}
    sampled_rows = draw_audit_sample(detail_df).filter("group_rows > 40").collect()
    below_median = [
        row.order_id < medians[row.business_date, row.status] for row in sampled_rows
    ]
    assert len(below_median) > 1000 and 0.45 < statistics.mean(below_median) < 0.55
