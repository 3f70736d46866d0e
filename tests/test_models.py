"""Tests for the models, validated against reference solvers and on held-out data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from daybook.dates import DateRange
from daybook.models.cancellation import predict_cancellation_risk
from daybook.models.segments import segment_customers
from daybook.models.volume import forecast
from daybook.operators.consolidate import EVENT_ORDER, latest_orders, get_order_events
from daybook.queries import dataset, models
from daybook.queries.dataset import PERIOD
from daybook.schema import MAIN_STATUSES
from tests.helpers import (
    april,
    row_multiset,
    make_event,
    make_feed,
    date_fields,
    values,
)


def test_forecast_matches_least_squares_fit(spark, data_root, hostile_dir, empty_dir):
    def build_features(day):
        return [*np.eye(7)[day.weekday()], (day - PERIOD.first).days]

    design_matrix = np.array([build_features(day) for day in PERIOD.days()])
    next_week = [PERIOD.last + timedelta(days=offset) for offset in range(1, 8)]
    for data_dir in map(str, (data_root / "sf0.001", hostile_dir, empty_dir)):
        orders_df = dataset.detail(spark, data_dir).where("order_id IS NOT NULL")
        counts, expected = values(orders_df, "status", "business_date"), {}
        for status in MAIN_STATUSES:
            weights = np.linalg.lstsq(
                design_matrix, [counts[status, day] for day in PERIOD.days()]
            )[0]
            expected |= {
                (status, day): weights @ build_features(day) for day in next_week
            }
        actual = {
            row[:2]: row[2]
            for row in models.daily_orders_forecast(spark, data_dir).collect()
        }
        assert actual == pytest.approx(expected, abs=1e-9)


def test_forecast_requires_more_than_one_week_of_history(spark):
    with pytest.raises(ValueError, match="seven days"):
        forecast(latest_orders(make_feed(spark)), DateRange(april(1), april(7)))


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_risk_model_beats_channel_baseline_auc_on_held_out_orders(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    events = (
        get_order_events(dataset.feed(spark, data_dir)).orderBy(*EVENT_ORDER).toPandas()
    )
    first_events = (
        events.drop_duplicates("order_id")
        .set_index("order_id")
        .query("status == 'pending'")
    )
    last_events = events.drop_duplicates("order_id", keep="last").set_index("order_id")
    orders = first_events.assign(
        channel=first_events.source_file.str.split("-").str[0].fillna("none"),
        cancelled=last_events.status.map({"cancelled": 1.0, "paid": 0.0}),
    )
    is_held_out = orders.ingested_at >= pd.Timestamp(models.TRAINING_CUTOFF)
    channel_rates = orders[~is_held_out].groupby("channel").cancelled.mean()

    predictions = (
        models.cancellation_risk_model(spark, data_dir).toPandas().set_index("order_id")
    )
    assert sorted(predictions.index) == sorted(orders[is_held_out].index)
    assert predictions.risk.between(0, 1).all()

    held_out = orders[is_held_out].dropna(subset="cancelled")
    labels = held_out.cancelled == 1
    assert predictions.cancelled.dropna().to_dict() == labels.to_dict()
    baseline_auc = area_under_roc(
        labels, held_out.channel.map(channel_rates).fillna(channel_rates.mean())
    )
    assert area_under_roc(labels, predictions.risk[held_out.index]) > baseline_auc


def test_risk_model_does_not_leak_labels_from_after_cutoff(spark):
    def make_order_events(order_id, day, outcome):
        pending_event = make_event(
            order_id, status="pending", amount=10.0 + order_id, **date_fields(day)
        )
        return [
            pending_event,
            pending_event | {"event_id": 100 + order_id, "status": outcome},
        ]

    training_rows = [
        row
        for i in range(20)
        for row in make_order_events(i, 1, "cancelled" if i % 3 else "paid")
    ]
    training_rows += [make_event(30, status="pending", **date_fields(1))]

    def predict_with_outcome(outcome):
        post_cutoff_rows = [
            *make_order_events(50, 12, outcome),
            make_event(31, order_id=30, status=outcome, **date_fields(12)),
        ]
        return predict_cancellation_risk(
            make_feed(spark, *training_rows, *post_cutoff_rows), cutoff=april(10)
        ).collect()

    [paid_row], [cancelled_row] = predict_with_outcome("paid"), predict_with_outcome(
        "cancelled"
    )
    assert (paid_row.cancelled, cancelled_row.cancelled) == (False, True)
    assert paid_row.risk == pytest.approx(cancelled_row.risk)


def test_risk_model_handles_empty_training_set_and_null_features(spark):
    null_feature_event = make_event(
        1, status="pending", customer_id=None, amount=None, source_file=None
    )
    assert values(
        predict_cancellation_risk(make_feed(spark, null_feature_event), april(1))
    ) == row_multiset((1, None, 0.5))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_are_compact_and_match_nearest_centroid(spark, data_root, scale):
    data_dir = str(data_root / scale)
    customers = (
        models.customer_segments(spark, data_dir).toPandas().set_index("customer_id")
    )
    paid_orders = (
        dataset.detail(spark, data_dir)
        .where("status = 'paid' AND amount > 0")
        .toPandas()
    )
    expected = paid_orders.groupby("customer_id").amount.agg(["size", "mean"])
    features = customers.sort_index()[["paid_rows", "avg_amount"]]
    assert features.to_numpy() == pytest.approx(expected.to_numpy())

    log_features = np.log(features)
    labels = customers.sort_index().segment
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(labels).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.paid_rows.is_monotonic_increasing
    )
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(points)), labels].sum()
        <= (points**2).to_numpy().sum() / 2
    )


@pytest.mark.parametrize("customers", [0, 1, 4])
def test_small_input_gets_one_segment_per_distinct_customer(spark, customers):
    rows = (make_event(i, customer_id=i, amount=10.0**i) for i in range(customers))
    actual_df = segment_customers(latest_orders(make_feed(spark, *rows)))
    assert values(actual_df, "segment") == row_multiset(*range(customers))


def test_empty_segments_are_logged(spark, caplog):
    rows = (make_event(i, customer_id=i, amount=10.0**i) for i in range(2))
    segment_customers(latest_orders(make_feed(spark, *rows)))
    assert "2 are empty" in caplog.text
