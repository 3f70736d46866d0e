"""Predict the risk that a pending order will be cancelled."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    ln,
    struct,
    when,
)

from daybook.functions.arrival import channel, ingestion_date
from daybook.functions.columns import date_literal
from daybook.operators.consolidate import (
    EVENT_ORDER,
    latest_event_agg,
    earliest_event_agg,
    get_order_events,
)
from daybook.operators.skew import SkewAwareGroups
from daybook.storage import checkpoint

# Smoothing prior: a customer's history gets half the weight at this many paid or cancelled orders.
_CUSTOMER_PRIOR_ORDERS = 8


def predict_cancellation_risk(feed: DataFrame, cutoff: date) -> DataFrame:
    """Score orders first seen as pending on or after `cutoff`, training on the earlier ones.

    Returns each order's `risk` and its actual outcome, `cancelled` (null while it is open).
    The model is a logistic regression on the channel's cancellation rate, the log amount and the
    customer's history. It uses only events from before `cutoff` and each order's first event.
    """
    orders = checkpoint(_with_features(checkpoint(_get_pending_orders(feed, cutoff))))
    training_df = orders.filter("label IS NOT NULL")
    scoring_df = orders.filter("is_new")
    if training_df.select("label").distinct().count() < 2:
        return scoring_df.selectExpr("order_id", "cancelled", "channel_rate AS risk")
    model = LogisticRegression(regParam=1e-4, maxIter=50, tol=1e-5).fit(training_df)
    risk = vector_to_array(col("probability"))[1]
    return model.transform(scoring_df).select(
        "order_id", "cancelled", risk.alias("risk")
    )


def _get_pending_orders(feed: DataFrame, cutoff: date) -> DataFrame:
    """Return orders whose first status is pending, with their outcome as of `cutoff` in `label`."""
    past_event = when(
        ingestion_date() < date_literal(cutoff), struct(*EVENT_ORDER, "status")
    )
    return (
        get_order_events(feed)
        .withColumn("channel", channel())
        .groupBy("order_id")
        .agg(
            earliest_event_agg("status", "customer_id", "amount", "channel").alias(
                "first"
            ),
            latest_event_agg("status").alias("last"),
            F.max(past_event).alias("known"),
        )
        .filter("first.status = 'pending'")
        .select(
            "order_id",
            "first.customer_id",
            "first.channel",
            ln("first.amount").alias("log_amount"),
            isnull("known").alias("is_new"),
            _is_cancelled(col("last.status")).alias("cancelled"),
            _is_cancelled(col("known.status")).cast("double").alias("label"),
        )
    )


def _is_cancelled(status: Column) -> Column:
    return when(status == "cancelled", True).when(status == "paid", False)


def _with_features(orders: DataFrame) -> DataFrame:
    """Add `features`. Channel and customer have unbounded cardinality, so are target-encoded."""
    # Leave-one-out: exclude a training order's label from its customer's history, as for new orders.
    other_order_count = col("customer_orders") - isnotnull("label").cast("int")
    other_residual_sum = col("customer_surprise") - col("surprise")
    customer_effect = other_residual_sum / (other_order_count + _CUSTOMER_PRIOR_ORDERS)
    features = array(
        expr("ln(channel_rate / (1 - channel_rate))"),
        _clipped_log_amount(orders),
        when(isnull("customer_id"), 0.0).otherwise(customer_effect),
    )
    encoded = _with_channel_rate(orders)
    return (
        SkewAwareGroups(orders, ["customer_id"])
        .with_totals(
            encoded, customer_orders=count("label"), customer_surprise=F.sum("surprise")
        )
        .withColumn("features", array_to_vector(features))
        .select("order_id", "is_new", "cancelled", "label", "channel_rate", "features")
    )


def _with_channel_rate(orders: DataFrame) -> DataFrame:
    """Add the smoothed `channel_rate` and the label's residual against it, `surprise`."""
    smoothed_rate = (count_if(col("label") == 1) + 1) / (count("label") + 2)
    channel_rates = orders.groupBy("channel").agg(smoothed_rate.alias("channel_rate"))
    encoded = SkewAwareGroups(orders, ["channel"]).join(orders, channel_rates)
    return encoded.withColumn("surprise", expr("coalesce(label - channel_rate, 0)"))


def _clipped_log_amount(orders: DataFrame) -> Column:
    """Clip `log_amount` so decimal-point errors don't flatten the slope. Nulls get the median."""
    training_df = orders.filter("label IS NOT NULL")
    quantiles = training_df.approxQuantile(
        "log_amount", [0.005, 0.5, 0.995], relativeError=1e-3
    )
    lower, median, upper = map(lit, quantiles or (0.0, 0.0, 0.0))
    return least(greatest(coalesce("log_amount", median), lower), upper)
