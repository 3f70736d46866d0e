"""Segment paying customers by purchase frequency and average spend."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, ln, stddev_pop

from daybook.storage import checkpoint

log = logging.getLogger(__name__)

_MAX_STARTS = 5
# A clustering is acceptable if it leaves at most this fraction of the variance unexplained.
_ACCEPTABLE_COST_RATIO = 0.45


def segment_customers(detail: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each paying customer's `paid_rows`, `avg_amount` and `segment`.

    Customers are clustered by k-means on the standardised logarithms of both metrics. Segments
    are numbered in ascending order of purchase frequency.
    """
    customers = checkpoint(
        detail.filter("status = 'paid' AND customer_id IS NOT NULL AND amount > 0")
        .groupBy("customer_id")
        .agg(F.count("*").alias("paid_rows"), avg("amount").alias("avg_amount"))
    )
    features, total_sum_squares = _standardise_features(customers)
    if total_sum_squares == 0:
        return customers.withColumn("segment", lit(0))
    features_df = customers.withColumn("features", features)
    model = _fit_kmeans(
        features_df, num_segments, good_cost=_ACCEPTABLE_COST_RATIO * total_sum_squares
    )
    centres = [tuple(centre) for centre in model.clusterCenters()]
    segment_ids = array(*(lit(sorted(centres).index(centre)) for centre in centres))
    segment = segment_ids[col("prediction")].alias("segment")
    return model.transform(features_df).select(*customers.columns, segment)


def _standardise_features(customers: DataFrame) -> tuple[Column, int]:
    """Return the standardised feature vector column and its total sum of squares."""
    features = [ln("paid_rows"), ln("avg_amount")]
    moments = (array(avg(feature), stddev_pop(feature)) for feature in features)
    count, *stats = customers.agg(F.count("*"), *moments).first()
    variance_mask = [count > 0 and stddev > 1e-12 for _, stddev in stats]
    z_scores = (
        (feature - mean) / stddev if has_variance else lit(0.0)
        for feature, (mean, stddev), has_variance in zip(
            features, stats, variance_mask, strict=True
        )
    )
    return array_to_vector(array(*z_scores)), count * sum(variance_mask)


def _fit_kmeans(df: DataFrame, num_segments: int, good_cost: float) -> KMeansModel:
    """Fit k-means, restarting only while a cluster is empty or the cost exceeds `good_cost`."""

    def evaluate(model: KMeansModel) -> tuple[int, float]:
        non_empty_count = sum(size > 0 for size in model.summary.clusterSizes)
        return num_segments - non_empty_count, model.summary.trainingCost

    models = []
    for seed in range(_MAX_STARTS):
        models.append(
            KMeans(k=num_segments, seed=seed, maxIter=60, tol=0.01, initSteps=3).fit(df)
        )
        if evaluate(models[-1]) <= (0, good_cost):
            break
    best_model = min(models, key=evaluate)
    if evaluate(best_model) > (0, good_cost):
        message = (
            "weak segments: %d are empty, and the cost is %.1f against a bar of %.1f"
        )
        log.warning(message, *evaluate(best_model), good_cost)
    return best_model
