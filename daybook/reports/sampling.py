"""Samples of the order detail for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, lit, row_number, xxhash64

from daybook.operators.joins import join_null_safe
from daybook.schema import DETAIL_KEY, FEED_COLUMNS, SUMMARY_KEY


def draw_audit_sample(
    detail: DataFrame, rows_per_group: int = 20, seed: int = 0
) -> DataFrame:
    """Sample uniformly within each date and status, adding the full group size as `group_rows`.

    Rows are ranked by a hash of their key, so the sample is deterministic for the same data and
    seed. Each task keeps only its top `rows_per_group` rows of each group before the shuffle.
    """
    key_hash = xxhash64(lit(seed), *DETAIL_KEY)
    rank = row_number().over(
        Window.partitionBy(*SUMMARY_KEY).orderBy(key_hash, "order_id")
    )
    sample = (
        detail.withColumn("draw", rank)
        .filter(f"draw <= {rows_per_group}")
        .select(*FEED_COLUMNS)
    )
    group_sizes = detail.groupBy(*SUMMARY_KEY).agg(count("*").alias("group_rows"))
    return join_null_safe(sample, group_sizes, SUMMARY_KEY)
