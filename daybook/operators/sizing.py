"""Scale shuffle partition counts with input size to keep per-task memory bounded.

Adaptive query execution (AQE) sizes partitions by compressed bytes. Rows of ids and dates compress
so well that one task can receive millions of them and need over a gigabyte to sort and group them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit, when

from daybook.operators.key_sample import KEYS_PER_BOUNDARY, Mark, encode_sort_key

TASK_ROWS_SETTING = "spark.daybook.taskRows"
DEFAULT_TASK_ROWS = 500_000
# The column added by `repartition_by_range`.
RANGE_ID_COLUMN = "_range"

# Approximate size of a feed row in a Parquet file.
_STORED_ROW_BYTES = 16
# Larger estimates are unreliable: Spark multiplies input sizes for a join, and reports the maximum
# integer for a source of unknown size.
_MAX_CREDIBLE_BYTES = 1 << 37
# Spark's sample size per range partition. Fewer keys would give less even partitions than Spark's.
_MIN_KEYS_PER_RANGE = 300


def get_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of partitions needed for `row_count` rows."""
    return (
        row_count // int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))) + 1
    )


def repartition_by_key(df: DataFrame, key: Sequence[str], row_count: int) -> DataFrame:
    """Hash-partition about `row_count` rows by `key` into bounded partitions, unless one suffices.

    Subsequent windows and aggregations whose keys include `key` need no additional shuffle.
    """
    num_partitions = get_partition_count(df.sparkSession, row_count)
    if num_partitions == 1:
        return df
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *key
    )


def repartition_by_range(
    df: DataFrame, key: Sequence[str], row_count: int, boundaries: Sequence[Mark] = ()
) -> DataFrame:
    """Range-partition about `row_count` rows by `key` into partitions of bounded size.

    Spark evaluates the input an extra time to sample range boundaries. Passing enough `boundaries`
    from a `KeySample` avoids that pass. Windows whose keys include `key` and the added
    `RANGE_ID_COLUMN` need no additional shuffle.
    """
    spark = df.sparkSession
    num_partitions = max(
        get_partition_count(spark, row_count), spark.sparkContext.defaultParallelism
    )
    if len(boundaries) * KEYS_PER_BOUNDARY < num_partitions * _MIN_KEYS_PER_RANGE:
        return df.repartitionByRange(num_partitions, *key).withColumn(
            RANGE_ID_COLUMN, lit(0)
        )

    lower_bounds = sorted(
        {
            boundaries[i * len(boundaries) // num_partitions]
            for i in range(num_partitions)
        }
    )
    return _with_range_id(df, key, lower_bounds).repartitionById(
        len(lower_bounds), RANGE_ID_COLUMN
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, without reading any rows."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_row_count(feed: DataFrame) -> int:
    """Estimate the row count of a feed or its detail; return 0 if Spark has no reliable size."""
    size_bytes = estimate_size_bytes(feed)
    return size_bytes // _STORED_ROW_BYTES if size_bytes <= _MAX_CREDIBLE_BYTES else 0


def _with_range_id(
    df: DataFrame, key: Sequence[str], lower_bounds: Sequence[Mark]
) -> DataFrame:
    """Add `RANGE_ID_COLUMN`: the index of the last lower bound <= the row's key, or 0 if none."""
    bound_arrays = [
        expr(f"array({', '.join(map(str, values))})")
        for values in zip(*lower_bounds, strict=True)
    ]
    encoded_key = encode_sort_key(df, key)
    df = df.withColumn(RANGE_ID_COLUMN, lit(0))
    # Binary search, unrolled to stay within whole-stage codegen.
    for bit in reversed(range((len(lower_bounds) - 1).bit_length())):
        candidate_id = col(RANGE_ID_COLUMN) + (1 << bit)
        meets_bound = lit(True)
        for key_part, bound_array in zip(
            reversed(encoded_key), reversed(bound_arrays), strict=True
        ):
            bound = get(bound_array, candidate_id)
            meets_bound = (key_part > bound) | ((key_part == bound) & meets_bound)
        df = df.withColumn(
            RANGE_ID_COLUMN,
            when(meets_bound, candidate_id).otherwise(col(RANGE_ID_COLUMN)),
        )
    return df
