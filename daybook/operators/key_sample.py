"""Collect the key statistics needed to plan a large shuffle in a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    rand,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DateType

from daybook.storage import checkpoint

# A range boundary: a key as encoded by `encode_sort_key`.
type Mark = tuple[int, ...]

KEYS_PER_BOUNDARY = 50

_MIN_LONG = -(1 << 63)


class KeySample:
    """A checkpointed random sample of id and date `keys`, with the input's exact `row_count`.

    `share` is the sampling fraction. One in every `KEYS_PER_BOUNDARY` sorted sample keys is
    collected into `marks`, the boundaries of ranges that hold roughly equal numbers of rows.
    """

    def __init__(self, keys_df: DataFrame, fraction: float) -> None:
        key = keys_df.columns
        # Each sampled row is its own group. The rest share one, shuffled as one count per task.
        sampled_key = when(col("_draw") < fraction, struct(*key, "_draw")).alias(
            "_drawn"
        )
        counts = keys_df.withColumn("_draw", rand(seed=0)).groupBy(sampled_key).count()
        counts = checkpoint(counts.select("_drawn.*", "count"))
        buckets = (
            counts.repartitionByRange(
                max(counts.rdd.getNumPartitions(), 1), *key, "_draw"
            )
            .sortWithinPartitions(*key)
            .groupBy(expr(f"monotonically_increasing_id() DIV {KEYS_PER_BOUNDARY}"))
            .agg(F.min(array(*encode_sort_key(counts, key))), F.sum("count"))
            .collect()
        )
        self.share = fraction
        self.keys = counts.filter("_draw IS NOT NULL").select(*key)
        self.row_count = sum(count for *_, count in buckets)
        self.marks: list[Mark] = sorted(tuple(min_key) for _, min_key, _ in buckets)

    def has_frequent_key(self) -> bool:
        """Return whether any key was sampled often enough to appear as more than one boundary."""
        return len(set(self.marks)) < len(self.marks)


def encode_sort_key(df: DataFrame, key: Sequence[str]) -> list[Column]:
    """Encode the key's id and date columns as non-null integers that preserve sort order."""
    values = (
        unix_date(c) if df.schema[c].dataType == DateType() else col(c) for c in key
    )
    return [coalesce(value, lit(_MIN_LONG)) for value in values]
