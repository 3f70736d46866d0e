"""Exact set similarity join, using prefix filtering to avoid comparing all sets sharing an item."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from daybook.operators.joins import broadcast_if_small
from daybook.operators.skew import SkewAwareGroups
from daybook.storage import checkpoint

# Target number of right-side rows per salt bucket of a join key. One task joins each bucket.
_ROWS_PER_SALT = 256


def find_similar_sets(
    members: DataFrame, min_jaccard: Fraction, min_shared: int = 1
) -> DataFrame:
    """Return every pair of sets whose Jaccard similarity is at least `min_jaccard`.

    `members` has a (`name`, `item`) row per set member and may contain duplicates. Each pair is
    returned once, as `name_a` < `name_b`, with `size_a`, `size_b` and the number of `shared` items.

    Identical sets are deduplicated by a 128-bit fingerprint before comparison. Distinct sets are
    compared only if `generate_candidate_pairs` returns them as a pair.
    """
    members = checkpoint(
        SkewAwareGroups(members, ["item"]).with_totals(
            members.distinct(), frequency=count("*")
        )
    )
    can_match = _meets_min_ratio(col("shareable"), col("size"), min_jaccard)
    sets = checkpoint(
        _profile_sets(members).filter(can_match & (col("shareable") >= min_shared))
    )
    distinct_sets = sets.groupBy("content", "size").agg(F.min("name").alias("name"))
    shared_members = members.filter("frequency > 1")
    items = checkpoint(
        shared_members.join(broadcast_if_small(distinct_sets), "name").drop("name")
    )

    overlap = col("shared")
    similar_pairs = _add_intersection_counts(
        items, generate_candidate_pairs(items, min_jaccard)
    ).filter(
        (overlap >= min_shared)
        & _meets_min_ratio(overlap, col("sizes") - overlap, min_jaccard)
    )
    identical_pairs = distinct_sets.selectExpr(
        "content AS content_a", "content AS content_b", "size AS shared"
    )
    return _expand_to_set_pairs(
        similar_pairs.drop("sizes").unionByName(identical_pairs), sets
    )


def generate_candidate_pairs(items: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return fingerprint pairs that may reach `min_jaccard`, given their `size` and shared items.

    Applies prefix and positional filtering, with items globally ordered by ascending frequency. The
    overlap of two sets cannot exceed the number of items either has left from their first shared
    item onward (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Only
    a prefix of each set can therefore generate candidates, and a shorter one for the smaller set.
    Frequent items sort last and usually generate none.
    """
    prefixes = checkpoint(
        SkewAwareGroups(items, ["content"], ["frequency", "item"])
        .in_sequence(items)
        .selectExpr("item", "content", "size", "group_rows - position + 1 AS rest")
        .filter(_meets_min_ratio(col("rest"), col("size"), min_jaccard))
    )
    in_index_prefix = _meets_min_ratio(
        col("rest"), expr("2 * size - rest"), min_jaccard
    )
    smaller = prefixes.filter(in_index_prefix).toDF(
        "item", "content_a", "size_a", "rest_a"
    )
    larger = prefixes.toDF("item", "content_b", "size_b", "rest_b")
    max_overlap = least("rest_a", "rest_b")
    total_size = expr("size_a + size_b")
    return (
        _salted_join(larger, smaller, "item")
        .filter("size_a < size_b OR size_a = size_b AND content_a < content_b")
        .filter(_meets_min_ratio(max_overlap, total_size - max_overlap, min_jaccard))
        .select("content_a", "content_b", total_size.alias("sizes"))
        .distinct()
    )


def _meets_min_ratio(part: Column, total: Column, min_ratio: Fraction) -> Column:
    return part * min_ratio.denominator >= total * min_ratio.numerator


def _profile_sets(members: DataFrame) -> DataFrame:
    """Compute each set's `size`, `content` fingerprint and non-unique item count (`shareable`)."""
    hashes = (
        bit_xor(xxhash64(lit(half), "item")).alias(half) for half in ("high", "low")
    )
    return members.groupBy("name").agg(
        count("*").alias("size"),
        struct(*hashes).alias("content"),
        count_if(col("frequency") > 1).alias("shareable"),
    )


def _add_intersection_counts(items: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add each candidate pair's intersection size as `shared`."""
    members = items.select("content", "item").toDF("content_a", "item")
    return (
        _salted_join(candidates, members, "content_a")
        .join(members.toDF("content_b", "item"), ["content_b", "item"], "left_semi")
        .groupBy("content_a", "content_b", "sizes")
        .agg(count("*").alias("shared"))
    )


def _expand_to_set_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand fingerprint pairs into set pairs, which need no further similarity check."""
    set_lookup = sets.select("content", struct("name", "size"))
    pairs_with_a = _salted_join(pairs, set_lookup.toDF("content_a", "a"), "content_a")
    return (
        _salted_join(pairs_with_a, set_lookup.toDF("content_b", "b"), "content_b")
        .filter("content_a != content_b OR a < b")
        .selectExpr(
            "least(a, b).name AS name_a",
            "greatest(a, b).name AS name_b",
            "least(a, b).size AS size_a",
            "greatest(a, b).size AS size_b",
            "shared",
        )
    )


def _salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many join, salting hot keys to distribute their output across tasks."""
    num_salts = ceil(count("*") / _ROWS_PER_SALT).alias("_salts")
    salt_counts = broadcast_if_small(right.groupBy(key).agg(num_salts))
    salted = right.join(salt_counts, key).withColumn(
        "_salt", pmod(F.hash(*right.columns), "_salts")
    )
    replicated = left.join(salt_counts, key).withColumn(
        "_salt", expr("explode(sequence(0, _salts - 1))")
    )
    # The inputs are small relative to the output, so AQE must not coalesce their partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = salted.drop("_salts").repartition(num_partitions, key, "_salt")
    return replicated.join(salted.hint("merge"), [key, "_salt"]).drop("_salts", "_salt")
