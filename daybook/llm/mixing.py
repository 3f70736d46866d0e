"""Mix sources to target weights by sampling whole documents to fill each source's token budget.

Each source is repeated for as many full epochs as its target allows. Filling the remainder is a
subset-sum problem, but a small one: documents of equal length are interchangeable, so it is solved
on the source's length histogram. A source of n tokens has fewer than sqrt(2n) + 1 distinct lengths.
"""

import random
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from daybook.llm.corpus import (
    all_columns,
    deduplicate_by_doc_id,
    temp_column_name,
    sanitize_text,
    word_count,
)
from daybook.llm.workers import prepare_workers
from daybook.operators.joins import broadcast_if_small, join_null_safe
from daybook.storage import checkpoint

# Tokens of each budget left to the knapsack solver. The rest is allocated proportionally by length.
KNAPSACK_TOKENS = 1 << 16


def compute_document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return checkpointed `doc_id`, `source` and `size` in tokens (word count by default).

    Null or empty text has size 0, and a null source is treated as a separate source. Null and
    duplicate ids are handled by `deduplicate_by_doc_id`; other columns are ignored.
    """
    size = (
        word_count(sanitize_text())
        if size is None
        else coalesce(size.cast("long"), lit(0))
    )
    return checkpoint(
        deduplicate_by_doc_id(docs).select("doc_id", "source", size.alias("size"))
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int,
    seed: int = 0,
) -> DataFrame:
    """Add `source_size`, the source's `target` and `copies` to the `compute_document_sizes` output.

    The total budget is `budget_share` times the corpus size, split in proportion to the `weight` of
    each `source` in `weights`. Missing weights default to 0 and duplicates resolve to the maximum.
    Each target is capped at `max_epochs` times the source size, and the excess is redistributed.
    Documents of equal length are selected by a hash of `seed` and the id, so results are
    deterministic regardless of partitioning. Documents of size 0 are included only in full epochs.
    Empty input returns no rows.
    """
    histogram = checkpoint(
        sizes.groupBy("source", "size").agg(F.count("*").alias("documents"))
    )
    sources = histogram.groupBy("source").agg(
        expr("sum(size * documents) AS source_size")
    )
    weights = weights.groupBy("source").agg(
        F.max(col("weight").cast("double")).alias("weight")
    )
    weighted = checkpoint(
        join_null_safe(sources, weights, ["source"], "left").fillna(0, "weight")
    )
    targets = broadcast_if_small(_targets(weighted, budget_share, max_epochs))
    quotas = _compute_quotas(join_null_safe(histogram, targets, ["source"]), seed)
    return _sample_by_quota(sizes, broadcast_if_small(quotas), seed)


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per planned copy of each document, numbered from 1 in an `epoch` column.

    All input columns are preserved, except that an existing `epoch` column is overwritten.
    """
    copies_col = temp_column_name()
    selected = plan.filter("copies > 0").select(
        "doc_id", col("copies").alias(copies_col)
    )
    return (
        deduplicate_by_doc_id(docs)
        .join(broadcast_if_small(selected), "doc_id")
        .select(*all_columns(docs), copies_col)
        .withColumn("epoch", explode(sequence(lit(1), copies_col)))
        .drop(copies_col)
    )


def allocate_budget(
    histogram: Mapping[int, int], budget: int, seed: int = 0
) -> dict[int, int]:
    """Return how many documents of each length in `histogram` to select to total about `budget`.

    All but the last `KNAPSACK_TOKENS` are allocated proportionally, which preserves the source's
    length distribution. The remainder is matched as closely as the unselected documents allow.
    """
    allocation = _allocate_proportionally(histogram, max(budget - KNAPSACK_TOKENS, 0))
    remaining_budget = budget - sum(
        length * count for length, count in allocation.items()
    )
    unallocated = {
        length: count - allocation[length]
        for length, count in histogram.items()
        if length
    }
    for length, count in _bounded_knapsack(
        unallocated, remaining_budget, random.Random(seed)
    ):
        allocation[length] += count
    return allocation


def _allocate_proportionally(
    histogram: Mapping[int, int], budget: int
) -> dict[int, int]:
    """Allocate `budget` proportionally, carrying rounding remainders to the next shorter length."""
    total_tokens = sum(length * count for length, count in histogram.items())
    allocation, carry = dict.fromkeys(histogram, 0), 0
    for length in sorted(filter(None, histogram), reverse=True):
        carry += budget * length * histogram[length]
        allocation[length] = min(carry // (length * total_tokens), histogram[length])
        carry -= allocation[length] * length * total_tokens
    return allocation


def _bounded_knapsack(
    histogram: Mapping[int, int], budget: int, rng: random.Random
) -> Iterator[tuple[int, int]]:
    """Yield (length, count) items whose total is closest to `budget`, preferring the lower on ties.

    `reachable` is a bitset where bit n is set if a subset of the items seen so far sums to n. Totals
    above twice the budget are worse than selecting nothing, so they are not tracked.
    """
    items = [
        (length, count)
        for length in sorted(histogram)
        for count in _powers_of_two(min(histogram[length], 2 * budget // length))
    ]
    rng.shuffle(items)
    reachable = 1
    mask = (2 << 2 * budget) - 1
    steps = []
    for length, count in items:
        if reachable >> budget & 1:
            break
        next_reachable = (reachable | reachable << length * count) & mask
        if next_reachable != reachable:
            steps.append((reachable, length, count))
            reachable = next_reachable

    total = (reachable & ((2 << budget) - 1)).bit_length() - 1
    if excess_bits := reachable >> budget:
        excess = (excess_bits & -excess_bits).bit_length() - 1
        total = budget + excess if excess < budget - total else total
    for prev_reachable, length, count in reversed(steps):
        if not prev_reachable >> total & 1:
            total -= length * count
            yield length, count


def _powers_of_two(count: int) -> Iterator[int]:
    """Yield 1, 2, 4, ... and a remainder, whose subset sums cover every integer up to `count`."""
    part = 1
    while count:
        yield (part := min(part, count))
        count, part = count - part, 2 * part


def _targets(sources: DataFrame, budget_share: float, max_epochs: int) -> DataFrame:
    """Compute each source's token target by water-filling.

    The rate (tokens per unit of weight) is raised until uncapped sources use the remaining budget.
    """
    size = col("source_size")
    weight = col("weight")
    rate = 0.0
    while True:
        is_capped = weight * rate > max_epochs * size
        remaining_budget = budget_share * F.sum(size) - max_epochs * F.sum(
            when(is_capped, size).otherwise(0)
        )
        next_rate = sources.select(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            target = least(weight * rate, max_epochs * size)
            return sources.select("source", "source_size", target.alias("target"))
        rate = next_rate


def _compute_quotas(histogram: DataFrame, seed: int) -> DataFrame:
    """Add each source's full `epochs` and the per-length `quota` of documents given an extra copy."""

    def compute_source_quotas(table: pa.Table) -> pa.Table:
        sizes = table["size"].to_pylist()
        target = table["target"][0].as_py()
        source_size = table["source_size"][0].as_py()
        epochs, remainder = divmod(round(target), source_size or 1)
        allocation = allocate_budget(
            dict(zip(sizes, table["documents"].to_pylist())), remainder, seed
        )
        quotas = pa.array([allocation[size] for size in sizes], pa.int64())
        table = table.append_column("epochs", pa.repeat(epochs, len(sizes)))
        return table.append_column("quota", quotas)

    prepare_workers(histogram.sparkSession)
    output_schema = f"{histogram.schema.toNullable().toDDL()}, epochs long, quota long"
    return histogram.groupBy("source").applyInArrow(
        compute_source_quotas, output_schema
    )


def _sample_by_quota(sizes: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Assign an extra copy to the first `quota` documents of each source and length.

    To avoid skew, the n documents of each length are hashed into sqrt(n) buckets (`lane`), and the
    quota is filled in bucket order. No window partition holds much more than sqrt(n) rows, even if
    a third of the corpus is duplicates of one text.
    """
    length_keys = ["source", "size"]
    bucket_keys = ["source", "size", "lane"]
    doc_hash = xxhash64(lit(seed), "doc_id")
    bucketed = join_null_safe(sizes, quotas, length_keys).withColumn(
        "lane", pmod(doc_hash, floor(sqrt("documents")))
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*length_keys).orderBy("lane")
    )
    bucket_offsets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .withColumn("ahead", running_count - col("count"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(doc_hash, "doc_id")
    )
    is_sampled = col("ahead") + rank_in_bucket <= col("quota")
    copies = col("epochs") + is_sampled.cast("long")
    return join_null_safe(bucketed, bucket_offsets, bucket_keys).select(
        *sizes.columns, "source_size", "target", copies.alias("copies")
    )
