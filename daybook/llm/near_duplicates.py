"""Near-duplicate detection using bottom-k MinHash sketches of word shingles.

1. Hash each shingle to 64 bits with one hash function. A document's sketch is its k smallest hashes.
2. Collapse documents with identical shingle sets to one representative, the smallest id.
3. Build an inverted index on the sketch hashes to find overlapping sketches. Similar sketches share
   many hashes, so only the rarest are indexed (prefix filtering), which excludes boilerplate. From
   posting lists that are still large, prune the documents that provably have no match in them.
4. Estimate each pair's similarity from its union sketch, and group the candidate pairs into
   connected components.
5. Verify the candidates in each component by the exact Jaccard similarity of their shingle sets.

Candidates are never capped. A similar pair is missed only through sketch sampling error, with a
probability of at most `MISS_CHANCE`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    row_number,
)

from daybook.llm import arrays
from daybook.llm.corpus import all_columns, deduplicate_by_doc_id, sanitize_text
from daybook.llm.linking import Match, large_group_threshold, find_spanning_edges
from daybook.llm.workers import Batches, map_batches, map_values
from daybook.operators.graph import connected_components
from daybook.operators.joins import broadcast_if_small
from daybook.storage import checkpoint

MISS_CHANCE = 1e-6

_HASH_BYTES = 8
_PADDING = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Two shingle sets match at a Jaccard similarity of at least `threshold`."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    sketch_size: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be in (0, 1]"
            )
        if self.tolerated_misses >= self.sketch_size:
            raise ValueError(f"a threshold of {self.threshold} needs a larger sketch")

    @cached_property
    def tolerated_misses(self) -> int:
        """Maximum number of unshared hashes allowed in a matching pair's union sketch."""
        k = self.sketch_size
        p_miss = float(1 - self.threshold)
        pmf = [
            math.comb(k, n) * p_miss**n * (1 - p_miss) ** (k - n) for n in range(k + 1)
        ]
        return next(n for n in range(k + 1) if sum(pmf[n + 1 :]) <= MISS_CHANCE)

    def is_reached[T: (np.ndarray, Column)](self, intersection: T, union: T) -> T:
        """Return whether `intersection / union` meets the threshold, using exact arithmetic."""
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each document.

    `component_id` is the smallest id in the connected component, and that document is kept. Words
    are compared after ASCII lowercasing. A text shorter than a shingle yields one shingle; a null
    text, or one without words, yields none and matches nothing. Texts are never truncated. Null and
    duplicate ids are handled by `deduplicate_by_doc_id`; extra columns are ignored.
    """
    texts = (
        deduplicate_by_doc_id(docs)
        .select(col("doc_id").cast("long"), sanitize_text())
        .toDF("node", "text")
    )
    sketch_schema = "node long, n_shingles long, digest binary, sketch array<long>"
    sketches = checkpoint(
        map_batches(texts, partial(_compute_sketches, similarity), sketch_schema)
    )
    duplicate_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("node").alias("first"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    sketches = sketches.join(
        broadcast_if_small(duplicate_sets.drop("copies")), "digest", "left"
    )
    sketches = sketches.withColumn("first", coalesce("first", "node"))
    representatives = sketches.filter("node = first").select(
        "node", "n_shingles", "sketch"
    )

    postings = _prune_large_lists(
        checkpoint(_build_inverted_lists(representatives, similarity)),
        texts,
        similarity,
    )
    sized_postings = postings.withColumn(
        "bytes", lit(similarity.sketch_size * _HASH_BYTES)
    )
    candidate_edges = find_spanning_edges(
        sized_postings, representatives, partial(_build_sketch_matcher, similarity)
    )
    candidate_groups = _build_candidate_groups(
        postings, connected_components(candidate_edges)
    )
    edges = find_spanning_edges(
        candidate_groups, texts, partial(_build_exact_matcher, similarity)
    )

    roots = broadcast_if_small(
        connected_components(edges).withColumnRenamed("node", "first")
    )
    return (
        sketches.join(roots, "first", "left")
        .selectExpr(
            "node AS doc_id", "n_shingles", "coalesce(root, first) AS component_id"
        )
        .withColumn("kept", expr("doc_id = component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that `find_near_duplicates` keeps, with all their columns."""
    duplicate_ids = (
        find_near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    deduplicated = deduplicate_by_doc_id(docs).join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
    return deduplicated.select(*all_columns(docs))


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each text in ascending order."""
    for row_slice in arrays.iter_slices(texts):
        word_hashes, word_offsets = arrays.tokenize_in_chunks(
            _word_lists, texts[row_slice]
        )
        word_counts = np.diff(word_offsets)
        widths = np.clip(word_counts, 1, shingle_words)
        counts = word_counts - widths + 1
        starts = arrays.expand_ranges(word_offsets[:-1], counts)
        hashes = arrays.RollingHash(word_hashes).of_ranges(
            starts, starts + np.repeat(widths, counts)
        )
        yield from map(arrays.distinct, np.split(hashes, np.cumsum(counts)[:-1]))


def _word_lists(texts: pa.Array) -> pa.Array:
    data, offsets = arrays.utf8_bytes(pc.ascii_lower(texts))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    return arrays.hash_words(data, in_word, offsets)


def _compute_sketches(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches):
        hash_sets = list(shingle_sets(batch["text"], similarity.shingle_words))
        sketches = [hashes[: similarity.sketch_size] for hashes in hash_sets]
        yield pa.record_batch(
            {
                "node": batch["node"],
                "n_shingles": pa.array(map(len, hash_sets), pa.int64()),
                "digest": pa.array(
                    xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in hash_sets
                ),
                "sketch": pa.array(sketches, pa.list_(pa.int64())),
            }
        )


def _build_inverted_lists(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build posting lists keyed by sketch hash, with each hash's `frequency` across sketches.

    Uses prefix filtering: if two sketches share at least n hashes, they still share one after each
    drops its n - 1 most frequent. Small sets get a higher n than the sampling bound gives, because
    they can differ from a match in only a few shingles.
    """
    max_diff_ratio = (1 - similarity.threshold) / similarity.threshold
    max_diff = expr(
        f"n_shingles * {max_diff_ratio.numerator} DIV {max_diff_ratio.denominator}"
    )
    min_overlap = F.size("sketch") - least(max_diff, lit(similarity.tolerated_misses))
    postings = sketches.withColumn("least_shared", min_overlap).select(
        "node", "n_shingles", "least_shared", explode("sketch").alias("group")
    )
    frequencies = broadcast_if_small(
        postings.groupBy("group").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "group")
    return (
        postings.join(frequencies, "group")
        .withColumn("place", row_number().over(frequency_window))
        .filter("place >= least_shared")
        .selectExpr("group", "node", "n_shingles", "count AS frequency")
    )


def _prune_large_lists(
    postings: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune documents from large posting lists if they have too many unique shingles to match.

    A shingle is unique if no other document in the large lists has it. Pages that are mostly one
    template have similar sketches, and would otherwise all be compared pairwise.
    """
    is_large_list = col("frequency") > large_group_threshold(postings.sparkSession)
    large_list_nodes = broadcast_if_small(
        postings.filter(is_large_list).select("node").distinct()
    )
    if not large_list_nodes.count():
        return postings

    def hash_shingles(batch: pa.Array) -> pa.Array:
        return pa.array(
            list(shingle_sets(batch, similarity.shingle_words)), pa.list_(pa.int64())
        )

    shingles = map_values(
        col("text"), arrays.with_slicing(hash_shingles), "array<long>"
    )
    unique_counts = (
        texts.join(large_list_nodes, "node")
        .select("node", explode(shingles).alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("node").alias("node"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("unshared"))
    )
    size = col("n_shingles")
    can_match = similarity.is_reached(size - coalesce("unshared", lit(0)), size)
    postings_with_counts = postings.join(
        broadcast_if_small(unique_counts), "node", "left"
    )
    return postings_with_counts.filter(can_match | ~is_large_list).drop("unshared")


def _build_candidate_groups(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Build the groups to verify, one per component so that each text is shuffled only once.

    A large, sparse component, such as a long chain of revisions, is instead split by posting list
    when that yields fewer pairs.
    """
    component_postings = postings.join(broadcast_if_small(components), "node")
    pair_count = F.sum(F.pow("count", 2)).alias("listed_pairs")
    sizes = (
        components.groupBy("root")
        .count()
        .filter(col("count") > large_group_threshold(postings.sparkSession))
    )
    sparse_components = (
        component_postings.groupBy("root", "group")
        .count()
        .groupBy("root")
        .agg(pair_count)
        .join(sizes, "root")
        .filter("listed_pairs < pow(count, 2)")
    )
    group_expr = "if(count IS NULL, root, xxhash64(root, group)) AS group"
    members = component_postings.join(
        broadcast_if_small(sparse_components), "root", "left"
    )
    return members.selectExpr(
        group_expr, "node", f"n_shingles * {_HASH_BYTES} AS bytes"
    ).distinct()


def _build_sketch_matcher(
    similarity: SimilarityConfig, sizes: np.ndarray, sketches: np.ndarray
) -> Match:
    """Build an approximate matcher that selects candidate pairs by set size and union sketch."""
    width = similarity.sketch_size
    padded = np.full((len(sketches), width), _PADDING)
    padded[np.arange(width) < sizes[:, None]] = np.concatenate(sketches)

    def match(probe: int, candidates: np.ndarray) -> np.ndarray:
        merged = np.empty((len(candidates), 2 * width), np.int64)
        merged[:, :width], merged[:, width:] = padded[probe], padded[candidates]
        merged.sort()
        is_hash = merged[:, 1:] != _PADDING
        is_duplicate = merged[:, 1:] == merged[:, :-1]
        in_union_sketch = is_hash & (np.cumsum(~is_duplicate, axis=1) < width)
        overlap = (in_union_sketch & is_duplicate).sum(axis=1)
        misses = 1 + in_union_sketch.sum(axis=1) - 2 * overlap
        # The miss count and the size difference are both lower bounds on the symmetric difference.
        min_diff = np.maximum(misses, np.abs(sizes[candidates] - sizes[probe]))
        total_size = sizes[candidates] + sizes[probe]
        can_match = similarity.is_reached(total_size - min_diff, total_size + min_diff)
        return can_match & (misses <= similarity.tolerated_misses)

    return match


def _build_exact_matcher(similarity: SimilarityConfig, texts: np.ndarray) -> Match:
    """Build an exact Jaccard matcher using bitsets of the shingles shared by texts in the tile."""
    hash_sets = list(
        shingle_sets(pa.array(texts, pa.string()), similarity.shingle_words)
    )
    sizes = np.array([len(hashes) for hashes in hash_sets])
    _, shingle_ids, counts = np.unique(
        np.concatenate(hash_sets), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[shingle_ids]
    bit_indices = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
    bitsets = np.zeros(
        (len(hash_sets), bit_indices.max(initial=0) // 64 + 1), np.uint64
    )
    doc_indices = arrays.parent_indices(sizes)[is_shared]
    np.add.at(
        bitsets,
        (doc_indices, bit_indices // 64),
        (1 << bit_indices % 64).view(np.uint64),
    )

    def match(probe: int, candidates: np.ndarray) -> np.ndarray:
        overlap = np.bitwise_count(bitsets[candidates] & bitsets[probe]).sum(
            axis=1, dtype=np.int64
        )
        return similarity.is_reached(
            overlap, sizes[candidates] + sizes[probe] - overlap
        )

    return match
