"""Detect benchmark contamination in training documents.

Benchmark items are indexed with BM25 weights and queried with every passage of every document. Each
candidate item is then verified by the n-gram overlap of its question and answer with the passage.
Terms are word bigrams, since an item's common unigrams occur in any long passage in the same
language. Case and punctuation are ignored. The documents are scanned without a shuffle.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    greatest,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from daybook.llm import arrays
from daybook.llm.corpus import WORD, all_columns, sanitize_text
from daybook.llm.wand import BlockMaxIndex
from daybook.llm.workers import Batches, map_batches, map_values
from daybook.operators.joins import broadcast_if_small, join_null_safe
from daybook.storage import checkpoint

# Standard BM25 parameters for term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75
_MIN_STRIDE_WORDS = 32
# Passage and quote scores are summed in different orders, so floating-point rounding can leave
# the passage score just below the quote score.
_ROUNDING_MARGIN = 1e-9

_LEAKS = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "leaked": pa.string(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a passage leaks a benchmark item.

    Scores are normalized by the item's BM25 score against itself, prorated to `yardstick_words`
    words for longer items. This lets a short answer or excerpt retrieve an item of any length.
    An item is a candidate if the whole passage scores at least `min_quote_score`.

    A question or answer has leaked if n-grams of `run_words` words shared with the passage cover
    at least `min_overlap` of it. If only one of the two matches, at least `min_lone_words` words
    must be covered. A smaller fraction of a long item requires `min_excerpt_words`. In both cases
    the covered words alone must score at least `min_quote_score`, which excludes boilerplate
    preambles shared by many items.

    A benchmark of more than `max_index_words` words is indexed and searched in multiple shards.
    """

    yardstick_words: int = 40
    min_overlap: float = 0.6
    run_words: int = 4
    min_lone_words: int = 8
    min_excerpt_words: int = 13
    min_quote_score: float = 0.1
    max_index_words: int = 2_000_000

    @property
    def min_score(self) -> float:
        """The retrieval threshold: `min_quote_score` minus a rounding margin, always positive."""
        return max(self.min_quote_score - _ROUNDING_MARGIN, sys.float_info.min)


class _BenchmarkIndex(NamedTuple):
    """One benchmark shard: its postings and the items they reference by row index."""

    postings: BlockMaxIndex
    items: pa.Table


def split_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Split the `text` of each `item_id` into a question and an answer (the last third of its words)."""
    words = regexp_extract_all(sanitize_text(), lit(WORD), 0)
    question_length = "size(words) - int(size(words) / 3)"
    return benchmark.select("item_id", words.alias("words")).selectExpr(
        "item_id",
        f"array_join(slice(words, 1, {question_length}), ' ') AS question",
        f"array_join(slice(words, {question_length} + 1, size(words)), ' ') AS answer",
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per (document row, leaked item) pair. Clean documents produce no rows.

    `items` has `item_id`, `question` and `answer`. The result has `doc_id`, `item_id`, the leak
    type in `leaked` ("question", "answer", "both" or "excerpt"), both overlaps and the retrieval
    `score`. Values come from the passage with the most overlap, or the first on a tie. Passages
    overlap by the length of the longest item, so texts of any length are covered and no item is
    missed at a passage boundary.

    Null texts are treated as empty. An empty question or answer has a null overlap, and items
    shorter than `rules.run_words` are never matched. Duplicate rows and null IDs in either input
    get no special handling. Extra columns are ignored.
    """
    tokenize = partial(
        map_values, function=arrays.with_slicing(_word_lists), result="array<long>"
    )
    items = checkpoint(
        items.select(
            monotonically_increasing_id().alias("item"),
            col("item_id").cast("long"),
            *(
                tokenize(sanitize_text(field)).alias(field)
                for field in ("question", "answer")
            ),
        ).withColumn("length", size("question") + size("answer"))
    ).where(col("length") >= rules.run_words)
    stats = items.selectExpr("count(*)", "sum(length)", "max(length)").first()
    item_count, total_words, max_length = (stat or 0 for stat in stats)
    mean_length = total_words / item_count if item_count else 1
    postings = checkpoint(
        _build_bm25_postings(items, item_count, mean_length, rules.yardstick_words)
    )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    shard_count = max(math.ceil(total_words / rules.max_index_words), 1)

    def search_shard(shard: int) -> DataFrame:
        is_in_shard = pmod(xxhash64("item"), shard_count) == shard
        index = _collect_index(items.where(is_in_shard), postings.where(is_in_shard))
        broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
        scan = partial(
            _scan_for_leaks, broadcast_index, max(max_length, _MIN_STRIDE_WORDS), rules
        )
        return map_batches(texts, scan, from_arrow_schema(_LEAKS))

    return reduce(DataFrame.unionByName, map(search_shard, range(shard_count)))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop every row whose `doc_id` has a leak, preserving all columns."""
    contaminated_ids = broadcast_if_small(
        find_leaks(docs, items, rules).select("doc_id")
    )
    return join_null_safe(docs, contaminated_ids, ["doc_id"], "left_anti").select(
        *all_columns(docs)
    )


def _build_bm25_postings(
    items: DataFrame, count: int, mean_length: float, reference_length: int
) -> DataFrame:
    """Build postings of `term`, `item` and `impact`, the normalized BM25 weight (see `LeakRules`)."""
    terms = map_values(concat("question", "answer"), _to_term_lists, "array<long>")
    term_counts_df = checkpoint(
        items.select("item", "length", explode(terms).alias("term"))
        .groupBy("item", "length", "term")
        .count()
    )
    idf = log1p((count - F.count("*") + 0.5) / (F.count("*") + 0.5))
    idf_df = term_counts_df.groupBy("term").agg(idf.alias("idf"))
    length_norm = _K1 * (1 - _B + _B * col("length") / mean_length)
    weight = col("idf") * col("count") * (_K1 + 1) / (col("count") + length_norm)
    normalized_weight = weight / F.sum(weight).over(Window.partitionBy("item"))
    impact = normalized_weight * greatest(col("length") / reference_length, lit(1.0))
    return term_counts_df.join(idf_df, "term").select(
        "term", "item", impact.alias("impact")
    )


def _collect_index(items: DataFrame, postings: DataFrame) -> _BenchmarkIndex:
    table = items.toArrow().sort_by("item").combine_chunks()
    terms, item_keys, impacts = (
        column.to_numpy() for column in postings.toArrow().columns
    )
    item_indices = np.searchsorted(table["item"].to_numpy(), item_keys)
    return _BenchmarkIndex(BlockMaxIndex(terms, item_indices, impacts), table)


def _word_lists(texts: pa.Array) -> pa.Array:
    symbols, offsets = arrays.code_points(texts)
    folded = arrays.folded_alphanumerics().take(symbols)
    return arrays.hash_words(folded, folded != 0, offsets)


def _terms(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word bigram hashes and their per-text offsets."""
    counts = np.maximum(np.diff(offsets) - 1, 0)
    starts = arrays.expand_ranges(offsets[:-1], counts)
    return arrays.mix64(words[starts]) + words[starts + 1], arrays.lengths_to_offsets(
        counts
    )


def _to_term_lists(word_lists: pa.Array) -> pa.Array:
    word_offsets = arrays.lengths_to_offsets(word_lists.value_lengths().to_numpy())
    terms, offsets = _terms(word_lists.flatten().to_numpy(), word_offsets)
    return arrays.list_array(offsets, terms)


def _scan_for_leaks(
    index: Broadcast, stride: int, rules: LeakRules, batches: Batches
) -> Iterator[pa.RecordBatch]:
    postings, items = index.value
    for batch in arrays.split_text_batches(batches):
        best_matches: dict[tuple[int, int], tuple[int, dict[str, object]]] = {}
        candidates = _retrieve_candidates(
            batch["text"], postings, stride, rules.min_score
        )
        for row, passage, item, score in candidates:
            question, answer = (
                items[field][item].as_py() for field in ("question", "answer")
            )
            score_quote = partial(_quote_score, postings, item)
            covered_count, leak = _verify_leak(
                passage, question, answer, score_quote, rules
            )
            if covered_count > best_matches.get((row, item), (0, None))[0]:
                doc_id = batch["doc_id"][row].as_py()
                item_id = items["item_id"][item].as_py()
                leak.update(doc_id=doc_id, item_id=item_id, score=round(score, 6))
                best_matches[row, item] = covered_count, leak
        if best_matches:
            yield pa.RecordBatch.from_pylist(
                [leak for _, leak in best_matches.values()], _LEAKS
            )


def _retrieve_candidates(
    texts: pa.Array, index: BlockMaxIndex, stride: int, min_score: float
) -> Iterator[tuple[int, list[int], int, float]]:
    """Yield (row, passage words, item, score). Passages are sliding windows two strides long."""
    words, word_offsets = arrays.tokenize_in_chunks(_word_lists, texts)
    terms, term_offsets = _terms(words, word_offsets)
    passage_counts = -(-np.diff(term_offsets) // stride)
    passage_offsets = arrays.lengths_to_offsets(passage_counts)
    passage_rows = arrays.parent_indices(passage_counts)

    matched_positions, term_ids = index.term_numbers(terms)
    rows = np.searchsorted(term_offsets, matched_positions, "right") - 1
    stride_indices = (matched_positions - term_offsets[rows]) // stride
    passages = passage_offsets[rows] + np.stack(
        [stride_indices, np.maximum(stride_indices - 1, 0)]
    )
    for passage, item, score in index.search(
        passages.ravel(), np.tile(term_ids, 2), min_score
    ):
        row = int(passage_rows[passage])
        start = word_offsets[row] + (passage - passage_offsets[row]) * stride
        end = min(start + 2 * stride + 1, word_offsets[row + 1])
        yield row, words[start:end].tolist(), item, score


def _verify_leak(
    passage: Sequence[int],
    question: Sequence[int],
    answer: Sequence[int],
    score_quote: Callable[[Sequence[int], set[int]], float],
    rules: LeakRules,
) -> tuple[int, dict[str, object]]:
    """Return the number of covered item words and the leak details, or `(0, {})` for no leak."""
    get_passage_ngrams = cache(lambda width: set(_iter_ngrams(passage, width)))

    def find_covered_positions(words: Sequence[int]) -> set[int]:
        """Return word positions in n-grams shared with the passage. A short field is one n-gram."""
        width = min(rules.run_words, len(words))
        passage_ngrams = get_passage_ngrams(width)
        starts = (
            start
            for start, ngram in enumerate(_iter_ngrams(words, width))
            if ngram in passage_ngrams
        )
        return {start + shift for start in starts for shift in range(width)}

    fields = {
        name: field
        for name, field in (("question", question), ("answer", answer))
        if field
    }
    covered_counts = {
        name: len(find_covered_positions(field)) for name, field in fields.items()
    }
    overlaps = {
        name: covered_counts[name] / len(field) for name, field in fields.items()
    }
    leaked_fields = [name for name in fields if overlaps[name] >= rules.min_overlap]
    if len(leaked_fields) == len(fields):
        leak_type = "both" if len(leaked_fields) > 1 else leaked_fields[0]
    else:
        quoted_positions = find_covered_positions(item_words := [*question, *answer])
        is_single_field_leak = (
            sum(covered_counts[name] for name in leaked_fields) >= rules.min_lone_words
        )
        has_enough_words = (
            is_single_field_leak or len(quoted_positions) >= rules.min_excerpt_words
        )
        if (
            not has_enough_words
            or score_quote(item_words, quoted_positions) < rules.min_quote_score
        ):
            return 0, {}
        leak_type = leaked_fields[0] if is_single_field_leak else "excerpt"
    overlap_columns = {f"{name}_overlap": overlap for name, overlap in overlaps.items()}
    return sum(covered_counts.values()), {"leaked": leak_type, **overlap_columns}


def _iter_ngrams(words: Sequence[int], width: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[shift:] for shift in range(width)))


def _quote_score(
    index: BlockMaxIndex, item: int, words: Sequence[int], quoted_positions: set[int]
) -> float:
    """Score an item against only its own bigrams that lie within `quoted_positions`."""
    terms, _ = _terms(np.array(words), np.array([0, len(words)]))
    _, term_ids = index.term_numbers(
        terms[[i for i in quoted_positions if i + 1 in quoted_positions]]
    )
    return index.score(term_ids, item)
