"""A toxicity classifier that learns word stem weights from document-level labels.

A few words are enough to make a long text toxic, so the model is a noisy OR: each occurrence of a
stem adds its weight to the evidence e, and the text is toxic with probability 1 - exp(-e). A stem
gets a weight if it improves the log-likelihood substantially over the base rate. It must occur in
distinct contexts, so a word that merely appears in a heavily duplicated toxic text gets no weight.

A text is scored by logistic regression on the evidence of its highest-scoring passage, so a long
clean text does not accumulate incidental matches and padding does not dilute a toxic passage.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    desc,
    exp,
    greatest,
    inline,
    lit,
    ln,
    struct,
    trim,
)

from daybook.llm import arrays
from daybook.llm.workers import Batches, map_batches, map_values

# Stems are prefixes of a word plus its trailing space, so a stem can match a short word exactly.
_STEM_LENGTHS = range(3, 13)
# Grid of candidate stem weights.
_WEIGHTS = [round(0.05 * 2 ** (step / 2), 2) for step in range(13)]
# Smoothing pseudocount added to each stem's occurrences in clean text.
_PRIOR_CLEAN_OCCURRENCES = 1.0
_PASSAGE_WORDS = 400
# Scale of the logistic regression's evidence feature: log1p(evidence / _BACKGROUND).
_BACKGROUND = 0.01
_RIDGE = 0.1
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class Lexicon:
    """Stem weights and the calibration coefficients that map a text's evidence to a score."""

    weights: dict[str, float]
    calibration: tuple[float, float, float]

    @classmethod
    def train(cls, examples: DataFrame) -> "Lexicon":
        """Train on a DataFrame of bounded size with normalized `text` and a boolean `toxic` label.

        The input is scanned several times. With no toxic examples, no text scores above 0.5.
        """
        weights = _drop_overlapping_stems(_rank_informative_stems(examples))
        featurize = arrays.with_slicing(partial(_extract_feature_lists, weights))
        features = map_values(col("text"), featurize, "array<double>")
        table = examples.select(features.alias("features"), "toxic").toArrow()
        matrix = pc.list_flatten(table["features"]).to_numpy().reshape(-1, 3)
        return cls(weights, _fit_logistic(matrix, table["toxic"].to_numpy()))

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each normalized text is toxic, or 0 for an empty text."""
        probs = _sigmoid(_extract_features(self.weights, texts) @ self.calibration)
        return pa.array(probs * (pc.binary_length(texts).to_numpy() > 0))


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's row index and vocabulary id, and the vocabulary with trailing spaces."""
    word_lists = pc.split_pattern(texts.cast(pa.string()), " ")
    words = word_lists.flatten().dictionary_encode()
    vocabulary = pc.binary_join_element_wise(words.dictionary, "", " ")
    return (
        arrays.parent_indices(word_lists.value_lengths().to_numpy()),
        words.indices.to_numpy(),
        vocabulary,
    )


def _extract_stems(vocabulary: pa.Array, length: int) -> pa.Array:
    """Return each word's prefix of the given length, or null if the word is too short."""
    is_long_enough = pc.greater_equal(pc.utf8_length(vocabulary), length)
    return pc.if_else(
        is_long_enough, pc.utf8_slice_codeunits(vocabulary, 0, length), None
    )


def _rank_informative_stems(examples: DataFrame) -> list[tuple[str, float]]:
    """Return (stem, weight) pairs with enough gain, highest gain first and longer stems on ties."""
    toxic_count, total_count = examples.selectExpr(
        "count_if(toxic)", "count(*)"
    ).first()
    base_rate = (toxic_count + 1) / (total_count + 2)
    # Correct for multiple comparisons: more examples mean more stems and larger spurious gains.
    min_gain = 1 + math.log(total_count + 2)
    clean_counts = (
        map_batches(
            examples.filter("NOT toxic"), _count_stems, "stem string, count long"
        )
        .groupBy("stem")
        .agg(F.sum("count").alias("clean_count"))
    )
    schema = "stem string, count long, before long, after long"
    # Deduplicate occurrences with the same left or right context, so copied text counts once.
    occurrences = (
        map_batches(examples.filter("toxic"), _extract_stem_occurrences, schema)
        .groupBy("stem", "before")
        .agg(F.min("after").alias("after"), F.min("count").alias("count"))
        .groupBy("stem", "after")
        .agg(F.min("count").alias("count"))
    )

    def compute_toxic_gain(weight: float) -> Column:
        prob = 1 - (1 - base_rate) * exp(-weight * col("count"))
        return F.sum(ln(prob) - math.log(base_rate))

    clean_count = coalesce("clean_count", lit(0)) + _PRIOR_CLEAN_OCCURRENCES
    candidates = (
        struct(F.round(col("gains")[i] - weight * clean_count, 6), lit(weight))
        for i, weight in enumerate(_WEIGHTS)
    )
    return (
        occurrences.groupBy("stem")
        .agg(array(*map(compute_toxic_gain, _WEIGHTS)).alias("gains"))
        .filter(array_max("gains") >= min_gain)
        .join(clean_counts, "stem", "left")
        .select("stem", inline(array(greatest(*candidates))).alias("gain", "weight"))
        .filter(col("gain") >= min_gain)
        .orderBy(desc("gain"), F.length(trim("stem")).desc(), "stem")
        .select("stem", "weight")
        .collect()
    )


def _drop_overlapping_stems(ranked_stems: list[tuple[str, float]]) -> dict[str, float]:
    """Keep the higher-ranked stem when one is a prefix of another, so no word is counted twice."""
    weights, seen_prefixes = {}, set()
    for stem, weight in ranked_stems:
        prefixes = {stem[:length] for length in _STEM_LENGTHS}
        if stem not in seen_prefixes and weights.keys().isdisjoint(prefixes):
            weights[stem] = weight
            seen_prefixes |= prefixes
    return weights


def _count_stems(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches, 2 * arrays.SLICE_BYTES):
        _, word_ids, vocabulary = _tokenize(batch["text"])
        counts = np.bincount(word_ids)
        for length in _STEM_LENGTHS:
            word_counts = pa.table(
                {"stem": _extract_stems(vocabulary, length), "count": counts}
            ).drop_null()
            stem_counts = word_counts.group_by("stem", use_threads=False).aggregate(
                [("count", "sum")]
            )
            yield from stem_counts.rename_columns(["stem", "count"]).to_batches()


def _extract_stem_occurrences(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield one row per text and stem with the occurrence count and context hashes.

    `before` and `after` hash the two words on either side of the stem's first occurrence.
    """
    for batch in arrays.split_text_batches(batches):
        row_ids, word_ids, vocabulary = _tokenize(batch["text"])
        data, offsets = arrays.utf8_bytes(vocabulary)
        hashes = arrays.RollingHash(data).of_ranges(offsets[:-1], offsets[1:])[word_ids]
        context = [
            np.roll(hashes, shift) * (np.roll(row_ids, shift) == row_ids)
            for shift in (2, 1, -1, -2)
        ]
        before = arrays.mix64(context[0]) + context[1]
        after = arrays.mix64(context[2]) + context[3]
        for length in _STEM_LENGTHS:
            stems = _extract_stems(vocabulary, length).dictionary_encode()
            stem_ids = stems.indices.fill_null(-1).to_numpy().astype(np.int64)[word_ids]
            positions = np.flatnonzero(stem_ids >= 0)
            stem_row_keys = stem_ids[positions] * len(batch) + row_ids[positions]
            _, first_indices, counts = np.unique(
                stem_row_keys, return_index=True, return_counts=True
            )
            positions = positions[first_indices]
            stem_values = stems.dictionary.take(stem_ids[positions])
            yield pa.record_batch(
                {
                    "stem": stem_values,
                    "count": counts,
                    "before": before[positions],
                    "after": after[positions],
                }
            )


def _extract_features(weights: dict[str, float], texts: pa.Array) -> np.ndarray:
    """Return [intercept, log evidence, log length] for each text's highest-scoring passage.

    The length feature is 0 when there is no evidence.
    """
    known_stems = pa.array(weights, pa.string())
    stem_weights = np.array([*weights.values(), 0.0])
    row_ids, word_ids, vocabulary = _tokenize(texts)
    word_weights = np.zeros(len(vocabulary))
    for stem_length in sorted(set(map(len, weights))):
        stem_ids = pc.index_in(_extract_stems(vocabulary, stem_length), known_stems)
        word_weights += stem_weights[stem_ids.fill_null(len(known_stems)).to_numpy()]
    log_evidence = np.log1p(
        _max_passage_scores(row_ids, word_weights[word_ids]) / _BACKGROUND
    )
    log_length = np.log(np.minimum(np.bincount(row_ids), _PASSAGE_WORDS)) * (
        log_evidence > 0
    )
    return np.column_stack([np.ones(len(texts)), log_evidence, log_length])


def _max_passage_scores(row_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each row's maximum weight sum over a sliding window of `_PASSAGE_WORDS` words."""
    hits = np.flatnonzero(weights)
    # Offset consecutive rows by one window length so that no window spans two rows.
    positions = hits + row_ids[hits] * _PASSAGE_WORDS
    prefix_sums = np.append(0.0, np.cumsum(weights[hits]))
    window_sums = (
        prefix_sums[np.searchsorted(positions, positions + _PASSAGE_WORDS)]
        - prefix_sums[:-1]
    )
    max_scores = np.zeros(row_ids[-1] + 1)
    np.maximum.at(max_scores, row_ids[hits], window_sums.round(6))
    return max_scores


def _extract_feature_lists(weights: dict[str, float], texts: pa.Array) -> pa.Array:
    return pa.array(_extract_features(weights, texts).tolist(), pa.list_(pa.float64()))


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit an L2-regularized logistic regression using Newton's method with a capped step size."""
    coefficients = np.zeros(features.shape[1])
    ridge = _RIDGE * np.eye(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (labels - probs) - ridge @ coefficients
        hessian = (features.T * (probs * (1 - probs))) @ features + ridge
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(np.abs(step).max(), 1.0)
    return tuple(coefficients.round(6).tolist())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
