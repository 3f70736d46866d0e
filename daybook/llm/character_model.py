"""A character n-gram language model over letters and word breaks, trained on a whole corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm import arrays
from daybook.llm.corpus import sanitize_text
from daybook.llm.workers import Batches, map_batches

WORD_BREAK = ord(" ")
ORDER = 4

# Each n-gram is packed into one integer. 12 bits per symbol distinguish the letters of any alphabet.
_SYMBOL_BITS = 12
_MAX_SYMBOL = (1 << _SYMBOL_BITS) - 1
STATE_BITS = _SYMBOL_BITS * (ORDER - 1)

# Counts are stored in hash slots, so the model is 16 MiB regardless of corpus size.
_SLOT_BITS = 22
# Pseudocount given to the next lower order, and the base probability of an unseen symbol.
_SMOOTHING = 4.0
_UNSEEN_PROBABILITY = 1 / 64


class CharacterModel:
    """An interpolated n-gram model. A state is the context back to the last word break, inclusive."""

    def __init__(self, counts: np.ndarray) -> None:
        self._counts = counts

    @classmethod
    def train(cls, docs: DataFrame) -> "CharacterModel":
        """Train on every text in `docs`. An empty corpus gives a uniform distribution."""
        texts = docs.select(sanitize_text().alias("text"))
        partial_counts = map_batches(texts, _count_ngrams, "slot long, count double")
        totals = (
            partial_counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros(1 << _SLOT_BITS, np.float32)
        counts[totals["slot"].to_numpy()] = totals["count"].to_numpy()
        return cls(counts)

    def advance(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and transition cost (negative log probability) for each symbol."""
        ngrams = (states << _SYMBOL_BITS) | _wrap_symbols(symbols)
        probs = np.full(len(ngrams), _UNSEEN_PROBABILITY)
        for ngram_slots, context_slots in _slots_by_order(ngrams):
            context_counts = self._counts.take(context_slots)
            ngram_counts = np.minimum(self._counts.take(ngram_slots), context_counts)
            probs = (ngram_counts + _SMOOTHING * probs) / (context_counts + _SMOOTHING)
        return np.where(
            symbols == WORD_BREAK, WORD_BREAK, ngrams & ((1 << STATE_BITS) - 1)
        ), -np.log(probs)


def _count_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << _SLOT_BITS)
    folded = arrays.folded_alphanumerics()
    symbol_table = _wrap_symbols(
        np.where(folded > ord("9"), folded, WORD_BREAK)
    ).astype(np.int16)
    chunks = (
        pa.record_batch({"text": arrays.chunk_texts(batch["text"]).values})
        for batch in batches
    )
    for batch in arrays.split_text_batches(chunks):
        symbols = np.append(
            np.int16(WORD_BREAK),
            symbol_table.take(arrays.code_points(batch["text"])[0]),
        )
        ngrams = np.sort(_encode_ngrams(symbols))
        offsets = arrays.run_offsets(ngrams)
        for slots in _slots_by_order(ngrams[offsets[:-1]]):
            np.add.at(
                counts,
                np.concatenate(slots),
                np.tile(np.diff(offsets).astype(float), 2),
            )
    used_slots = np.flatnonzero(counts)
    yield pa.record_batch({"slot": used_slots, "count": counts[used_slots]})


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Pack each symbol and its context into an integer, skipping repeated word breaks."""
    ngrams = symbols.astype(np.int64)
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, ORDER):
        lagged = np.roll(symbols, lag)
        ngrams |= (lagged * in_word).astype(np.int64) << (lag * _SYMBOL_BITS)
        in_word &= lagged != WORD_BREAK
    return ngrams[ngrams != (WORD_BREAK << _SYMBOL_BITS | WORD_BREAK)]


def _slots_by_order(ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash slots of the n-grams and their contexts for each order, lowest first."""
    for order in range(1, ORDER + 1):
        suffixes = (ngrams & ((1 << order * _SYMBOL_BITS) - 1)) | (
            order << ORDER * _SYMBOL_BITS
        )
        yield _hash_to_slot(suffixes), _hash_to_slot(suffixes & ~_MAX_SYMBOL)


def _hash_to_slot(ngrams: np.ndarray) -> np.ndarray:
    return arrays.mix64(ngrams) & ((1 << _SLOT_BITS) - 1)


def _wrap_symbols(symbols: np.ndarray) -> np.ndarray:
    return (symbols - 1) % _MAX_SYMBOL + 1
