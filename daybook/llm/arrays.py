"""NumPy helpers for vectorized text processing in size-bounded slices."""

import re
import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from daybook.llm.workers import Batches

SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
# Polynomial hashes of longer strings have collisions that do not depend on the base.
_MAX_ROLLING_HASH_WORD_LENGTH = 256
_TABLE_BITS = 20
_TABLE_SIZE = 1 << _TABLE_BITS

# Match up to SLICE_BYTES characters, then extend to the end of a multi-character word so that
# spaced-out words ("w o r d") are not split across chunks.
_CHUNK_PATTERN = re.compile(
    rf".{{1,{SLICE_BYTES}}}+.*?(?:[^\W_]{{2}}[ \t-\r]|\Z)", re.DOTALL
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flattened array of segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def differs_from_previous(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal keys."""
    differs = np.zeros(len(keys[0]), bool)
    differs[:1] = True
    for key in keys:
        differs[1:] |= key[1:] != key[:-1]
    return differs


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    return np.append(np.flatnonzero(differs_from_previous(*keys)), len(keys[0]))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def split_ranges(
    starts: np.ndarray, ends: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most `max_length` elements."""
    chunk_counts = -((starts - ends) // max_length)
    chunk_starts = np.repeat(starts, chunk_counts) + max_length * expand_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    return chunk_starts, np.minimum(
        chunk_starts + max_length, np.repeat(ends, chunk_counts)
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than `np.unique` for hashes."""
    values = np.sort(values)
    return values[differs_from_previous(values)]


def find_in_sorted(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up `values` in `sorted_values` and return the indices of the matches in each array."""
    positions = np.searchsorted(sorted_values, values)
    in_bounds = np.flatnonzero(positions < len(sorted_values))
    found = in_bounds[sorted_values[positions[in_bounds]] == values[in_bounds]]
    return found, positions[found]


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function so that all output bits are well distributed."""
    mixed = values.view(np.uint64)
    for shift in (32, 29):
        mixed = (mixed ^ (mixed >> shift)) * np.uint64(_BASE)
    return (mixed ^ (mixed >> 32)).view(np.int64)


class RollingHash:
    """A 64-bit polynomial rolling hash that hashes any range of a sequence in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._sums = np.zeros(len(symbols) + 1, np.int64)
        np.add(symbols, 1, out=self._sums[1:], dtype=np.int64)
        np.cumsum(_multiply_by_powers(self._sums, _BASE), out=self._sums)

    def of_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each range."""
        hashes = self._sums[ends] - self._sums[starts]
        hashes *= _power_table(_INVERSE_BASE)[starts & (_TABLE_SIZE - 1)]
        if len(self._sums) > _TABLE_SIZE:
            hashes *= _power_table(_INVERSE_BASE, _TABLE_SIZE)[starts >> _TABLE_BITS]
        return mix64(hashes)

    def of_windows(self, width: int) -> np.ndarray:
        """Hash each sliding window. Cheaper than `of_ranges`, but only the high bits are well mixed."""
        return _multiply_by_powers(
            self._sums[width:] - self._sums[:-width], _INVERSE_BASE
        )


@cache
def _power_table(base: int, step: int = 1) -> np.ndarray:
    """Return a fixed-size lookup table of `base ** (i * step)` modulo 2**64."""
    factors = np.full(_TABLE_SIZE, pow(base, step, 1 << 64), np.uint64)
    factors[0] = 1
    return np.cumprod(factors).view(np.int64)


def _multiply_by_powers(values: np.ndarray, base: int) -> np.ndarray:
    """Multiply each `values[i]` by `base ** i` in place."""
    for block_index, start in enumerate(range(0, len(values), _TABLE_SIZE)):
        block = values[start : start + _TABLE_SIZE]
        block *= _power_table(base)[: len(block)]
        if block_index:
            block *= _power_table(base, _TABLE_SIZE)[block_index]
    return values


def hash_words(
    symbols: np.ndarray, in_word: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Return a list of word hashes for each of the concatenated texts."""
    starts, ends = find_true_runs(in_word)
    hashes = RollingHash(symbols).of_ranges(starts, ends)
    for i in np.flatnonzero(ends - starts > _MAX_ROLLING_HASH_WORD_LENGTH):
        hashes[i] = (
            xxhash.xxh3_64_intdigest(symbols[starts[i] : ends[i]].tobytes()) >> 1
        )
    return list_array(np.searchsorted(starts, offsets), hashes)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of non-null texts, appending a newline to each."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `utf8_bytes`, but return code points instead of bytes."""
    utf32 = utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32, np.int32), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy() + 1
    )


@cache
def folded_alphanumerics() -> np.ndarray:
    """Map letter, mark and digit code points to their lowercase NFKC form, and all others to 0."""
    table = np.zeros(sys.maxunicode + 1, np.int32)
    for code in range(len(table)):
        if unicodedata.category(chr(code))[0] in "LMN":
            normalized = unicodedata.normalize("NFKC", chr(code)).lower()
            table[code] = ord(normalized) if len(normalized) == 1 else code
    return table


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most `max_bytes` plus one text. Texts are never split."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(offsets[:-1] // max_bytes).tolist())
    )


def with_slicing(
    function: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Wrap `function` to process texts one size-bounded slice at a time."""
    return lambda texts: pa.concat_arrays(
        [function(texts[rows]) for rows in iter_slices(texts)]
    )


def chunk_texts(texts: pa.Array) -> pa.ListArray:
    """Split each text into chunks at word boundaries. A text that fits in a slice is one chunk."""
    if pc.binary_length(texts).to_numpy().max(initial=0) <= SLICE_BYTES:
        return list_array(np.arange(len(texts) + 1), texts)
    return pa.array(
        map(_CHUNK_PATTERN.findall, texts.to_pylist()), pa.list_(pa.string())
    )


def map_chunks(
    function: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> pa.ListArray:
    """Apply `function` to text chunks in size-bounded slices and group the results by text."""
    chunks = chunk_texts(texts)
    results = with_slicing(function)(chunks.values) if len(texts) else function(texts)
    return list_array(chunks.offsets.to_numpy(), results)


def tokenize_in_chunks(
    tokenize: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts chunk by chunk and return the flattened tokens and per-text offsets."""
    chunk_tokens = map_chunks(tokenize, texts)
    offsets = chunk_tokens.values.offsets.take(chunk_tokens.offsets).cast(pa.int64())
    return chunk_tokens.values.values.to_numpy(), offsets.to_numpy()


def split_text_batches(
    batches: Batches, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the size of the `text` column in each."""
    for batch in batches:
        yield from (batch[rows] for rows in iter_slices(batch["text"], max_bytes))


def rebatch_by_group(
    batches: Batches, key: Sequence[str], min_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by a numeric key to about `min_bytes` without splitting any group."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= min_bytes:
            combined = pa.concat_batches(buffered)
            if last_group_start := run_offsets(
                *(combined[name].to_numpy() for name in key)
            )[-2]:
                yield combined[:last_group_start]
            buffered = [combined[last_group_start:]]
    if buffered:
        yield pa.concat_batches(buffered)
