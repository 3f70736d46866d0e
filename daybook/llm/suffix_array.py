"""Suffix array (SA-IS) and permuted longest-common-prefix (PLCP) array construction for one shard.

The algorithms follow Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure
Induced-Sorting" (2009), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array"
(2009). The input text is an integer array terminated by a unique 0 sentinel.
"""

import numpy as np

from daybook.llm.arrays import differs_from_previous

_PENDING = -1
_MIN_LOOKAHEAD = 2048


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the text's suffixes in lexicographic order."""
    if text.max() == len(text) - 1 and np.bincount(text).all():
        return np.argsort(text).astype(np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    sorter = _InducedSorter(text, is_s_type)

    # Inducing from any initial order sorts the leftmost S-type (LMS) suffixes by their LMS substrings.
    partially_sorted = sorter.induce(
        lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        partially_sorted[is_lms[partially_sorted]]
    ]
    reduced_text = _name_lms_substrings(text, lms_positions, lms_order)
    return sorter.induce(lms_positions[build_suffix_array(reduced_text)])


def compute_permuted_lcp(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix with its predecessor in `suffix_array`, in text order.

    If a suffix and its predecessor are preceded by the same symbol, the length is one less than at
    the previous position. Only the remaining, irreducible values are computed by comparison.
    """
    predecessor = np.empty_like(suffix_array)
    predecessor[suffix_array] = np.roll(suffix_array, 1)
    prev_symbols = np.roll(text, 1)
    irreducible = np.flatnonzero(prev_symbols != prev_symbols[predecessor]).astype(
        np.int32
    )

    positions = np.arange(len(text), dtype=np.int32)
    match_ends = positions.copy()
    match_ends[irreducible] += _common_prefix_lengths(
        text, irreducible, predecessor[irreducible]
    )
    return np.maximum.accumulate(match_ends) - positions


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, which are smaller than the next suffix.

    All positions in a run of equal symbols have the type of the run's last position.
    """
    run_ends = np.append(np.flatnonzero(text[:-1] != text[1:]), len(text) - 1)
    is_s_type_run = np.append(text[run_ends[:-1]] < text[run_ends[:-1] + 1], True)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1))


class _InducedSorter:
    """Induces the order of all suffixes from the order of the LMS suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray) -> None:
        self._text = text
        counts = np.bincount(text)
        self._ends = np.cumsum(counts)
        self._starts = self._ends - counts
        # Within each symbol's bucket, L-type (larger) suffixes precede S-type (smaller) suffixes.
        s_type_counts = np.bincount(text[is_s_type], minlength=len(counts))
        sub_bucket_sizes = np.column_stack(
            [counts - s_type_counts, s_type_counts]
        ).ravel()
        self._holds_smaller = np.repeat(
            np.tile([False, True], len(counts)), sub_bucket_sizes
        )
        # The symbol before each position if its suffix is L-type or S-type respectively, otherwise 0.
        self._larger_before = np.roll(text * ~is_s_type, 1)
        self._smaller_before = np.roll(text * is_s_type, 1)

    def induce(self, lms_suffixes: np.ndarray) -> np.ndarray:
        """Place the LMS suffixes at their bucket ends, then run a forward and a backward pass."""
        # Slots that the first pass neither fills nor needs hold suffix 0, which induces nothing.
        slots = np.where(self._holds_smaller, np.int32(0), np.int32(_PENDING))
        symbols = self._text[lms_suffixes]
        cumulative_counts = np.cumsum(np.bincount(symbols, minlength=len(self._ends)))
        slots[
            np.arange(len(lms_suffixes)) + (self._ends - cumulative_counts)[symbols]
        ] = lms_suffixes
        _induce_pass(slots, self._larger_before, self._starts.copy())

        slots[1:][self._holds_smaller[1:]] = _PENDING
        _induce_pass(slots[::-1], self._smaller_before, len(slots) - self._ends)
        return slots


def _induce_pass(
    slots: np.ndarray, prev_symbols: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Scan the slots, appending the suffix that starts one position earlier to its bucket.

    All slots up to the next pending one are final, so they are handled in one vectorised step.
    """
    position, lookahead = 0, _MIN_LOOKAHEAD
    while position < len(slots):
        window = slots[position : position + lookahead]
        ready = window[: (window == _PENDING).argmax() or len(window)]
        position = position + len(ready)
        lookahead = 2 * len(ready) + _MIN_LOOKAHEAD

        symbols = prev_symbols.take(ready)
        source_indices = symbols.nonzero()[0]
        source_indices = source_indices.take(
            symbols.take(source_indices).argsort(kind="stable")
        )
        symbols = symbols.take(source_indices)
        target_indices = np.arange(len(symbols))
        target_indices -= np.maximum.accumulate(
            target_indices * differs_from_previous(symbols)
        )
        target_indices += bucket_heads.take(symbols)
        slots[target_indices] = ready.take(source_indices) - 1
        # If a bucket head is assigned more than once, the last write wins.
        bucket_heads[symbols] = target_indices + 1


def _name_lms_substrings(
    text: np.ndarray, starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks by `order` to the LMS substrings, giving equal substrings the same rank."""
    lengths = (np.diff(starts, append=starts[-1]) + 1)[order]
    sorted_starts = starts[order]
    max_lengths = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
    is_new_rank = (
        _common_prefix_lengths(text, sorted_starts[1:], sorted_starts[:-1], max_lengths)
        < lengths[1:]
    )
    ranks = np.zeros(len(starts), np.int32)
    ranks[order[1:]] = np.cumsum(is_new_rank)
    return ranks


def _common_prefix_lengths(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_lengths: np.ndarray | None = None,
) -> np.ndarray:
    """Return the LCP length for each pair of distinct positions, capped at `max_lengths` if given."""
    lengths = np.zeros(len(left), np.int32)
    active_pairs = (
        np.arange(len(left)) if max_lengths is None else np.flatnonzero(max_lengths)
    )
    prefix_length = 0
    while len(active_pairs):
        shifted = text[prefix_length:]
        active_pairs = active_pairs[
            shifted.take(left.take(active_pairs))
            == shifted.take(right.take(active_pairs))
        ]
        prefix_length += 1
        lengths[active_pairs] = prefix_length
        if max_lengths is not None:
            active_pairs = active_pairs[max_lengths.take(active_pairs) > prefix_length]
    return lengths
