"""Restore words obfuscated by leetspeak, spacing or repeated letters.

Uses a noisy channel model in which each character has a few candidate decodings: "1" may be "i",
"l" or a word break, and a repeated letter or a gap may be deleted. The Viterbi algorithm finds the
decoding that minimizes the sum of the channel and character model costs. All distinct ambiguous
words in a batch are decoded together, one position per step.
"""

from functools import cache, partial

import numpy as np
import pyarrow as pa

from daybook.llm import arrays
from daybook.llm.character_model import WORD_BREAK, STATE_BITS, CharacterModel

# Digits and special characters, and the letters they commonly replace. An asterisk masks a vowel.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}

# Channel model costs, as negative log probabilities.
_LOOKALIKE_COST = 1.5
_SIGN_INSIDE_WORD_COST = 5.0
_GAP_REMOVAL_COST = 0.5
_GAP_AS_BREAK_COST = 1.5
_STRETCHED_LETTER_COST = 0.5
_DOUBLED_LETTER_COST = 6.0

_EPSILON_SYMBOL = 0
_GAP = ord(".")
_END_OF_TEXT = ord("\n")
# Longer words are decoded in chunks to bound the number of Viterbi steps per batch.
_MAX_LATTICE_LENGTH = 64


def deobfuscate(texts: pa.Array, model: CharacterModel) -> pa.Array:
    """Return the most likely decoding of each text as lowercase words separated by single spaces."""
    decoded_chunks = arrays.map_chunks(
        partial(_deobfuscate_chunks, model=model), texts
    ).to_pylist()
    return pa.array(
        [" ".join(filter(None, chunks)) for chunks in decoded_chunks], pa.string()
    )


def _deobfuscate_chunks(texts: pa.Array, model: CharacterModel) -> pa.Array:
    observed = _encode_texts(texts)
    is_letter = _is_letter(observed)
    output = np.where(is_letter, observed, WORD_BREAK)

    starts, ends = _find_ambiguous_words(observed, is_letter)
    hashes = arrays.RollingHash(observed).of_ranges(starts, ends)
    _, unique_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    lengths = ends - starts
    offsets = arrays.lengths_to_offsets(lengths[unique_indices])
    decoded = _viterbi(
        observed[arrays.expand_ranges(starts[unique_indices], lengths[unique_indices])],
        offsets,
        model,
    )
    output[arrays.expand_ranges(starts, lengths)] = decoded[
        arrays.expand_ranges(offsets[inverse], lengths)
    ]

    output[observed == _END_OF_TEXT] = _END_OF_TEXT
    output = output[output != _EPSILON_SYMBOL]
    output = output[(output != WORD_BREAK) | (np.roll(output, 1) > WORD_BREAK)]
    lines = output.astype("<i4").tobytes().decode("utf-32-le").split("\n")
    return pa.array([line.rstrip(" ") for line in lines[:-1]], pa.string())


@cache
def _build_symbol_table() -> np.ndarray:
    """Map each code point to its folded form or lookalike, a word break (whitespace) or a gap."""
    folded = arrays.folded_alphanumerics()
    table = np.where(folded == 0, _GAP, folded)
    table[[code for code in range(0x3001) if chr(code).isspace()]] = WORD_BREAK
    lookalike_codes = [ord(char) for char in LOOKALIKES]
    table[lookalike_codes] = lookalike_codes
    return table


def _is_letter(symbols: np.ndarray) -> np.ndarray:
    return (symbols >= ord("a")) & (symbols != ord("|"))


def _encode_texts(texts: pa.Array) -> np.ndarray:
    """Encode texts as symbols. A word break is a definite word boundary; a gap is a possible one."""
    codes, offsets = arrays.code_points(texts)
    symbols = _build_symbol_table().take(codes)
    symbols[offsets[1:] - 1] = _END_OF_TEXT
    is_letter = _is_letter(symbols)
    star_starts, star_ends = arrays.find_true_runs(symbols == ord("*"))
    star_counts = star_ends - star_starts
    is_masked_vowel = (
        is_letter[star_starts - 1] & is_letter[star_ends] & (star_counts <= 2)
    )
    symbols[arrays.expand_ranges(star_starts, star_counts * ~is_masked_vowel)] = _GAP

    # Collapse repeated separators to one and cap other runs at three, longer than in real words.
    is_repeat = ~arrays.differs_from_previous(symbols) & (symbols != _END_OF_TEXT)
    is_separator = (symbols == WORD_BREAK) | (symbols == _GAP)
    symbols = symbols[
        ~(is_repeat & (is_separator | (np.roll(is_repeat, 1) & np.roll(is_repeat, 2))))
    ]
    is_boundary = symbols <= WORD_BREAK
    symbols = symbols[
        ~((symbols == _GAP) & (np.roll(is_boundary, 1) | np.roll(is_boundary, -1)))
    ]
    symbols = symbols[(symbols != WORD_BREAK) | (np.roll(symbols, 1) != WORD_BREAK)]

    # Three or more single characters may be a spaced-out word, so treat their spaces as gaps.
    is_boundary = symbols <= WORD_BREAK
    is_single_char = (
        ~is_boundary & np.roll(is_boundary, 1) & np.roll(~_is_letter(symbols), -1)
    )
    is_letter_spacing = (
        (symbols == WORD_BREAK)
        & np.roll(is_single_char, 1)
        & np.roll(is_single_char, -1)
    )
    symbols[
        is_letter_spacing
        & (np.roll(is_letter_spacing, 2) | np.roll(is_letter_spacing, -2))
    ] = _GAP
    return symbols


def _find_ambiguous_words(
    observed: np.ndarray, is_letter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranges of words with a letter and multiple decodings, including trailing breaks."""
    in_word = observed > WORD_BREAK
    starts, ends = arrays.find_true_runs(in_word)
    has_alternatives = in_word & ~(is_letter & arrays.differs_from_previous(observed))
    segment_any = np.logical_or.reduceat
    is_ambiguous = segment_any(has_alternatives, starts) & segment_any(
        is_letter, starts
    )
    return arrays.split_ranges(
        starts[is_ambiguous], ends[is_ambiguous] + 1, _MAX_LATTICE_LENGTH
    )


def _build_lattice(observed: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Build the lattice for concatenated words as (arc offsets by position, symbols, costs)."""

    def shift_within_words(shift: int, boundaries: np.ndarray) -> np.ndarray:
        symbols = np.roll(observed, shift)
        symbols[boundaries] = _EPSILON_SYMBOL
        return symbols

    prev_symbols = shift_within_words(1, offsets[:-1])
    next_symbols = shift_within_words(-1, offsets[1:] - 1)
    is_letter = _is_letter(observed)
    is_gap = observed == _GAP
    is_repeat = observed == prev_symbols
    is_lookalike = (observed > WORD_BREAK) & ~is_letter & ~is_gap
    is_stretched = is_repeat & ((observed == next_symbols) | np.roll(is_repeat, 1))
    precedes_word = _is_letter(next_symbols) | (next_symbols == _GAP)
    arc_rules = [
        (is_letter, observed, 0.0),
        ((observed <= WORD_BREAK) | (is_lookalike & ~precedes_word), WORD_BREAK, 0.0),
        (is_lookalike & precedes_word, WORD_BREAK, _SIGN_INSIDE_WORD_COST),
        (is_gap, WORD_BREAK, _GAP_AS_BREAK_COST),
        (is_gap, _EPSILON_SYMBOL, _GAP_REMOVAL_COST),
        (is_stretched, _EPSILON_SYMBOL, _STRETCHED_LETTER_COST),
        (is_repeat & ~is_stretched, _EPSILON_SYMBOL, _DOUBLED_LETTER_COST),
    ]
    for char, letters in LOOKALIKES.items():
        # Treat a trailing exclamation mark as punctuation, not as a lookalike.
        is_match = (observed == ord(char)) & (precedes_word | (char != "!"))
        arc_rules += [(is_match, ord(letter), _LOOKALIKE_COST) for letter in letters]

    conditions, outputs, rule_costs = zip(*arc_rules)
    rule_positions = [np.flatnonzero(condition) for condition in conditions]
    symbols = [
        np.broadcast_to(output, observed.shape)[indices]
        for output, indices in zip(outputs, rule_positions)
    ]
    costs = np.repeat(rule_costs, [len(indices) for indices in rule_positions])
    positions = np.concatenate(rule_positions)
    order = np.argsort(positions, kind="stable")
    return (
        arrays.lengths_to_offsets(np.bincount(positions)),
        np.concatenate(symbols)[order],
        costs[order],
    )


def _viterbi(
    observed: np.ndarray, offsets: np.ndarray, model: CharacterModel
) -> np.ndarray:
    """Return the decoded symbol at each position along each word's minimum-cost lattice path."""
    arc_offsets, arc_symbols, arc_costs = _build_lattice(observed, offsets)
    fanouts = np.diff(arc_offsets)
    last_positions = offsets[1:] - 1
    is_last = np.zeros(len(observed), bool)
    is_last[last_positions] = True

    # Each active path has a position, model state, cost and backpointer into the previous step.
    positions = offsets[:-1]
    states = np.full(len(positions), WORD_BREAK)
    costs = np.zeros(len(positions))
    backpointers = np.arange(len(positions))
    steps = []
    while len(positions):
        paths = arrays.parent_indices(fanouts[positions])
        arcs = arrays.expand_ranges(arc_offsets[positions], fanouts[positions])
        positions = positions[paths]
        states = states[paths]
        symbols = arc_symbols[arcs]
        next_states, model_costs = model.advance(states, symbols)
        is_silent = (symbols == _EPSILON_SYMBOL) | (
            (symbols == WORD_BREAK) & (states == WORD_BREAK)
        )
        costs = costs[paths] + arc_costs[arcs] + model_costs * ~is_silent
        states = np.where(
            is_last[positions], WORD_BREAK, np.where(is_silent, states, next_states)
        )

        best = _argmin_by_key((positions << STATE_BITS) | states, costs)
        steps.append((positions[best], symbols[best], backpointers[paths[best]]))
        backpointers = np.flatnonzero(~is_last[positions[best]])
        active = best[backpointers]
        positions = positions[active] + 1
        states = states[active]
        costs = costs[active]

    decoded = np.empty_like(observed)
    selected = np.empty(0, np.int64)
    for positions, symbols, backpointers in reversed(steps):
        selected = np.append(selected, np.flatnonzero(is_last[positions]))
        decoded[positions[selected]] = symbols[selected]
        selected = backpointers[selected]
    return decoded


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each key, breaking ties by first occurrence."""
    order = np.argsort(keys, kind="stable")
    offsets = arrays.run_offsets(keys[order])
    min_costs = np.repeat(
        np.minimum.reduceat(costs[order], offsets[:-1]), np.diff(offsets)
    )
    min_indices = order[costs[order] == min_costs]
    return min_indices[arrays.differs_from_previous(keys[min_indices])]
