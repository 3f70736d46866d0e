"""Tests for the helpers that split and hash Arrow batches within a task."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import arrays


@settings(deadline=None)
@given(st.lists(st.integers(0, 6)), st.integers(1, 5), st.integers(1, 80))
def test_rebatch_by_group_preserves_rows_without_splitting_groups(
    keys, batch_rows, min_bytes
):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = arrays.rebatch_by_group(table.to_batches(batch_rows), ["key"], min_bytes)
    keys_per_batch = [batch["key"].to_pylist() for batch in batches]
    assert sum(keys_per_batch, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))


@settings(deadline=None)
@given(st.lists(st.text(max_size=8), min_size=1))
def test_code_points_round_trip(texts):
    code_points, offsets = arrays.code_points(pa.array(["skipped", *texts])[1:])
    parts = np.split(code_points, offsets[1:-1])
    assert ["".join(map(chr, part)) for part in parts] == [
        f"{text}\n" for text in texts
    ]


def test_hash_words_avoids_polynomial_hash_collision_on_thue_morse_strings():
    parity = [i.bit_count() % 2 for i in range(2048)]
    words = ["".join(letters[bit] for bit in parity) for letters in ("ab", "ba", "ab")]
    data, offsets = arrays.utf8_bytes(pa.array(words))
    hashes = arrays.hash_words(data, data != ord("\n"), offsets).to_pylist()
    assert hashes[0] == hashes[2] != hashes[1]


def test_rolling_hash_is_position_independent():
    pattern = np.random.default_rng(0).integers(0, 256, 1009)
    hasher = arrays.RollingHash(np.tile(pattern, 3200))
    starts = np.arange(1009 * 3199)
    for hashes in hasher.of_ranges(starts, starts + 40), hasher.of_windows(40)[starts]:
        assert (hashes.reshape(-1, 1009) == hashes[:1009]).all() and len(
            set(hashes[:1009])
        ) == 1009
