"""Test the edit-distance join against a brute-force comparison of all line pairs."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from daybook.llm.edit_distance import bounded_edit_distance
from daybook.llm.linking import TILE_BYTES_SETTING
from daybook.llm.repeated_lines import (
    LineMatching,
    find_repeated_lines,
    remove_repeated_lines,
    segment_keys,
)
from tests.helpers import row_multiset, settings, values
from tests.llm.texts import make_documents, find_connected_components, generate_text


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng: random.Random, line: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos] + rng.choice(["", "a", "😀"]) + line[pos + rng.randint(0, 1) :]
        )
    return line


@hypothesis_settings(max_examples=2000)
@given(st.text("abé", max_size=10), st.text("abé", max_size=10), st.integers(0, 5))
def test_bounded_edit_distance_matches_full_distance_up_to_limit(left, right, limit):
    assert bounded_edit_distance(left, right, limit) == min(
        edit_distance(left, right), limit + 1
    )


@hypothesis_settings(max_examples=2000, deadline=None)
@given(st.text("abcdefé", max_size=14), st.randoms(), st.integers(0, 3))
def test_probe_keys_include_a_segment_of_every_similar_shorter_line(line, rng, n_edits):
    pair = pa.array(sorted([line, apply_random_edits(rng, line, n_edits)], key=len))
    shorter_keys, longer_keys = segment_keys(
        pair, max_edits=n_edits, min_length=0
    ).to_pylist()
    assert set(shorter_keys[: n_edits + 1]) & set(longer_keys)


@pytest.mark.parametrize(
    ("matching", "tile_bytes"),
    [
        (LineMatching(), 30_000),
        (LineMatching(max_edits=1), 10_000),
        (LineMatching(max_edits=3, min_fuzzy_length=4), 1 << 21),
    ],
)
def test_duplicate_clusters_match_brute_force(spark, matching, tile_bytes):
    rng = random.Random(0)
    originals = [generate_text(rng, rng.randint(1, 6)) for _ in range(25)] + [
        "a" * 26,
        " " * 30,
        "",
    ]
    originals += [generate_text(rng, 6)] * 12
    docs = {
        doc_id: [
            apply_random_edits(rng, rng.choice(originals), rng.randint(0, 4))
            for _ in range(5)
        ]
        for doc_id in rng.sample(range(-(10**12), 10**12), 50)
    }
    for doc_id in rng.sample(sorted(docs), 45):
        name = "".join(rng.choices("xyz", k=8))
        docs[doc_id] += [
            f"Posted by {name} in the forum",
            f"{name[:4]} has replied to {name[4:]}!",
        ]
    lines = {
        (doc_id, line_no): line
        for doc_id, doc_lines in docs.items()
        for line_no, line in enumerate(doc_lines)
        if line.strip()
    }

    def is_match(left: str, right: str) -> bool:
        is_fuzzy = min(len(left), len(right)) >= matching.min_fuzzy_length
        limit = matching.max_edits if is_fuzzy else 0
        return (
            abs(len(left) - len(right)) <= limit and edit_distance(left, right) <= limit
        )

    edges = ((a, b) for a, b in combinations(lines, 2) if is_match(lines[a], lines[b]))
    expected = [
        (*line_key, *first_key, lines[line_key] == lines[first_key])
        for line_key, first_key in find_connected_components(lines, edges).items()
        if line_key != first_key
    ]
    docs_df = make_documents(
        spark, {doc_id: "\n".join(doc_lines) for doc_id, doc_lines in docs.items()}
    )
    with settings(spark, {TILE_BYTES_SETTING: str(tile_bytes)}):
        assert values(find_repeated_lines(docs_df, matching)) == row_multiset(*expected)


def test_removes_only_repeated_lines(spark):
    long_line = generate_text(random.Random(0), 30_000)
    before_and_after = [
        (
            1,
            "Posted on page 17 of the forum\n\nYes.",
            "Posted on page 17 of the forum\n\nYes.",
        ),
        (
            2,
            "My opinion\nPosted on page 28 of the forum\n\nYes.\nMy opinion",
            "My opinion\n",
        ),
        (3, "Posted on page 17 of the forum", ""),
        (4, None, None),
        (5, "", ""),
        (6, long_line, long_line),
        (7, f"x{long_line}y\nend", "end"),
    ]
    rows = [row[:2] for row in before_and_after]
    docs = make_documents(spark, [*rows, rows[0], (None, "A line without a document")])
    cleaned_df = remove_repeated_lines(docs)
    assert cleaned_df.columns == docs.columns
    assert values(cleaned_df, "doc_id", "text") == row_multiset(
        *(row[::2] for row in before_and_after)
    )


def test_short_lines_require_exact_match_and_blank_lines_are_ignored(spark):
    docs = make_documents(spark, {1: "Yes.\n \né\nYes.", 2: "Yes!\n \né\nYes."})
    expected = row_multiset((1, 3, 1, 0, True), (2, 2, 1, 2, True), (2, 3, 1, 0, True))
    assert values(find_repeated_lines(docs)) == expected


def test_empty_input(spark):
    assert remove_repeated_lines(
        make_documents(spark, {}), report_as="removed"
    ).isEmpty()
