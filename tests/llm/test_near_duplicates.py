"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from daybook.llm import queries
from daybook.llm.linking import TILE_BYTES_SETTING
from daybook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.helpers import row_multiset, settings, values
from tests.llm.texts import (
    make_documents,
    find_connected_components,
    generate_text,
    replace_random_words,
    load_sample_texts,
)

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=Fraction(85, 100))


def brute_force_clusters(
    texts: dict[int, str | None], similarity: SimilarityConfig
) -> list[tuple]:
    def get_shingles(text: str | None) -> set[tuple[bytes, ...]]:
        words = re.findall(rb"\S+", (text or "").encode().lower())
        width = similarity.shingle_words
        starts = range(max(len(words) - width + 1, 1))
        return {tuple(words[start : start + width]) for start in starts} - {()}

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap >= similarity.threshold * (
            len(left) + len(right) - overlap
        )

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    edges = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if meets_jaccard_threshold(shingles[a], shingles[b])
    )
    return [
        (n, len(shingles[n]), root, n == root)
        for n, root in find_connected_components(shingles, edges).items()
    ]


def make_mixed_texts() -> dict[int, str | None]:
    """Generate edge cases, edit chains, shared boilerplate and variants around the thresholds."""
    rng = random.Random(0)
    texts = [None, None, "", " \n", "one", "ONE", "É", "é", "a b", "a\tb", "b a"]
    texts += ["x " * 9, "x " * 30]
    chain = [generate_text(rng, 120)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    footer = generate_text(rng, 30)
    texts += chain + [
        f"{generate_text(rng, rng.randint(1, 20))} {footer}" for _ in range(40)
    ]
    template = generate_text(rng, 80)
    words = generate_text(rng, 1300).split()
    texts += [f"{template} {generate_text(rng, rng.randint(3, 40))}" for _ in range(70)]
    texts += [
        " ".join(words[start : start + 60])
        for start in range(0, 1200, 2)
        if rng.random() < 0.7
    ]
    for length, num_variants in [(12, 10), (25, 20), (60, 20), (200, 150), (3000, 4)]:
        original = generate_text(rng, length)
        max_edits = max(length // 25, 1)
        texts += [
            replace_random_words(rng, original, rng.randint(0, max_edits))
            for _ in range(num_variants)
        ]
    return dict(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


@pytest.mark.parametrize(
    ("similarity", "tile_bytes"),
    [(STRICT_SIMILARITY, 40_000), (SimilarityConfig(), 1 << 21)],
)
def test_clusters_match_brute_force(spark, similarity, tile_bytes):
    texts = make_mixed_texts()
    with settings(spark, {TILE_BYTES_SETTING: str(tile_bytes)}):
        clusters_df = find_near_duplicates(make_documents(spark, texts), similarity)
    assert values(clusters_df) == row_multiset(*brute_force_clusters(texts, similarity))


def test_dedup_uses_inclusive_threshold_and_handles_edge_case_rows(spark):
    def make_numbered_text(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    # 17 of 20 shared shingles meet the threshold; 16 of 19 and an 80% prefix of a long text do not.
    texts = [
        make_numbered_text("a", 22),
        make_numbered_text("a", 19),
        make_numbered_text("b", 21),
        make_numbered_text("b", 18),
    ]
    texts += [
        make_numbered_text("c", 200_000),
        make_numbered_text("c", 160_000),
        make_numbered_text("c", 199_000),
    ]
    docs_df = make_documents(
        spark, [*enumerate(texts), (0, texts[0]), (None, "no id"), (9, None)]
    )
    deduped_df = drop_near_duplicates(docs_df, STRICT_SIMILARITY)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id") == row_multiset(0, 2, 3, 4, 5, 9)


def test_empty_input_yields_no_clusters(spark):
    assert find_near_duplicates(make_documents(spark, {})).isEmpty()


def test_rejects_threshold_too_low_for_sketch_size():
    with pytest.raises(ValueError, match="larger sketch"):
        SimilarityConfig(threshold=Fraction(1, 10))


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = load_sample_texts(spark, data_dir)
    clusters_df = queries.near_duplicate_components(spark, data_dir)
    assert values(clusters_df) == row_multiset(
        *brute_force_clusters(texts, STRICT_SIMILARITY)
    )
