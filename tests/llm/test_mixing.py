"""Tests for budget allocation against brute force, and mix plans against hand-computed targets."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from daybook.llm import mixing, queries
from tests.helpers import row_multiset, make_df, values
from tests.llm.texts import collect_by_id, with_clashing_columns

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def count_tokens(counts_by_length: dict[int, int]) -> int:
    return sum(length * count for length, count in counts_by_length.items())


@given(st.lists(st.integers(0, 60), max_size=12), st.integers(0, 300))
def test_allocation_matches_closest_subset_sum(lengths, budget):
    subset_sums = {0}
    for length in lengths:
        subset_sums |= {total + length for total in subset_sums}
    allocation = mixing.allocate_budget(Counter(lengths), budget)
    assert Counter(allocation) <= Counter(lengths)
    assert count_tokens(allocation) == min(
        sorted(subset_sums), key=lambda total: abs(total - budget)
    )


def test_large_budget_allocation_is_exact_and_preserves_length_distribution():
    available = {length: 10**10 // length for length in range(7, 5000)}
    budget = count_tokens(available) * 3 // 10 + 1
    allocation = mixing.allocate_budget(available, budget)
    assert count_tokens(allocation) == budget
    assert all(
        abs(allocation[length] / count - 0.3) < 0.001
        for length, count in available.items()
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    # 1,500 words weighted 5:2:1:5. "B" is capped at 200, then the null source at 700, leaving 600.
    lengths = {
        "B": [10] * 10,
        "a": [50, 100, 100],
        "é": [0, *range(1, 25)],
        None: [7] * 50,
    }
    rows = [
        ("w " * length, source)
        for source, doc_lengths in lengths.items()
        for length in doc_lengths
    ]
    docs_df = make_df(
        spark, DOCS_SCHEMA, [(n, *row) for n, row in enumerate([*rows, (None, "a")])]
    )
    plan = queries.build_mix_plan(with_clashing_columns(docs_df)).collect()

    words_by_source = Counter()
    for row in plan:
        words_by_source[row.source] += row.size * row.copies
    assert {row.source: row.target for row in plan} == pytest.approx(words_by_source)
    assert words_by_source == {"B": 200, "a": 400, "é": 200, None: 700}
    assert len(plan) == len(rows) + 1 and max(row.copies for row in plan) == 2


def test_sampling_depends_on_seed_not_partitioning(spark):
    rng = random.Random(0)
    rows = [(n, "w " * rng.choice([5, 5, 5, 8]), "hot") for n in range(600)]
    weights_df = make_df(
        spark, WEIGHTS_SCHEMA, [("hot", 1.0), ("hot", 1.0), ("absent", 9.0)]
    )

    def collect_plan(partitions: int, seed: int) -> dict:
        sizes_df = mixing.compute_document_sizes(
            make_df(spark, DOCS_SCHEMA, rows).repartition(partitions)
        )
        return collect_by_id(
            mixing.plan_mix(
                sizes_df, weights_df, budget_share=0.5, max_epochs=1, seed=seed
            )
        )

    baseline = collect_plan(partitions=1, seed=1)
    assert sum(row.size * row.copies for row in baseline.values()) == round(
        baseline[0].target
    )
    assert (
        baseline
        == collect_plan(partitions=5, seed=1)
        != collect_plan(partitions=1, seed=2)
    )


def test_mix_upsamples_documents_and_handles_edge_case_rows(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, "c", "x"), (2, "d", "unweighted")]
    docs_df = with_clashing_columns(
        make_df(spark, DOCS_SCHEMA, [*rows, (3, "w " * 300_000, "x")])
    )
    weights_df = make_df(spark, WEIGHTS_SCHEMA, [("x", 1.0), ("unweighted", None)])
    plan_df = mixing.plan_mix(
        mixing.compute_document_sizes(docs_df), weights_df, budget_share=9, max_epochs=2
    )
    mix_df = mixing.apply_mix_plan(docs_df, plan_df)
    assert mix_df.columns == [*docs_df.columns, "epoch"]
    assert values(mix_df, "doc_id", "epoch") == row_multiset(
        (1, 1), (1, 2), (3, 1), (3, 2)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "x")]])
def test_corpus_without_words_yields_empty_mix(spark, rows):
    plan_df = queries.build_mix_plan(make_df(spark, DOCS_SCHEMA, rows))
    assert values(plan_df, "target", "copies") == row_multiset(*[(0.0, 0)] * len(rows))
