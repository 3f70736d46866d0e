"""Tests for graph, set similarity and gap detection operators, compared with brute-force results."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import spark_partition_id

from daybook.operators.gaps import find_missing_ranges
from daybook.operators.graph import connected_components, resolve_pointers
from daybook.operators.similarity import generate_candidate_pairs, find_similar_sets
from tests.helpers import row_multiset, settings, make_df, values


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(100), 100)))
    edges += [(500, leaf) for leaf in range(400, 460)] + [(7, 7), (900, 900)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]

    components = {}
    for a, b in (edge for edge in edges if edge[0] != edge[1]):
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))

    actual_df = connected_components(make_df(spark, "node long, other long", edges))
    assert values(actual_df) == row_multiset(
        *((node, min(component)) for node, component in components.items())
    )


def test_connected_components_planning_scales_to_long_chains(spark):
    nodes = random.Random(0).sample(range(10**9), 20_000)
    actual_df = connected_components(
        make_df(spark, "node long, other long", pairwise(nodes))
    )
    assert values(actual_df, "root") == {min(nodes): len(nodes)}


def test_pointers_resolve_to_root_unless_they_enter_a_cycle(spark):
    chain = range(70)
    cycle = [100, 101, 102, 100]
    path_to_cycle = [*range(200, 220), 101]
    pointers = dict(
        [*pairwise(chain), *pairwise(cycle), *pairwise(path_to_cycle), (300, 5)]
    )

    def resolve(node: int) -> tuple[int | None, int | None]:
        for hops in range(len(pointers) + 1):
            if node not in pointers:
                return node, hops
            node = pointers[node]
        return None, None

    actual_df = resolve_pointers(
        make_df(spark, "node long, target long", pointers.items())
    )
    assert values(actual_df) == row_multiset(
        *((node, *resolve(node)) for node in pointers)
    )


@pytest.mark.parametrize("overlap", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_similar_sets_match_brute_force_jaccard(spark, overlap):
    rng = random.Random(0)
    sets = {}
    for base_id in range(12):
        items = rng.sample(range(1, 60), rng.randint(1, 12))
        for variant in range(5):
            sets[f"{base_id}.{variant}"] = {
                0,
                *(item for item in items if rng.random() < 0.9),
            }

    expected = [
        (a, b, len(sets[a]), len(sets[b]), shared_count)
        for a, b in combinations(sorted(sets), 2)
        if (shared_count := len(sets[a] & sets[b]))
        >= max(2, overlap * len(sets[a] | sets[b]))
    ]
    members = [(name, item) for name, items in sets.items() for item in items] * 2
    actual_df = find_similar_sets(
        make_df(spark, "name string, item long", members), overlap, min_shared=2
    )
    assert values(actual_df) == row_multiset(*expected)


def test_prunes_candidate_pairs_that_cannot_reach_threshold(spark):
    # 50,000 sets share four items and have one unique item each: over a billion pairs to prune.
    items_df = spark.range(200_000).selectExpr(
        "id DIV 4 AS content", "id % 4 AS item", "5 AS size", "50000 AS frequency"
    )
    assert generate_candidate_pairs(items_df, Fraction(4, 5)).isEmpty()


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_pairs_of_identical_sets_span_multiple_partitions(spark, adaptive):
    members_df = spark.range(3000).selectExpr(
        "string(id DIV 2) AS name", "id % 2 AS item"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        pairs_df = find_similar_sets(members_df, Fraction(4, 5))
        partition_sizes = [
            count
            for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 1500 * 1499 / 2 and len(partition_sizes) > 1


def test_finds_gaps_within_and_between_blocks_of_every_size(spark):
    boundaries = [-(1 << 48), 0, 1 << 16, 1 << 32, 1 << 48]
    ids = {boundary + offset for boundary in boundaries for offset in range(-130, 130)}
    ids = (ids | {-(2**63), 2**63 - 1}) - {-1, 63, 64, 1 << 32, (1 << 48) + 5}

    expected = [(a + 1, b - 1) for a, b in pairwise(sorted(ids)) if b - a > 1]
    df = make_df(spark, "id long", [(value,) for value in [*ids, *ids, None]])
    assert values(find_missing_ranges(df, "id")) == row_multiset(*expected)
