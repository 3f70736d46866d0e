"""Tests for spanning edges in groups split across many tiles, using numeric payloads."""

import numpy as np
import pytest

from daybook.llm.linking import TILE_BYTES_SETTING, find_spanning_edges
from tests.helpers import settings
from tests.llm.texts import find_connected_components

NUM_NODES = 600


def make_matcher(rule):
    return lambda values: lambda index, candidates: rule(
        values[index], values[candidates]
    )


@pytest.mark.parametrize(
    "rule",
    [lambda a, b: (a == 377) | (b == 377), lambda a, b: a // 2 == b // 2],
    ids=["one centre matches all", "scattered pairs"],
)
def test_tiled_group_yields_exact_components_with_few_edges(spark, rule):
    members_df = spark.range(NUM_NODES).selectExpr(
        "1L AS group", "id AS node", "8 AS bytes"
    )
    payloads_df = spark.range(NUM_NODES).selectExpr("id AS node", "id AS value")
    with settings(spark, {TILE_BYTES_SETTING: "200000"}):
        edges = find_spanning_edges(
            members_df, payloads_df, make_matcher(rule)
        ).collect()

    nodes = np.arange(NUM_NODES)
    all_matches = np.argwhere(rule(nodes[:, None], nodes)).tolist()
    assert find_connected_components(
        range(NUM_NODES), edges
    ) == find_connected_components(range(NUM_NODES), all_matches)
    assert len(edges) < 3 * NUM_NODES
