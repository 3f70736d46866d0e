"""Tests for distributing hot keys across tasks and enforcing broadcast size limits."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
)

from daybook.operators import joins, skew
from daybook.operators.skew import SkewAwareGroups
from tests.helpers import row_multiset, get_physical_plan, settings, make_df, values

pytestmark = pytest.mark.usefixtures("tiny_slices")
SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def rows(spark):
    """Build skewed data: a third of the rows are duplicates with key 0, a third have null keys."""
    rng = random.Random(0)
    random_rows = [
        (rng.choice([None, rng.randrange(1, 90)]), rng.randrange(50))
        for _ in range(600)
    ]
    return make_df(
        spark, "key int, value int", [(0, 7)] * 300 + random_rows + [(None, None)]
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return make_df(
        spark, "key int, label string", [(None, "none"), (3, "three"), (-1, "unused")]
    )


@pytest.mark.parametrize("key", [["key"], []])
def test_sequence_matches_native_window_functions(rows, key):
    window = Window.partitionBy(*key).orderBy("value")
    value = struct("value")
    expected = rows.select(
        *key,
        "value",
        row_number().over(window),
        count("*").over(Window.partitionBy(*key)),
        lag(value).over(window),
        lead(value).over(window),
        F.max(value).over(Window.partitionBy(*key)),
    )
    actual = SkewAwareGroups(rows, key, ["value"]).in_sequence(rows)
    columns = [
        *key,
        "value",
        "position",
        "group_rows",
        "previous",
        "following",
        "final",
    ]
    assert values(actual, *columns) == values(expected)


def test_sequence_handles_empty_slices(rows):
    subset_df = rows.filter("key IS NULL AND value IN (1, 25, 49)").distinct()
    actual = SkewAwareGroups(rows, ["key"], ["value"]).in_sequence(subset_df)
    expected = row_multiset((1, 1, None), (25, 2, 1), (49, 3, 25))
    assert values(actual, "value", "position", "previous.value") == expected


def test_totals_match_native_window_aggregates(rows):
    expected = rows.withColumn("total", F.sum("value").over(Window.partitionBy("key")))
    assert values(
        SkewAwareGroups(rows, ["key"]).with_totals(rows, total=F.sum("value"))
    ) == values(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, how):
    expected = joins.join_null_safe(rows, lookup, ["key"], how)
    assert values(SkewAwareGroups(rows, ["key"]).join(rows, lookup, how)) == values(
        expected
    )


def test_hot_key_is_split_across_partitions(spark, rows, lookup):
    groups = SkewAwareGroups(rows, ["key"], ["value"])
    with settings(spark, SHUFFLE_JOIN_CONF):
        for result in (groups.in_sequence(rows), groups.join(rows, lookup, "left")):
            key_partition_counts = values(result.select("key", spark_partition_id()))
            assert max(key_partition_counts.values()) < 250


@pytest.mark.parametrize(("limit", "is_broadcast"), [(3, True), (2, False)])
def test_broadcasts_only_within_row_limit(
    monkeypatch, rows, lookup, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    plan = get_physical_plan(rows.join(joins.broadcast_if_small(lookup), "key"))
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_lookup_over_broadcast_limit_returns_same_rows(monkeypatch, rows, lookup):
    expected = values(skew.join_lookup(rows, lookup, ["key"]))
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    assert values(skew.join_lookup(rows, lookup, ["key"])) == expected


@pytest.mark.parametrize("slots", [joins.MAX_BROADCAST_ROWS, 4096, 3])
def test_prefilter_has_no_false_negatives(monkeypatch, spark, slots):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", slots)
    df = spark.range(-5000, 5000).selectExpr("nullif(id, 99) AS id")
    target_ids = {None, -4321, 1234, 4999}
    filtered_df = joins.prefilter_by_ids(
        df, make_df(spark, "id long", [(row_id,) for row_id in target_ids]), "id"
    )
    assert target_ids <= set(values(filtered_df, "id"))
    assert slots == 3 or filtered_df.count() < 200
