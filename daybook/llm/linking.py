"""Link the matching members of candidate groups without enumerating all pairs.

A similarity search produces candidate groups, any of which may be huge. Connected components only
need a spanning forest, so each task searches a size-bounded tile of a group and emits at most one
edge per member. A group too large for one tile is handled exactly, in three passes:

1. The group is hash-partitioned into blocks, which are searched independently.
2. The few members with the most matches become hubs and are replicated to every block. In a large
   cluster of near-duplicates, almost all members connect to the same hub and never need to be
   compared with each other.
3. Members that are not connected to that hub are compared against every block.

The cost of a large group is therefore its size times the number of unconnected members, spread over
as many tasks as needed.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from daybook.llm.arrays import run_offsets, rebatch_by_group
from daybook.llm.bloom import bloom_filter_join
from daybook.llm.workers import Batches, map_batches
from daybook.operators.joins import broadcast_if_small
from daybook.storage import checkpoint

TILE_BYTES_SETTING = "spark.daybook.llm.tileBytes"
DEFAULT_TILE_BYTES = 2 << 20

# Returns a boolean mask of the candidates that match a member. Both are given as indices in a tile.
type Match = Callable[[int, np.ndarray], np.ndarray]
# Builds a Match from a tile's payload columns, passed as arrays.
type Matcher = Callable[..., Match]

_MAX_HUBS = 16
# Member sizes are rounded up to this minimum, which bounds a tile's row count as well as its bytes.
_MIN_MEMBER_BYTES = 4096
_TILE_KEYS = ["group", "block", "visit"]


def find_spanning_edges(
    members: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connected components as all in-group matches.

    `members` has one row per numeric `group` and `node`, with the node's payload size in `bytes`.
    `payloads` has one row per `node`; its other columns are passed to `matcher`.
    """
    tile_bytes = _get_tile_bytes(members.sparkSession)
    # Cap each member's load at half a tile, so blocks are sized for at least two members.
    load = least(greatest("bytes", lit(_MIN_MEMBER_BYTES)) / tile_bytes, lit(0.5))
    members = checkpoint(members.select("group", "node", load.alias("load")))
    groups = broadcast_if_small(_deduplicate_groups(members))
    candidates = broadcast_if_small(members.join(groups, "group"))
    block_members = checkpoint(
        bloom_filter_join(payloads, candidates, "node")
    ).withColumns(
        {
            "block": _hash_bucket("blocks", "block"),
            "visit": lit(0),
            "is_hub": lit(False),
        }
    )
    search = partial(
        _search_tiles, payload=payloads.drop("node").columns, matcher=matcher
    )

    edges = search(block_members)
    multi_block_members = block_members.filter("blocks > 1")
    if candidates.filter("blocks > 1").count():
        hub_edges = search(_build_hub_tiles(multi_block_members, edges))
        edges = edges.union(hub_edges)
        unconnected = checkpoint(
            _find_unconnected_members(multi_block_members, hub_edges)
        )
        if unconnected.count():
            edges = edges.union(
                search(_build_cross_block_tiles(multi_block_members, unconnected))
            )
    return edges.filter("node != other").select("node", "other")


def large_group_threshold(spark: SparkSession) -> int:
    """Return the member count above which a group is worth pruning before it is searched."""
    return 4 * _get_tile_bytes(spark) // _MIN_MEMBER_BYTES


def _get_tile_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TILE_BYTES_SETTING, str(DEFAULT_TILE_BYTES)))


def _deduplicate_groups(members: DataFrame) -> DataFrame:
    """Drop singleton groups and deduplicate groups with identical members."""
    return (
        members.groupBy("group")
        .agg(
            count("*").alias("size"),
            F.sum("load").alias("load"),
            bit_xor(xxhash64("node")).alias("digest"),
            bit_xor(xxhash64(lit("second"), "node")).alias("second_digest"),
        )
        .filter("size > 1")
        .groupBy("size", "digest", "second_digest")
        .agg(F.min("group").alias("group"), ceil(F.max("load")).alias("blocks"))
        .select("group", "size", "blocks")
    )


def _build_hub_tiles(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Replicate each group's most-matched members, at most one block's worth, to all its blocks."""
    rank = row_number().over(
        Window.partitionBy("group").orderBy(desc("matches"), "node")
    )
    ranked = edges.filter("blocks > 1 AND matches > 0").withColumn("place", rank)
    hubs = broadcast_if_small(
        ranked.filter(f"place <= {_MAX_HUBS}").select("group", "node", "place")
    )
    target_blocks = when(col("is_hub"), _all_buckets("blocks")).otherwise(
        array("block")
    )
    return (
        members.join(hubs, ["group", "node"], "left")
        .withColumn("is_hub", expr("(place <= size / blocks) IS TRUE"))
        .withColumn("block", explode(target_blocks))
    )


def _find_unconnected_members(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the members that are not connected to their group's most common component root."""
    main_hubs = (
        edges.groupBy("group", "other")
        .count()
        .groupBy("group")
        .agg(max_by("other", "count").alias("other"))
    )
    unconnected = edges.join(
        broadcast_if_small(main_hubs), ["group", "other"], "left_anti"
    )
    return members.join(broadcast_if_small(unconnected), ["group", "node"], "left_semi")


def _build_cross_block_tiles(members: DataFrame, unconnected: DataFrame) -> DataFrame:
    """Build tiles that pair each unconnected member with every block of its group."""
    num_buckets = ceil(F.sum("load")).alias("visits")
    bucket_counts = broadcast_if_small(unconnected.groupBy("group").agg(num_buckets))
    replicated_unconnected = (
        unconnected.join(bucket_counts, "group")
        .withColumn("block", explode(_all_buckets("blocks")))
        .withColumn("visit", _hash_bucket("visits", "visit"))
    )
    replicated_blocks = members.join(bucket_counts, "group").withColumn(
        "visit", explode(_all_buckets("visits"))
    )
    return replicated_blocks.unionByName(replicated_unconnected)


def _hash_bucket(num_buckets_col: str, salt: str) -> Column:
    return pmod(xxhash64("node", lit(salt)), num_buckets_col)


def _all_buckets(num_buckets_col: str) -> Column:
    return sequence(lit(0), col(num_buckets_col) - 1)


def _search_tiles(
    tiles: DataFrame, payload: Sequence[str], matcher: Matcher
) -> DataFrame:
    """Return each tile member's component root (`other`) and the number of `matches` it found."""
    sorted_tiles = (
        tiles.select(*_TILE_KEYS, "blocks", "is_hub", "node", *payload)
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, desc("is_hub"), "node")
    )

    def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _TILE_KEYS):
            payload_arrays = [
                batch[name].to_numpy(zero_copy_only=False) for name in payload
            ]
            roots, match_counts = np.zeros((2, len(batch)), np.int64)
            for start, end in pairwise(
                run_offsets(*(batch[name].to_numpy() for name in _TILE_KEYS))
            ):
                match = matcher(*(column[start:end] for column in payload_arrays))
                roots[start:end], match_counts[start:end] = _find_component_roots(
                    end - start, match
                )
                roots[start:end] += start
            member_columns = batch.select(["group", "blocks", "node"]).columns
            yield pa.record_batch(
                [*member_columns, batch["node"].take(roots), match_counts], schema.names
            )

    schema = sorted_tiles.selectExpr(
        "group", "blocks", "node", "node AS other", "0L AS matches"
    ).schema
    return checkpoint(map_batches(sorted_tiles, search_partition, schema.toNullable()))


def _find_component_roots(size: int, match: Match) -> tuple[np.ndarray, np.ndarray]:
    """Return component roots and match counts, comparing each member only with unvisited ones."""
    roots = np.arange(size)
    unvisited = np.arange(size)
    match_counts = np.zeros(size, np.int64)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_match = match(member := frontier.pop(), unvisited)
            matched = unvisited[is_match]
            unvisited = unvisited[~is_match]
            roots[matched], match_counts[member] = root, len(matched)
            frontier += matched.tolist()
    return roots, match_counts
