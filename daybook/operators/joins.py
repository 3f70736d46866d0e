"""Helpers for null-safe joins, broadcast joins, id prefiltering and filling missing dates."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    equal_null,
    expr,
    get,
    lit,
    pmod,
    shiftright,
)

from daybook.dates import DateRange
from daybook.operators.sizing import estimate_size_bytes
from daybook.storage import checkpoint

MAX_BROADCAST_ROWS = 1 << 20

_FILTER_BITS = 1 << 28
_PAGE_WORDS = 16


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if its row count is small enough.

    Otherwise hint a sort-merge join, whose skewed partitions adaptive query execution can split.
    """
    df = checkpoint(df)
    # A few rows may span thousands of partitions. One wave of tasks is enough to read them.
    coalesced = df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
    return (
        coalesced.hint("broadcast")
        if coalesced.count() <= MAX_BROADCAST_ROWS
        else df.hint("merge")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `key` using null-safe equality. The join key columns are taken from `left`."""
    renamed = {column: f"_right_{column}" for column in key}
    condition = reduce(operator.and_, (equal_null(*pair) for pair in renamed.items()))
    return left.join(right.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def prefilter_by_ids(df: DataFrame, ids_df: DataFrame, id_column: str) -> DataFrame:
    """Return every row whose id, including null, occurs in `ids_df`, plus possible false positives.

    Like a Bloom filter, this reduces `df` before a shuffle: see `split_by_ids`. An input large
    enough to saturate that filter is first filtered by blocks of adjacent ids, hashed into
    `MAX_BROADCAST_ROWS` slots. Ids increase over time, so a few days' ids occupy few slots.
    """
    if (size_bytes := estimate_size_bytes(df)) > _FILTER_BITS:
        block_bits = (size_bytes // MAX_BROADCAST_ROWS).bit_length()
        slot = pmod(
            shiftright(coalesce(id_column, lit(0)), block_bits), MAX_BROADCAST_ROWS
        )
        slots = ids_df.select(slot.alias("_slot")).distinct()
        df = df.join(broadcast(slots), slot == col("_slot"), "left_semi")
    return split_by_ids(df, ids_df, id_column)[0]


def split_by_ids(
    df: DataFrame, ids_df: DataFrame, id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose id, including null, may occur in `ids_df`, and all other rows.

    `df` is not shuffled. The ids can be too many to broadcast, so each sets one bit in a bitmap of
    at most 32 MiB. Ids collide only a multiple of its length apart, never with adjacent ids.
    """
    position = f"pmod(coalesce(`{id_column}`, 0), {_FILTER_BITS})"
    page = expr(f"{position} DIV {64 * _PAGE_WORDS}")
    word = expr(f"int({position} DIV 64 % {_PAGE_WORDS})")
    bit = expr(f"shiftleft(1L, int({position} % 64))")
    words = (
        expr(f"bit_or(if(_word = {index}, _bit, 0))") for index in range(_PAGE_WORDS)
    )
    pages = broadcast(
        ids_df.select(page.alias("_page"), word.alias("_word"), bit.alias("_bit"))
        .groupBy("_page")
        .agg(array(*words).alias("_words"))
    )
    is_set = (page == col("_page")) & (get("_words", word).bitwiseAND(bit) != 0)
    return df.join(pages, is_set, "left_semi"), df.join(pages, is_set, "left_anti")


def fill_missing_dates(
    daily_df: DataFrame, column: str, period: DateRange
) -> DataFrame:
    """Return one row per date in the period, filling values missing from `daily_df` with zero."""
    return (
        period.calendar(daily_df.sparkSession, column)
        .join(daily_df, column, "left")
        .fillna(0)
    )
