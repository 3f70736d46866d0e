"""Shared helpers for document DataFrames, which have `doc_id`, `text` and any other columns."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    make_valid_utf8,
    regexp_count,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
)

from daybook.operators.joins import MAX_BROADCAST_ROWS
from daybook.storage import checkpoint

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return regexp_count(text, lit(WORD)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Without this, an expression inside a higher-order function is re-evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, for operators whose results are keyed by it.

    Rows with a null ID are dropped. Among duplicates, the row whose text sorts last is kept.
    If the IDs are already unique, only the ID column is shuffled.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    if not docs.groupBy("doc_id").count().filter("count > 1").count():
        return docs
    rank_col = temp_column_name()
    window = Window.partitionBy("doc_id").orderBy(desc("text"), to_json(struct("*")))
    return (
        docs.withColumn(rank_col, row_number().over(window))
        .filter(f"{rank_col} = 1")
        .drop(rank_col)
    )


def attach_findings(docs: DataFrame, findings: DataFrame, name: str) -> DataFrame:
    """Add a column `name` with the `findings` for each `doc_id` as a sorted array of structs.

    `findings` should be narrow. It is counted and, if small, broadcast to avoid shuffling the texts.
    """
    findings = checkpoint(findings)
    fields = struct(*(column for column in findings.columns if column != "doc_id"))
    grouped_df = findings.groupBy("doc_id").agg(
        sort_array(collect_list(fields)).alias(name)
    )
    join_hint = "broadcast" if findings.count() <= MAX_BROADCAST_ROWS else "merge"
    joined_df = docs.join(grouped_df.hint(join_hint), "doc_id", "left")
    return joined_df.select(*all_columns(docs), coalesce(name, array()).alias(name))


def all_columns(df: DataFrame) -> list[Column]:
    """Return all columns in order, quoting their names to handle special characters."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]
