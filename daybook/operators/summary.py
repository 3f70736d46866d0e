"""The daily summary: orders, customers and revenue per business date and status."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, isnull, struct, when

from daybook.functions import money
from daybook.schema import SUMMARY_METRICS, SUMMARY_KEY


def summarize(
    detail: DataFrame, within: Sequence[str] = (), **extra_aggregates: Column
) -> DataFrame:
    """Aggregate the detail to one row per group, including groups the summary table would reject.

    The detail has one row per order and date, so the order count needs no distinct. Any
    `extra_aggregates` are added as columns named after their keywords.
    """
    return detail.groupBy(*within, *SUMMARY_KEY).agg(
        count("order_id").alias("orders_count"),
        count_distinct("customer_id").alias("customers_count"),
        money.total().alias("total_amount"),
        *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
    )


def compare_summaries(**summaries: DataFrame) -> DataFrame:
    """Return the keys where two named summaries differ, with metrics prefixed by summary name."""
    labels = ("orders", "customers", "amount")
    metric_columns = (
        col(f"{side}.{metric}").alias(f"{name}_{label}")
        for metric, label in zip(SUMMARY_METRICS, labels, strict=True)
        for side, name in zip(("old", "new"), summaries, strict=True)
    )
    return _diff_summaries(*summaries.values()).select(*SUMMARY_KEY, *metric_columns)


def build_change_log(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn the `old` summary into the `new` one."""
    action = when(isnull("old"), "inserted").when(isnull("new"), "deleted")
    metric_columns = (
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in SUMMARY_METRICS
        for side in ("old", "new")
    )
    return _diff_summaries(old, new).select(
        *SUMMARY_KEY, action.otherwise("updated").alias("merge_action"), *metric_columns
    )


def _diff_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the keys where two summaries differ, with their metrics as structs `old` and `new`.

    A struct is null if the key is missing from that summary.
    """
    metrics = struct(*SUMMARY_METRICS)
    return (
        old.select(*SUMMARY_KEY, metrics.alias("old"))
        .join(new.select(*SUMMARY_KEY, metrics.alias("new")), list(SUMMARY_KEY), "full")
        .filter("old IS DISTINCT FROM new")
    )
