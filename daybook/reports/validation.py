"""Validation checks on the order detail: row counts, distribution, totals, duplicates and nulls."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count_distinct,
    count_if,
    desc_nulls_last,
    isnull,
    lit,
    row_number,
    try_divide,
)

from daybook.functions import money
from daybook.operators import constraints
from daybook.operators.joins import broadcast_if_small, join_null_safe
from daybook.operators.skew import SkewAwareGroups
from daybook.operators.summary import compare_summaries, summarize
from daybook.schema import DETAIL_KEY, FEED_COLUMNS, SUMMARY_KEY
from daybook.storage import checkpoint

_REPORT_COLUMNS = (
    "check_name",
    "item",
    "row_count",
    "total_amount",
    "avg_amount",
    "min_date",
    "max_date",
)
_AUDIT_COLUMNS = (
    "check_name",
    "item",
    "business_date",
    "status",
    "place",
    "row_count",
    "order_id",
    "amount",
)


def count_by(detail: DataFrame, *columns: str) -> DataFrame:
    """Return `row_count` grouped by the given columns, including groups with null keys."""
    return detail.groupBy(*columns).agg(F.count("*").alias("row_count"))


def date_range(detail: DataFrame) -> DataFrame:
    """Return one row with the minimum and maximum business date."""
    return detail.selectExpr(
        "min(business_date) AS min_date", "max(business_date) AS max_date"
    )


def compute_totals_by_date(detail: DataFrame) -> DataFrame:
    """Return the row count and the unrounded total and average amount per business date."""
    totals = detail.groupBy("business_date").agg(
        F.count("*").alias("row_count"),
        F.count("amount").alias("amounts"),
        money.unrounded_total().alias("total_amount"),
    )
    return totals.withColumn("avg_amount", try_divide("total_amount", "amounts")).drop(
        "amounts"
    )


def rank_statuses(detail: DataFrame) -> DataFrame:
    """Rank statuses by descending `row_count`, with the rank in `place`.

    Statuses are free text, so their cardinality may be too high to rank in a single task.
    """
    counts = checkpoint(
        count_by(detail, "status").selectExpr("*", "-row_count AS rarity")
    )
    ranked = SkewAwareGroups(counts, key=[], order=["rarity", "status"]).in_sequence(
        counts
    )
    return ranked.selectExpr("status", "row_count", "int(position) AS place")


def find_duplicate_orders(detail: DataFrame) -> DataFrame:
    """Find orders that appear on multiple business dates and so are counted more than once."""
    return (
        detail.groupBy("order_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
            money.total().alias("total_amount"),
        )
        .filter("row_count > 1")
    )


def find_duplicate_keys(df: DataFrame) -> DataFrame:
    """Find orders with multiple rows on the same business date. A valid detail table has none."""
    return (
        df.groupBy(*DETAIL_KEY)
        .agg(
            F.count("*").alias("event_count"),
            count_distinct("status").alias("status_count"),
        )
        .filter("event_count > 1")
    )


def count_distinct_vs_total(detail: DataFrame) -> DataFrame:
    """Return one row comparing total rows with distinct order ids, counting null as one id."""
    return (
        count_by(detail, "order_id")
        .selectExpr(
            "coalesce(sum(row_count), 0) AS total_rows", "count(*) AS distinct_orders"
        )
        .selectExpr("*", "total_rows - distinct_orders AS surplus_rows")
    )


def count_nulls(detail: DataFrame) -> DataFrame:
    """Count the nulls in each column in a single pass."""
    null_counts = (count_if(isnull(column)).alias(column) for column in FEED_COLUMNS)
    return (
        detail.agg(F.count("*").alias("total_rows"), *null_counts)
        .unpivot("total_rows", list(FEED_COLUMNS), "column_name", "null_rows")
        .select("column_name", "null_rows", "total_rows")
    )


def get_top_orders(detail: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` rows by amount, with the rank in `place`."""
    sort_order = [desc_nulls_last("amount"), *map(asc_nulls_last, DETAIL_KEY)]
    rank = row_number().over(Window.orderBy(*sort_order))
    return detail.orderBy(*sort_order).limit(limit).select(rank.alias("place"), "*")


def build_standard_checks(detail: DataFrame) -> dict[str, DataFrame]:
    """Return the six standard checks by name. Grouped checks hold their key as a string in `item`.

    Intended for the stored detail table. Four of the checks share one per-date aggregation.
    """
    by_date = checkpoint(compute_totals_by_date(detail))
    date_item = "string(business_date) AS item"
    return {
        "total": by_date.selectExpr("coalesce(sum(row_count), 0) AS row_count"),
        "date_range": date_range(by_date),
        "by_date": by_date.selectExpr(date_item, "row_count"),
        "by_status": count_by(detail, "status").toDF("item", "row_count"),
        "amount_by_date": by_date.selectExpr(date_item, "total_amount", "avg_amount"),
        "duplicate_order": find_duplicate_orders(detail).selectExpr(
            "string(order_id) AS item", "row_count"
        ),
    }


def build_audit_checks(detail: DataFrame) -> dict[str, DataFrame]:
    """Return four extra checks by name to detect a bad load. A valid detail table has unique keys."""
    order_groups = count_by(detail, *DETAIL_KEY).groupBy("order_id")
    per_order = order_groups.agg(
        F.sum("row_count").alias("rows"), F.count("*").alias("keys")
    )
    distinct_counts = per_order.selectExpr(
        "coalesce(sum(rows), 0) AS rows",
        "count(*) AS orders",
        "coalesce(sum(keys), 0) AS keys",
    )
    return {
        "by_date_status": count_by(detail, *SUMMARY_KEY),
        "distinct": distinct_counts.unpivot(
            [], distinct_counts.columns, "item", "row_count"
        ),
        "nulls": count_nulls(detail).selectExpr(
            "column_name AS item", "null_rows AS row_count"
        ),
        "top": get_top_orders(detail.select(*DETAIL_KEY, "amount")),
    }


def union_checks(checks: Mapping[str, DataFrame]) -> DataFrame:
    """Union the check results, labeled by `check_name`, filling missing columns with nulls."""
    labeled = (
        df.select(lit(name).alias("check_name"), "*") for name, df in checks.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labeled)


def build_validation_report(detail: DataFrame) -> DataFrame:
    """Combine the standard checks into one DataFrame."""
    return union_checks(build_standard_checks(detail)).select(*_REPORT_COLUMNS)


def build_audit_report(detail: DataFrame) -> DataFrame:
    """Combine the audit checks into one DataFrame."""
    return union_checks(build_audit_checks(detail)).select(*_AUDIT_COLUMNS)


def build_run_report(
    extracted: DataFrame, detail: DataFrame, summary: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Report post-run detail, summary and quarantine totals for each extracted business date."""
    rejected_keys = broadcast_if_small(quarantine.select(*SUMMARY_KEY))
    quarantined_detail = join_null_safe(detail, rejected_keys, SUMMARY_KEY, "left_semi")
    count = F.count("*")
    amount = money.total("total_amount")
    agg_specs = (
        (extracted, [count.alias("extracted_rows")]),
        (detail, [count.alias("detail_rows")]),
        (summary, [count.alias("stored_groups"), amount.alias("stored_amount")]),
        (quarantine, [count.alias("quarantined_groups")]),
        (quarantined_detail, [count.alias("quarantined_rows")]),
        (quarantine, [amount.alias("quarantined_amount")]),
    )
    by_date = (df.groupBy("business_date").agg(*aggs) for df, aggs in agg_specs)
    return reduce(
        partial(join_null_safe, key=["business_date"], how="left"), by_date
    ).fillna(0)


def reconcile_summary(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """Find keys where the stored summary does not match the stored detail.

    Mismatches occur when a load stops between its two writes, or when a window-only run processes
    late-arriving rows. Recomputing the affected dates resolves them.
    """
    return compare_summaries(
        summary=summary, detail=constraints.filter_valid_rows(summarize(detail))
    )


def summarize_targets_by_date(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """Return detail and summary totals for every business date present in either table."""
    detail_rows = count_by(detail, "business_date").withColumnRenamed(
        "row_count", "detail_rows"
    )
    return (
        detail_rows.unionByName(summary, allowMissingColumns=True)
        .groupBy("business_date")
        .agg(
            F.sum("detail_rows").alias("detail_rows"),
            F.count("status").alias("summary_rows"),
            F.sum("orders_count").alias("summary_orders"),
            money.total("total_amount").alias("summary_amount"),
        )
        .fillna(0)
    )
