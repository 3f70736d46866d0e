"""Skew-aware window functions and joins.

A window or shuffle join sends all rows of a key to one task, and a stuck order or a retry storm can
make up a third of the feed. `SkewAwareGroups` detects such hot keys in a small sample and splits
them into slices processed by separate tasks. The sample only determines the split points: results
are exact for any split points, and without hot keys the plan is a plain window or join.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    rand,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from daybook.operators.joins import MAX_BROADCAST_ROWS, join_null_safe
from daybook.operators.key_sample import KeySample, Mark, encode_sort_key
from daybook.operators.sizing import repartition_by_key
from daybook.storage import checkpoint

MIN_SLICE_ROWS_SETTING = "spark.daybook.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000

# A key is hot once it would fill a shuffle partition on its own.
_SLICES_PER_PARTITION = 4
# Together these bound the sample (819,200 rows) and all broadcasts (one entry per slice).
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 25
# Keys in a retained sample per minimum-size slice, so that a hot key spans several range boundaries.
_KEPT_PER_SLICE = 80

_WHOLE_TABLE = "_whole_table"


class SkewAwareGroups:
    """Skew-aware grouping of rows by `key`, sorted within each group by `order`.

    `population` is eagerly counted and sampled to detect hot keys. It can be any DataFrame that
    contains the rows later passed to the methods, typically the cheap scan they are derived from.
    Null keys form a group and sort first; an empty `key` puts all rows in one group.

    If there are hot keys, the methods read their input twice and checkpoint only the hot-key rows.

    `keep_sample` requires key and order columns of ids and dates. A single scan then yields the row
    count, the hot keys and `light_marks`.
    """

    def __init__(
        self,
        population: DataFrame,
        key: Sequence[str],
        order: Sequence[str] = (),
        *,
        keep_sample: bool = False,
    ) -> None:
        self._key = list(key) or [_WHOLE_TABLE]
        self._constants = {} if key else {_WHOLE_TABLE: lit(0)}
        self._order = list(order)
        self._sample = self._draw_sample(population) if keep_sample else None
        self.population_rows = (
            self._sample.row_count if self._sample else population.count()
        )
        self._cuts, self._most_cuts = self._find_cuts(
            population.withColumns(self._constants)
        )

    def in_sequence(
        self, df: DataFrame, carry: Sequence[str] | None = None
    ) -> DataFrame:
        """Number the rows within each group, breaking ties arbitrarily.

        Adds `position` (1-based), `group_rows`, and three structs of the `carry` columns, which
        default to the order columns: `previous` (lag) and `following` (lead), null at the group
        boundaries, and `final` from the group's last row.
        """
        df = df.withColumns(self._constants)
        payload = struct(*(carry or self._order))
        if self._cuts is None:
            return _add_window_columns(df, self._key, self._order, payload).drop(
                _WHOLE_TABLE
            )

        regular_df = self._with_slice_count(df).filter("_slices = 1").drop("_slices")
        hot_df = self._slice(df)
        slice_key = [*self._key, "_slice"]
        numbered = _add_window_columns(
            hot_df, slice_key, [*self._order, "_tie"], payload
        )
        adjusted_columns = {
            "position": col("position") + coalesce("_seam.offset", lit(0)),
            "group_rows": col("_seam.group_rows"),
            "final": col("_seam.final"),
            "previous": coalesce("previous", "_seam.previous"),
            "following": coalesce("following", "_seam.following"),
        }
        return (
            join_null_safe(numbered, broadcast(self._seams(hot_df, payload)), slice_key)
            .withColumns(adjusted_columns)
            .drop("_seam", "_slice", "_tie")
            .unionByName(
                _add_window_columns(regular_df, self._key, self._order, payload)
            )
            .drop(_WHOLE_TABLE)
        )

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add the given group-level aggregates to each row."""
        df = df.withColumns(self._constants)
        group_window = Window.partitionBy(*self._key)
        window_columns = {
            name: aggregate.over(group_window) for name, aggregate in aggregates.items()
        }
        if self._cuts is None:
            df = repartition_by_key(df, self._key, self.population_rows)
            return df.withColumns(window_columns).drop(_WHOLE_TABLE)

        df = self._with_slice_count(df)
        regular_df = df.filter("_slices = 1")
        hot_df = checkpoint(df.filter("_slices > 1"))
        totals = hot_df.groupBy(*self._key).agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        return (
            repartition_by_key(regular_df, self._key, self.population_rows)
            .withColumns(window_columns)
            .unionByName(join_null_safe(hot_df, broadcast(totals), self._key))
            .drop("_slices", _WHOLE_TABLE)
        )

    def thinned(
        self, df: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `reduce_fn` to the hot-key rows and pass all other rows through unchanged."""
        if self._cuts is None:
            return df
        df = self._with_slice_count(df)
        regular_df, hot_df = (
            df.filter(f"_slices {op} 1").drop("_slices") for op in "=>"
        )
        return regular_df.unionByName(reduce_fn(hot_df))

    def light_marks(self) -> list[Mark]:
        """Return the retained sample's boundaries without hot keys, to partition `thinned` rows."""
        if self._cuts is None:
            return self._sample.marks
        hot_keys = set(
            map(
                tuple,
                self._cuts.select(encode_sort_key(self._cuts, self._key)).collect(),
            )
        )
        return [
            boundary
            for boundary in self._sample.marks
            if boundary[: len(self._key)] not in hot_keys
        ]

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to a `lookup` with few rows per key, using null-safe equality.

        Hot-key rows are salted, and only their lookup rows are replicated. `how` is inner,
        left, left_semi or left_anti.
        """
        if self._cuts is None:
            return join_null_safe(df, lookup, self._key, how)
        salt = pmod(F.hash(spark_partition_id(), *df.columns), "_slices")
        all_salts = explode(sequence(lit(0), col("_slices") - 1))
        salted = self._with_slice_count(df).withColumn("_salt", salt).drop("_slices")
        replicated = (
            self._with_slice_count(lookup)
            .withColumn("_salt", all_salts)
            .drop("_slices")
        )
        return join_null_safe(salted, replicated, [*self._key, "_salt"], how).drop(
            "_salt"
        )

    def _draw_sample(self, population: DataFrame) -> KeySample:
        keys = population.withColumns(self._constants).select(*self._key, *self._order)
        min_slice_rows = _get_rows_per_slice(population.sparkSession, population_rows=0)
        return KeySample(keys, min(_KEPT_PER_SLICE / min_slice_rows, 1.0))

    def _find_cuts(self, population: DataFrame) -> tuple[DataFrame | None, int]:
        """Return each hot key's sorted split points (`_cuts`) and the maximum number per key."""
        rows_per_slice = _get_rows_per_slice(
            population.sparkSession, self.population_rows
        )
        if self.population_rows <= _SLICES_PER_PARTITION * rows_per_slice:
            return None, 0

        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        fraction = stride / rows_per_slice
        if self._sample:
            if not self._sample.has_frequent_key():
                return None, 0
            population = self._sample.keys
            fraction = fraction / self._sample.share
        slice_boundaries = F.filter(
            "_sample", lambda _, index: index % stride == stride - 1
        )
        split_points = checkpoint(
            population.sample(fraction, seed=1)
            .withColumn("_tie", rand(seed=2))
            .groupBy(*self._key)
            .agg(
                sort_array(collect_list(struct(*self._order, "_tie"))).alias("_sample")
            )
            .filter(size("_sample") > _SLICES_PER_PARTITION * stride)
            .select(*self._key, slice_boundaries.alias("_cuts"))
        )
        max_splits = split_points.select(F.max(size("_cuts"))).first()[0]
        return (split_points, max_splits) if max_splits else (None, 0)

    def _with_slice_count(self, df: DataFrame) -> DataFrame:
        if self._constants:
            return df.withColumn("_slices", lit(self._most_cuts + 1))
        counts = self._cuts.select(*self._key, (size("_cuts") + 1).alias("_slices"))
        return join_null_safe(df, broadcast(counts), self._key, "left").fillna(
            {"_slices": 1}
        )

    def _slice(self, df: DataFrame) -> DataFrame:
        """Return hot-key rows with `_slice`, the count of their key's split points <= the row.

        The random tiebreaker `_tie` lets split points fall between identical rows. The checkpoint
        materializes its values, so a retried task sees the same slices.
        """
        df = join_null_safe(df, broadcast(self._cuts), self._key).withColumns(
            {"_tie": rand(seed=3), "_slice": lit(0)}
        )
        sort_key = struct(*self._order, "_tie")
        slice_id = col("_slice")
        # Binary search, unrolled to stay within whole-stage codegen.
        for step in (1 << bit for bit in reversed(range(self._most_cuts.bit_length()))):
            meets_bound = get("_cuts", slice_id + (step - 1)) <= sort_key
            df = df.withColumn(
                "_slice", slice_id + when(meets_bound, step).otherwise(0)
            )
        return checkpoint(df.drop("_cuts"))

    def _seams(self, sliced_df: DataFrame, payload: Column) -> DataFrame:
        """Compute `_seam` per hot-key slice: the window values that depend on other slices."""
        sort_key = struct(*self._order, "_tie")
        slice_stats = sliced_df.groupBy(*self._key, "_slice").agg(
            count("*").alias("_rows"),
            min_by(payload, sort_key).alias("_first"),
            max_by(payload, sort_key).alias("_last"),
        )
        group_window = Window.partitionBy(*self._key)
        ordered_window = group_window.orderBy("_slice")
        slice_context = struct(
            F.sum("_rows")
            .over(ordered_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("offset"),
            F.sum("_rows").over(group_window).alias("group_rows"),
            lag("_last").over(ordered_window).alias("previous"),
            lead("_first").over(ordered_window).alias("following"),
            max_by("_last", "_slice").over(group_window).alias("final"),
        )
        return slice_stats.select(*self._key, "_slice", slice_context.alias("_seam"))


def join_lookup(df: DataFrame, lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Join to a narrow, usually small lookup: broadcast it if it fits, otherwise salt hot keys."""
    lookup = checkpoint(lookup)
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return join_null_safe(df, broadcast(lookup), key)
    return SkewAwareGroups(df, key).join(df, lookup)


def _get_rows_per_slice(spark: SparkSession, population_rows: int) -> int:
    """Return the target number of rows per slice."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    return max(
        min_slice_rows,
        population_rows // min(_SLICES_PER_PARTITION * num_partitions, _MAX_SLICES),
    )


def _add_window_columns(
    df: DataFrame, key: list[str], order: list[str], payload: Column
) -> DataFrame:
    ordered_window = Window.partitionBy(*key).orderBy(*order)
    full_frame = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "position": row_number().over(ordered_window).cast("long"),
            "group_rows": count("*").over(full_frame),
            "previous": lag(payload).over(ordered_window),
            "following": lead(payload).over(ordered_window),
            "final": last(payload).over(full_frame),
        }
    )
