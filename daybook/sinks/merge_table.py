"""Merge-on-read state tables that apply each delivery exactly once."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lit,
    pmod,
    shiftright,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from daybook.dates import Dates
from daybook.functions.columns import null_safe_isin
from daybook.operators.sizing import get_partition_count
from daybook.sinks.ledger import Journal, Ledger
from daybook.sinks.partitioned import balanced, overwrite_partitions
from daybook.storage import create_empty_df

MAX_PARTS = 8

# Each task writes one file per bucket it holds. Above this limit, rebalance by bucket first.
_MAX_FILES_PER_TASK = 8


def bucket_by_id_block(
    column: str, block_bits: int = 25, num_buckets: int = 65_536
) -> Column:
    """Bucket by blocks of 2**`block_bits` consecutive ids, so recent ids span few buckets.

    Blocks are assigned modulo `num_buckets`, which bounds the directory count for any id
    distribution. With the defaults, a bucket holds under 1 GB and ids wrap after two trillion.
    """
    return pmod(shiftright(column, block_bits), num_buckets)


def bucket_by_week(column: str) -> Column:
    """Bucket a date or timestamp column into seven-day intervals."""
    return floor(unix_date(col(column).cast("date")) / 7)


@dataclass
class _Bucket:
    """Bucket metadata: active parts (oldest first), their input row counts, and all dates seen."""

    parts: list[int] = field(default_factory=list)
    rows: list[int] = field(default_factory=list)
    dates: list[str] = field(default_factory=list)

    def add_part(self, row_count: int, dates: Iterable[str]) -> list[int]:
        """Allocate an unused id for a new part and return the parts to compact into it.

        A full bucket compacts its newest part, then older parts as long as they are at most twice
        the size of the pending write. This avoids rewriting large older parts for small deliveries.
        """
        part_id = min(set(range(MAX_PARTS + 1)) - set(self.parts))
        parts_to_compact = []
        is_full = len(self.parts) == MAX_PARTS
        while (
            is_full
            and self.parts
            and (not parts_to_compact or self.rows[-1] <= 2 * row_count)
        ):
            parts_to_compact.append(self.parts.pop())
            row_count += self.rows.pop()
        self.parts.append(part_id)
        self.rows.append(row_count)
        self.dates = sorted({*self.dates, *dates})
        return parts_to_compact


class MergeTable:
    """A merge-on-read Parquet table where each merge adds a new part to the affected buckets.

    `combine` reduces rows to the table's current state. It runs on each delivery, and again when
    multiple parts of a bucket are read or compacted, so its result must not depend on how rows are
    batched. It must not move rows between buckets or leave a bucket empty.

    A merge writes to unused directories and then commits them in a single journal entry; no change
    is visible before that. The entry also tracks the `date_columns` values seen in each bucket.
    Concurrent writers are not supported, and the `bucket` expression must never change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        bucket: Column,
        combine: Callable[[DataFrame], DataFrame],
        date_columns: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._bucket = coalesce(bucket, lit(-1))
        self._combine = combine
        self._date_columns = date_columns
        self._merges = Journal(spark, f"{path}/_merges")
        self._earlier_deliveries = Ledger(spark, f"{path}/_deliveries")

    def has(self, delivery: str) -> bool:
        """Return whether the delivery has been merged. Raises `ValueError` for an invalid name."""
        return delivery in self._earlier_deliveries or delivery == self.last_merge()[0]

    def last_merge(self) -> tuple[str | None, Dates]:
        """Return the latest delivery's name (None before the first merge) and affected dates."""
        entry = self._merges.last()
        dates = {
            date.fromisoformat(date_str) if date_str else None
            for date_str in entry.get("dates", ())
        }
        return entry.get("delivery"), dates

    def read(self) -> DataFrame:
        """Read the current table state, which is empty before the first merge."""
        single_part_df = self._read_buckets(lambda _, bucket: len(bucket.parts) == 1)
        multi_part_df = self._read_buckets(lambda _, bucket: len(bucket.parts) > 1)
        return single_part_df.unionByName(self._combine(multi_part_df))

    def stored(self) -> DataFrame:
        """Read all active parts without combining them."""
        return self._read_buckets(lambda *_: True)

    def stored_beside(self, df: DataFrame) -> DataFrame:
        """Read the uncombined parts of the buckets that the rows of `df` map to."""
        bucket_ids = {row[0] for row in df.select(self._bucket).distinct().collect()}
        return self._read_buckets(lambda bucket_id, _: bucket_id in bucket_ids)

    def stored_around(self, dates: Dates) -> DataFrame:
        """Read the uncombined parts of the buckets that have ever contained any of `dates`."""
        date_strings = {str(day or "") for day in dates}
        return self._read_buckets(
            lambda _, bucket: not date_strings.isdisjoint(bucket.dates)
        )

    def merge(
        self,
        df: DataFrame,
        delivery: str,
        *,
        is_combined: bool = False,
        combine_by_bucket: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Merge `df` unless the delivery is already committed. `df` is evaluated twice.

        Set `is_combined` only if `combine` would leave `df` unchanged. `combine_by_bucket`
        overrides `combine` and must keep each bucket in as few Spark partitions as its size
        allows, so that the write needs no additional shuffle.
        """
        if self.has(delivery):
            return
        date_exprs = (
            f"collect_set(coalesce(string({name}), ''))" for name in self._date_columns
        )
        dates_agg = expr(f"concat(array(), {', '.join(date_exprs) or 'array()'})")
        bucket_stats = df.groupBy(self._bucket).agg(F.count("*"), dates_agg).collect()

        buckets, parts_to_compact = self._buckets(), {}
        for bucket_id, count, dates in bucket_stats:
            parts_to_compact[bucket_id] = buckets.setdefault(
                bucket_id, _Bucket()
            ).add_part(count, dates)
        new_parts = {
            bucket_id: buckets[bucket_id].parts[-1] for bucket_id in parts_to_compact
        }
        if is_combined and not combine_by_bucket and not any(parts_to_compact.values()):
            df = df.coalesce(
                get_partition_count(
                    self._spark, sum(count for _, count, _ in bucket_stats)
                )
            )
        else:
            df = (combine_by_bucket or self._combine)(
                self._read(parts_to_compact).unionByName(df)
            )
        self._write(df, new_parts, is_arranged=combine_by_bucket is not None)

        if previous_delivery := self.last_merge()[0]:
            self._earlier_deliveries.record(previous_delivery)
        self._merges.append(
            {
                "delivery": delivery,
                "dates": sorted({day for *_, dates in bucket_stats for day in dates}),
                "buckets": {
                    bucket_id: asdict(bucket) for bucket_id, bucket in buckets.items()
                },
            }
        )

    def _buckets(self) -> dict[int, _Bucket]:
        metadata = self._merges.last().get("buckets", {})
        return {
            int(bucket_id): _Bucket(**bucket) for bucket_id, bucket in metadata.items()
        }

    def _read_buckets(self, predicate: Callable[[int, _Bucket], bool]) -> DataFrame:
        buckets = self._buckets().items()
        return self._read(
            {n: bucket.parts for n, bucket in buckets if predicate(n, bucket)}
        )

    def _read(self, parts: Mapping[int, Sequence[int]]) -> DataFrame:
        paths = [
            f"{self._path}/bucket={n}/part={part}" for n in parts for part in parts[n]
        ]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(
        self, df: DataFrame, parts: Mapping[int, int], *, is_arranged: bool
    ) -> None:
        df = df.withColumn("bucket", self._bucket)
        if len(parts) > _MAX_FILES_PER_TASK and not is_arranged:
            df = balanced(df, "bucket")
        part_exprs = (
            when(null_safe_isin("bucket", [n for n in parts if parts[n] == part]), part)
            for part in set(parts.values())
        )
        df = df.withColumn("part", coalesce(*part_exprs, lit(None).cast("int")))
        overwrite_partitions(df, self._path, ["bucket", "part"])
