"""Match pending orders to their payments in the event stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, make_dt_interval, when
from pyspark.sql.types import LongType, TimestampNTZType

from daybook.operators.normalize import typed
from daybook.operators.skew import SkewAwareGroups
from daybook.schema import build_schema
from daybook.sinks.merge_table import MergeTable, bucket_by_id_block
from daybook.streaming.job import StreamJob

_MATCHES_SCHEMA = build_schema(
    order_id=LongType(),
    pending_at=TimestampNTZType(),
    paid_at=TimestampNTZType(),
    last_seen=TimestampNTZType(),
)


class PaymentTimeouts(StreamJob):
    """Tracks whether each pending order was paid within `timeout_hours`.

    An unpaid order times out once the stream's latest ingestion time passes its deadline.
    """

    def __init__(self, spark: SparkSession, root: str, timeout_hours: int = 24) -> None:
        super().__init__(spark, root)
        self._timeout_hours = timeout_hours
        self._matches = MergeTable(
            spark,
            f"{root}/matches",
            _MATCHES_SCHEMA,
            bucket_by_id_block("order_id"),
            _match_payments,
        )

    def result(self) -> DataFrame:
        matches_df = self._matches.read()
        deadline = col("pending_at") + make_dt_interval(hours=lit(self._timeout_hours))
        is_on_time = col("paid_at") <= deadline
        is_overdue = matches_df.select(F.max("last_seen")).scalar() > deadline
        return matches_df.filter("pending_at IS NOT NULL").select(
            "order_id",
            "pending_at",
            when(is_on_time, col("paid_at")).alias("paid_at"),
            when(is_on_time, "paid")
            .when(is_overdue, "timed_out")
            .otherwise("open")
            .alias("outcome"),
        )

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            typed(stream_df)
            .filter("order_id IS NOT NULL AND ingested_at IS NOT NULL")
            .selectExpr(
                "order_id",
                "if(status = 'pending', ingested_at, NULL) AS pending_at",
                "if(status = 'paid', ingested_at, NULL) AS paid_at",
                "ingested_at AS last_seen",
            )
        )

    def _apply(self, batch_df: DataFrame, batch_name: str) -> None:
        self._matches.merge(batch_df, batch_name)


def _match_payments(rows: DataFrame) -> DataFrame:
    """Match each order's earliest pending time to the first payment at or after it.

    Earlier payments are kept as separate rows, since an even earlier pending row may still arrive.
    """
    with_start_df = SkewAwareGroups(rows, ["order_id"]).with_totals(
        rows, start=F.min("pending_at")
    )
    unmatched_payment = expr("if(paid_at >= start, NULL, paid_at) AS unmatched")
    return (
        with_start_df.groupBy("order_id", unmatched_payment)
        .agg(
            F.min("pending_at").alias("pending_at"),
            F.min("paid_at").alias("paid_at"),
            F.max("last_seen").alias("last_seen"),
        )
        .drop("unmatched")
    )
