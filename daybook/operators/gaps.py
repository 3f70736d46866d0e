"""Find gaps in a sequence of integers without a global sort."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    explode,
    expr,
    lag,
    lit,
    sequence,
    shiftright,
    when,
)

# Spans are sorted within blocks of 2**16 numbers, those within blocks of 2**32, and so on.
_BLOCK_BITS = (16, 32, 48, None)


def find_missing_ranges(df: DataFrame, column: str) -> DataFrame:
    """Return the `first_missing` and `last_missing` value of each gap in an integer column.

    A gap lies inside a block or between two blocks. Each level of blocks is searched separately,
    so no window partition has more than 65,536 rows.
    """
    spans = _spans(df.select(col(column).alias("number")).dropna())
    gaps = []
    for bits in _BLOCK_BITS:
        block = [shiftright("low", bits)] if bits else []
        previous_high = lag("high").over(Window.partitionBy(*block).orderBy("low"))
        gaps.append(
            spans.select(previous_high.alias("below"), "low").filter("below + 1 < low")
        )
        spans = spans.groupBy(*block).agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return reduce(DataFrame.union, gaps).selectExpr(
        "below + 1 AS first_missing", "low - 1 AS last_missing"
    )


def _spans(numbers: DataFrame) -> DataFrame:
    """Return disjoint spans from `low` to `high` that cover exactly the input numbers.

    The numbers are shuffled as 64-bit bitmaps, and a full bitmap becomes a single span.
    """
    set_bits = F.filter(
        sequence(lit(0), lit(63)), lambda bit: bit_get("bits", bit) == 1
    )
    return (
        numbers.groupBy(expr("number & ~63").alias("start"))
        .agg(bit_or(expr("shiftleft(1L, int(number & 63))")).alias("bits"))
        .withColumn("full", col("bits") == -1)
        .withColumn("bit", explode(when(col("full"), lit([0])).otherwise(set_bits)))
        .selectExpr("start + bit AS low", "start + if(full, 63, bit) AS high")
    )
