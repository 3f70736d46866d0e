"""Expressions that map dates to calendar periods. Weeks start on Monday."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct, trunc

from daybook.functions.columns import ColumnOrName, as_column

type Grain = Literal["day", "week", "month", "all"]


def explode_periods(date_col: ColumnOrName, grains: Sequence[Grain]) -> Column:
    """Explode a date into one (`grain`, `period_start`) row per grain. "all" has a null start."""
    periods = (
        struct(
            lit(grain).alias("grain"),
            _period_start(date_col, grain).alias("period_start"),
        )
        for grain in grains
    )
    return inline(array(*periods))


def _period_start(date_col: ColumnOrName, grain: Grain) -> Column:
    if grain == "all":
        return lit(None).cast("date")
    return as_column(date_col) if grain == "day" else trunc(date_col, grain)
