"""Monetary aggregates that do not depend on row order.

Amounts arrive as doubles, whose sum varies with partitioning and can round to a different cent on
a rerun, so they are summed as decimals. Rare amounts too large for cent precision in a double are
summed separately as doubles, so they neither overflow the decimal sum nor get dropped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, rint, struct, when

from daybook.functions.columns import ColumnOrName, as_column

_EXACT_AMOUNT_LIMIT = 1e14
_EXACT_TYPE = "decimal(28, 12)"


def total(amount: ColumnOrName = "amount") -> Column:
    """Sum the non-null amounts and round half-up to cents. Returns null if there are none."""
    exact, excess = _sums(amount)
    return _null_safe_add(F.round(exact, 2), excess)


def unrounded_total(amount: ColumnOrName = "amount") -> Column:
    """Sum the non-null amounts without rounding to cents. Returns null if there are none."""
    return _null_safe_add(*_sums(amount))


def subtotal(amount: ColumnOrName = "amount") -> Column:
    """Compute a partial sum that `total_from_subtotals` can combine without double rounding."""
    exact, excess = _sums(amount)
    return struct(exact.alias("exact"), excess.alias("excess"))


def merge_subtotals(subtotal_col: str) -> Column:
    """Aggregate a column of subtotals into a single `subtotal`."""
    return struct(
        *(
            F.sum(f"{subtotal_col}.{field}").alias(field)
            for field in ("exact", "excess")
        )
    )


def total_from_subtotals(subtotal_col: str) -> Column:
    """Aggregate a column of subtotals into the `total` of the underlying amounts."""
    return _null_safe_add(
        F.round(F.sum(f"{subtotal_col}.exact"), 2), F.sum(f"{subtotal_col}.excess")
    )


def to_cents(amount: ColumnOrName = "amount") -> Column:
    """Convert an amount to whole cents, rounding half-up, so comparing and halving are exact."""
    return rint(F.round(amount, 2) * 100)


def _sums(amount: ColumnOrName) -> tuple[Column, Column]:
    amount = as_column(amount)
    within_limit = F.abs(amount) < _EXACT_AMOUNT_LIMIT
    return F.sum(when(within_limit, amount).cast(_EXACT_TYPE)), F.sum(
        when(~within_limit, amount)
    )


def _null_safe_add(exact: Column, excess: Column) -> Column:
    exact = exact.cast("double")
    return coalesce(exact + excess, exact, excess)
