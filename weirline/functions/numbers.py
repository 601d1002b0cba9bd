"""Expressions for numeric cleaning, exact monetary arithmetic, binning and recoding."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, rint, when

MONEY_TYPE = "decimal(18,2)"
_HIGH_UNIT = 1e15


def finite(number: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = number.cast("double")
    return when(F.abs(value) < float("inf"), value)


def hundredths(number: Column) -> Column:
    """Convert to integer hundredths (e.g. cents), rounding half away from zero. Non-finite values become null.

    The slower decimal cast is only used for values that are near a rounding tie or very large. A
    magnitude of 1e16 or more raises an error.
    """
    rounded = rint(number * 100)
    use_fast_path = (F.abs(number * 100 - rounded) < 0.25) & (F.abs(number) < 1e12)
    overflow = when(
        finite(number).isNotNull(),
        raise_error(concat(number, lit(" is too large an amount"))),
    )
    exact = coalesce((number.try_cast(MONEY_TYPE) * 100).cast("bigint"), overflow)
    return when(use_fast_path, rounded.cast("bigint")).otherwise(exact)


def sum_or_zero(number: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(number), lit(0))


def split_into_decimals(name: str, number: Column) -> list[Column]:
    """Split a double below 1e53 into decimal columns ``<name>_high`` and ``<name>_low``, to 12 decimal places.

    Sums of these columns are exact. They are therefore order-independent, and adding a value's negation
    cancels it with no rounding error, even if it is much larger than the other values.
    """
    low = number % _HIGH_UNIT
    high = rint((number - low) / _HIGH_UNIT)
    return [
        high.cast("decimal(38,0)").alias(f"{name}_high"),
        low.cast("decimal(38,12)").alias(f"{name}_low"),
    ]


def decimal_parts_schema(name: str) -> str:
    """Return the DDL schema of the two columns produced by ``split_into_decimals``."""
    return f"{name}_high decimal(38,0), {name}_low decimal(38,12)"


def combine_decimal_parts(name: str) -> Column:
    """Recombine the two ``split_into_decimals`` columns, or their sums, into a double."""
    return col(f"{name}_high").cast("double") * _HIGH_UNIT + col(f"{name}_low").cast(
        "double"
    )


def bin_index(number: Column, edges: Sequence[float]) -> Column:
    """Return the zero-based index of the number's bin. Bins are left-open and right-closed."""
    bin_expr = when(number <= edges[0], None)
    for index, upper in enumerate(edges[1:]):
        bin_expr = bin_expr.when(number <= upper, index)
    return bin_expr


def recode(value: Column, codes: Mapping[Any, Any]) -> Column:
    """Map a value to its code, returning null for unmapped values."""
    return coalesce(*[when(value == key, code) for key, code in codes.items()])
