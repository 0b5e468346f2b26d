"""Column helpers for consistent null handling and rounding across the library."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extra decimals, beyond the requested precision, that are stable under any summation order.
GUARD_DIGITS = 7

# Values that are equal to this many decimals are treated as ties when sorting.
TIE_DECIMALS = 9


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def holds(condition: Column) -> Column:
    """Return ``condition`` with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def row_checksum(columns: list[str]) -> Column:
    """Aggregate rows into an order-independent, null-safe 64-bit checksum.

    The 32-bit halves of the hashes are summed separately, allowing two billion rows per group
    without overflow.
    """
    # xxhash64 skips nulls, so add null flags to distinguish which column was null.
    row_hash = F.xxhash64(
        *[part for name in columns for part in (name, F.isnull(name))]
    )
    halves = row_hash.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(row_hash, 32)
    return F.xxhash64(F.count("*"), *map(F.sum, halves))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` between ``low`` and ``high``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_for_display(value: Column | str, decimals: int) -> Column:
    """Round half away from zero for display. A column passed by name keeps its name.

    Floating-point summation error is removed first, so exact halves round deterministically.
    """
    result = F.round(F.round(value, decimals + GUARD_DIGITS), decimals)
    return result.alias(value) if isinstance(value, str) else result


def percent(fraction: Column | str, decimals: int = 1) -> Column:
    """Convert a fraction to a rounded percentage."""
    return round_for_display(100 * as_column(fraction), decimals)


def round_for_sorting(value: Column | str, decimals: int = TIE_DECIMALS) -> Column:
    """Round ``value`` to a deterministic sort key that doesn't depend on summation order."""
    return F.round(value, decimals)


class NotConvergedError(RuntimeError):
    """Raised when an iterative fit fails to converge within its tolerance."""
