"""Validation, rounding and formatting of amounts and index values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, format_string, try_divide

# The last digits of a floating-point sum depend on row order. Treating values this close to a
# rounding midpoint as ties makes rounded results independent of partitioning.
HALF_TOLERANCE = 1e-9


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def is_positive(column: str) -> Column:
    """Check that a column is finite and above 0, in a form that allows Parquet filter pushdown."""
    return expr(f"{column} > 0 AND {column} < double('Infinity')")


def round_cents(column: str) -> Column:
    """Round to two decimals, with ties away from zero. The result is never -0.0."""
    return expr(f"signum({column}) * {round_cents_sql(f'abs({column})')} + 0D")


def round_cents_sql(value: str) -> str:
    """Return SQL that rounds to two decimals, with ties upward, and evaluates ``value`` once."""
    return f"(rint((({value}) + {HALF_TOLERANCE}) * 100) / 100)"


def format_two_decimals(column: str, signed: bool = False) -> Column:
    """Format a number with a decimal point, exactly two decimals and no thousands separator."""
    return format_string("%+.2f" if signed else "%.2f", round_cents(column))


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """Return the percent change, or null if ``previous`` is null or 0."""
    return 100 * (try_divide(current, previous) - 1)
