"""Calendar month expressions. A month is always the date of its first day, with no time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr


def month_of(timestamp_col: str) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` column to the first day of its month."""
    return expr(f"trunc(cast({timestamp_col} AS date), 'month')")


def is_before(timestamp_col: str, cutoff_date: date) -> Column:
    """Check whether a ``TIMESTAMP_NTZ`` column is before the start of ``cutoff_date``."""
    return expr(f"{timestamp_col} < TIMESTAMP_NTZ '{cutoff_date.isoformat()}'")


def months_until_next_row(partition_key: str) -> Column:
    """Return the months from this row (inclusive) to the next row of the same key (exclusive).

    Exploding the result fills the gaps in a sparse monthly series without a calendar join.
    """
    next_row_month = f"lead(month) OVER (PARTITION BY {partition_key} ORDER BY month)"
    return expr(
        f"sequence(month, coalesce(add_months({next_row_month}, -1), month), INTERVAL 1 MONTH)"
    )


def calendar_window(partition_key: str, max_lag: int, min_lag: int = 0) -> str:
    """Build a SQL window spec covering ``max_lag`` to ``min_lag`` calendar months back.

    The frame is range-based, so a missing month leaves fewer rows instead of adding an older one.
    """
    return (
        f"(PARTITION BY {partition_key} ORDER BY month RANGE BETWEEN "
        f"INTERVAL {max_lag} MONTH PRECEDING AND INTERVAL {min_lag} MONTH PRECEDING)"
    )


def lag_months(column: str, months: int, partition_key: str = "cc_num") -> Column:
    """Return the value exactly ``months`` months earlier, or null if that month has no row."""
    return expr(
        f"first({column}) OVER {calendar_window(partition_key, months, months)}"
    )
