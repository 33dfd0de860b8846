"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def with_pushdown_barrier(**columns: Column) -> Column:
    """Project the named columns through a generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expressions, so each
    predicate on a parsed value would parse the row again. It cannot push such a filter below a
    generator, and this one yields exactly one row per input row.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )
