"""Expressions that apply to all five price buckets.

Each card and month is one row, with spend, shares and prices stored as structs with a field per
bucket. Index arithmetic stays within the row; long format would need a join and an aggregation.

Every helper takes a SQL template and expands it for each bucket. In a template, ``{b}`` is the
bucket's field name and ``{bucket}`` is its label as a string literal::

    bucket_struct("sum(if(category = {bucket}, spend, NULL))")
    bucket_sum("basket.{b} * price.{b}")
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from basketindex.taxonomy import BUCKET_TO_COLUMN


def format_bucket_sql(template: str) -> list[str]:
    """Render the SQL template for each bucket."""
    return [
        template.format(b=field, bucket=f"'{bucket}'")
        for bucket, field in BUCKET_TO_COLUMN.items()
    ]


def bucket_struct(template: str) -> Column:
    """Build a struct with one field per bucket."""
    fields = ", ".join(format_bucket_sql(f"{template} AS {{b}}"))
    return expr(f"struct({fields})")


def bucket_columns(template: str) -> list[Column]:
    """Build one top-level column per bucket, aliased to the bucket's field name."""
    return [
        expr(column_sql) for column_sql in format_bucket_sql(f"{template} AS {{b}}")
    ]


def bucket_sum(template: str) -> Column:
    """Sum the expression across buckets, treating nulls as 0."""
    return expr(bucket_sum_sql(template))


def bucket_sum_sql(template: str) -> str:
    """Return the SQL expression for :func:`bucket_sum`."""
    return " + ".join(format_bucket_sql(f"coalesce({template}, 0D)"))


def bucket_count(condition: str) -> Column:
    """Count the buckets that satisfy the condition."""
    return expr(" + ".join(format_bucket_sql(f"if({condition}, 1L, 0L)")))


def explode_buckets(**templates: str) -> Column:
    """Unpivot the buckets into five rows with ``category`` and one column per keyword argument."""
    fields = ", ".join(f"{template} AS {name}" for name, template in templates.items())
    structs = ", ".join(format_bucket_sql(f"struct({{bucket}} AS category, {fields})"))
    return expr(f"inline(array({structs}))")
