"""Strict parsers for CSV fields, timestamps and numbers. Invalid input gives null, never an error.

Spark's built-in casts and CSV reader are too permissive for a loader that must report rejected
records: they accept ``NaN``, ``1d``, ``2024-3`` and stray quotes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

from basketindex.functions.numbers import is_finite

# All quantifiers are possessive, so matching takes linear time on lines of any length.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?>"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'
_WELL_QUOTED_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = rf',"?+((?<="){_QUOTED_CONTENT_PATTERN}|[^,]*+)"?+'

_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?+\z"
)
_US_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
_LENIENT_TIMESTAMP_PATTERN = (
    r"\A(?:(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4})"
    r"(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]++)?+)?+)?+\z"
)


def is_well_quoted(line: Column) -> Column:
    """Check that double quotes only enclose whole fields and embedded quotes are doubled."""
    return ~line.contains('"') | line.rlike(_WELL_QUOTED_LINE_PATTERN)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields and strip enclosing quotes. Most lines need no regex."""
    quoted_fields = regexp_extract_all(
        concat(lit(","), line), lit(_FIELD_CONTENT_PATTERN), 1
    )
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def get_field_by_name(name: str, headers: Column, fields: Column) -> Column:
    """Return the field for the first header matching ``name``, or an empty string if missing."""
    value = get(fields, (array_position(headers, name) - 1).cast("int"))
    return coalesce(replace(value, lit('""'), lit('"')), lit(""))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, fraction and exponent."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def parse_time(text: Column) -> Column:
    """Parse a valid timestamp formatted as ``yyyy-MM-dd``, optionally with ``HH:mm:ss``."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_loose_time(text: Column) -> Column:
    """Parse like :func:`parse_time`, also allowing ``M/d/yyyy`` and omitted/fractional seconds."""
    iso_text = regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2")
    return when(
        text.rlike(_LENIENT_TIMESTAMP_PATTERN), iso_text.try_cast("timestamp_ntz")
    )
