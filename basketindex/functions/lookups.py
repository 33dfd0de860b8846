"""Small Python collections embedded as query plan literals, so lookups need no join."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, from_json, lit, try_element_at


def constant_array(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal, sent to Spark as one JSON string instead of element by element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def map_lookup(
    key: Column | str, mapping: Mapping[str, str], default: str | None = None
) -> Column:
    """Look up ``key`` by exact match, returning ``default`` for missing or null keys."""
    lookup_map = from_json(lit(json.dumps(dict(mapping))), "map<string, string>")
    value = try_element_at(lookup_map, key)
    return value if default is None else coalesce(value, lit(default))
