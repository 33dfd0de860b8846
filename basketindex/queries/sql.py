"""Loading of the SQL definitions stored alongside the queries.

Each file contains one SELECT, which references input tables or other definitions by file name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by name."""
    files = sorted(Path(__file__).parent.glob("*/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def build_standalone_sql(query: str) -> str:
    """Prepend a query's dependencies as CTEs so that it needs only the input tables."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in definitions() and name not in dependencies:
                collect_dependencies(definitions()[name])
                dependencies[name] = definitions()[name]

    collect_dependencies(query)
    ctes = "".join(f"{name} AS (\n{sql}),\n" for name, sql in dependencies.items())
    return f"WITH {ctes}result AS (\n{query})\nSELECT * FROM result"


def get_definition_sql(name: str) -> str:
    """Return the standalone SQL statement for the named definition."""
    return build_standalone_sql(definitions()[name])
