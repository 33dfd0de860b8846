"""Shared test helpers."""

import math
import os
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketindex.queries.sql import build_standalone_sql
from basketindex.sources.inputs import SCHEMAS, input_path

INDEX_SCHEMA = "cc_num string, month date, personal_cpi double"

_DUCKDB_TYPES = {
    "array<string>": "VARCHAR[]",
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
}


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def month(text: str, offset: int = 0) -> date:
    """Return the first day of a ``yyyy-MM`` month, shifted by ``offset`` months."""
    year, month_index = divmod(int(text[:4]) * 12 + int(text[5:7]) - 1 + offset, 12)
    return date(year, month_index + 1, 1)


def at(text: str) -> datetime:
    """Parse an ISO string into a timezone-naive datetime."""
    return datetime.fromisoformat(text)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame. Omitted trailing columns are null."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), input_path(str(folder), name)
        )
    return str(folder)


def make_index_df(spark: SparkSession, series: dict[str, Iterable[float]]) -> DataFrame:
    """Create a monthly index per card, starting in January 2019. A None value skips that month."""
    rows = [
        (card, month("2019-01", offset), float(value))
        for card, values in series.items()
        for offset, value in enumerate(values)
        if value is not None
    ]
    return make_df(spark, INDEX_SCHEMA, rows)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = input_path(folder, name)
        files = f"{path}/*.parquet" if Path(path).is_dir() else path
        connection.read_parquet(files).create_view(name)
    return connection


def query_duckdb(folder: str, query: str) -> list[tuple]:
    """Run a SELECT over ``folder`` and return its rows. It may reference the SQL definitions."""
    with connect_duckdb(folder) as connection:
        return connection.sql(build_standalone_sql(query)).fetchall()


def to_sorted_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    """Return rows as plain tuples, sorted by a key that tolerates floating-point noise."""
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order."""
    rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    assert len(rows) == len(
        expected_rows
    ), f"{len(rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(rows, expected_rows):
        matches = all(
            _values_match(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
        assert matches, f"{left} instead of {right}"


def assert_matches_sql(actual: DataFrame, query: str, folder: str) -> None:
    """Assert that the columns, types and rows match DuckDB's result over the same tables."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(query)
        columns = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in actual.dtypes]
        assert columns == list(zip(expected.columns, map(str, expected.types))), columns
        assert_same_rows(actual, expected.fetchall())
