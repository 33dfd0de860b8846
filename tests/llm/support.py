"""Test helpers for generating synthetic documents and reading sample tables as tuples."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from basketindex.sources.inputs import input_path
from tests.support import make_df

# Internal and output column names. Input columns with these names must not break the operators.
CONFLICTING_COLUMNS = (
    "bits bytes component_id content copies dims group ids kept key length node parent piece place "
    "rank rest route row salt score shard spans start template verdict words"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two",
    "\x00 nul \x00",
    "no break wide\u0085next",
    "Ünïcödé İstanbul ΣΑΣ 漢字 😀😀 é",
    "1234 5678 !!!",
    "x" * 3000,
]


def generate_text(
    num_words: int, seed: int, syllables: str = "ka lo mi ne su ra té vo"
) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in `CONFLICTING_COLUMNS`, plus a non-orderable map column."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return df.withColumns(extra_columns | {"tags": create_map(lit("a"), lit(1))})


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned ``doc_id, text`` DataFrame with conflicting extra columns."""
    df = make_df(spark, "doc_id bigint, text string", rows).repartition(num_partitions)
    return with_conflicting_columns(df)


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    arrow_table = pq.read_table(input_path(data_dir, table_name), columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to its connected component using a simple union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def generate_random_strings(fragments: list[str], count: int) -> list[str]:
    """Generate short random concatenations of ``fragments`` to fuzz their combinations."""
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]
