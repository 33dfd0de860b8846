"""Recover rejected export lines that are valid CSV under more lenient parsing.

The loader expects one record per line and a single timestamp format. Recovery also accepts
multiline quoted fields and timestamps that are month-first, omit seconds or have fractional seconds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    regexp_count,
    when,
)

from basketindex.functions.text import parse_loose_time
from basketindex.operators.exports import TRANSACTION_COLUMNS, parse_lines
from basketindex.skew import with_running_counts
from basketindex.sources.workspace import materialize


def recover_lines(lines: DataFrame) -> DataFrame:
    """Reparse rejected lines, returning each with its rejection ``reason`` and recovery ``status``.

    A line with an odd number of quotes starts a record that ends at the next such line in the
    same file, unless an accepted line lies between them. Any other line is a single-line record.
    If a record parses, its first line is marked ``recovered`` and holds the transaction columns.
    Its remaining lines are marked ``continuation`` and cannot start another record. All other
    lines stay ``rejected``.

    Running counts span partitions, so even a single large file is processed in parallel.
    """
    parsed_lines = parse_lines(lines, also=["header_text"]).selectExpr(
        "file_name",
        "line_id",
        "reason",
        "if(reason IS NULL, NULL, struct(header_text, line_text, received_at)) AS line",
    )
    has_unbalanced_quotes = regexp_count("line.line_text", lit('"')) % 2 == 1
    lines_with_counts = with_running_counts(
        parsed_lines.withColumn("is_odd", has_unbalanced_quotes),
        ["file_name", "line_id"],
        loaded_so_far=col("reason").isNull(),
        odd_so_far=col("is_odd"),
    )
    rejected = materialize(
        lines_with_counts.filter("reason IS NOT NULL")
        .select("*", "line.*")
        .drop("line")
    )

    multiline_records = _drop_overlapping_records(
        _parse_valid_records(_build_multiline_records(rejected))
    )
    consumed_lines = multiline_records.select(
        "file_name", explode("members").alias("line_id")
    )
    single_lines = rejected.filter("NOT is_odd").join(
        consumed_lines, ["file_name", "line_id"], "left_anti"
    )
    records = multiline_records.unionByName(
        _parse_valid_records(single_lines.withColumn("members", array("line_id")))
    )
    is_first_line = col("member") == col("line_id")
    line_statuses = records.withColumn("member", explode("members")).select(
        "file_name",
        col("member").alias("line_id"),
        when(is_first_line, "recovered").otherwise("continuation").alias("status"),
        *(when(is_first_line, col(name)).alias(name) for name in TRANSACTION_COLUMNS),
    )
    return rejected.join(line_statuses, ["file_name", "line_id"], "left").select(
        "line_id",
        "file_name",
        coalesce("status", lit("rejected")).alias("status"),
        *TRANSACTION_COLUMNS,
        "reason",
        "line_text",
    )


def _build_multiline_records(rejected: DataFrame) -> DataFrame:
    """Concatenate lines into candidate records, each bounded by two lines with unbalanced quotes.

    Candidates can overlap, because the same line may end one and start the next.
    """
    record_keys = ["file_name", "loaded_so_far", "odd_so_far"]
    candidate_ids = expr("explode(sequence(odd_so_far - bigint(is_odd), odd_so_far))")
    fragments = rejected.withColumn("odd_so_far", candidate_ids)
    complete_records = (
        fragments.filter("is_odd").groupBy(*record_keys).count().filter("count = 2")
    )
    sorted_lines_sql = (
        "sort_array(collect_list(struct(line_id, received_at, header_text, line_text)))"
    )
    return (
        fragments.join(complete_records, record_keys, "left_semi")
        .groupBy(*record_keys)
        .agg(expr(f"{sorted_lines_sql} AS parts"))
        .selectExpr(
            *record_keys,
            *(
                f"parts[0].{name} AS {name}"
                for name in ("line_id", "received_at", "header_text")
            ),
            "array_join(parts.line_text, '\\n') AS line_text",
            "parts.line_id AS members",
        )
    )


def _parse_valid_records(records: DataFrame) -> DataFrame:
    parsed = parse_lines(
        records, also=["members", "odd_so_far"], read_time=parse_loose_time
    )
    return parsed.filter("reason IS NULL").drop("reason", "line_text", "received_at")


def _drop_overlapping_records(records: DataFrame) -> DataFrame:
    """Keep every other record in each chain of overlapping records, starting with the first.

    Records overlap when one starts on the last line of the previous record.
    """
    numbered = with_running_counts(records, ["odd_so_far"], readable_so_far=lit(True))
    chained = numbered.withColumn("chain", expr("odd_so_far - readable_so_far"))
    chain_starts = chained.groupBy("chain").agg(F.min("odd_so_far").alias("first"))
    non_overlapping = chained.join(chain_starts, "chain").filter(
        "(odd_so_far - first) % 2 = 0"
    )
    return non_overlapping.select(*records.columns)
