"""Parse CSV export lines into transactions and report rejected lines."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    expr,
    lit,
    nullif,
    size,
    struct,
    trim,
)

from basketindex.functions.evaluation import with_pushdown_barrier
from basketindex.functions.lookups import map_lookup
from basketindex.functions.text import (
    get_field_by_name,
    is_well_quoted,
    parse_decimal,
    parse_time,
    split_fields,
)
from basketindex.taxonomy import CODE_TO_FINE_CATEGORY, MISSING_TEXT

TRANSACTION_COLUMNS = ("trans_date", "cc_num", "category", "amt")
_TIME_FIELD = "trans_date_trans_time"
_REQUIRED_FIELDS = (_TIME_FIELD, "cc_num", "category", "amt")
_LINEAGE_COLUMNS = ("line_id", "file_name", "received_at")


def parse_lines(
    lines: DataFrame,
    extra_fields: Sequence[str] = (),
    also: Sequence[str] = (),
    read_time: Callable[[Column], Column] = parse_time,
) -> DataFrame:
    """Parse and validate each line using its own header.

    Adds the transaction columns, any ``extra_fields`` (null if empty or absent) and ``reason``:
    null for a valid line, otherwise ``malformed``, ``bad_date`` or ``bad_amount``. Card numbers
    and category codes are kept verbatim, except that empty values become ``nan``. Additional
    input columns listed in ``also`` are passed through.
    """
    passthrough_cols = (*_LINEAGE_COLUMNS, *also)
    line = col("line_text")
    names = col("names")
    fields = col("fields")
    tokenised = lines.select(
        *passthrough_cols,
        line,
        split_fields(col("header_text")).alias("names"),
        split_fields(line).alias("fields"),
    )
    selected_fields = (*_REQUIRED_FIELDS, *extra_fields)
    extracted = tokenised.select(
        *passthrough_cols,
        line,
        (~is_well_quoted(line) | (size(fields) > size(names))).alias("malformed"),
        *(
            get_field_by_name(name, names, fields).alias(name)
            for name in selected_fields
        ),
    )
    typed = extracted.withColumns(
        {"trans_date": read_time(trim(_TIME_FIELD)), "amt": parse_decimal(trim("amt"))}
    )
    reason = """CASE WHEN malformed THEN 'malformed'
                     WHEN trans_date IS NULL THEN 'bad_date'
                     WHEN amt IS NULL THEN 'bad_amount' END"""
    output_cols = with_pushdown_barrier(
        trans_date=col("trans_date"),
        cc_num=expr(f"if(cc_num = '', '{MISSING_TEXT}', cc_num)"),
        category=expr(f"if(category = '', '{MISSING_TEXT}', category)"),
        amt=col("amt"),
        **{name: nullif(col(name), lit("")) for name in extra_fields},
        reason=expr(reason),
    )
    return typed.select(*passthrough_cols, line, output_cols)


def find_incomplete_headers(headers: DataFrame) -> DataFrame:
    """Return rows whose ``header_text`` lacks required fields, listing those in ``missing``."""
    missing = array_except(
        lit(list(_REQUIRED_FIELDS)), split_fields(col("header_text"))
    )
    return headers.withColumn("missing", missing).filter(size("missing") > 0)


def get_valid_lines(lines: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Return valid lines with lineage columns, keeping duplicates, zero amounts and refunds."""
    return (
        parse_lines(lines, extra_fields)
        .filter("reason IS NULL")
        .drop("reason", "line_text")
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return rejected lines verbatim, each with the first applicable rejection reason."""
    rejected = parse_lines(lines).filter("reason IS NOT NULL")
    return rejected.select("line_id", "file_name", "reason", "line_text")


def reconcile(lines: DataFrame) -> DataFrame:
    """Reconcile line counts per file: line_count = rejected + refunds + zeros + purchases."""
    parsed = parse_lines(lines).withColumns(
        {
            "amt": expr("if(reason IS NULL, amt, NULL)"),
            "fine_category": map_lookup("category", CODE_TO_FINE_CATEGORY),
        }
    )
    return parsed.groupBy("file_name").agg(
        expr("count(*) AS line_count"),
        expr("count(reason) AS rejected"),
        expr("count_if(amt < 0) AS refunds"),
        expr("count_if(amt = 0) AS zeros"),
        expr("count_if(amt > 0) AS purchases"),
        expr(f"count_if(amt > 0 AND cc_num = '{MISSING_TEXT}') AS no_card"),
        expr("count_if(amt > 0 AND fine_category IS NULL) AS unmapped"),
        expr("sum(if(amt > 0, amt, 0)) AS spend"),
        expr("sum(if(amt < 0, -amt, 0)) AS refunded"),
    )


def build_transaction_versions(lines: DataFrame) -> DataFrame:
    """Convert each valid line into a transaction version keyed by ``transaction_key``.

    Lines that share a trans_num are versions of one transaction. A line without one is a separate
    transaction, keyed by its line ID and file name to avoid skew on a null key.
    """
    return get_valid_lines(lines, ["trans_num"]).selectExpr(
        "coalesce('num:' || trans_num, 'line:' || line_id || ':' || file_name) AS transaction_key",
        "received_at",
        "line_id",
        "trans_num",
        *TRANSACTION_COLUMNS,
        "1L AS versions",
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate transactions, keeping the last received version and the total version count.

    The output has the same schema as the input, so stored results can be merged with new lines.
    """
    latest = F.max(struct("received_at", "line_id", "trans_num", *TRANSACTION_COLUMNS))
    return (
        versions.groupBy("transaction_key")
        .agg(latest.alias("winner"), F.sum("versions").alias("versions"))
        .select("transaction_key", "winner.*", "versions")
    )
