"""Load transactions from export files and prices from saved API responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from basketindex.operators import exports, prices, responses
from basketindex.operators.recovery import recover_lines
from basketindex.sources.export_files import read_export_files, read_export_headers
from basketindex.sources.tables import Table
from basketindex.sources.workspace import materialize
from basketindex.taxonomy import NATIONAL_SERIES


class ExportLoadError(RuntimeError):
    """Raised when an export file is missing a required column."""


class PriceLoadError(RuntimeError):
    """Raised when the saved price responses fail validation."""


def load_transactions(
    spark: SparkSession,
    csv_path: str,
    output_path: str,
    label: str = "",
    strict: bool = False,
    recover: bool = False,
) -> DataFrame:
    """Overwrite the table at ``output_path`` with valid lines from the CSV files at ``csv_path``.

    Missing columns are treated as empty. With ``strict``, they raise :class:`ExportLoadError`
    and the existing table is left unchanged. With ``recover``, multiline records and records with
    other common timestamp formats are also loaded.
    """
    invalid_header = (
        strict
        and exports.find_incomplete_headers(
            read_export_headers(spark, csv_path)
        ).first()
    )
    if invalid_header:
        raise ExportLoadError(
            f"{invalid_header.file_name} has no column {', '.join(invalid_header.missing)}"
        )
    lines = read_export_files(spark, csv_path)
    transactions = exports.get_valid_lines(lines).select(*exports.TRANSACTION_COLUMNS)
    if recover:
        recovered = recover_lines(lines).filter("status = 'recovered'")
        transactions = transactions.union(recovered.select(*transactions.columns))
    return Table(spark, output_path).replace(transactions, label).read()


def quarantine_lines(
    lines: DataFrame, quarantine_path: str, recover: bool = False
) -> DataFrame:
    """Overwrite the quarantine table with rejected lines; ``recover`` excludes recoverable ones."""
    rejected = (
        _select_unrecovered_lines(recover_lines(lines))
        if recover
        else exports.get_rejected_lines(lines)
    )
    return Table(lines.sparkSession, quarantine_path).replace(rejected).read()


def recover_rejected(
    lines: DataFrame, recovered_path: str, quarantine_path: str
) -> DataFrame:
    """Recover rejected lines where possible and quarantine the rest, overwriting both tables.

    Returns the recovery status of every line that the loader rejects.
    """
    recovery_results = materialize(recover_lines(lines))
    spark = lines.sparkSession
    report = recovery_results.drop("reason", "line_text")
    Table(spark, recovered_path).replace(
        report.filter("status = 'recovered'").drop("status")
    )
    Table(spark, quarantine_path).replace(_select_unrecovered_lines(recovery_results))
    return report


def _select_unrecovered_lines(recovery_results: DataFrame) -> DataFrame:
    rejected = recovery_results.filter("status = 'rejected'")
    return rejected.select("line_id", "file_name", "reason", "line_text")


def load_prices(
    responses_df: DataFrame,
    output_path: str,
    series_ids: Sequence[str] = NATIONAL_SERIES,
    first_year: int = responses.FIRST_YEAR,
    last_year: int = responses.LAST_YEAR,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the price table with the latest values in ``responses_df``.

    Invalid responses and values are skipped. With ``strict``, the first one found raises
    :class:`PriceLoadError` and the existing table is left unchanged.
    """
    filter_args = (series_ids, first_year, last_year)
    if strict and (
        error := responses.find_response_errors(responses_df, *filter_args).first()
    ):
        metadata = (
            responses_df.filter(responses_df.response_id == error.response_id)
            .drop("body_text")
            .first()
        )
        details = ", ".join(
            f"{name} {value}" for name, value in metadata.asDict().items()
        )
        raise PriceLoadError(f"{error.fault} ({details})")
    series = responses.build_price_series(responses_df, *filter_args)
    return Table(responses_df.sparkSession, output_path).replace(series).read()


def check_responses(responses_df: DataFrame, rejected_path: str) -> DataFrame:
    """Validate responses and compute their counts in one parse; store rejected ones in full."""
    count_columns = ("series_count", "observations", "skipped")
    validated = materialize(
        responses.add_response_counts(responses_df).selectExpr(
            "response_id",
            "fetched_at",
            "http_status",
            "verdict",
            "if(verdict = 'ok', NULL, body_text) AS body_text",
            *count_columns,
        )
    )
    Table(responses_df.sparkSession, rejected_path).replace(
        validated.filter("verdict != 'ok'").drop(*count_columns)
    )
    return validated.select("response_id", "verdict", *count_columns)


def merge_price_release(responses_df: DataFrame, table_path: str) -> DataFrame:
    """Upsert prices from ``responses_df`` into the price table and report each row's change."""
    table = Table(responses_df.sparkSession, table_path)
    merged = materialize(
        prices.upsert_prices(table.read(), responses.build_price_series(responses_df))
    )
    table.replace(merged.drop("old_value", "change_kind"))
    return merged
