"""CSV export ingestion and the end-to-end refresh of the index and forecast."""

from pyspark.sql import DataFrame, SparkSession

from basketindex.operators import exports
from basketindex.plans import loads, refresh, views
from basketindex.queries.dataset import Dataset
from basketindex.sources.export_files import write_export_files
from basketindex.sources.inputs import input_path
from basketindex.sources.workspace import new_work_folder


def _restore_export_files(spark: SparkSession, data_dir: str) -> str:
    csv_path = new_work_folder(spark, "exports")
    write_export_files(Dataset(spark, data_dir).table("export_lines"), csv_path)
    return csv_path


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived exports as CSV files and load them into a clean four-column table."""
    output_path = new_work_folder(spark, "transactions_raw")
    return loads.load_transactions(
        spark, _restore_export_files(spark, data_dir), output_path
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the export lines rejected by the loader, each with its rejection reason."""
    lines = Dataset(spark, data_dir).table("export_lines")
    return loads.quarantine_lines(lines, new_work_folder(spark, "quarantine"))


def recover_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rejected lines that parse as standard CSV and quarantine the rest."""
    lines = Dataset(spark, data_dir).table("export_lines")
    folder = new_work_folder(spark, "recovery")
    return loads.recover_rejected(
        lines, f"{folder}/transactions", f"{folder}/quarantine"
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each export file's line counts, from lines received to valid purchases."""
    return exports.reconcile(Dataset(spark, data_dir).table("export_lines"))


def categorize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ``transactions`` catalog table with purchases and their fine categories."""
    transactions = Dataset(spark, data_dir).transactions
    return views.rebuild_purchases(transactions, new_work_folder(spark, "transactions"))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored index and forecast from the raw exports and price responses."""
    return refresh.full_refresh(
        spark,
        csv_path=_restore_export_files(spark, data_dir),
        price_path=input_path(data_dir, "price_responses"),
        output_path=new_work_folder(spark, "refresh"),
    )
