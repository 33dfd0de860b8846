"""Transaction tables with incremental, exactly-once ingestion of export files."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from basketindex.functions.months import is_before, month_of
from basketindex.functions.numbers import is_positive
from basketindex.operators import exports
from basketindex.skew import join_lookup
from basketindex.sources.tables import Table
from basketindex.sources.workspace import materialize


class _FileStore(ABC):
    """A transaction table and a manifest of its source files.

    A load first adds its files to the manifest, then commits its rows under the same label. A file
    counts as loaded only once its rows are committed, so a failure in between loses no data.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.table = Table(spark, f"{path}/transactions", key)
        self.files = Table(spark, f"{path}/loaded_files")

    def loaded_files(self) -> DataFrame | None:
        """Return each loaded file's name, arrival time and line count, or None before any load."""
        committed_labels = {commit.label for commit in self.table.batches()}
        loads = [
            commit
            for commit in self.files.commits()
            if commit.label in committed_labels
        ]
        return (
            self.files.scan(loads).select("file_name", "received_at", "lines")
            if loads
            else None
        )

    def add_files(self, lines: DataFrame, arrived_before: date | None = None) -> int:
        """Load the new files in ``lines`` and return the number of files loaded.

        Files are identified by name, and all lines of a file must be passed in the same call. With
        ``arrived_before``, later files are deferred to another run.
        """
        incoming = lines.groupBy("file_name").agg(
            F.max("received_at").alias("received_at"), count("*").alias("lines")
        )
        if arrived_before:
            incoming = incoming.filter(is_before("received_at", arrived_before))
        loaded = self.loaded_files()
        new_files = materialize(
            incoming if loaded is None else incoming.join(loaded, "file_name", "anti")
        )
        file_count = new_files.count()
        if file_count or loaded is None:
            label = f"load-{uuid.uuid4().hex}"
            self.files.append(new_files, label)
            file_names = new_files.select("file_name")
            self._store(
                join_lookup(lines, file_names, ["file_name"], spread_by="line_text"),
                label,
            )
        return file_count

    @abstractmethod
    def _store(self, lines: DataFrame, label: str) -> None:
        """Commit the lines of new files to the table under ``label``."""


class TransactionLog(_FileStore):
    """An append-only log of all valid export lines. Transactions are not deduplicated."""

    def start_from(self, transactions: DataFrame) -> None:
        """Bootstrap the log from historical transactions. Subsequent calls are no-ops."""
        loaded_at_expr = "loaded_at" if "loaded_at" in transactions.columns else "NULL"
        history = transactions.selectExpr(
            *exports.TRANSACTION_COLUMNS,
            f"cast({loaded_at_expr} AS timestamp_ntz) AS loaded_at",
            "string(NULL) AS file_name",
        )
        self.table.append(history, "history")

    def read(self) -> DataFrame:
        """Read the ``transactions_raw`` rows plus ``file_name`` (null for bootstrapped rows)."""
        return self.table.read()

    def monthly_summary(self) -> DataFrame:
        """Return monthly bootstrapped and appended row counts, distinct cards and total spend."""
        return (
            self.read()
            .groupBy(month_of("trans_date").alias("month"))
            .agg(
                expr("count_if(file_name IS NULL) AS stored_rows"),
                expr("count(file_name) AS added_rows"),
                expr("count(DISTINCT cc_num) AS cards"),
                F.sum(when(is_positive("amt"), col("amt")).otherwise(0.0)).alias(
                    "spend"
                ),
            )
        )

    def _store(self, lines: DataFrame, label: str) -> None:
        new_transactions = exports.get_valid_lines(lines).selectExpr(
            *exports.TRANSACTION_COLUMNS, "received_at AS loaded_at", "file_name"
        )
        self.table.append(new_transactions, label)


class CurrentTransactions(_FileStore):
    """The latest version of each transaction, with corrections applied and duplicates removed."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, key=["transaction_key"])

    def read(self) -> DataFrame:
        """Read the latest record for each transaction, with its version count in ``versions``."""
        return self.table.read().select(
            "line_id", "trans_num", *exports.TRANSACTION_COLUMNS, "versions"
        )

    def _store(self, lines: DataFrame, label: str) -> None:
        latest = exports.get_latest_versions(exports.build_transaction_versions(lines))
        if self.table.latest():
            latest = materialize(latest)
            latest = exports.get_latest_versions(
                latest.unionByName(self.table.matching(latest))
            )
        self.table.upsert(latest, label)
