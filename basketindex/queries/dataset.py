"""The input tables in a data directory and the derived DataFrames shared by most queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from basketindex.operators.index import cards_with_index, personal_index
from basketindex.operators.prices import rebase
from basketindex.operators.spending import bucketize, categorize, monthly_weights
from basketindex.sources.inputs import input_path, read_input
from basketindex.streaming.replay import replay


class Dataset:
    """Lazy DataFrames over a data directory. No data is read until an action runs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_input(self.spark, name, input_path(self.data_dir, name))

    def stream(self, name: str) -> DataFrame:
        """Replay an input table as a stream of micro-batches."""
        return replay(self.spark, name, input_path(self.data_dir, name))

    @cached_property
    def transactions(self) -> DataFrame:
        """All loaded transactions, with raw category codes."""
        return self.table("transactions_raw")

    @cached_property
    def purchases(self) -> DataFrame:
        """Purchases with fine-grained categories."""
        return categorize(self.transactions)

    @cached_property
    def spending(self) -> DataFrame:
        """Purchases with month and price bucket columns."""
        return bucketize(self.purchases)

    @cached_property
    def weights(self) -> DataFrame:
        """Monthly weights per fine-grained category."""
        return monthly_weights(self.purchases)

    @cached_property
    def prices(self) -> DataFrame:
        """Rebased prices from the stored CPI series."""
        return rebase(self.table("cpi_series"))

    @cached_property
    def index(self) -> DataFrame:
        """The personal index."""
        return personal_index(self.spending, self.prices)

    @cached_property
    def indexed_cards(self) -> DataFrame:
        """The cards that have an index."""
        return cards_with_index(self.spending, self.prices)
