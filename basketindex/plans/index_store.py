"""A stored personal index, updated incrementally from transaction loads and price releases."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, min_by

from basketindex.operators import baskets
from basketindex.operators.index import classify_changes
from basketindex.operators.spending import bucketize, categorize
from basketindex.sources.tables import VERSION_COLUMN, Table
from basketindex.sources.workspace import materialize


class IndexStore:
    """Maintains the ``prices``, ``baskets`` and ``personal_index`` tables under one path.

    A load or release is first committed to ``baskets`` (one row per card) or ``prices``. Changed
    index values are then upserted along with their previous values, under a label that records
    the source versions. If a run fails between the two commits, the next call completes it. Each
    transaction is read only once, and updates never read the stored index.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.prices = Table(spark, f"{path}/prices")
        self.baskets = Table(spark, f"{path}/baskets", key=["cc_num"])
        self.index = Table(spark, f"{path}/personal_index", key=["cc_num", "month"])

    def version(self) -> int:
        """Return the current index version, or 0 before the first batch."""
        latest = self.index.latest()
        return latest.version if latest else 0

    def read(self, version: int | None = None) -> DataFrame:
        """Read the index at ``version``, defaulting to the latest."""
        return self.index.read(version).select("cc_num", "month", "personal_cpi")

    def read_cards(self, cards: DataFrame) -> DataFrame:
        """Recompute the current index for the checkpointed ``cards`` from one basket row each."""
        return baskets.build_index_from_baskets(
            self.baskets.matching(cards), self.prices.read()
        )

    def set_prices(self, prices: DataFrame, release: str = "") -> None:
        """Store the rebased prices and restate the index. Idempotent per ``release`` name."""
        self.catch_up()
        self.prices.replace(prices.select("category", "month", "cpi_index"), release)
        self.catch_up()

    def add_transactions(self, transactions: DataFrame, batch_name: str) -> None:
        """Ingest a batch of transactions, updating only its cards. Idempotent per ``batch_name``.

        A late-arriving purchase can replace a card's basket, which restates its entire history.
        """
        if not batch_name:
            raise ValueError("a batch needs a name, by which a retry is recognised")
        if not self.prices.latest():
            raise RuntimeError("set the prices before adding transactions")
        self.catch_up()
        if self.baskets.labelled(batch_name):
            return
        updates = baskets.basket_state(bucketize(categorize(transactions)))
        if self.baskets.latest():
            updates = materialize(updates)
        self.baskets.upsert(
            baskets.merge_baskets(updates, self.baskets.matching(updates)), batch_name
        )
        self.catch_up()

    def changes(self, since: int, until: int | None = None) -> DataFrame:
        """Return the net changes after version ``since``, reading only the changed rows."""
        changelog = self.index.changes_after(since)
        if until is not None:
            changelog = changelog.filter(col(VERSION_COLUMN) <= until)
        return classify_changes(
            changelog.groupBy("cc_num", "month").agg(
                min_by("previous_cpi", VERSION_COLUMN).alias("old_cpi"),
                max_by("personal_cpi", VERSION_COLUMN).alias("new_cpi"),
            )
        )

    def catch_up(self) -> None:
        """Apply any pending basket or price commit to the index. At most one can be pending."""
        basket_commit = next(self.baskets.batches(), None)
        price_commit = self.prices.latest()
        if not basket_commit:
            return
        label = f"baskets-{basket_commit.version}-prices-{price_commit.version}"
        index_commit = next(self.index.batches(), None)
        if index_commit and index_commit.label == label:
            return

        applied_price_version = (
            int(re.search(r"\d+$", index_commit.label)[0])
            if index_commit
            else price_commit.version
        )
        if applied_price_version == price_commit.version:
            changes = baskets.index_changes_from_merge(
                self.baskets.scan([basket_commit]), self.prices.read()
            )
        else:
            old_prices = self.prices.read(applied_price_version)
            changes = baskets.index_changes_from_prices(
                self.baskets.read(), old_prices, self.prices.read()
            )
        updates = changes.selectExpr(
            "cc_num", "month", "new_cpi AS personal_cpi", "old_cpi AS previous_cpi"
        )
        self.index.upsert(updates, label, delete=col("personal_cpi").isNull())
