"""Monthly pipeline: ingest new data and publish the index and forecast atomically."""

from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from basketindex.operators import forecast, responses, timeline
from basketindex.operators.prices import rebase
from basketindex.plans.forecasts import get_last_refresh_versions, refresh_forecast
from basketindex.plans.index_store import IndexStore
from basketindex.plans.transaction_store import TransactionLog
from basketindex.sources.tables import Table
from basketindex.sources.workspace import materialize


class MonthlyStore:
    """Incrementally maintains the transaction, price, index and forecast tables under one path.

    Each stage processes only pending upstream commits, so the next run completes an interrupted
    one. The forecast is written last and records its source index version. Readers use that
    version, so a single commit publishes both the index and the forecast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        steps: int = forecast.HORIZON,
        estimator: str = forecast.DEFAULT_ESTIMATOR,
    ):
        self.log = TransactionLog(spark, path)
        self.series = Table(spark, f"{path}/cpi_series")
        self.index = IndexStore(spark, path)
        self.forecast = Table(spark, f"{path}/personal_forecast")
        self._settings = steps, estimator

    def start_from(self, transactions: DataFrame, series: DataFrame) -> None:
        """Bootstrap the store from historical data and publish. Only the first call adds data."""
        self.log.start_from(transactions)
        null_metadata = (
            "cast(NULL AS timestamp_ntz) AS fetched_at",
            "bigint(NULL) AS response_id",
        )
        columns = "category", "obs_month", *null_metadata, "obs_value", "series_id"
        self.series.replace(series.selectExpr(*columns), "history")
        self._publish()

    def update(
        self,
        lines: DataFrame,
        responses_df: DataFrame,
        arrived_before: date | None = None,
    ) -> None:
        """Ingest new export lines and price responses, then publish.

        Previously ingested input is ignored, and prices are unchanged if no response is valid.
        With ``arrived_before``, later files and responses are deferred to another run.
        """
        if not self.series.latest():
            raise RuntimeError("start the store from its history before updating it")
        self.log.add_files(lines, arrived_before)
        self._merge_prices(
            responses.filter_fetched_before(responses_df, arrived_before)
        )
        self._publish()

    def edition(self) -> int:
        """Return the published index version."""
        return get_last_refresh_versions(self.forecast)[1]

    def read(self, compared_with: int | None = None) -> DataFrame:
        """Read the published timeline, with values of an earlier :meth:`edition` as ``old_cpi``."""
        forecast_version, index_version = get_last_refresh_versions(self.forecast)
        forecast_df = self.forecast.read(forecast_version)
        timeline_df = timeline.union_index_and_forecast(
            self.index.read(index_version), forecast_df, "method"
        )
        old_index = self.index.read(compared_with or index_version).withColumnRenamed(
            "personal_cpi", "old_cpi"
        )
        columns = [*timeline_df.columns[:3], "old_cpi", *timeline_df.columns[3:]]
        return timeline_df.join(old_index, ["cc_num", "month"], "left").select(*columns)

    def _merge_prices(self, responses_df: DataFrame) -> None:
        """Merge prices by latest fetch time, so stale responses never overwrite newer values."""
        existing = self.series.read()
        incoming = responses.select_observations(responses_df).select(*existing.columns)
        latest = F.max(struct(*existing.columns[2:])).alias("newest")
        merged = existing.union(incoming).groupBy("category", "obs_month").agg(latest)
        merged = materialize(merged.select("category", "obs_month", "newest.*"))
        if not merged.exceptAll(existing).isEmpty():
            self.series.replace(merged)

    def _publish(self) -> None:
        release = f"series-{self.series.latest().version}"
        self.index.set_prices(rebase(self.series.read()), release)
        loads = self.log.table.batches()
        find_commit = self.index.baskets.labelled
        for load in reversed(
            list(takewhile(lambda load: not find_commit(load.label), loads))
        ):
            self.index.add_transactions(self.log.table.scan([load]), load.label)
        refresh_forecast(self.index, self.forecast.path, *self._settings)
