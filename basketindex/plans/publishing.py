"""Publish the dashboard and chart datasets for all cards."""

import uuid
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from basketindex.operators import reports, scenario, timeline
from basketindex.operators.forecast import DEFAULT_ESTIMATOR, seasonal_forecast
from basketindex.operators.index import personal_index, compute_monthly_values
from basketindex.operators.spending import aggregate_card_months, monthly_weights
from basketindex.plans.together import run_concurrently
from basketindex.skew import sort_globally, shuffle_partitions
from basketindex.sources.tables import Table
from basketindex.sources.workspace import materialize
from basketindex.taxonomy import BUCKET_COLUMNS

# Spark pads part file numbers to five digits; beyond that, file names no longer sort in order.
_MAX_ORDERED_FILES = 100_000
_SHARD, _MAX_SHARDS = "card_shard", 4096


def _shard_of(card: Column, num_shards: int) -> Column:
    return pmod(xxhash64(card), lit(num_shards)).cast("int")


class _PublishedTables:
    """Tables published as a group. Readers see the latest snapshot committed to all of them."""

    names: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.tables = {name: Table(spark, f"{path}/{name}") for name in self.names}

    def read(self) -> dict[str, DataFrame]:
        """Read all tables in the latest complete snapshot, keyed by name."""
        return {name: df.drop(_SHARD) for name, df in self._edition()[1].items()}

    def _edition(self) -> tuple[str, dict[str, DataFrame]]:
        for candidate in self.tables[self.names[0]].batches():
            commits = {
                name: table.labelled(candidate.label)
                for name, table in self.tables.items()
            }
            if all(commits.values()):
                dfs = {
                    name: self.tables[name].read(commits[name].version)
                    for name in commits
                }
                return candidate.label, dfs
        raise FileNotFoundError(
            f"no complete edition has been published to {self.path}"
        )


class CardView(NamedTuple):
    """Dashboard DataFrames for a single card, each sorted chronologically."""

    index: DataFrame
    weights: DataFrame
    forecast: DataFrame
    purchases: DataFrame


class Dashboard(_PublishedTables):
    """The five tables that the dashboard reads.

    Card-level tables are hash-partitioned and sorted by card number. A lookup reads a single
    partition and uses Parquet statistics to skip other cards' data.
    """

    names = (
        "personal_index",
        "cpi_norm",
        "monthly_weights",
        "personal_forecast",
        "transactions",
    )

    def publish(
        self,
        purchases: DataFrame,
        prices: DataFrame,
        estimator: str = DEFAULT_ESTIMATOR,
    ) -> "Dashboard":
        """Write a new snapshot. The index and forecast each read their stored upstream table."""
        num_shards = min(shuffle_partitions(self.spark), _MAX_SHARDS)
        snapshot_label = f"{uuid.uuid4().hex}-shards-{num_shards}"

        def write_sharded(name: str, df: DataFrame) -> DataFrame:
            sharded = df.withColumn(_SHARD, _shard_of(col("cc_num"), num_shards))
            if name == "transactions":
                # Only purchases are unbounded per card. Range-partition by time to split hot keys.
                sorted_df = sort_globally(sharded, [_SHARD, "cc_num", "trans_date"])
            else:
                sorted_df = sharded.hint("rebalance", _SHARD).sortWithinPartitions(
                    _SHARD, "cc_num"
                )
            self.tables[name] = Table(
                self.spark, self.tables[name].path, partition_by=[_SHARD]
            )
            return (
                self.tables[name].replace(sorted_df, snapshot_label).read().drop(_SHARD)
            )

        def write_derived_tables() -> None:
            weights = write_sharded("monthly_weights", monthly_weights(purchases))
            index = write_sharded("personal_index", personal_index(weights, prices))
            write_sharded(
                "personal_forecast", seasonal_forecast(index, estimator=estimator)
            )

        run_concurrently(
            self.spark,
            write_derived_tables,
            partial(self.tables["cpi_norm"].replace, prices, snapshot_label),
            partial(write_sharded, "transactions", purchases),
        )
        return self

    def directory(self) -> DataFrame:
        """List the selectable cards, with counts from the published tables."""
        return reports.card_directory(*self.read().values())

    def card(self, cc_num: str) -> CardView:
        """Return the rows for one card, or empty DataFrames if the card is unknown."""
        snapshot_label, tables = self._edition()
        in_shard = col(_SHARD) == _shard_of(
            lit(cc_num), int(snapshot_label.rpartition("-")[2])
        )
        card_tables = {
            name: reports.filter_by_card(df.filter(in_shard).drop(_SHARD), cc_num)
            for name, df in tables.items()
            if name != "cpi_norm"
        }
        return CardView(
            index=card_tables["personal_index"].orderBy("month"),
            weights=card_tables["monthly_weights"].orderBy(
                "month", "category", "fine_category"
            ),
            forecast=card_tables["personal_forecast"].orderBy("month"),
            purchases=card_tables["transactions"].orderBy(
                "trans_date", "category", "spend"
            ),
        )

    def panels(
        self, cc_num: str, bucket: str | None = None, shock_pct: int = 0
    ) -> dict[str, DataFrame]:
        """Return one card's panels keyed by title, with an optional what-if price shock."""
        view = self.card(cc_num)
        prices = self.read()["cpi_norm"]
        monthly_panels = {
            "Index and headline": reports.compare_to_headline(view.index, prices),
            "Weights by bucket": reports.weights_pivot(view.weights),
            "History and forecast": timeline.build_timeline(view.index, view.forecast),
            "What-if, latest month": scenario.get_latest_shock(
                view.weights, prices, bucket, shock_pct
            ),
            "What-if, all months": scenario.shock(
                view.weights, prices, bucket, shock_pct
            ),
        }
        panels = {title: df.orderBy("month") for title, df in monthly_panels.items()}
        panels["First purchases"] = reports.purchase_preview(view.purchases).orderBy(
            "seq"
        )
        return {title: df.drop("cc_num") for title, df in panels.items()}


class Charts(_PublishedTables):
    """One dataset per chart. Cards are identified by ``user_id``, never by card number."""

    names = ("comparison", "weights", "forecast")

    def publish(
        self,
        purchases: DataFrame,
        prices: DataFrame,
        estimator: str = DEFAULT_ESTIMATOR,
    ) -> "Charts":
        """Write a new snapshot covering every card that has an index."""
        snapshot_label = uuid.uuid4().hex
        card_months = aggregate_card_months(
            monthly_weights(purchases), *reports.weight_aggregates()
        )
        points = materialize(
            compute_monthly_values(card_months, prices).select(
                "cc_num", "month", "personal_cpi", *BUCKET_COLUMNS
            )
        )
        index = points.filter("personal_cpi IS NOT NULL").drop(*BUCKET_COLUMNS)
        ordinals = reports.card_ordinals(index)
        forecast_df = seasonal_forecast(index, estimator=estimator)
        charts = {
            "comparison": reports.compare_to_headline(index, prices),
            "weights": points.drop("personal_cpi").fillna(0.0),
            "forecast": forecast_df.drop("method", "n_months", "last_cpi"),
        }

        def write_chart(name: str) -> None:
            value_columns = [
                column for column in charts[name].columns if column != "cc_num"
            ]
            pseudonymized = (
                charts[name].join(ordinals, "cc_num").select("user_id", *value_columns)
            )
            self.tables[name].replace(pseudonymized, snapshot_label)

        run_concurrently(
            self.spark, *(partial(write_chart, name) for name in self.names)
        )
        return self

    def side_by_side(self) -> DataFrame:
        """Combine all charts into a wide table with one row per user and month in any chart."""
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        points = reduce(union_by_name, self.read().values())
        value_columns = [
            column for column in points.columns if column not in ("user_id", "month")
        ]
        return points.groupBy("user_id", "month").agg(
            *(F.max(c).alias(c) for c in value_columns)
        )


def export_ordered_index(index: DataFrame, output_path: str) -> DataFrame:
    """Write the index so that it is sorted by card and month when read in file name order."""
    spark = index.sparkSession
    if shuffle_partitions(spark) > _MAX_ORDERED_FILES:
        raise ValueError(
            f"an ordered export takes at most {_MAX_ORDERED_FILES} shuffle partitions"
        )
    return Table(spark, output_path).replace(reports.ordered_index(index)).read()
