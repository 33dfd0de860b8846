"""Scenario analysis of price shocks."""

from pyspark.sql import DataFrame, SparkSession

from basketindex.operators import scenario
from basketindex.queries.dataset import Dataset

DEFAULT_SHOCKED_BUCKET = "Gas & Transport"
DEFAULT_SHOCK_PCT = 20


def scenario_shock(
    spark: SparkSession,
    data_dir: str,
    bucket: str | None = DEFAULT_SHOCKED_BUCKET,
    shock_pct: int = DEFAULT_SHOCK_PCT,
) -> DataFrame:
    """Compute each card's index history with a price shock applied to one bucket."""
    data = Dataset(spark, data_dir)
    return scenario.shock(data.spending, data.prices, bucket, shock_pct)


def scenario_whole_bucket(
    spark: SparkSession,
    data_dir: str,
    bucket: str | None = DEFAULT_SHOCKED_BUCKET,
    shock_pct: int = DEFAULT_SHOCK_PCT,
) -> DataFrame:
    """Apply the shock to the bucket's total weight, returning one value per card and month."""
    data = Dataset(spark, data_dir)
    shocked = scenario.shock(data.spending, data.prices, bucket, shock_pct, apart=())
    return shocked.drop("fine_category")


def scenario_latest(
    spark: SparkSession,
    data_dir: str,
    bucket: str | None = DEFAULT_SHOCKED_BUCKET,
    shock_pct: int = DEFAULT_SHOCK_PCT,
) -> DataFrame:
    """Return each card's latest baseline, scenario value and difference, with display labels."""
    data = Dataset(spark, data_dir)
    return scenario.get_latest_shock(data.spending, data.prices, bucket, shock_pct)


def scenario_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each logged scenario request as of the month before it was submitted."""
    data = Dataset(spark, data_dir)
    exposures = scenario.compute_exposures(data.weights, data.prices)
    return scenario.evaluate_requests_as_of(data.table("shock_requests"), exposures)


def scenario_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress-test all cards with every allowed shock and report the impact by bucket and month."""
    data = Dataset(spark, data_dir)
    return scenario.sweep_shocks(data.spending, data.prices)
