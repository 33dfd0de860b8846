"""Register tables and views so that the index can be queried with Spark SQL.

View dependencies::

    transactions -> monthly_weights -> base_month, base_weights
    monthly_weights + cpi_norm -> personal_index

A view captures the definitions of its inputs at creation time, so recreate views after a reload.
"""

from pyspark.sql import DataFrame, SparkSession

from basketindex.operators import index, prices, spending
from basketindex.sources.tables import Table


def define_view(name: str, df: DataFrame) -> DataFrame:
    """Create or replace a temporary view and return it as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def rebuild_purchases(
    transactions: DataFrame, path: str, name: str = "transactions"
) -> DataFrame:
    """Write the categorised purchases to ``path`` and register them as catalog table ``name``.

    The existing table is dropped only after the new data is fully written.
    """
    spark = transactions.sparkSession
    purchases = spending.categorize(transactions)
    table = Table(spark, path).replace(purchases)
    spark.catalog.dropTempView(name)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})
    location = table.location(table.latest().version)
    return spark.catalog.createTable(name, location, "parquet", purchases.schema)


def define_weights(purchases: DataFrame) -> DataFrame:
    """Register the purchases as ``transactions`` and create the ``monthly_weights`` view."""
    return define_view(
        "monthly_weights",
        spending.monthly_weights(define_view("transactions", purchases)),
    )


def define_baskets(spark: SparkSession) -> DataFrame:
    """Create ``base_month`` and ``base_weights`` over ``monthly_weights``; return the latter."""
    weights = spark.table("monthly_weights")
    define_view("base_month", spending.base_month(weights))
    return define_view("base_weights", spending.base_weights(weights))


def define_prices(series: DataFrame) -> DataFrame:
    """Create the ``cpi_norm`` view over a price table."""
    return define_view("cpi_norm", prices.rebase(series))


def define_index(spark: SparkSession) -> DataFrame:
    """Create the ``personal_index`` view over ``monthly_weights`` and ``cpi_norm``."""
    weights = spark.table("monthly_weights")
    rebased_prices = spark.table("cpi_norm")
    return define_view("personal_index", index.personal_index(weights, rebased_prices))


def define_all(purchases: DataFrame, series: DataFrame) -> DataFrame:
    """Create all five derived views and return ``personal_index``."""
    define_weights(purchases)
    define_baskets(purchases.sparkSession)
    define_prices(series)
    return define_index(purchases.sparkSession)
