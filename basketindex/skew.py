"""Joins, aggregations, rankings and row numbering that stay parallel under data skew."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from basketindex.functions.lookups import constant_array
from basketindex.sources.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.basketindex.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
TASK_ROWS_SETTING = "spark.basketindex.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000

# monotonically_increasing_id stores the row number in these low bits and the partition ID above.
_ROW_BITS = 33
_SKETCH_MERGE_GROUPS = 256
_KEY_SLOTS = 16_384


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_salt(df: DataFrame, spread_by: Column | str) -> DataFrame:
    """Add a ``salt`` column that distributes a hot key across all shuffle partitions.

    The salt is a hash rather than a random number, so partitioning is deterministic on task retry.
    """
    num_salts = 4 * shuffle_partitions(df.sparkSession)
    return df.withColumn("salt", pmod(xxhash64(spread_by), lit(num_salts)))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup`` of any size that has few rows per key.

    Each lookup row is replicated only for the salt values that occur with its key, so rare keys
    add very little overhead.
    """
    salted_df = with_salt(df, spread_by)
    salted_lookup = salted_df.select(*keys, "salt").distinct().join(lookup, list(keys))
    return salted_df.join(salted_lookup, [*keys, "salt"], how).drop("salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether it fits the broadcast limit. Store or checkpoint it first."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    size_bytes = df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return size_bytes <= max_bytes


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``lookup`` fits the broadcast limit, and a salted join otherwise."""
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, spread_by, how)


def aggregate_high_cardinality(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by high-cardinality keys, keeping task size bounded as the input grows.

    Map-side aggregation saves nothing for such keys and holds an entire input split in a hash
    table, so rows are shuffled first, with the task count scaled to the row count. An extra scan
    counts the rows in each key hash slot. Only hot slots, whose large groups would overload a
    task, are partially aggregated before the shuffle.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    if rows_per_task < 1:
        raise ValueError(f"{TASK_ROWS_SETTING} must be at least 1, not {rows_per_task}")
    key_hash = xxhash64(*keys)
    slot = pmod(key_hash, lit(_KEY_SLOTS))
    slot_counts = dict(df.groupBy(slot).count().collect())
    total_rows = sum(slot_counts.values())
    num_tasks = max(shuffle_partitions(spark), math.ceil(total_rows / rows_per_task))
    skew_threshold = total_rows / _KEY_SLOTS + total_rows / num_tasks
    is_hot_slot = slot.isin(
        [slot_id for slot_id, count in slot_counts.items() if count > skew_threshold]
    )
    # Also group by task to avoid the second shuffle that Spark adds for floating-point keys.
    non_skewed_agg = (
        df.filter(~is_hot_slot)
        .withColumn("task", pmod(key_hash, lit(num_tasks)).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", *keys)
        .agg(*aggregates)
        .drop("task")
    )
    return non_skewed_agg.union(df.filter(is_hot_slot).groupBy(*keys).agg(*aggregates))


def top_n_per_group(
    df: DataFrame, key: str, order_by: Sequence[Column | str], count: int, rank_col: str
) -> DataFrame:
    """Return the top ``count`` rows of each group, numbered from 1 in ``rank_col``.

    Each task keeps at most ``count`` rows per group before the shuffle. Spark does this
    automatically up to the window group limit threshold; above it, the limit is applied explicitly.
    """
    if count < 1:
        raise ValueError(f"count must be at least 1, not {count}")

    def limit_per_group(candidates: DataFrame, *group_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
        return candidates.withColumn(rank_col, rank).filter(col(rank_col) <= count)

    if count > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn("split", spark_partition_id()), key, "split"
        ).drop("split")
    return limit_per_group(df, key).withColumn(rank_col, col(rank_col).cast("bigint"))


def sort_globally(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort across partitions, breaking ties by input split so that a hot key can span tasks."""
    return (
        df.withColumn("split", spark_partition_id())
        .repartitionByRange(*order_by, "split")
        .sortWithinPartitions(*order_by)
        .drop("split")
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 0
) -> DataFrame:
    """Sort the rows and add consecutive row numbers starting at ``first``.

    An unpartitioned window would run in a single task. Instead, each range partition is numbered
    independently, and only one count per partition is collected to the driver. The checkpoint fixes
    the sampled range boundaries, so counts and rows stay consistent even after executor loss.
    """
    sorted_df = materialize(
        sort_globally(df, order_by).withColumn(
            output_col, monotonically_increasing_id()
        )
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=first
    )
    local_row_number = col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(
        output_col,
        get(constant_array(offsets, "bigint"), partition_id) + local_row_number,
    )


def with_running_counts(
    df: DataFrame, order_by: Sequence[str], **conditions: Column
) -> DataFrame:
    """Add a running count of matching rows, including the current row, for each named condition.

    As in :func:`with_global_row_number`, each range partition is counted independently and then
    offset by the totals of the preceding partitions.
    """
    sorted_df = materialize(
        sort_globally(df, order_by).withColumn("part", spark_partition_id())
    )
    count_exprs = [count_if(condition) for condition in conditions.values()]
    totals = {
        part: counts
        for part, *counts in sorted_df.groupBy("part").agg(*count_exprs).collect()
    }
    partition_counts = [
        totals.get(part, [0] * len(count_exprs))
        for part in range(max(totals, default=0))
    ]
    running_window = (
        Window.partitionBy("part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_counts = {}
    for i, (name, count_expr) in enumerate(zip(conditions, count_exprs)):
        offsets = constant_array(
            accumulate((counts[i] for counts in partition_counts), initial=0), "bigint"
        )
        running_counts[name] = get(offsets, "part") + count_expr.over(running_window)
    return sorted_df.withColumns(running_counts).drop("part")


def sketch_merge_key() -> Column:
    """Return a ``lane`` grouping key for partially merging sketches before the final merge.

    Without this intermediate stage, a single task would merge a sketch from every input split.
    """
    return (spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("lane")
