"""Approximate nearest-neighbour search over card spending profiles."""

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from basketindex.models.neighbours import nearest_in_block, on_curves
from basketindex.operators.spending import aggregate_fine_spend
from basketindex.skew import with_global_row_number
from basketindex.sources.workspace import materialize
from basketindex.taxonomy import FINE_CATEGORIES


def build_spending_profiles(purchases: DataFrame) -> DataFrame:
    """Build a vector of spend shares per card: uncategorised first, then the fine categories."""
    return aggregate_fine_spend(purchases, FINE_CATEGORIES, "cc_num").selectExpr(
        "cc_num", "transform(spends, spend -> coalesce(spend, 0) / total) AS profile"
    )


def find_nearest_peers(
    profiles: DataFrame,
    num_peers: int = 5,
    num_orderings: int = 10,
    block_size: int = 1024,
) -> DataFrame:
    """Find each card's ``num_peers`` approximate nearest neighbours by Euclidean distance.

    Cards are sorted along several randomly rotated space-filling curves (based on Zhang, Li and
    Jestes, "Efficient Parallel kNN Joins for Large Data in MapReduce", 2012). Each ordering is
    split into equal-sized blocks for an exact search, and the closest matches across a card's
    blocks are kept. Neighbours separated by a block boundary almost always share a block in
    another ordering.

    Every ordering includes all cards. Blocks are assigned by row number, so the work is linear in
    the card count and avoids skew even when millions of cards share a profile. Increasing
    ``num_orderings`` improves accuracy. With the default and 50,000 cards, about 99% of the
    returned peers are at most 10% farther away than the true nearest neighbours.
    """
    if num_peers < 1 or block_size < 2 * (num_peers + 1):
        raise ValueError(
            "count must be at least 1, and block_size at least 2 * (count + 1)"
        )
    profiles = materialize(profiles.select("cc_num", "profile"))
    num_cards = max(profiles.count(), 1)
    num_blocks = math.ceil(num_cards / block_size)

    keyed_profiles = profiles.mapInArrow(
        partial(on_curves, num_orderings),
        "cc_num string, profile array<double>, ordering long, curve_key binary",
    )
    numbered_profiles = with_global_row_number(
        keyed_profiles, ["ordering", "curve_key", "cc_num"], "position"
    )
    block_id = expr(f"cast(position AS decimal(19, 0)) * {num_blocks} DIV {num_cards}")
    profile_blocks = numbered_profiles.select(
        "cc_num", "profile", block_id.alias("block")
    )

    def search_block(block: pa.Table) -> pa.Table:
        return nearest_in_block(block, num_peers)

    rank = row_number().over(Window.partitionBy("cc_num").orderBy("distance", "peer"))
    return (
        profile_blocks.groupBy("block")
        .applyInArrow(search_block, "cc_num string, peer string, distance double")
        .repartition("cc_num")
        .groupBy("cc_num", "peer")
        .agg(F.min("distance").alias("distance"))
        .select("cc_num", rank.cast("bigint").alias("place"), "peer", "distance")
        .filter(col("place") <= num_peers)
    )
