"""Skew-safe exact deduplication using salted aggregation and only built-in functions.

Identical texts are aggregated in three stages: within each input partition, within each salted
digest group, and then across salts. The full normalised text is part of the key at every stage, so
a hash collision never causes different texts to be treated as duplicates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    regexp_replace,
    sha2,
    size,
    spark_partition_id,
    struct,
    to_json,
)

from basketindex.sources.workspace import materialize_and_clean_shuffles

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space, treating null as empty."""
    return regexp_replace(coalesce(text, lit("")), _IRREGULAR_SPACE, " ")


def digest(content: Column) -> Column:
    """Return the SHA-256 digest of normalised text as lowercase hex."""
    return sha2(content, 256)


def exact_duplicates(docs: DataFrame, partitions_per_salt: int = 8) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each document.

    Among texts that are equal after `normalize_whitespace`, the smallest ``doc_id`` is kept. Null
    and empty texts are equal, and long texts are compared in full. Duplicate rows are counted and
    returned once per occurrence. Rows with a null id are dropped, extra columns are ignored, and
    empty input produces empty output.

    Each salted group covers only ``partitions_per_salt`` input partitions, so its size does not
    grow with the corpus. Member ids stay in the group: the global stage sees one id per salt.
    """
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"),
        normalize_whitespace(col("text")).alias("content"),
        floor(spark_partition_id() / partitions_per_salt).alias("salt"),
    )
    # Each partition has one salt, so map-side aggregation shuffles each of its texts only once.
    salted_groups = (
        texts.groupBy(digest(col("content")).alias("text_sha256"), "salt", "content")
        .agg(collect_list("doc_id").alias("members"))
        .withColumns({"winner": array_min("members"), "copies": size("members")})
        .withColumn("group", struct("text_sha256", "salt", "winner"))
    )
    text_window = Window.partitionBy("text_sha256", "content")
    global_stats = salted_groups.select(
        "group",
        F.min("winner").over(text_window).alias("keep_id"),
        F.sum("copies").over(text_window).alias("group_size"),
    )
    # Both sides read `members`, and a struct join key pushes down no filter, so they share one scan.
    return (
        salted_groups.select("group", "members")
        .join(global_stats, "group")
        .withColumn("doc_id", explode("members"))
        .withColumn("kept", col("doc_id") == col("keep_id"))
        .select("doc_id", "keep_id", "group_size", "kept", "group.text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the original rows kept by `exact_duplicates`, with one row per id."""
    kept_ids = materialize_and_clean_shuffles(
        exact_duplicates(docs).filter("kept").select("doc_id")
    )
    rows = docs.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    tiebreaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("row.text", tiebreaker)
    )
    ranked_rows = rows.join(kept_ids, "doc_id", "left_semi").withColumn(
        "place", row_number
    )
    return ranked_rows.filter("place = 1").select("row.*")
