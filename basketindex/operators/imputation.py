"""Impute a fine category from the merchant for purchases with a missing or unknown code.

The estimate has three levels, each acting as a prior worth one pseudo-observation in the next:

1. overall category frequencies;
2. the categories of merchants that share a word in their name, combined as in naive Bayes;
3. the merchant's own labelled purchases.

A well-known merchant therefore gets its usual category, a new "... Grocers" is classified by name,
and a purchase with no evidence gets the most common category. The model uses only counts, so
results are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    col,
    element_at,
    explode,
    explode_outer,
    expr,
    lit,
    regexp_extract_all,
)

from basketindex.functions.lookups import constant_array, map_lookup
from basketindex.skew import join_lookup
from basketindex.sources.workspace import materialize
from basketindex.taxonomy import FINE_CATEGORIES, CODE_TO_FINE_CATEGORY


def _per_category(template: str) -> Column:
    """Build an array by evaluating the SQL ``template`` for each category index ``{c}``."""
    return expr(
        f"array({', '.join(template.format(c=c) for c in range(len(FINE_CATEGORIES)))})"
    )


def _words() -> Column:
    return array_distinct(regexp_extract_all("name", lit(r"[\p{L}\p{M}]+"), 0))


def _category_probabilities(merchants: DataFrame, prior: list[float]) -> DataFrame:
    """Compute category probabilities (``chances``) for merchants with unlabelled purchases."""
    merchants = merchants.withColumn("prior", constant_array(prior, "double"))

    # Each merchant gets one vote per word, so large chains do not dominate the word statistics.
    word_votes = materialize(
        merchants.filter("examples > 0")
        .withColumn("word", explode(_words()))
        .groupBy("word")
        .agg(_per_category("sum(counts[{c}] / examples)").alias("votes"))
    )
    unlabelled_words = merchants.filter("unlabelled > 0").withColumn(
        "word", explode_outer(_words())
    )
    log_score = (
        "ln(first(prior[{c}])) + coalesce(sum(ln(1 + votes[{c}] / prior[{c}])), 0)"
    )
    return (
        join_lookup(
            unlabelled_words, word_votes, ["word"], spread_by="name", how="left"
        )
        .groupBy("name", "counts", "examples")
        .agg(_per_category(log_score).alias("scores"))
        .withColumn(
            "odds", expr("transform(scores, score -> exp(score - array_max(scores)))")
        )
        .withColumn("total", expr("aggregate(odds, 0D, (total, odd) -> total + odd)"))
        .selectExpr(
            "name",
            """zip_with(counts, odds, (own, odd) -> round((own + odd / total) / (examples + 1), 9))
               AS chances""",
        )
    )


def impute_categories(lines: DataFrame) -> DataFrame:
    """Predict the most likely fine category and its probability for each unlabelled purchase.

    ``lines`` are valid export lines with a ``merchant`` column, which is matched
    case-insensitively. The result is empty if there are no labelled purchases to train on.
    """
    purchases = materialize(
        lines.filter("amt > 0").select(
            "line_id",
            "merchant",
            map_lookup("category", CODE_TO_FINE_CATEGORY).alias("label"),
        )
    ).withColumn("name", expr("upper(coalesce(lower(merchant), ''))"))
    categories = constant_array(FINE_CATEGORIES)
    merchants = materialize(
        purchases.withColumn("slot", array_position(categories, col("label")) - 1)
        .groupBy("name")
        .agg(
            _per_category("count_if(slot = {c})").alias("counts"),
            expr("count(label) AS examples"),
            expr("count_if(label IS NULL) AS unlabelled"),
        )
    )
    totals = merchants.agg(_per_category("coalesce(sum(counts[{c}]), 0)")).first()[0]
    prior = [(total + 1) / (sum(totals) + len(totals)) for total in totals]

    argmax = expr("int(array_position(chances, array_max(chances)))")
    predictions = materialize(_category_probabilities(merchants, prior)).select(
        "name",
        element_at(categories, argmax).alias("predicted"),
        array_max("chances").alias("confidence"),
    )
    unlabelled = purchases.filter(col("label").isNull() & lit(any(totals)))
    return join_lookup(unlabelled, predictions, ["name"], spread_by="line_id").select(
        "line_id", "merchant", "predicted", "confidence"
    )
