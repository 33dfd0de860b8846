"""Finding licence notices by MinHash bands and exact containment, in built-in functions only.

Documents and templates are cut into overlapping windows of words. A document's band keys are
looked up in the templates' keys as they are made, so nothing per window is ever shuffled. Only the
templates that collide are then checked, by counting their shingles in the document's text.
"""

from collections.abc import Sequence
from functools import reduce
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from basketindex.llm.license_templates import TEMPLATES
from basketindex.skew import fits_broadcast, join_lookup
from basketindex.sources.workspace import materialize

# Windows hold this many shingles and overlap in words, so every shingle lies whole in one.
WINDOW_SHINGLES = 4


def required_band_count(rows_per_band: int, miss_chance: float) -> int:
    """The bands with which two windows that share even one shingle fail to collide so rarely."""
    least_similarity = 1 / (2 * WINDOW_SHINGLES - 1)
    return ceil(log(miss_chance) / log(1 - least_similarity**rows_per_band))


def find_license_matches(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    rows_per_band: int = 1,
    miss_chance: float = 0.001,
) -> DataFrame:
    """``doc_id, license, template, containment`` for each template that a document contains.

    ``template`` is the place in ``templates``, and ``containment`` the share of its distinct
    shingles that occur anywhere in the text. A template with fewer words than a shingle is one
    shingle. Words are runs of letters and digits, in lower case. No match is false, and a true one
    is missed with at most ``miss_chance``, however long the text.

    Null and empty texts match nothing. Rows that repeat an id give one row per template, with the
    best containment. Rows without an id are left out, other columns are ignored, and no rows give
    no rows.
    """
    if not 0 < min_containment <= 1:
        raise ValueError(
            f"min_containment must be above 0 and at most 1, not {min_containment}"
        )
    listed = docs.sparkSession.range(1).select(
        posexplode(lit([list(pair) for pair in templates]).cast("array<array<string>>"))
    )
    notices = materialize(
        listed.select(
            col("pos").alias("template"),
            col("col")[0].alias("license"),
            _words(col("col")[1]).alias("words"),
        )
        .filter(size("words") > 0)
        .withColumn("width", least(size("words"), lit(shingle_words)))
    )
    widths = sorted(notices.select(collect_set("width")).first()[0]) or [shingle_words]
    banding = (
        shingle_words,
        required_band_count(rows_per_band, miss_chance),
        rows_per_band,
    )
    index = _compute_band_keys(notices, "template", [col("width")], *banding).distinct()

    texts = docs.select("doc_id", "text")
    words = texts.select("doc_id", _words(col("text")).alias("words"))
    keys = _compute_band_keys(
        words, "doc_id", [lit(width) for width in widths], *banding
    )
    collisions = join_lookup(keys, materialize(index), ["key"], "doc_id")
    candidates = materialize(collisions.select("doc_id", "template").distinct())

    suspects = texts.join(
        broadcast(candidates) if fits_broadcast(candidates) else candidates, "doc_id"
    )
    shingled = notices.select("template", "license", _shingles().alias("shingles"))
    # As the element of a one-item array, the text is prepared once and not once per shingle.
    found = transform(
        array(_join_with_padding(_words(col("text")))),
        lambda text: size(F.filter("shingles", lambda shingle: text.contains(shingle))),
    )[0]
    return (
        join_lookup(suspects, shingled, ["template"], "doc_id")
        .groupBy("doc_id", "license", "template")
        .agg(F.max(found / size("shingles")).alias("containment"))
        .filter(col("containment") >= min_containment)
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _join_with_padding(words: Column) -> Column:
    return concat(lit(" "), array_join(words, " "), lit(" "))


def _shingles() -> Column:
    starts = sequence(lit(1), size("words") - col("width") + 1)
    return array_distinct(
        transform(starts, lambda at: _join_with_padding(F.slice("words", at, "width")))
    )


def _compute_band_keys(
    rows: DataFrame,
    owner: str,
    widths: list[Column],
    longest: int,
    bands: int,
    rows_per_band: int,
) -> DataFrame:
    """``owner, key`` for every band of every window of ``words``, at each shingle width.

    The three nested generators compile to three nested loops: a word is hashed once per window,
    a shingle once per width, and only the MinHash itself once per band.
    """
    span = WINDOW_SHINGLES + longest - 1
    last_start = greatest(lit(0), *(size("words") - width for width in widths))
    starts = sequence(lit(0), last_start, lit(WINDOW_SHINGLES))
    windows = rows.select("*", explode(starts).alias("at")).withColumns(
        {f"word{n}": xxhash64(get("words", col("at") + n)) for n in range(span)}
    )

    def shingle(first: int, width: Column) -> Column:
        words = (when(width > n, col(f"word{first + n}")) for n in range(longest))
        is_whole = col("at") + first + width <= size("words")
        return when(is_whole, xxhash64(*words)).alias(f"shingle{first}")

    def min_hash(seed: Column) -> Column:
        shingles = (coalesce(f"shingle{n}", "shingle0") for n in range(WINDOW_SHINGLES))
        return least(*(xxhash64(hashed.bitwiseXOR(seed)) for hashed in shingles))

    per_width = (
        struct(*(shingle(n, width) for n in range(WINDOW_SHINGLES))) for width in widths
    )
    seeds = array(*(xxhash64(lit(band)) for band in range(bands)))
    band = [
        min_hash(col("seed").bitwiseXOR(xxhash64(lit(~n))))
        for n in range(rows_per_band)
    ]
    return (
        windows.select(owner, inline(array(*per_width)))
        .withColumn("seed", explode(seeds))
        .select(owner, reduce(lambda key, row: key.bitwiseXOR(row), band).alias("key"))
    )
