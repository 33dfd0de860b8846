"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is classified from its affixes, character n-grams and lexicon entries, and from its
neighbours through learned transitions, so code-switched text is labelled in spans. A document's
language is the one with the largest expected fraction of its words.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from basketindex.llm.batches import (
    with_arrow_batch_limit,
    split_batches_by_bytes,
    list_array,
    concat_ranges,
    runs,
)
from basketindex.llm.crf import forward_backward, compute_gradients
from basketindex.llm.word_features import (
    SLOT_BITS,
    Features,
    Lexicon,
    build_lexicon,
    split_words,
)
from basketindex.skew import top_n_per_group

UNDETERMINED = "und"

_PREDICTION_TYPE = (
    "struct<lang_pred: string, score: double, "
    "spans: array<struct<start: bigint, end: bigint, lang: string>>>"
)
_BATCH_BYTES = 1 << 20
# Each training sequence concatenates _RUNS_PER_SEQUENCE runs of about _RUN_WORDS words.
_RUN_WORDS = 20
_RUNS_PER_SEQUENCE = 3
_RUNS_PER_STEP = 384
_EPOCHS = 3
_MIN_STEPS = 60
_WEIGHT_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model. Uses 1 MB per language, regardless of corpus size."""

    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: list[str]) -> pa.StructArray:
        """Predict each text's language, its expected fraction of words, and the language spans."""
        words = split_words(texts)
        scores = Features(words.spelling, self.lexicon).scores(self.weights)
        is_first = np.diff(words.row, prepend=-1) > 0
        _, posterior = forward_backward(scores, is_first, self.transitions)

        language_names = pa.array([*self.languages, UNDETERMINED])
        word_counts = np.bincount(words.row, minlength=len(texts))
        expected_counts = np.array(
            [np.bincount(words.row, row, len(texts)) for row in posterior]
        )
        doc_labels = np.where(
            word_counts > 0, expected_counts.argmax(axis=0), len(self.languages)
        )
        doc_scores = np.round(
            expected_counts.max(axis=0) / np.maximum(word_counts, 1), 9
        )

        word_labels = posterior.argmax(axis=0)
        span_bounds = runs(words.row, word_labels)
        first = span_bounds[:-1]
        last = span_bounds[1:] - 1
        fields = [
            words.start[first],
            words.end[last],
            language_names.take(word_labels[first]),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        spans = list_array(
            spans, np.searchsorted(words.row[first], np.arange(len(texts) + 1))
        )
        return pa.StructArray.from_arrays(
            [language_names.take(doc_labels), doc_scores, spans],
            ["lang_pred", "score", "spans"],
        )


def train(
    labelled_docs: DataFrame,
    docs_per_language: int = 400,
    chars_per_doc: int = 1000,
    max_languages: int = 256,
) -> LanguageModel | None:
    """Train on documents labelled with ``lang``. Return None if no labelled document has a word.

    Training uses a bounded sample: at most ``docs_per_language`` documents per language, and an
    excerpt of at most ``chars_per_doc`` characters from each. Both are selected by hashing the id,
    so the model does not depend on how the rows are partitioned.
    """
    df = labelled_docs.select("doc_id", "text", col("lang").cast("string")).dropna(
        subset="lang"
    )
    lang_counts = df.groupBy("lang").count().limit(max_languages + 1).collect()
    if len(lang_counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    if not lang_counts:
        return None

    # Downsample first so that the shuffle scales with the sample size, not the corpus size.
    strides = [
        (lang, count // (4 * docs_per_language) + 1) for lang, count in lang_counts
    ]
    stride_map = create_map(*(lit(item) for pair in strides for item in pair))
    id_hash = xxhash64("doc_id")
    num_starts = greatest(length("text") - chars_per_doc + 1, lit(1))
    start = (pmod(xxhash64(id_hash), num_starts) + 1).cast("int")
    excerpt = substring("text", start, chars_per_doc)
    downsampled = df.filter(
        (pmod(id_hash, stride_map[col("lang")]) == 0) & col("text").rlike(r"\p{L}")
    )
    excerpts = downsampled.select(
        "lang", id_hash.alias("draw"), excerpt.cast("binary").alias("text")
    )
    sample = top_n_per_group(
        excerpts, "lang", ["draw", "text"], docs_per_language, "place"
    ).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("place", "ascending")])
    return fit(_decode_texts(sample["text"]), sample["lang"].to_pylist())


def fit(texts: list[str], langs: list[str]) -> LanguageModel | None:
    """Maximise the conditional likelihood with AdaGrad. Return None if the texts have no words.

    Each document has a single label, so transitions are learned from synthetic sequences built by
    concatenating short runs of words from different documents.
    """
    words = split_words(texts)
    if len(words.row) == 0:
        return None
    languages, doc_labels = np.unique(np.array(langs, object), return_inverse=True)
    word_labels = doc_labels[words.row]
    lexicon = build_lexicon(words.spelling, word_labels)

    rng = np.random.default_rng(0)
    run_bounds = runs(
        words.row, np.cumsum(rng.random(len(word_labels)) < 1 / _RUN_WORDS)
    )
    order = rng.permutation(len(run_bounds) - 1)
    batches = []
    for start, end in pairwise([*range(0, len(order), _RUNS_PER_STEP), len(order)]):
        run_idx = order[start:end]
        word_idx = concat_ranges(run_bounds[run_idx], np.diff(run_bounds)[run_idx])
        is_first = np.isin(word_idx, run_bounds[run_idx[::_RUNS_PER_SEQUENCE]])
        batches.append(
            (
                Features(words.spelling.take(word_idx), lexicon),
                is_first,
                word_labels[word_idx],
            )
        )

    weights = _AdaGrad((len(languages), 1 << SLOT_BITS), _WEIGHT_LEARNING_RATE)
    transitions = _AdaGrad((len(languages), len(languages)), _TRANSITION_LEARNING_RATE)
    for features, is_first, labels in batches * max(
        _EPOCHS, _MIN_STEPS // len(batches)
    ):
        scores = features.scores(weights.values)
        score_grad, transition_grad = compute_gradients(
            scores, is_first, transitions.values, labels
        )
        weights.climb(features.weight_gradient(score_grad))
        transitions.climb(transition_grad)
    return LanguageModel(
        list(languages), lexicon, weights.values, transitions.values.astype(float)
    )


def predict_language(text: Column, model: LanguageModel | None) -> Column:
    """Return a ``lang_pred, score, spans`` struct for a text column, without a shuffle.

    ``score`` is the language's expected fraction of the words, and ties go to the language that
    sorts first. ``spans`` are code point ranges. Each text is one CRF sequence, regardless of
    length. Returns ``und`` with score 0 if the text is null or has no letters, or if ``model`` is
    None.
    """
    if model is None:
        return struct(lit(UNDETERMINED), lit(0.0), array()).cast(_PREDICTION_TYPE)

    @arrow_udf(_PREDICTION_TYPE)
    def predict_udf(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes(
            [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
        )
        return pa.concat_arrays(
            [model.label(_decode_texts(batch["text"])) for batch in batches]
        )

    return predict_udf(text.cast("binary"))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Return ``doc_id`` and the `predict_language` fields for every row.

    Rows with a null or duplicate id are preserved. Other columns are ignored, and empty input
    produces empty output.
    """
    prediction = predict_language(col("text"), model).alias("language")
    return (
        with_arrow_batch_limit(docs)
        .select("doc_id", prediction)
        .select("doc_id", "language.*")
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel | None, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose language score exceeds ``min_score``, unchanged.

    Languages cannot be distinguished without a model, so in that case only texts with no letters
    are dropped.
    """
    if model is None:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return with_arrow_batch_limit(docs).filter(
        predict_language(col("text"), model)["score"] > min_score
    )


def _decode_texts(texts: pa.Array) -> list[str]:
    return [(text or b"").decode(errors="replace") for text in texts.to_pylist()]


class _AdaGrad:
    def __init__(self, shape: tuple[int, int], learning_rate: float):
        self.values = np.zeros(shape, np.float32)
        self._squares = np.ones(shape, np.float32)
        self._rate = learning_rate

    def climb(self, gradient: np.ndarray) -> None:
        gradient = gradient.astype(np.float32)
        self._squares += gradient * gradient
        self.values += self._rate * gradient / np.sqrt(self._squares)
