"""Test CRF forward-backward against brute force, and language ID on held-out documents."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from basketindex.llm import crf, language_id, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, make_df

# Synthetic languages: two in Latin script and one in Cyrillic.
SYLLABLES = {
    "ka": "ka lo mi ne su ra",
    "th": "the ing er on st re",
    "ру": "про ст ов ни ка ть",
}


@pytest.fixture(scope="module")
def model():
    langs = list(SYLLABLES) * 40
    return language_id.fit(
        [generate_text(80, seed, SYLLABLES[lang]) for seed, lang in enumerate(langs)],
        langs,
    )


def path_weights(scores, transitions):
    """Yield every label path for a sequence with its unnormalised probability."""
    for path in product(range(len(scores)), repeat=scores.shape[1]):
        transition_score = sum(transitions[step] for step in pairwise(path))
        yield path, np.exp(scores[path, range(len(path))].sum() + transition_score)


def random_chain(lengths):
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, *lengths])
    is_first = np.isin(np.arange(offsets[-1]), offsets)
    return (
        rng.normal(size=(3, offsets[-1])),
        is_first,
        2 * rng.normal(size=(3, 3)),
        offsets,
    )


def test_marginals_match_brute_force():
    scores, is_first, transitions, offsets = random_chain([1, 7, 2, 1, 1, 6, 5])
    expected = np.zeros_like(scores)
    for start, end in pairwise(offsets):
        for path, weight in path_weights(scores[:, start:end], transitions):
            expected[path, range(start, end)] += weight
    _, posterior = crf.forward_backward(scores, is_first, transitions)
    assert posterior == pytest.approx(expected / expected.sum(axis=0))


def test_gradients_match_finite_differences():
    scores, is_first, transitions, offsets = random_chain([4, 1, 3])
    labels = np.array([0, 0, 2, 1, 1, 2, 2, 0])

    def log_likelihood():
        total = 0.0
        for start, end in pairwise(offsets):
            weights = dict(path_weights(scores[:, start:end], transitions))
            total += np.log(weights[tuple(labels[start:end])] / sum(weights.values()))
        return total

    gradients = crf.compute_gradients(scores, is_first, transitions, labels)
    for values, gradient in zip((scores, transitions), gradients):
        for index in np.ndindex(values.shape):
            baseline = log_likelihood()
            values[index] += 1e-7
            assert (log_likelihood() - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.99
    )


def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, sample_dir, tmp_path
):
    docs = queries.read_table(spark, sample_dir)
    mislabelled = docs.withColumn(
        "lang", when(queries.is_held_out(), "xx").otherwise(col("lang"))
    )
    mislabelled.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    expected = queries.document_languages(spark, sample_dir)
    assert_same_rows(
        queries.document_languages(spark, str(tmp_path)), expected, tolerance=1e-8
    )


def test_detects_language_switches_at_exact_word_boundaries(model):
    word_counts = {"ka": 30, "ру": 6, "th": 14}
    segments = [
        generate_text(n_words, 99, SYLLABLES[lang])
        for lang, n_words in word_counts.items()
    ]
    text = "😀 " + ", ".join(segments).upper() + "!"
    (prediction,) = model.label([text]).to_pylist()
    spans = [
        (span["lang"], text[span["start"] : span["end"]].lower())
        for span in prediction["spans"]
    ]
    assert spans == list(zip(word_counts, segments))
    assert (prediction["lang_pred"], prediction["score"]) == (
        "ka",
        pytest.approx(0.6, abs=0.02),
    )


def test_learned_transitions_label_unknown_word_from_context(model):
    texts = [
        f"{generate_text(5, 1, syllables)} 漢字 {generate_text(5, 2, syllables)}"
        for syllables in SYLLABLES.values()
    ]
    spans = model.label(texts).field("spans").to_pylist()
    assert [[span["lang"] for span in doc_spans] for doc_spans in spans] == [
        ["ka"],
        ["th"],
        ["ру"],
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_handles_edge_cases(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (None, generate_text(300_000, 0, SYLLABLES["th"])),
    ]
    predictions = language_id.identify_languages(
        documents(spark, rows), model
    ).collect()
    undetermined = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.lang_pred == "und") for row in predictions], undetermined
    )
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1
        for row in predictions
    )
    assert [row.lang_pred for row in predictions if row.doc_id is None] == ["th"]


def test_drops_documents_without_dominant_language(spark, model):
    mixed_text = " ".join(
        generate_text(20, 7, syllables) for syllables in SYLLABLES.values()
    )
    docs = documents(
        spark,
        [
            (1, generate_text(20, 7, SYLLABLES["ka"])),
            (2, mixed_text),
            (3, "42"),
            (4, None),
        ],
    )
    assert_same_rows(
        language_id.drop_unidentified(docs, model), docs.filter("doc_id = 1")
    )
    assert_same_rows(
        language_id.drop_unidentified(docs, None), docs.filter("doc_id <= 2")
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "words", None)], [(1, "42", "en"), (None, None, "de")]]
)
def test_predicts_undetermined_without_usable_training_data(spark, rows):
    docs = make_df(spark, "doc_id bigint, text string, lang string", rows)
    predictions = language_id.identify_languages(docs, language_id.train(docs))
    assert_same_rows(predictions, [(row[0], "und", 0.0, []) for row in rows])


def test_training_sample_respects_size_limits(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(language_id, "fit", lambda texts, langs: (texts, langs))
    texts, langs = language_id.train(
        queries.read_table(spark, sample_dir), 10, chars_per_doc=50
    )
    assert [langs.count(lang) for lang in set(langs)] == [10] * 4
    assert max(map(len, texts)) == 50
