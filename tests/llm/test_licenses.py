"""Test license detection against brute-force containment over all document-template pairs."""

import random
import re

import pytest

from basketindex.llm import licenses, queries
from basketindex.llm.license_templates import TEMPLATES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows


def brute_force_license_matches(rows, min_containment=0.8):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    def build_shingles(words, width):
        return set(zip(*(words[i:] for i in range(width))))

    notices = [(name, tokenize(text)) for name, text in TEMPLATES]
    widths = {min(5, len(words)) for _, words in notices}
    matches = set()
    for doc_id, text in rows:
        doc_shingles = set().union(
            *(build_shingles(tokenize(text), width) for width in widths)
        )
        for template_id, (name, words) in enumerate(notices):
            notice_shingles = build_shingles(words, min(5, len(words)))
            if (
                doc_id is not None
                and len(notice_shingles & doc_shingles) / len(notice_shingles)
                >= min_containment
            ):
                matches.add(
                    (
                        doc_id,
                        name,
                        template_id,
                        len(notice_shingles & doc_shingles) / len(notice_shingles),
                    )
                )
    return matches


def generate_license_rows():
    """Generate rows with each template at every alignment, reformatted, and with words replaced."""
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, generate_text(50_000, 0) + " ALL RIGHTS\nRESERVED"]
    for seed, (_, notice) in enumerate(TEMPLATES):
        texts += [
            notice,
            *(
                f"{generate_text(offset, seed)} {notice} {generate_text(3, 0)}"
                for offset in range(1, 5)
            ),
        ]
        texts.append(notice.upper().replace(" ", "\n * "))
        for n_edits in (1, 2, 3):
            words = notice.split()
            for _ in range(n_edits):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    return [*enumerate(texts), (12, texts[12]), (None, texts[12])]


def test_sample_matches_brute_force_without_udfs_or_cross_joins(
    spark, sample_dir, capsys
):
    expected = brute_force_license_matches(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    actual = queries.license_notices(spark, sample_dir)
    assert len({row[1] for row in expected}) >= 5
    assert_same_rows(actual, expected)
    actual.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "min_containment, rows_per_band", [(0.8, 1), (0.3, 1), (0.8, 2)]
)
def test_detects_embedded_and_modified_notices(spark, min_containment, rows_per_band):
    docs = documents(spark, generate_license_rows())
    actual = licenses.find_license_matches(
        docs, TEMPLATES, 5, min_containment, rows_per_band
    )
    assert_same_rows(
        actual, brute_force_license_matches(generate_license_rows(), min_containment)
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_matches_brute_force_with_broadcast_disabled(spark):
    rows = generate_license_rows()[12:]
    assert_same_rows(
        licenses.find_license_matches(documents(spark, rows)),
        brute_force_license_matches(rows),
    )


def test_templates_do_not_match_other_licenses():
    matches = brute_force_license_matches(
        [(template_id, text) for template_id, (_, text) in enumerate(TEMPLATES)]
    )
    assert all(name == TEMPLATES[template_id][0] for template_id, name, *_ in matches)


def test_band_count_is_minimal_for_target_false_negative_rate():
    n_bands = licenses.required_band_count(rows_per_band=1, miss_chance=0.001)
    assert (1 - 1 / 7) ** n_bands <= 0.001 < (1 - 1 / 7) ** (n_bands - 1)


def test_empty_input_and_empty_templates(spark):
    assert licenses.find_license_matches(documents(spark, [])).collect() == []
    for templates in ([], [("Blank", "...")]):
        assert (
            licenses.find_license_matches(
                documents(spark, [(1, "text")]), templates
            ).collect()
            == []
        )
