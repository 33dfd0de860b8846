"""Test SimHash fingerprints and clustering against a per-bit reference and all-pairs comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from basketindex.llm import queries, simhash
from basketindex.llm.vantage_tree import VantagePointTree, hamming_distance
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    reference_components,
)
from tests.support import assert_same_rows


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def brute_force_dedup(rows, max_distance=2):
    ids = np.array([doc_id for doc_id, _ in rows])
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], np.uint64
    )
    edges = ids[
        np.argwhere(
            hamming_distance(fingerprints[:, None], fingerprints) <= max_distance
        )
    ].tolist()
    roots = reference_components(ids.tolist(), edges)
    return [
        (doc_id, f"{fingerprint:016x}", roots[doc_id])
        for doc_id, fingerprint in zip(ids.tolist(), fingerprints)
    ]


def generate_near_duplicates(count, seed):
    rng = random.Random(seed)
    words = generate_text(700, seed).split()
    for i in range(count):
        words[rng.randrange(len(words))] = f"edit{i}"
        yield " ".join(words)


def test_sample_matches_brute_force(spark, sample_dir):
    expected = brute_force_dedup(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(queries.simhash_components(spark, sample_dir), expected)


@pytest.mark.parametrize("max_distance", [0, 2])
def test_handles_edge_cases_and_near_duplicate_chains_across_shards(
    spark, configure, max_distance
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(100_000, 0),
        *["the same text again"] * 400,
    ]
    texts += [text for seed in range(30) for text in generate_near_duplicates(30, seed)]
    random.Random(1).shuffle(texts)
    rows = [*enumerate(texts), (7, texts[7])]
    expected = brute_force_dedup(rows, max_distance)
    docs = documents(spark, [*rows, (None, "no id")])
    assert_same_rows(
        simhash.find_near_duplicates(docs, 3, max_distance, shard_size=20), expected
    )
    n_merged = len({row[1] for row in expected}) - len({row[2] for row in expected})
    assert (n_merged > 300) == (max_distance > 0)


def test_drop_near_duplicates_keeps_lowest_id_per_component(spark):
    rows = list(
        enumerate(
            [
                *generate_near_duplicates(12, 0),
                generate_text(50, 1),
                generate_text(50, 1).title(),
            ]
        )
    )
    docs = documents(spark, rows)
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id"), {(root,) for *_, root in brute_force_dedup(rows)}
    )


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_vp_tree_prunes_most_leaves_without_missing_neighbours():
    rng = np.random.default_rng(0)
    points = rng.integers(0, 2**64, 20_000, np.uint64)
    flip_masks = np.uint64(1) << rng.integers(0, 64, (2, len(points)), np.uint64)
    tree = VantagePointTree(points, leaf_size=32)
    queries_by_leaf = dict(tree.reach(points ^ flip_masks[0] ^ flip_masks[1], 2))
    assert all(
        np.isin(members, queries_by_leaf[leaf]).all()
        for leaf, members in enumerate(tree.leaves)
    )
    assert sum(map(len, queries_by_leaf.values())) < 0.05 * len(points) * len(
        tree.leaves
    )
