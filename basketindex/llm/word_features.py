"""Split batches of text into words and extract hashed affix, n-gram and lexicon features."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from basketindex.llm.batches import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    splitmix64,
)

SLOT_BITS = 18
_LONGEST_NGRAM = 3
_LONGEST_AFFIX = 4
# Minimum occurrences in a language's training text for a word to be included in its lexicon.
_MIN_LEXICON_COUNT = 3
# Odd multipliers that give each feature type its own mapping to hash buckets.
_NGRAM, _PREFIX, _SUFFIX, _WORD, _LISTING = splitmix64(np.arange(1, 6)) | np.uint64(1)


class Words(NamedTuple):
    """Words in document order. Offsets are in code points; ``spelling`` is lowercase UTF-32."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    spelling: pa.Array


class Lexicon(NamedTuple):
    """Sorted hashes of known words, each paired with a hash of the languages it belongs to."""

    words: np.ndarray
    listings: np.ndarray


def split_words(texts: list[str]) -> Words:
    """Split the texts into words, defined as runs of Unicode letters."""
    code_points = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
    lowercase_map = np.zeros(code_points.max() + 1, "<u4")
    lowercase_map[code_points] = 1
    for code_point in np.flatnonzero(lowercase_map):
        is_letter = unicodedata.category(chr(code_point)).startswith("L")
        lowercase_map[code_point] = ord(chr(code_point).lower()[0]) if is_letter else 0
    letters = lowercase_map[code_points]
    in_word = letters > 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    start, end = boundaries[::2], boundaries[1::2]
    row_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    row_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(start, row_offsets))
    )
    words = binary_array(
        letters.compress(in_word).view(np.uint8), 4 * lengths_to_offsets(end - start)
    )
    return Words(
        row_idx, start - row_offsets[row_idx], end - row_offsets[row_idx], words
    )


def build_lexicon(words: pa.Array, labels: np.ndarray) -> Lexicon:
    """Build a lexicon of each label's frequent words, ending with an out-of-vocabulary entry."""
    hashes = _hash_words(*_to_code_points(words))
    frequent_hashes = []
    languages = []
    for language in np.unique(labels):
        unique_hashes, counts = np.unique(
            hashes[labels == language], return_counts=True
        )
        frequent_hashes.append(unique_hashes[counts >= _MIN_LEXICON_COUNT])
        languages.append(np.full(len(frequent_hashes[-1]), language + 1))
    unique_hashes, lexicon_idx = np.unique(
        np.concatenate(frequent_hashes), return_inverse=True
    )
    language_hashes = np.zeros(len(unique_hashes) + 1, np.uint64)
    np.add.at(language_hashes, lexicon_idx, splitmix64(np.concatenate(languages)))
    return Lexicon(np.append(unique_hashes, ~np.uint64(0)), language_hashes)


class Features:
    """A sparse matrix of words by hash buckets. Features are computed once per distinct word."""

    def __init__(self, words: pa.Array, lexicon: Lexicon):
        encoded_words = words.dictionary_encode()
        code_points, offsets = _to_code_points(encoded_words.dictionary)
        lengths = np.diff(offsets)
        word_idx = np.arange(len(offsets) - 1)
        char_to_word = np.repeat(word_idx, lengths)
        features = []
        ngrams = np.zeros(len(code_points) + 1, np.uint64)
        for size in range(1, _LONGEST_AFFIX + 1):
            ngrams = splitmix64(ngrams[:-1] + code_points[size - 1 :])
            eligible_idx = np.flatnonzero(lengths >= size)
            features.append((eligible_idx, ngrams[offsets[eligible_idx]] * _PREFIX))
            features.append(
                (eligible_idx, ngrams[offsets[eligible_idx + 1] - size] * _SUFFIX)
            )
            if size <= _LONGEST_NGRAM:
                ngram_idx = np.flatnonzero(
                    char_to_word[: len(ngrams)] == char_to_word[size - 1 :]
                )
                features.append((char_to_word[ngram_idx], ngrams[ngram_idx] * _NGRAM))
        hashes = _hash_words(code_points, offsets)
        lexicon_idx = np.searchsorted(lexicon.words, hashes)
        lexicon_idx[lexicon.words[lexicon_idx] != hashes] = -1
        features.append((word_idx, lexicon.words[lexicon_idx] * _WORD))
        features.append((word_idx, lexicon.listings[lexicon_idx] * _LISTING))

        self._word, feature_hashes = map(np.concatenate, zip(*features))
        self._slot = (feature_hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)
        self._kind = encoded_words.indices.to_numpy().astype(np.int64)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum each word's feature weights, mapping shape (labels, buckets) to (labels, words)."""
        sums = [np.bincount(self._word, row.take(self._slot)) for row in weights]
        return np.array(sums, float).take(self._kind, axis=1)

    def weight_gradient(self, score_gradient: np.ndarray) -> np.ndarray:
        """Backpropagate a gradient from `scores` to the weights."""
        feature_grads = (
            np.bincount(self._kind, row)[self._word] for row in score_gradient
        )
        return np.array(
            [np.bincount(self._slot, row, 1 << SLOT_BITS) for row in feature_grads]
        )


def _to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(words)
    return data.view("<u4").astype(np.uint64), offsets // 4


def _hash_words(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    positions = concat_ranges(0, np.diff(offsets)).view(np.uint64)
    return np.add.reduceat(
        splitmix64(code_points + (positions << np.uint64(32))), offsets[:-1]
    )
