"""A per-worker tokenisation cache that encodes each distinct word once."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from basketindex.llm.batches import binary_array, lengths_to_offsets, list_array, runs

# Target bytes of text per `WordCache.encode` call.
BATCH_BYTES = 4 << 20

_MAX_WORDS = 1 << 20
_WORDS_PER_CALL = 1024
_WORDS_PER_RESULT = 1 << 18

Kept = TypeVar("Kept")


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Kept]
) -> Callable[[], Kept]:
    """Return a getter that calls ``factory`` once per Python worker and reuses the result.

    A worker retains a broadcast value while its tasks use it, so broadcasting an empty list lets
    successive tasks share a cached object. Each new worker creates its own instance.
    """
    broadcast_cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Kept:
        if not broadcast_cache.value:
            broadcast_cache.value.append(factory())
        return broadcast_cache.value[0]

    return get_or_create


class WordCache:
    """Caches the results of ``encode_words``, which returns one list of token ids per word.

    To bound memory, it evicts the most recently added half at about a million words, since words
    first seen later tend to be rarer.
    """

    def __init__(self, encode_words: Callable[[list[str]], pa.Array]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> Iterator[tuple[int, pa.Array]]:
        """Encode the texts delimited by ``offsets``, yielding ``(start_row, id_lists)`` chunks.

        ``split_mask`` marks the bytes of ``data`` that are guaranteed to start a new token.
        """
        boundaries = np.append(split_mask, True)
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        word_offsets = np.searchsorted(boundaries, offsets)
        words = binary_array(data, boundaries).dictionary_encode()
        ids_by_word = self._look_up(words.dictionary)
        for start_row, end_row in pairwise(
            runs(word_offsets[:-1] // _WORDS_PER_RESULT)
        ):
            chunk_offsets = word_offsets[start_row : end_row + 1]
            ids = ids_by_word.take(words.indices[chunk_offsets[0] : chunk_offsets[-1]])
            id_offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
            yield start_row, list_array(
                ids.flatten(), id_offsets[chunk_offsets - chunk_offsets[0]]
            )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if len(self._words) > _MAX_WORDS:
            self._words, self._ids = (
                self._words[: _MAX_WORDS // 2],
                self._ids[: _MAX_WORDS // 2],
            )
        # Build the hash table on the batch's words, since the batch is much smaller than the cache.
        batch_idx = pc.fill_null(pc.index_in(self._words, words), -1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
        misses = words.filter(cache_idx < 0)
        chunks = [self._ids]
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        for start in range(0, len(misses), _WORDS_PER_CALL):
            raw_words = misses.slice(start, _WORDS_PER_CALL).to_pylist()
            chunks.append(
                self._encode_words(
                    [word.decode(errors="replace") for word in raw_words]
                )
            )
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays(chunks)
        return self._ids.take(cache_idx)
