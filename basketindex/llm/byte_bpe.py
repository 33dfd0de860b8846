"""Token ids from a byte-level BPE file of the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from basketindex.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    split_batches_by_bytes,
    list_array,
)
from basketindex.llm.word_cache import BATCH_BYTES, WordCache


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ByteBpe:
    """A tokenizer that is read where the job is submitted and travels with the tasks.

    It gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``. With
    ``specials_as_text``, the spelling of a special token in a text is encoded as ordinary text.
    """

    def __init__(self, path: str, specials_as_text: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._specials_as_text = specials_as_text
        self._cache = None
        settings = json.loads(self._definition)
        splitter = settings["pre_tokenizer"] or {}
        specials = pa.array(
            [f"\t {token['content']}" for token in settings["added_tokens"]], "str"
        )
        if (
            any(settings[step] for step in ("normalizer", "truncation", "padding"))
            or splitter.get("type") != "ByteLevel"
            or splitter["add_prefix_space"]
            or not splitter.get("use_regex", True)
            or _find_word_starts(*flatten_bytes(specials)).any()
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        """Runs of rows, each with the id lists of its column ``text``. Null text has no ids."""
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            self._cache = self._cache or WordCache(self._word_encoder())
            data, bounds = flatten_bytes(batch["text"])
            for first, ids in self._cache.encode(
                data, bounds, _find_word_starts(data, bounds)
            ):
                yield batch.slice(first, len(ids)), ids

    def _word_encoder(self):
        # A task owns one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._specials_as_text
        vocabulary = tokenizer.get_vocab()
        bytes_of_id = np.zeros(max(vocabulary.values()) + 1, np.int64)
        bytes_of_id[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for number, token in tokenizer.get_added_tokens_decoder().items():
            bytes_of_id[number] = len(token.content.encode())

        def encode_words(words: list[str]) -> pa.Array:
            (encoding,) = tokenizer.encode_batch_fast(
                [words], is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.int32)
            word_edges = lengths_to_offsets([len(word.encode()) for word in words])
            return list_array(
                ids, np.searchsorted(lengths_to_offsets(bytes_of_id[ids]), word_edges)
            )

        return encode_words


def _find_word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Cuts of the byte-level splitter that neighbouring bytes alone make certain.

    It cuts before a space that follows visible ASCII or leads a word of any script, between an
    ASCII letter and a punctuation mark, and around a line feed within visible ASCII.
    """
    visible = (data > 0x20) & (data < 0x7F)
    letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # White space beyond ASCII starts with the byte C2, E1, E2 or E3.
    wide = (data > 0xC2) & ((data < 0xE1) | (data > 0xE3))
    is_space = data == ord(" ")
    lone_feed = visible[:-2] & (data[1:-1] == ord("\n")) & visible[2:]
    cuts = np.zeros(len(data), bool)
    cuts[:-1] = is_space[:-1] & (letter | wide)[1:]
    cuts[bounds[bounds > 0] - 1] = False
    cuts[1:] |= (visible[:-1] & is_space[1:]) | (letter[:-1] & (data[1:] < ord("A")))
    cuts[1:-1] |= lone_feed
    cuts[2:] |= lone_feed
    return cuts
