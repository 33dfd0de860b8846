"""Compile a SentencePiece model to weighted finite-state transducers.

The `Normalizer` is deterministic, so composing a text with it yields a single string. The
`Segmenter` is a trie of pieces whose final arcs emit a piece and return to the start state, with
fallback arcs for out-of-vocabulary characters. Composing a string with it yields a lattice, and the
encoding is that lattice's shortest path in the tropical semiring.

For unigram models, a piece's weight is its negative log probability. BPE scores are merge ranks, so
the path with the best total score does not reproduce the merges. However, a sequence of pieces is
the BPE encoding if and only if every adjacent pair, encoded on its own, yields the same two pieces.
A BPE piece's weight therefore depends on the previous piece, and is infinite for invalid pairs.
"""

from array import array
from collections.abc import Callable
from functools import partial
from math import inf

import pyarrow as pa
import pyarrow.compute as pc

from basketindex.llm.piece_model import BPE, BYTE, NORMAL, UNKNOWN, PieceModel

# SentencePiece's whitespace marker. The transducers use a plain space instead.
SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_MAX_WEIGHTS = 1 << 21


class _LazyTable(dict):
    """A dict that computes and caches each value on first access."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value


class Normalizer:
    """A transducer cascade that applies the model's character map, then its whitespace rules."""

    def __init__(self, model: PieceModel):
        self._prefix = " " * model.dummy_prefix
        self._before_prefix = (
            [("^ +", ""), ("  +", " ")] if model.squeeze_spaces else []
        )
        self._after_prefix = [(SPACE_MARK, " ")] + [(" +$", "")] * model.squeeze_spaces
        trie_size = int.from_bytes(model.rewrites[:4], "little")
        self._units = array("I", model.rewrites[4 : 4 + trie_size])
        self._outputs = model.rewrites[4 + trie_size :]

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise the texts. Empty texts stay empty."""
        prefixes = pc.if_else(pc.equal(texts, ""), "", self._prefix)
        if self._units:
            cache = _LazyTable(self._rewrite)
            word_lists = (text.split(" ") for text in texts.to_pylist())
            texts = pa.array(
                [" ".join([cache[word] for word in words]) for words in word_lists]
            )
        for pattern, replacement in self._before_prefix:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        texts = pc.binary_join_element_wise(prefixes, texts, "")
        for pattern, replacement in self._after_prefix:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        return texts

    def _rewrite(self, word: str) -> str:
        """Replace leftmost-longest matches using the character map, a double-array trie."""
        source = word.encode()
        target = bytearray()
        start = 0
        while start < len(source):
            output = source[start : start + 1]
            end = start + 1
            state = self._children(0)
            for pos in range(start, len(source)):
                unit = self._units[state ^ source[pos]]
                if unit & 0x800000FF != source[pos] or not source[pos]:
                    break
                state = self._children(state ^ source[pos])
                if unit & 0x100:
                    offset = self._units[state] & 0x7FFFFFFF
                    output = self._outputs[offset : self._outputs.index(0, offset)]
                    end = pos + 1
            target += output
            start = end
        return target.decode()

    def _children(self, state: int) -> int:
        unit = self._units[state]
        return state ^ (unit >> 10 << (8 if unit & 0x200 else 0))


class Segmenter:
    """A weighted transducer that maps normalised text to token ids."""

    def __init__(self, model: PieceModel):
        self._scores = {}
        self._outputs = {}
        self._byte_ids = {}
        for idx, (piece, score, kind) in enumerate(
            zip(model.pieces, model.scores, model.kinds)
        ):
            if kind == NORMAL:
                piece = piece.replace(SPACE_MARK, " ")
                self._scores[piece], self._outputs[piece] = score, (idx,)
            elif kind == BYTE and model.byte_fallback:
                self._byte_ids[int(piece[1:-1], 16)] = idx
        self._unknown = (model.kinds.index(UNKNOWN),)
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._longest = max(map(len, self._scores))
        self._weigh = (
            self._bpe_weight if model.algorithm == BPE else self._unigram_weight
        )
        self._merges = _LazyTable(self._merge_history)
        # A state maps a character to [next state, emitted piece or None, weight by previous piece].
        self._start: dict[str, list] = {}
        self._weights: list[_LazyTable] = []
        for piece in self._scores:
            self._add_path(piece)
        # True if every path returns to the start state before each run of spaces.
        self.splits_at_spaces = " " in self._scores and not any(
            " " in piece.lstrip(" ") for piece in self._scores
        )

    def shortest_path(self, text: str) -> list[int]:
        """Compose the text with the transducer and return the token ids on the shortest path.

        The lattice is acyclic, so a single left-to-right relaxation pass is enough. Only one path
        is tracked per position: unigram weights ignore the previous piece, and BPE has only one
        valid path.
        """
        for char in set(text).difference(self._outputs):
            self._add_fallback(char)
        costs = [0.0] + [inf] * len(text)
        best_pieces = [""] * (len(text) + 1)
        start_state = self._start
        max_piece_len = self._longest
        for end in range(len(text)):
            state = start_state
            prefix_cost = costs[end]
            prev_piece = best_pieces[end]
            for char in text[end : end + max_piece_len]:
                if (arc := state.get(char)) is None:
                    break
                state, piece, weights = arc
                end += 1
                if piece and (cost := prefix_cost + weights[prev_piece]) < costs[end]:
                    costs[end], best_pieces[end] = cost, piece

        ids, end = [], len(text)
        while end:
            output = self._outputs[best_pieces[end]]
            if output is not self._unknown or ids[-1:] != [*output]:
                ids += reversed(output)
            end -= len(best_pieces[end])
        return ids[::-1]

    def bound_memory(self) -> None:
        """Clear the cached arc weights once they exceed about two million entries."""
        if sum(map(len, self._weights)) > _MAX_WEIGHTS:
            for weights in self._weights:
                weights.clear()

    def _add_path(self, piece: str) -> None:
        arc = [self._start]
        for char in piece:
            arc = arc[0].setdefault(char, [{}, None, None])
        arc[1:] = piece, _LazyTable(partial(self._weigh, piece))
        self._weights.append(arc[2])

    def _add_fallback(self, char: str) -> None:
        """Add an arc that emits the character's UTF-8 byte ids, or else one unknown id per run."""
        byte_ids = self._byte_ids and tuple(
            self._byte_ids[byte] for byte in char.encode()
        )
        self._outputs[char] = byte_ids or self._unknown
        self._add_path(char)

    def _unigram_weight(self, piece: str, prev_piece: str) -> float:
        return -self._scores.get(piece, self._unknown_score)

    def _bpe_weight(self, piece: str, prev_piece: str) -> float:
        """Return 1 if BPE forms both pieces before any merge across their boundary, else inf."""
        left = self._merges[prev_piece]
        right = self._merges[piece]
        if not right or not prev_piece:
            return 1.0 if right else inf
        left_idx = right_idx = 0
        while True:
            (left_score, _, tail), (right_score, head, _) = (
                left[left_idx],
                right[right_idx],
            )
            boundary_score = self._scores.get(tail + head, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return inf
            if left_score == right_score == -inf:
                return 1.0
            if left_score >= right_score:
                left_idx += 1
            else:
                right_idx += 1

    def _merge_history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return each merge's score with the piece's first and last symbols before that merge.

        The highest-scoring merge is applied first, with ties going to the leftmost. The result is
        empty if merges cannot form the piece.
        """
        symbols, history = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(a + b, -inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_idx = scores.index(max(scores))
            if scores[best_idx] == -inf:
                return []
            history.append((scores[best_idx], symbols[0], symbols[-1]))
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]
        return [*history, (-inf, piece, piece)]
