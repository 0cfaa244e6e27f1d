"""Viterbi path scoring that reproduces the segmentation of unigram and BPE models."""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from geospend.llm.batches import factorize
from geospend.llm.piece_automaton import NO_PIECE
from geospend.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

# SentencePiece's log-probability penalty for an unknown character, relative to the rarest piece.
_UNKNOWN_PIECE_PENALTY = 10


class UnigramScoring:
    """Scores a path as the sum of its pieces' log probabilities."""

    def __init__(
        self, pieces: Mapping[str, int], scores: Sequence[float], unknown_id: int
    ):
        self.pieces = dict(pieces)
        self._scores = np.array(scores)
        self._scores[unknown_id] = (
            self._scores[list(pieces.values())].min() - _UNKNOWN_PIECE_PENALTY
        )

    def gain(self, previous: int, piece: int) -> float:
        return self._scores.item(piece)

    def gains(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return self._scores[pieces]


class MergeScoring:
    """Scores a path as 0 if byte-pair encoding (BPE) would produce it, and -inf otherwise.

    BPE scores are merge priorities, so summing them is meaningless. However, a sequence is a valid
    BPE encoding if and only if each adjacent pair is the encoding of its own concatenated text
    (Berglund and van der Merwe, NCMA 2023). Using this check as the transition score leaves exactly
    one path with a finite score.
    """

    def __init__(self, pieces: Mapping[str, int], scores: Sequence[float]):
        self._priorities = {text: scores[piece] for text, piece in pieces.items()}
        self._texts = {piece: text for text, piece in pieces.items()}
        self._verdicts: dict[tuple[int, int], float] = {}
        self.pieces: dict[str, int] = {}

        # Merge history per piece: its first and last symbols and next merge priority at each step.
        # The extra last row is a sentinel for NO_PIECE and never merges.
        self._width = len(scores) + 1
        shape = (self._width, max(map(len, pieces)))
        self._next_priority = np.full(shape, -np.inf, np.float32)
        self._leftmost, self._rightmost = np.full((2, *shape), len(scores), np.int32)
        merges = {-1: -np.inf}
        for text, piece in pieces.items():
            history = list(self._merge(text))
            if history[-1][0] != [text]:
                continue
            self.pieces[text] = piece
            for step, (symbols, priority) in enumerate(history):
                left = pieces[symbols[0]]
                right = pieces[symbols[-1]]
                self._leftmost[piece, step], self._rightmost[piece, step] = left, right
                self._next_priority[piece, step] = priority
                if len(symbols) == 2:
                    merges[left * self._width + right] = priority
        self._merge_keys = np.array(sorted(merges))
        self._merge_priorities = np.array(
            [merges[key] for key in sorted(merges)], np.float32
        )

    def gain(self, previous: int, piece: int) -> float:
        score = self._verdicts.get((previous, piece))
        if score is None:
            pair = [self._texts.get(previous), self._texts.get(piece)]
            is_valid = None in pair or list(self._merge("".join(pair)))[-1][0] == pair
            score = self._verdicts[previous, piece] = 0.0 if is_valid else -math.inf
        return score

    def gains(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Score each pair by replaying both pieces' merges in priority order.

        A pair scores -inf if a merge across its boundary takes precedence, and 0 otherwise.
        """
        rows = np.where(previous == NO_PIECE, self._width - 1, previous)
        pairs, inverse = factorize(rows * self._width + pieces)
        gains = np.zeros(len(pairs))
        pending = np.arange(len(pairs))
        left, right = np.divmod(pairs, self._width)
        left_step, right_step = np.zeros((2, len(pairs)), np.int64)
        while len(pending):
            key_base = self._rightmost[left, left_step].astype(np.int64) * self._width
            cross_priority = self._priority_of(
                key_base + self._leftmost[right, right_step]
            )
            left_priority = self._next_priority[left, left_step]
            right_priority = self._next_priority[right, right_step]
            # Priority ties go to the leftmost merge.
            crosses_boundary = (cross_priority > left_priority) & (
                cross_priority >= right_priority
            )
            gains[pending[crosses_boundary]] = -np.inf
            active = ~crosses_boundary & np.isfinite(
                np.maximum(left_priority, right_priority)
            )
            left_first = left_priority >= right_priority
            left_step = (left_step + left_first)[active]
            right_step = (right_step + ~left_first)[active]
            pending = pending[active]
            left = left[active]
            right = right[active]
        return gains[inverse]

    def _priority_of(self, keys: np.ndarray) -> np.ndarray:
        idx = np.searchsorted(self._merge_keys[:-1], keys)
        return np.where(
            self._merge_keys[idx] == keys, self._merge_priorities[idx], -np.inf
        )

    def _merge(self, text: str) -> Iterator[tuple[list[str], float]]:
        """Apply BPE to a short text, yielding ``(symbols, priority)`` before each merge.

        The last item holds the fully merged symbols and a priority of -inf.
        """
        symbols = list(text)
        while True:
            priorities = [
                self._priorities.get(a + b, -math.inf)
                for a, b in zip(symbols, symbols[1:])
            ]
            max_priority = max(priorities, default=-math.inf)
            yield symbols, max_priority
            if max_priority == -math.inf:
                return
            idx = priorities.index(max_priority)
            symbols = [
                *symbols[:idx],
                symbols[idx] + symbols[idx + 1],
                *symbols[idx + 2 :],
            ]
