"""Single-pass Viterbi segmentation using an Aho-Corasick automaton over vocabulary pieces.

After each character, the output links of the current state enumerate every piece ending at that
position, longest first. Each match updates the position's best score if it improves on it.
"""

from collections import deque
from collections.abc import Mapping
from typing import Protocol

import numpy as np

from geospend.llm.batches import factorize
from geospend.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

NO_PIECE = -1

_CODE_POINTS = 0x110000
# Words up to this length are processed as a vectorized batch, one NumPy step per character.
_LOCKSTEP_CHARACTERS = 64


class Scoring(Protocol):
    """Transition scores for extending a path that ends in ``previous`` with ``piece``."""

    def gain(self, previous: int, piece: int) -> float: ...

    def gains(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray: ...


class PieceAutomaton:
    """Finds the highest-scoring segmentation of words, given a mapping from piece text to ID.

    Out-of-vocabulary characters map to ``unknown_id``, so every word has a segmentation.
    """

    def __init__(
        self, pieces: Mapping[str, int], unknown_id: int, vocabulary_size: int
    ):
        children: list[dict[int, int]] = [{}]
        terminals: dict[int, int] = {}
        self.lengths = np.ones(vocabulary_size, np.int64)
        for text, piece in pieces.items():
            state = 0
            for character in map(ord, text):
                if character not in children[state]:
                    children[state][character] = len(children)
                    children.append({})
                state = children[state][character]
            terminals[state], self.lengths[piece] = piece, len(text)

        # The root outputs the unknown piece, so every chain of output links ends there
        # unless it reaches a single-character piece first.
        failure = [0] * len(children)
        output = [unknown_id] * len(children)
        self._next_output = np.full(vocabulary_size, NO_PIECE)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for character, state in children[parent].items():
                fallback = failure[parent]
                while fallback and character not in children[fallback]:
                    fallback = failure[fallback]
                failure[state] = children[fallback].get(character, 0) if parent else 0
                output[state] = terminals.get(state, output[failure[state]])
                if parent and state in terminals:
                    self._next_output[terminals[state]] = output[failure[state]]
                queue.append(state)

        transitions = sorted(
            (parent * _CODE_POINTS + character, state)
            for parent, edges in enumerate(children)
            for character, state in edges.items()
        )
        self._move_keys, self._move_states = np.array(transitions).T.copy()
        self._failure = np.array(failure)
        self._output = np.array(output)

    def segment(
        self, characters: np.ndarray, offsets: np.ndarray, scoring: Scoring
    ) -> np.ndarray:
        """Segment the words delimited by ``offsets``.

        Returns the ID of the piece ending at each code point, or ``NO_PIECE`` if none ends there.
        """
        backpointers = np.full(len(characters), NO_PIECE)
        starts, sizes = offsets[:-1], np.diff(offsets)
        is_short = sizes <= _LOCKSTEP_CHARACTERS
        self._search_together(
            characters, starts[is_short], sizes[is_short], scoring, backpointers
        )

        best_path = np.full(len(characters), NO_PIECE)
        active_starts = starts[is_short]
        pos = offsets[1:][is_short] - 1
        while len(pos):
            best_path[pos] = backpointers[pos]
            pos = pos - self.lengths[backpointers[pos]]
            active_starts, pos = (
                active_starts[pos >= active_starts],
                pos[pos >= active_starts],
            )

        if not is_short.all():
            transitions = dict(
                zip(self._move_keys.tolist(), self._move_states.tolist())
            )
            for start, size in zip(starts[~is_short], sizes[~is_short]):
                word = slice(start, start + size)
                best_path[word] = self._search_alone(
                    characters[word].tolist(), scoring, transitions
                )
        return best_path

    def _search_together(
        self,
        characters: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        scoring: Scoring,
        backpointers: np.ndarray,
    ) -> None:
        """Run the vectorized Viterbi forward pass over a batch of words.

        Fills ``backpointers`` in place with the last piece of the best path to each character.
        """
        best_scores = np.full(len(characters), -np.inf)
        states = np.zeros(len(starts), np.int64)
        for step in range(sizes.max(initial=0)):
            active = sizes > step
            starts, sizes = starts[active], sizes[active]
            pos = starts + step
            states = self._advance(states[active], characters[pos])
            pieces = self._output[states]
            while len(pos):
                prev_pos = pos - self.lengths[pieces]
                is_first = self.lengths[pieces] > step
                gains = scoring.gains(
                    np.where(is_first, NO_PIECE, backpointers[prev_pos]), pieces
                )
                scores = np.where(is_first, 0, best_scores[prev_pos]) + gains
                better = np.flatnonzero(scores > best_scores[pos])
                best_scores[pos[better]], backpointers[pos[better]] = (
                    scores[better],
                    pieces[better],
                )
                pieces = self._next_output[pieces]
                pos = pos[pieces != NO_PIECE]
                pieces = pieces[pieces != NO_PIECE]

    def _advance(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        keys, inverse = factorize(states * _CODE_POINTS + characters)
        next_states = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        while len(pending):
            idx = np.searchsorted(self._move_keys[:-1], keys)
            found = self._move_keys[idx] == keys
            next_states[pending[found]] = self._move_states[idx[found]]
            retry = ~found & (keys >= _CODE_POINTS)
            states, characters = np.divmod(keys[retry], _CODE_POINTS)
            pending = pending[retry]
            keys = self._failure[states] * _CODE_POINTS + characters
        return next_states[inverse]

    def _search_alone(
        self, word: list[int], scoring: Scoring, transitions: dict[int, int]
    ) -> list[int]:
        """Run a scalar Viterbi search on one long word, where vectorization would not pay off."""
        best_scores = [0.0]
        backpointers = [NO_PIECE]
        state = 0
        for end, character in enumerate(word, 1):
            while state and state * _CODE_POINTS + character not in transitions:
                state = self._failure.item(state)
            state = transitions.get(state * _CODE_POINTS + character, 0)
            piece = self._output.item(state)
            best_score = -np.inf
            best_piece = NO_PIECE
            while piece != NO_PIECE:
                start = end - self.lengths.item(piece)
                score = best_scores[start] + scoring.gain(backpointers[start], piece)
                if score > best_score:
                    best_score, best_piece = score, piece
                piece = self._next_output.item(piece)
            best_scores.append(best_score)
            backpointers.append(best_piece)

        best_path, end = [NO_PIECE] * len(word), len(word)
        while end:
            best_path[end - 1] = backpointers[end]
            end -= self.lengths.item(backpointers[end])
        return best_path
