"""Determine which pieces can be adjacent in the output of a BPE model.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own
text (Berglund and van der Merwe, 2023). This reduces global merging to a local constraint on lattice paths.
"""

import itertools
from collections.abc import Mapping

import numpy as np
import pandas as pd

from starmart.llm.arrays import mix_hashes, lengths_to_offsets

_PAIR_CACHE_SIZE = 2**20


class MergeRule:
    """Validates adjacent pairs of BPE pieces using each piece's merge history."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        histories = [[(piece, piece, -np.inf)] for piece in range(len(scores))]
        for text, piece in ids.items():
            histories[piece] = _merge_history(text, ids, scores)
        self._first_state = lengths_to_offsets(list(map(len, histories)))
        self._leftmost, self._rightmost, self._next_score = map(
            np.array, zip(*itertools.chain(*histories))
        )
        # A piece is reachable if applying the merges to its own text produces that piece.
        self.reachable = self._leftmost[self._first_state[1:] - 1] == np.arange(
            len(scores)
        )
        merges = {
            ids[text[:split]] << 32 | ids[text[split:]]: scores[piece]
            for text, piece in ids.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        self._merges = pd.Index(merges, "int64")
        self._merge_scores = np.array([*merges.values(), -np.inf])
        self._remembered = None

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each `right` piece may follow its `left` piece, using a fixed-size cache of recent results."""
        if self._remembered is None:
            self._remembered = np.full(_PAIR_CACHE_SIZE, -1)
        pairs = left.astype(np.int64) << 32 | right
        slots = mix_hashes(pairs.view(np.uint64)).view(np.int64) & (
            _PAIR_CACHE_SIZE - 1
        )
        entries = self._remembered[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            self._remembered[slots[misses]] = entries[misses] = pairs[
                misses
            ] << 1 | self._stay_apart(left[misses], right[misses])
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check that no merge crosses each pair's boundary, replaying merges by descending score, leftmost first."""
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self._first_state[left]
        right = self._first_state[right]
        while len(pending):
            cross_score = self._merge_scores[
                self._merges.get_indexer(
                    self._rightmost[left] << 32 | self._leftmost[right]
                )
            ]
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            merged = (cross_score > left_score) & (cross_score >= right_score)
            is_valid[pending[merged]] = False
            active = ~merged & (np.maximum(left_score, right_score) > -np.inf)
            left = (left + (left_score >= right_score))[active]
            right = (right + (left_score < right_score))[active]
            pending = pending[active]
        return is_valid


def _merge_history(
    text: str, ids: Mapping[str, int], scores: np.ndarray
) -> list[tuple[int, int, float]]:
    """Return (first symbol id, last symbol id, next merge score) before each merge of `text` and after the last."""
    symbols, history = list(text), []
    while True:
        pairs = enumerate(map("".join, itertools.pairwise(symbols)))
        score, neg_index = max(
            ((scores[ids[pair]], -i) for i, pair in pairs if pair in ids),
            default=(-np.inf, 0),
        )
        history.append((ids.get(symbols[0], -1), ids.get(symbols[-1], -1), score))
        if score == -np.inf:
            return history
        symbols[-neg_index : 2 - neg_index] = [
            "".join(symbols[-neg_index : 2 - neg_index])
        ]
