"""SentencePiece tokenization as a Viterbi (max-plus) lattice search, vectorised over a batch of texts.

Each occurrence of a piece in a text is an arc between two positions, and the encoding is the maximum-weight path
from start to end. In a unigram model, an arc's weight is its piece's score. In a BPE model, the weight is 0 if the
arc may follow the previous one and minus infinity otherwise, which leaves exactly one path with finite weight.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from starmart.llm.arrays import (
    code_points,
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    positions_in_runs,
    slice_by_size,
    strings_from_utf8,
    utf8_bytes,
)
from starmart.llm.piece_merges import MergeRule

SPACE_MARK = "▁"
# A unigram model scores an unknown character this much below its lowest-scoring piece.
UNKNOWN_PENALTY = 10
_LATTICE_CHARACTERS = 1 << 18


class BestPaths(NamedTuple):
    """The weight, first piece and last piece of the best path to each position in a batch of texts.

    Text i covers positions `origins[i]` to `origins[i + 1] - 1`, one more than its character count.
    """

    origins: np.ndarray
    weight: np.ndarray
    first_piece: np.ndarray
    last_piece: np.ndarray


class PieceModel:
    """A SentencePiece model with maximum piece length `reach`. The library only loads it and normalises text."""

    def __init__(self, model_file: str):
        self._processor = processor = SentencePieceProcessor(model_file=model_file)
        all_ids = range(processor.get_piece_size())
        texts = processor.id_to_piece(list(all_ids))
        scores = np.array(processor.get_score(list(all_ids)))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        vocab = {
            texts[piece]: piece
            for piece in all_ids
            if not any(check(piece) for check in special_checks)
        }
        regular_ids = list(vocab.values())
        self._unknown = processor.unk_id()
        self.piece_lengths = np.ones(len(texts), np.int64)
        self.piece_lengths[regular_ids] = list(map(len, vocab))
        self.reach = int(self.piece_lengths.max())
        # Detect BPE models by their scores: merge ranks are integers, while log probabilities are not.
        self._merges = MergeRule(vocab, scores) if np.all(scores % 1 == 0) else None
        self.weights = (
            np.where(self._merges.reachable, 0, -np.inf) if self._merges else scores
        )
        self.weights[self._unknown] = (
            0 if self._merges else scores[regular_ids].min() - UNKNOWN_PENALTY
        )
        self._steps, self._piece_after_step = _build_trie(vocab)
        self._pieces_cross_words = any(
            SPACE_MARK in text.lstrip(SPACE_MARK) for text in vocab
        )
        self._byte_ids = np.array(
            [piece for piece in all_ids if processor.is_byte(piece)], np.int32
        )
        self._spellings = [_piece_to_bytes(processor, piece) for piece in all_ids]
        self._opens_with_space = processor.normalize("a").startswith(SPACE_MARK)
        self._opens_word = np.array(
            [text in vocab and text.startswith(SPACE_MARK) for text in texts]
        )

    def normalize(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._processor.normalize(text) for text in texts.to_pylist()], pa.string()
        )

    def best_paths(self, texts: pa.Array) -> BestPaths:
        """Run the Viterbi forward pass over normalised texts, advancing all texts by one position per step."""
        lengths = pc.utf8_length(texts).to_numpy()
        origins = lengths_to_offsets(lengths + 1)
        depths = positions_in_runs(lengths + 1)
        starts, pieces = self._arcs(texts)
        ends = starts + self.piece_lengths[pieces]
        order = np.argsort(
            depths[ends].astype(np.min_scalar_type(lengths.max(initial=0))),
            kind="stable",
        )
        starts = starts[order]
        ends = ends[order]
        pieces = pieces[order]
        paths = BestPaths(
            origins,
            np.where(depths == 0, 0, -np.inf),
            *np.full((2, len(depths)), self._unknown),
        )
        bounds = lengths_to_offsets(np.bincount(depths[ends])).tolist()
        for step in map(slice, bounds[1:-1], bounds[2:]):
            start = starts[step]
            end = ends[step]
            piece = pieces[step]
            weight = paths.weight[start] + self.weights[piece]
            if self._merges:
                weight[~self._merges.allows(paths.last_piece[start], piece)] = -np.inf
            np.maximum.at(paths.weight, end, weight)
            # Arcs are ordered shortest first, so ties go to the longest arc, which is written last.
            best = np.flatnonzero(weight == paths.weight[end])
            start = start[best]
            end = end[best]
            piece = piece[best]
            paths.last_piece[end] = piece
            paths.first_piece[end] = np.where(
                depths[start] == 0, piece, paths.first_piece[start]
            )
        return paths

    def _arcs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each arc's start and piece id, shortest first. Out-of-vocabulary characters get the unknown id."""
        characters, lengths = code_points(texts)
        characters = np.insert(characters.astype(np.int64), np.cumsum(lengths), -1)
        start = np.flatnonzero(characters >= 0)
        node = np.zeros(len(start), np.int64)
        starts = []
        pieces = []
        for length in range(self.reach):
            edge = self._steps.get_indexer(node << 32 | characters[start + length])
            piece = self._piece_after_step[edge]
            if length == 0:
                piece[piece < 0] = self._unknown
            starts.append(start[piece >= 0])
            pieces.append(piece[piece >= 0])
            start = start[edge >= 0]
            node = edge[edge >= 0] + 1
        return np.concatenate(starts), np.concatenate(pieces)

    def words(self, texts: pa.Array) -> pa.ListArray:
        """Split normalised texts before each run of spaces, unless pieces can cross word boundaries."""
        data, offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._pieces_cross_words:
            first, second, third = SPACE_MARK.encode()
            marks = np.flatnonzero(data == first)
            marks = marks[(data[marks + 1] == second) & (data[marks + 2] == third)]
            is_boundary[marks], is_boundary[marks + 3] = True, False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_list_array(
            strings_from_utf8(data, boundaries),
            np.diff(np.searchsorted(boundaries, offsets)),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids on the best path through each normalised text, encoding each distinct word once."""
        words = self.words(texts)
        distinct = words.flatten().dictionary_encode()
        sizes = pc.binary_length(distinct.dictionary).to_numpy()
        encoded = [
            self._backtrace(distinct.dictionary[chunk])
            for chunk in slice_by_size(sizes, _LATTICE_CHARACTERS)
        ]
        ids_by_word = (
            pa.chunked_array(encoded, pa.list_(pa.int32()))
            .combine_chunks()
            .take(distinct.indices)
        )
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )

    def _backtrace(self, texts: pa.Array) -> pa.ListArray:
        paths = self.best_paths(texts)
        on_path = np.zeros(len(paths.weight), bool)
        position = paths.origins[1:] - 1
        origin = paths.origins[:-1]
        while len(active := np.flatnonzero(position > origin)):
            position = position[active]
            origin = origin[active]
            on_path[position] = True
            position = position - self.piece_lengths[paths.last_piece[position]]
        ends = np.flatnonzero(on_path)
        rows = np.repeat(np.arange(len(texts)), np.diff(paths.origins))[ends]
        pieces = paths.last_piece[ends].astype(np.int32)
        if len(self._byte_ids) and len(
            unknown := np.flatnonzero(pieces == self._unknown)
        ):
            characters = code_points(texts)[0][ends[unknown] - rows[unknown] - 1]
            fallback_bytes = [
                chr(character).encode() for character in characters.tolist()
            ]
            repeats = np.ones(len(pieces), np.int64)
            repeats[unknown] = list(map(len, fallback_bytes))
            rows = np.repeat(rows, repeats)
            pieces = np.repeat(pieces, repeats)
            pieces[pieces == self._unknown] = self._byte_ids[
                np.frombuffer(b"".join(fallback_bytes), np.uint8)
            ]
        return to_list_array(pieces, np.bincount(rows, minlength=len(texts)))

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Null and out-of-range ids decode as the unknown piece."""
        pieces = token_ids.flatten().fill_null(-1).to_numpy()
        pieces = np.where(
            (pieces >= 0) & (pieces < len(self._spellings)), pieces, self._unknown
        )
        piece_bytes = to_list_array(
            pa.array(self._spellings, pa.binary()).take(pieces), list_lengths(token_ids)
        )
        texts = []
        for text, first_index in zip(
            pc.binary_join(piece_bytes, b"").to_pylist(),
            piece_bytes.offsets.to_pylist(),
        ):
            while text and not self._spellings[pieces[first_index]]:
                first_index += 1
            has_dummy_prefix = bool(
                text
                and self._opens_with_space
                and self._opens_word[pieces[first_index]]
            )
            texts.append(text[has_dummy_prefix:].decode(errors="replace"))
        return pa.array(texts, pa.string())


def _build_trie(vocab: dict[str, int]) -> tuple[pd.Index, np.ndarray]:
    """Return the trie's (node, character) edges and the piece id each one completes. Edge i leads to node i + 1."""
    nodes = {"": 0}
    for text in vocab:
        for length in range(1, len(text) + 1):
            nodes.setdefault(text[:length], len(nodes))
    prefixes = list(nodes)[1:]
    edges = pd.Index(
        [nodes[prefix[:-1]] << 32 | ord(prefix[-1]) for prefix in prefixes], "int64"
    )
    return edges, np.array([*(vocab.get(prefix, -1) for prefix in prefixes), -1])


def _piece_to_bytes(processor: SentencePieceProcessor, piece: int) -> bytes:
    if processor.is_byte(piece):
        return bytes([int(processor.id_to_piece(piece)[1:-1], 16)])
    if processor.is_control(piece) or processor.is_unknown(piece):
        return processor.decode([piece]).encode()
    return processor.id_to_piece(piece).replace(SPACE_MARK, " ").encode()
